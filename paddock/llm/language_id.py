"""Language of web pages, from their text and from what surrounds it.

Byte trigrams counted over labelled documents give the likelihood of a page's text in
each language. The text's verdicts are then summed per host, address suffix and
declared markup language, which yields a prior for each host, smoothed towards its
suffix and that towards all pages, and the chance that a page in a language declares
what it does. The sum of all log-probabilities decides, so that a short or mixed text
is settled by its surroundings.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.arrays import PrefixHash, Texts, mix, slices, texts_of
from paddock.llm.html_extraction import main_text
from paddock.llm.tables import read_table, stored

GRAM = 3
FEATURE_BITS = 14
#: Neighbouring trigrams overlap, so each counts for less than one observation.
TEXT_WEIGHT = 0.3
#: Pages that the wider level counts for when it smooths a host, a suffix or a declaration.
SMOOTHING = 5.0
DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z]{2,3})", re.I)


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every trigram of lower-cased bytes."""
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    starts = np.arange(max(0, len(texts.data) - GRAM + 1))
    row = np.searchsorted(texts.bounds, starts, side="right") - 1
    inside = starts + GRAM <= texts.bounds[row + 1]
    hashes = mix(PrefixHash(fold[texts.data]).of(starts[inside], starts[inside] + GRAM))
    return row[inside], (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def language_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities of all features, from every labelled document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << FEATURE_BITS, np.int64))
        for batch in batches:
            for part in slices(batch, "text"):
                row, feature = grams(texts_of(part.column("text")))
                names = np.array(part.column("lang").to_pylist())
                for name in np.unique(names):
                    totals[str(name)] += np.bincount(feature[(names == name)[row]], minlength=1 << FEATURE_BITS)
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                                             names=["lang", "feature", "n"])

    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    # At most one row per language and feature reaches the driver.
    found = labelled.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(found["lang"].unique())
    table = np.full((len(names), 1 << FEATURE_BITS), 0.5)
    table[[names.index(x) for x in found["lang"]], found["feature"].to_numpy(np.int64)] += found["n"].to_numpy(float)
    return names, np.log(table / table.sum(axis=1, keepdims=True))


def _sums(rows: DataFrame, key: str, names: list[str]) -> DataFrame:
    """The text's verdicts added up per ``key``: one array over the languages."""
    return rows.groupBy(key).agg(F.array(*[F.sum(F.get("verdict", F.lit(i))) for i in range(len(names))]).alias(f"{key}_sums"))


def _share(sums: Column, i: int, names: list[str], wider: Column, own: Column | float = 0.0) -> Column:
    """The share of language i in ``sums``, without the page's own verdict, smoothed towards ``wider``."""
    total = sum((F.get(sums, F.lit(k)) for k in range(len(names))), F.lit(0.0))
    left = F.greatest(F.lit(0.0), F.get(sums, F.lit(i)) - own)
    return (left + SMOOTHING * wider) / (total + SMOOTHING)


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per row of ``pages``: page_id, url, ``declared`` (or null), ``lang`` and its ``probability``.

    ``docs`` supplies labelled texts (lang, text); without any, lang is null. Null or
    empty pages are decided by their address alone, ties by the alphabet. Other
    columns are ignored.
    """
    names, table = language_model(docs)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    if not names:
        return rows.select("page_id", "url", F.lit(None).cast("string").alias("declared"),
                           F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                sources = part.column("html").to_pylist()
                declared = [m[1].lower() if (m := DECLARED.search(s)) else None for s in sources]
                row, feature = grams(texts_of(pa.array([main_text(s, "") for s in sources], pa.string())))
                fits = TEXT_WEIGHT * np.stack([np.bincount(row, t[feature], len(sources)) for t in table], axis=1)
                fits -= fits.max(axis=1, keepdims=True)
                verdict = np.exp(fits) / np.exp(fits).sum(axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), part.column("host"), pa.array(declared, pa.string()),
                     pa.array(list(fits)), pa.array(list(verdict))],
                    names=["page_id", "url", "host", "declared", "fits", "verdict"])

    schema = rows.select("page_id", "url", "host").schema.add("declared", "string")
    for name in ("fits", "verdict"):
        schema = schema.add(name, T.ArrayType(T.DoubleType()))
    judged = stored(rows.mapInArrow(read, schema), "verdicts").withColumn(
        "suffix", F.substring_index("host", ".", -1)).withColumn("said", F.coalesce("declared", F.lit("")))
    everywhere = judged.agg(F.array(*[F.sum(F.get("verdict", F.lit(i))) for i in range(len(names))]).alias("all_sums"))
    totals = np.array(everywhere.first()[0] if judged.take(1) else np.zeros(len(names)), float)
    prior = (totals + 1) / (totals + 1).sum()
    joined = judged
    for key in ("host", "suffix", "said"):
        joined = joined.join(_sums(judged, key, names), key)
    scores = []
    for i, name in enumerate(names):
        own = F.get("verdict", F.lit(i))
        suffix = _share(F.col("suffix_sums"), i, names, F.lit(float(prior[i])), own)
        here = _share(F.col("host_sums"), i, names, suffix, own)
        # Bayes' rule turns the share of a language among pages that declare the same into the chance to declare it.
        declares = _share(F.col("said_sums"), i, names, F.lit(float(prior[i])), own) / float(prior[i])
        scores.append(F.struct((F.get("fits", F.lit(i)) + F.log(here) + F.log(declares)).alias("score"), F.lit(-i).alias("turn"),
                               F.lit(name).alias("lang")))
    best = joined.withColumn("scores", F.array(*scores)).withColumn("best", F.array_max("scores"))
    odds = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s["score"] - F.col("best")["score"]))
    return best.select("page_id", "url", "declared", F.col("best.lang").alias("lang"), (1 / odds).alias("probability"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every row of ``pages``, with texts of ``documents`` as examples."""
    return identify_languages(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))
