"""Mixing sources to target weights by entropy balancing.

Every document gets a rate between 0 and MOST_COPIES, as close to 1 (in entropy) as
the word target of its source allows. The rates are those of the convex dual,
``MOST_COPIES / (1 + exp(-tilt * x))`` with one tilt per source and ``x`` growing
with the document's size towards 1, so that long documents are tilted alike instead
of vanishing. Newton iterations find all tilts at once, from the number of documents
of each source and size. Rates become whole copies by running totals over documents
in order of size, which keeps a source within about one document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.line_cleaning import words_of
from paddock.llm.tables import read_table, stored

#: Weights of the sources in order of their names, repeated.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the input.
SHARE = 1.5
MOST_COPIES = 2
#: Groups that the documents of one source and size are numbered in.
GROUPS = 16
PRECISION = 1e-7
MOST_STEPS = 60


def source_targets(totals: DataFrame) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    SHARE times all words are dealt out by weight; a source takes at most
    MOST_COPIES times its size, and what it can't take goes to the others by weight.
    """
    names = Window.orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    turn = F.row_number().over(names) - 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), turn % len(WEIGHTS) + 1)).withColumn(
        "most", MOST_COPIES * F.col("source_size").cast("double"))
    # In the order in which sources fill up, the first that stays below its limit sets the level of the rest.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most")
    after = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (SHARE * F.sum("source_size").over(everything) - before) / after
    levelled = weighted.withColumn("level", level)
    below = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))
    return levelled.withColumn("open", F.min(below).over(everything)["level"]).select(
        "source", "source_size", F.least("most", F.coalesce(F.col("open") * F.col("weight"), "most")).alias("target"))


def _rate(tilt: Column, x: Column) -> Column:
    return MOST_COPIES / (1 + F.exp(-tilt * x))


def _tilts(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """(source, tilt) for which the expected words of each source meet its target."""
    x, words = F.col("x"), F.col("n") * F.col("size")
    tilts = stored(sources.withColumn("tilt", F.lit(0.0)).withColumn("miss", F.lit(1.0)), "tilts")
    for _ in range(MOST_STEPS):
        rate = _rate(F.col("tilt"), x)
        slope = rate * (1 - rate / MOST_COPIES) * x
        sums = sizes.join(tilts.select("source", "tilt"), F.col("of") == F.col("source")).groupBy("source").agg(
            F.sum(words * rate).alias("got"), F.sum(words * slope).alias("slope"))
        gap = F.col("target") - F.col("got")
        step = F.when(F.col("slope") > 0, F.greatest(F.lit(-2.0), F.least(F.lit(2.0), gap / F.col("slope")))).otherwise(0.0)
        tilts = stored(tilts.drop("miss").join(sums, "source").select(
            "source", "target", (F.col("tilt") + step).alias("tilt"),
            F.when(F.col("target") > 0, F.abs(gap) / F.col("target")).otherwise(0.0).alias("miss")), "tilts")
        if (tilts.agg(F.max("miss")).first()[0] or 0) <= PRECISION:
            break
    return tilts.select("source", "tilt")


def plan_copies(sized: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (0 to MOST_COPIES) to documents.

    ``sized`` has ``source`` (null is a source of its own, named last), ``size`` (its
    words) and ``order``, a number that settles which of several documents of one
    size are taken; all other columns are kept. Documents without words get one copy,
    which counts nothing. Equal input gives equal output.
    """
    group = F.pmod("order", F.lit(GROUPS)).alias("group")
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("of")
    rows = stored(sized.select("*", named, group), "sizes")
    sizes = rows.groupBy("of", "size", "group").agg(F.count("*").alias("n"))
    totals = sizes.groupBy("of").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("documents"))
    name = F.when(F.col("of") != "", F.substring("of", 2, 2**31 - 1))
    targets = source_targets(totals.select(name.alias("source"), "source_size")).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("of"), "source_size", "target")
    mean = F.greatest(F.lit(1.0), F.col("source_size") / F.col("documents"))
    sources = stored(totals.drop("source_size").join(targets, "of").select("of", "source_size", "target", mean.alias("mean")), "sources")
    scaled = stored(sizes.join(sources.select("of", "mean"), "of").withColumn("x", F.col("size") / (F.col("size") + F.col("mean"))), "sizes")
    # A source that fills its limit takes every document as often as it may; the others have a tilt.
    free = sources.where(F.col("target") < MOST_COPIES * F.col("source_size"))
    tilts = _tilts(scaled, free.select(F.col("of").alias("source"), "target"))
    rate = F.coalesce(_rate(F.col("tilt"), F.col("x")), F.lit(float(MOST_COPIES)))
    rated = scaled.join(sources.drop("mean"), "of").join(tilts.withColumnRenamed("source", "of"), "of", "left").withColumn(
        "rate", F.when(F.col("size") == 0, F.lit(1.0)).otherwise(rate))
    share = F.col("n") * F.col("rate")
    start = F.sum(share).over(Window.partitionBy("of").orderBy("size", "group")) - share
    places = rated.select("of", "size", "group", "source_size", "target", "rate", start.alias("start"))
    number = F.row_number().over(Window.partitionBy("of", "size", "group").orderBy("order"))
    end = F.col("start") + F.col("number") * F.col("rate") + 0.5
    copies = F.least(F.lit(MOST_COPIES), F.greatest(F.lit(0), F.floor(end) - F.floor(end - F.col("rate"))))
    placed = rows.withColumn("number", number).join(places, ["of", "size", "group"])
    return placed.select(*sized.columns, "source_size", "target", copies.cast("int").alias("copies"))


def word_count(text: str) -> Column:
    return F.size(words_of(F.coalesce(F.col(text), F.lit("")))).cast("long")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its columns as they came.

    ``docs`` has doc_id, source and text. Null texts have no words, and repeated rows are documents of their own.
    """
    sized = docs.select(F.struct("*").alias("doc"), "source", word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("order"))
    mixed = plan_copies(sized).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, and the target of its source."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id").alias("order"))
    return plan_copies(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
