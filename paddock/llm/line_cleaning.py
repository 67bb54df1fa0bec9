"""Line-first cleaning of documents with built-in Spark functions only.

Every line is judged by itself: unfinished scraps, lines full of symbols or capitals,
navigation bars and standard notices are taken out. A document then fails if it has
lost too large a share of its text, or if it fails the base rules on length and
repeated passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import read_table

#: A document that loses a larger share of its characters is rejected.
MOST_LOST = 0.3
LEAST_WORDS = 10
#: Largest percentage of words inside repeated runs of five words.
MOST_REPEATED = 20
SYMBOLS = "[#*$%&|<>]"
NAVIGATION = "[|»›•·>][^|»›•·>]{1,40}[|»›•·>][^|»›•·>]{1,40}[|»›•·>]"
NOTICES = ("[Cc]ookies|[Jj]ava[Ss]cript|[Ll]orem ipsum|[Pp]rivacy [Pp]olicy|[Tt]erms of (?:[Uu]se|[Ss]ervice)"
           "|[Nn]ewsletter|[Cc]lick here")


def words_of(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")


def _fails(line: Column) -> Column:
    """Whether a line is a scrap, symbols, capitals, navigation or a standard notice. Blank lines pass."""
    size = F.length(line)
    scrap = (size < 40) & (F.regexp_count(line, F.lit(r"\S+")) < 4) & ~F.rlike(line, F.lit(r"[.!?…。:;][\"'”»)\]]*\s*$"))
    symbols = F.regexp_count(line, F.lit(SYMBOLS)) > 0.05 * size
    capitals = (size >= 12) & (F.regexp_count(line, F.lit(r"\p{Lu}")) > 0.5 * size)
    short = (size < 200) & (F.rlike(line, F.lit(NAVIGATION)) | F.rlike(line, F.lit(NOTICES)))
    return (F.trim(line) != "") & (scrap | symbols | capitals | short)


def _joined(left: str, right: str, start: int) -> Column:
    """Hash each entry of ``left`` with the entry of ``right`` that lies ``start - 1`` places further on."""
    shifted = F.slice(right, F.lit(start), F.greatest(F.col("n_words"), F.lit(1)))
    return F.zip_with(left, shifted, lambda x, y: F.xxhash64(x, y))


def judge_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Judge the rows of ``docs``, which are kept whole in the column ``doc``.

    Further columns: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words``
    (words in runs of five that occur twice or more), ``clean_text`` (the lines that
    pass, in order), ``base_failed`` and ``kept``. A null text counts as empty and is
    rejected. Each row is judged by itself, so repeated rows get equal results.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = docs.select(F.struct("*").alias("doc"), text.alias("text"), words_of(text).alias("words"))
    hashed = words.select(
        "doc", "text", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("w1"), F.split("text", "\n").alias("lines"))
    # Windows of two, then four, then five words; those that run over the end are cut off.
    pairs = hashed.withColumn("w2", _joined("w1", "w1", 2)).withColumn("w4", _joined("w2", "w2", 3))
    whole = F.slice(_joined("w4", "w1", 5), F.lit(1), F.greatest(F.col("n_words") - 4, F.lit(0)))
    windows = pairs.withColumn("windows", whole)
    # Only texts that repeat a window are sorted; equal hashes then stand side by side.
    ordered = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    following = F.slice("ordered", F.lit(2), F.greatest(F.size("ordered"), F.lit(1)))
    twins = F.zip_with("ordered", following, lambda w, x: F.when(w["hash"] == x["hash"], F.array(w["at"], x["at"])))
    places = ordered.withColumn("places", F.sort_array(F.array_distinct(F.flatten(
        F.filter(twins, lambda pair: pair.isNotNull())))))
    # Each window adds the words up to the next repeated one, at most its own five.
    steps = F.zip_with("places", F.slice("places", F.lit(2), F.greatest(F.size("places"), F.lit(1))), lambda p, q: F.least(F.lit(5), q - p))
    repeated = F.coalesce(F.aggregate(steps, F.lit(0), lambda total, n: total + n), F.lit(0))
    filled = F.filter("lines", lambda line: F.rlike(line, F.lit(r"[^ \t-\r]")))
    facts = places.select(
        "doc", "text", F.col("n_words").cast("long"), F.col("word_chars").cast("long"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(filled) - F.size(F.array_distinct(filled))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        F.array_join(F.filter("lines", lambda line: ~_fails(line)), "\n").alias("clean_text"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    enough = F.length("clean_text") >= (1 - MOST_LOST) * F.length("text")
    return facts.withColumn("base_failed", failed).withColumn("kept", ~failed & enough).drop("text")


def clean_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that are kept, with failed lines taken out of their text and their other columns as they came."""
    judged = judge_documents(docs, text_column)
    # A filter would be pushed below the counts and repeat them inside their own loops; explode drops the nulls instead.
    cleaned = F.when(F.col("kept"), F.array(F.col("doc").withField(f"`{text_column}`", F.col("clean_text"))))
    return judged.select(F.explode(cleaned).alias("doc")).select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts and the verdict for every row of ``documents``."""
    judged = judge_documents(read_table(spark, folder, "documents"))
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
