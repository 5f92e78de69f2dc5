"""Find and remove benchmark passages in training documents.

All work is DataFrame expressions. Every document is probed with few hashes: any
window of ten words holds a five-word gram that starts at a multiple of six, so those
grams alone are looked up among all five-word grams of the benchmark. Only documents
with a hit are then read window by window and compared by their words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.tables import read_text_table, text_or_empty
from clickwise.session import materialize

WINDOW = 10
PROBE = 5
STRIDE = WINDOW - PROBE + 1
#: Bytes other than letters, digits and non-ASCII characters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark grams up to this number (16 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_GRAMS = 2_000_000


def normal_words(text: Column | str) -> Column:
    """Words of a text with A-Z in lower case; a null text has none."""
    text = text_or_empty(text)
    ascii_only = F.octet_length(text) == F.char_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(folded, SEPARATORS), "")


def _starts(n: Column, size: int, step: int = 1) -> Column:
    """Positions 0, ``step``, ... at which ``size`` of ``n`` words remain."""
    return F.when(n >= size, F.sequence(F.lit(0), n - size, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _bounded(grams: DataFrame) -> DataFrame:
    return F.broadcast(grams) if grams.count() <= BROADCAST_GRAMS else grams


def contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_hit, n_items, items_sha256, contaminated`` per document.

    A benchmark item is known by its windows of ten consecutive words, or by all its
    words if it has fewer; items without words match nothing. ``n_hit`` counts document
    words inside any occurrence of a window, ``n_items`` the items with one, and
    ``items_sha256`` digests their ids, sorted as text and joined by commas. Null and
    empty texts have no words. Repeated rows of one id and text give one row; an item
    without an id marks words but is not counted. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), normal_words("text").alias("words"))
    items = materialize(spark, items.withColumn("n", F.size("words")).filter("n > 0"), "benchmark-words")
    short = sorted(r.n for r in items.filter(F.col("n") < WINDOW).select("n").distinct().collect())  # at most nine lengths
    length = F.least("n", F.lit(WINDOW))
    probe = F.when(F.col("n") < WINDOW, F.col("n")).otherwise(PROBE)
    grams = items.select(F.explode(F.transform(F.sequence(F.lit(1), F.col("n") - probe + 1), lambda i: F.xxhash64(F.slice("words", i, probe)))).alias("gram"))
    windows = items.select("item", length.alias("length"), F.explode(F.transform(F.sequence(F.lit(1), F.col("n") - length + 1), lambda i: F.array_join(F.slice("words", i, length), " "))).alias("window"))

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    keyed = texts.select("id", "text_key", normal_words("text").alias("words"))
    n = F.size("words")
    hashes = lambda size, step: F.transform(_starts(n, size, step), lambda i: F.xxhash64(F.slice("words", i + 1, size)))
    looked_up = F.when(n >= WINDOW, hashes(PROBE, STRIDE)).otherwise(F.array().cast("array<bigint>"))
    looked_up = F.concat(looked_up, *(hashes(size, 1) for size in short)) if short else looked_up
    probed = keyed.select("id", "text_key", n.alias("n_words"), F.explode_outer(looked_up).alias("gram"))
    probed = probed.join(_bounded(grams.distinct().withColumn("found", F.lit(True))), "gram", "left")
    probed = materialize(spark, probed.groupBy("id", "text_key", "n_words").agg(F.max("found").alias("found")), "benchmark-probes")

    suspects = probed.filter("found").select("id", "text_key")
    same = texts.id.eqNullSafe(suspects.id) & (texts.text_key == suspects.text_key)
    read = texts.join(suspects, same, "left_semi").select("id", "text_key", normal_words("text").alias("words"))

    def spans_of(size: int) -> Column:
        window = lambda i: F.array_join(F.slice("words", i + 1, size), " ")
        return F.transform(_starts(n, size), lambda i: F.struct(i.alias("at"), F.lit(size).alias("length"), window(i).alias("window")))

    spans = F.concat(*(spans_of(size) for size in [*short, WINDOW]))
    hits = read.select("id", "text_key", F.explode(spans).alias("span")).select("id", "text_key", "span.*")
    hits = hits.join(_bounded(windows.distinct()), ["length", "window"])
    covered = F.flatten(F.transform(F.collect_set(F.struct("at", "length")), lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1)))
    found = hits.groupBy("id", "text_key").agg(F.size(F.array_distinct(covered)).alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    out = probed.alias("p").join(found.alias("f"), F.col("p.id").eqNullSafe(F.col("f.id")) & (F.col("p.text_key") == F.col("f.text_key")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return out.select(
        F.col("p.id").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def without_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark window."""
    bad = contamination(spark, docs, benchmark, id_col, text_col).filter("contaminated").select(F.col(id_col).alias("_bad"))
    return docs.join(bad, F.col(id_col) == F.col("_bad"), "left_anti")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents of a data folder."""
    return contamination(spark, read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark"))
