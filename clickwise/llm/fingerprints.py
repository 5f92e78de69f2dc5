"""Threshold-scaled document fingerprints: all shingle hashes below a fixed fraction.

Since every fingerprint keeps the same part of hash space, fingerprints of texts of very
unequal length can be merged and compared directly. Short texts, of which too few
hashes lie below the threshold, keep their smallest ones up to a minimum; their
fingerprint then speaks for hash space up to its largest hash. Everything is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.ordering import range_slices
from clickwise.llm.tables import read_text_table, text_or_empty

SHINGLE_WORDS = 5
FRACTION = 1 / 4  # enough hashes lie below it in most texts of over 120 words
LEAST_HASHES = 24
HASH_BYTES = 5  # two different shingles of a pair of long texts hardly ever share a hash of 40 bits
_SPACE = 1 << 8 * HASH_BYTES
_THRESHOLD = int(_SPACE * FRACTION)


def shingle_hashes(word_hashes: Column) -> Column:
    """Hashes of ``HASH_BYTES`` bytes of each five neighbours; of all words if there are fewer."""
    unused = 64 - 8 * HASH_BYTES
    rolled = F.transform(word_hashes, lambda _, i: F.shiftrightunsigned(F.xxhash64(F.slice(word_hashes, i + 1, SHINGLE_WORDS)), unused))
    return F.slice(rolled, 1, F.greatest(F.size(word_hashes) - SHINGLE_WORDS + 1, F.lit(1)))


def with_fingerprint(rows: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the fingerprint of ``text_col`` as a sorted array of distinct hashes."""
    tokens = F.filter(F.split(F.lower(text_or_empty(text_col)), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    rows = rows.withColumn("_words", F.transform(tokens, lambda w: F.xxhash64(w)))
    rows = rows.withColumn("_all", shingle_hashes(F.col("_words")))
    rows = rows.withColumn("_low", F.array_sort(F.array_distinct(F.filter("_all", lambda h: h < _THRESHOLD))))
    fill = F.slice(F.array_sort(F.array_distinct("_all")), 1, LEAST_HASHES)
    return rows.withColumn(name, F.when(F.size("_low") >= LEAST_HASHES, F.col("_low")).otherwise(fill)).drop("_words", "_all", "_low")


def covered_space(fingerprint: Column) -> Column:
    """The hash below which a fingerprint holds every shingle of its text."""
    last = F.element_at(fingerprint, -1)
    return F.when(F.size(fingerprint) < LEAST_HASHES, F.lit(_SPACE)).otherwise(F.greatest(last + 1, F.lit(_THRESHOLD)))


def _common(a: Column, b: Column) -> tuple[Column, Column]:
    limit = F.least(covered_space(a), covered_space(b))
    return F.filter(a, lambda h: h < limit), F.filter(b, lambda h: h < limit)


def likeness(a: Column, b: Column) -> Column:
    """Estimated shared part of two texts' shingles (0 to 1); two empty texts are alike."""
    x, y = _common(a, b)
    both, union = F.size(F.array_intersect(x, y)), F.size(F.array_union(x, y))
    return F.when(union == 0, (F.size(a) == F.size(b)).cast("double")).otherwise(both / union)


def containment(a: Column, b: Column) -> Column:
    """Estimated part of text ``a``'s shingles that text ``b`` has too; null if unknown."""
    x, y = _common(a, b)
    return F.size(F.array_intersect(x, y)) / F.nullif(F.size(x), F.lit(0))


def merged(a: Column, b: Column) -> Column:
    """Fingerprint of two texts together, from their fingerprints alone."""
    x, y = _common(a, b)
    return F.array_sort(F.array_union(x, y))


def as_text(fingerprint: Column) -> Column:
    """The hashes in ascending order, ``HASH_BYTES`` big-endian bytes each, in base64."""
    digits = F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 2 * HASH_BYTES, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))


def from_text(text: Column) -> Column:
    """The fingerprint that :func:`as_text` wrote."""
    each = F.regexp_extract_all(F.hex(F.unbase64(text)), F.lit(f".{{{2 * HASH_BYTES}}}"), F.lit(0))
    return F.transform(each, lambda digits: F.conv(digits, 16, 10).cast("long"))


def _before(spark: SparkSession, ids: DataFrame) -> DataFrame:
    """``id, to, room``: the document before each one in id order, and a quarter of its
    length. The last document stands before the first."""
    sliced = range_slices(spark, ids, ["id"])
    last = sliced.groupBy("slice").agg(F.max(F.struct("id", "n_chars")).alias("last"))  # one row per partition
    order = Window.orderBy("slice")
    whole = F.max("last").over(Window.partitionBy())
    last = last.select("slice", F.coalesce(F.lag("last").over(order), whole).alias("outer"))
    inner = F.lag(F.struct("id", "n_chars")).over(Window.partitionBy("slice").orderBy("id"))
    found = sliced.withColumn("inner", inner).join(F.broadcast(last), "slice").withColumn("to", F.coalesce("inner", "outer"))
    return found.select("id", F.col("to.id").alias("to"), F.floor(F.col("to.n_chars") / 4).cast("int").alias("room"))


def fingerprint_edits(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The copy's last quarter is replaced by the beginning of the next document's text.
    Returns ``id_col, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. A null text is empty. An id given several times counts
    once, with its smallest text; rows without an id have no next document and are left
    out. Other columns are ignored.
    """
    texts = docs.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(text_or_empty(text_col)).alias("text"))
    lengths = texts.select("id", F.char_length("text").alias("n_chars"))
    placed = texts.join(_before(spark, lengths), "id")
    given = with_fingerprint(placed, "text", "next_mark").select(F.col("to").alias("id"), F.expr("left(text, room)").alias("head"), "next_mark")
    rows = texts.join(given, "id").withColumn("n_chars", F.char_length("text"))
    kept = F.expr("left(text, n_chars - cast(floor(n_chars / 4) as int))")
    rows = with_fingerprint(rows.withColumn("edited", F.concat(kept, "head")), "text", "mark")
    rows = with_fingerprint(rows, "edited", "edited_mark")
    return rows.select(
        F.col("id").alias(id_col),
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("mark")).alias("fingerprint"),
        as_text(F.col("edited_mark")).alias("edited_fingerprint"),
        likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        likeness(F.col("mark"), F.col("next_mark")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents of a data folder, checked against edited copies."""
    return fingerprint_edits(spark, read_text_table(spark, data_dir, "documents"))
