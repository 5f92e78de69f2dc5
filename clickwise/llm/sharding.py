"""Contiguous shards of near-equal byte size, from global prefix sums over document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.ordering import range_slices, running_sums
from clickwise.llm.tables import read_text_table, size_in_bytes, text_or_empty


def byte_balanced_shards(spark: SparkSession, docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``docs``.

    Documents stand in id order (null ids first) and the running byte total is cut at
    equal targets; a document goes where its middle byte falls, so a shard misses its
    target by one document at most. ``size`` is the text's UTF-8 bytes plus one, so a
    null or empty text weighs one. ``slot`` counts each shard's documents from 0. Repeated rows
    each get a slot. ``law`` is ``bytes``; ``grown_shard`` is null, as cuts move when
    a shard is added. Texts are read once and never shuffled; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), (size_in_bytes(text_col) + 1).alias("size"), F.crc32(text_or_empty(text_col)).alias("crc"))
    order = ["id", "size", "crc"]
    sliced = range_slices(spark, rows.withColumn("one", F.lit(1).cast("long")), order)
    placed = running_sums(sliced, order, {"start": "size", "position": "one"})
    middle = F.expr(f"(2 * start + size) * {shards} div (2 * all_start)")
    placed = placed.withColumn("shard", F.least(middle, F.lit(shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col),
        "size",
        F.col("crc").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("position") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder in eight shards of near-equal bytes."""
    return byte_balanced_shards(spark, read_text_table(spark, data_dir, "documents"), shards=8)
