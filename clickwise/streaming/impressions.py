"""Streaming jobs over arriving impressions: click rates and engagement enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.operators import behaviour as bh
from clickwise.operators.ingest import clean_strings
from clickwise.operators.joins import left_join
from clickwise.streaming.log_state import BATCH, overwrite_partition

ENGAGEMENT_COLUMNS = ["session_id", "view_counts", "interested_counts", "interested_fraction", "days_since_last_viewed"]


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def click_rate_stream(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per-campaign sessions, clicks and click rate over a labelled-impression stream.

    Spark's state store keeps the session IDs already counted (streaming
    de-duplication) and the per-campaign counts (streaming aggregation), both
    checkpointed, so a copy of a session counts once whenever it arrives and a
    restart resumes the counts. Each micro-batch replaces the small result
    table (one row per campaign).
    """
    labelled = clean_strings(stream).filter(F.col("is_click").isin(0, 1))
    counts = (
        labelled.dropDuplicates(["session_id"])
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum((F.col("is_click") == 1).cast("long")).alias("clicks"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        rate = F.lit(100.0) * F.col("clicks") / F.col("sessions")
        batch.withColumn("campaign_id_event_rate", rate).write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_click_rates(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("campaign_id", "sessions", "clicks", "campaign_id_event_rate")


def engagement_stream(
    stream: DataFrame, pairs: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Enrich arriving impressions with stored per-(user, product) activity.

    ``pairs`` is a stored table (:func:`behaviour.user_product_activity` of the
    whole log); the stream-static left join keeps every session. Copies of a
    session are dropped by streaming de-duplication on ``session_id``; each
    micro-batch overwrites its own output partition, so a replayed batch after
    a restart writes no duplicates.
    """
    sessions = clean_strings(stream).dropDuplicates(["session_id"]).select("session_id", "user_id", "product", "date_time")
    enriched = bh.derive_engagement(left_join(sessions, pairs, bh.PAIR_KEYS)).select(*ENGAGEMENT_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partition(batch.withColumn(BATCH, F.lit(str(batch_id))), output)

    writer = enriched.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_enriched(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*ENGAGEMENT_COLUMNS)
