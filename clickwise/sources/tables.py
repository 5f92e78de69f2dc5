"""Fixed-schema readers for the four input tables.

Every reader passes an explicit schema, so nothing is inferred and column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

IMPRESSION_FIELDS = [
    T.StructField("session_id", T.LongType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("webpage_id", T.LongType()),
    T.StructField("product_category_1", T.IntegerType()),
    T.StructField("product_category_2", T.IntegerType()),
    T.StructField("user_group_id", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age_level", T.IntegerType()),
    T.StructField("user_depth", T.IntegerType()),
    T.StructField("city_development_index", T.IntegerType()),
]

#: Labelled impressions: one ad shown once to one user, with the click label.
LABELLED_SCHEMA = T.StructType(IMPRESSION_FIELDS + [T.StructField("is_click", T.IntegerType())])
#: Impressions still to be scored: the same columns without the label.
UNLABELLED_SCHEMA = T.StructType(IMPRESSION_FIELDS)
#: One browsing action of a user on a product.
BROWSE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("action", T.StringType()),
    ]
)
#: The session IDs a submission must cover.
TEMPLATE_SCHEMA = T.StructType([T.StructField("session_id", T.LongType())])

TABLE_SCHEMAS = {
    "ad_impressions": LABELLED_SCHEMA,
    "score_requests": UNLABELLED_SCHEMA,
    "browse_log": BROWSE_LOG_SCHEMA,
    "submission_template": TEMPLATE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class RawInputs:
    """The four input tables as delivered (no cleaning)."""

    ad_impressions: DataFrame
    score_requests: DataFrame
    browse_log: DataFrame
    submission_template: DataFrame


def read_inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    return RawInputs(*(read_table(spark, data_dir, n) for n in TABLE_SCHEMAS))
