"""Readers of the text tables and small column helpers the text jobs share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder; only used columns are read from it."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def size_in_bytes(text: Column | str) -> Column:
    """UTF-8 bytes of a text; a null has none."""
    return F.octet_length(text_or_empty(text)).cast("long")
