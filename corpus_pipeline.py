"""Turn raw documents into token ids for training, stage by stage.

Each stage takes the documents that the one before it kept, and each result is a written
table, so a lost executor costs one stage's work at most.

Documents need the columns ``doc_id`` and ``text``; other columns pass through all but the last
stage as they are. Null and empty texts pass every stage, as texts without words are neither
toxic nor copies. The second stage leaves out rows without an id; rows that repeat an id
with the same text are treated alike and all stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import bpe, decontamination, near_dedup, substring_dedup, toxicity
from clickwise.llm.tables import read_text_table
from clickwise.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    model = toxicity.fit_on_labels(docs, read_text_table(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    kept = near_dedup.near_duplicates(spark, docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier document holds.

    Untouched texts stay as they are. Documents of which nothing is left go.
    """
    kept = substring_dedup.remove_repeats(docs).filter("n_removed > 0").select("doc_id", F.col("kept").alias("_left"))
    text = F.coalesce(kept["_left"], docs["text"])
    new = {"text": text, "n_chars": F.char_length(text).cast(dict(docs.dtypes).get("n_chars", "int"))}
    left = docs.join(kept, "doc_id", "left").filter(kept["_left"].isNull() | (kept["_left"] != ""))
    return left.select(*[new.get(c, docs[c]).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_contaminated(spark, docs, read_text_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    return bpe.encode_texts(docs, bpe.default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", drop_contaminated),
    ("token_ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
