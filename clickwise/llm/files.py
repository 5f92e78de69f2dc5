"""Binary files in the shared folder, written by tasks and read by ranges.

Paths are URIs or plain paths that ``pyarrow.fs`` understands (local, HDFS, S3, GCS).
Every attempt of a task writes under a name of its own and reports it; only reported
files are read, so a repeated or lost task leaves no half-written file in a result.
"""

from __future__ import annotations

import os
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from clickwise.session import run_dir


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder for one run's files under the cluster's shared folder."""
    path = run_dir(spark, job)
    return path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}"


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> tuple[str, object]:
    """The URI of a new file and a stream to write it."""
    system, path = _located(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{path.rstrip('/')}/{name}")


def open_file(uri: str):
    """A file to read from any position."""
    system, path = _located(uri)
    return system.open_input_file(path)


def task_per_file(files: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Deal ``rows``, or the list itself, to as many tasks as ``files`` has rows.

    Rows that only name files are small, so Spark would merge them into one task, which
    then reads every file. A stated number of partitions is kept.
    """
    return (files if rows is None else rows).repartition(max(1, files.count()))
