"""Where jobs put the tables they write, and session settings they rely on."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs are designed around; ``recommended_conf`` returns them so a
# deployment can put them in its session builder or spark-defaults.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a filesystem every executor sees (HDFS, S3, ...).
    Jobs never fall back to a machine-local folder: without the setting they fail.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "clickwise", job, uuid.uuid4().hex)


def materialize(spark: SparkSession, df, job: str):
    """Write ``df`` as Parquet under a new run folder and read it back.

    Cuts lineage with a stored table that every executor can read, so later
    steps neither recompute the plan nor lose it with an executor.
    """
    path = os.path.join(run_dir(spark, job), "table")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def side_by_side(spark: SparkSession, work: Callable, items: list, at_once: int) -> list:
    """``work(item)`` for every item, in order; up to ``at_once`` submit their Spark jobs at a time.

    Model fits are long rows of small jobs, which leave most of a cluster idle on their own.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(inheritable_thread_target(spark)(work), items))
