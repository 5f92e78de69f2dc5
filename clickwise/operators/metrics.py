"""Ranking and agreement metrics computed as distributed DataFrame jobs.

``exact_auc`` is the Mann-Whitney statistic over all positive/negative pairs,
ties counting one half, computed without any single-task step over the rows:

1. rows collapse to one row per (group, distinct score) with positive and
   negative counts (partial aggregation, so skewed scores are cheap);
2. those rows are range-partitioned by (group, score) and stored once; each
   partition computes running negative counts locally;
3. the per-partition negative totals (one row per partition and group) give
   each partition its offset, joined back on (group, partition). That table
   has at most groups x partitions rows; Spark broadcasts it when its measured
   size is small, and shuffles it otherwise.

Only the per-partition totals are ever gathered, never the scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.running import prior_totals, sliced
from clickwise.session import materialize


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_auc(
    df: DataFrame,
    label: str | Column,
    score: str | Column,
    groups: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Exact ROC AUC per group: ``positives``, ``negatives``, ``auc``.

    ``label`` is 1 for a positive and 0 for a negative; rows with a null label
    or score are ignored. ``auc`` is null when a class is empty.
    """
    groups = list(groups or [])
    base = df.select(*groups, _as_col(label).alias("_y"), _as_col(score).cast("double").alias("_s")).filter(
        F.col("_y").isNotNull() & F.col("_s").isNotNull()
    )
    by_score = base.groupBy(*groups, "_s").agg(
        F.sum((F.col("_y") == 1).cast("long")).alias("_p"),
        F.sum((F.col("_y") == 0).cast("long")).alias("_n"),
    )
    ranged = sliced(by_score, [*groups, "_s"], partitions, "_pid")
    local = Window.partitionBy(*groups, "_pid").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_n_before", F.coalesce(F.sum("_n").over(local), F.lit(0)))
    totals = ranged.groupBy(*groups, "_pid").agg(F.sum("_n").alias("_n_part"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_pid", F.coalesce(F.sum("_n_part").over(earlier), F.lit(0)).alias("_offset"))
    joined = ranged.join(offsets, [*groups, "_pid"], "inner")
    wins = F.col("_p") * (F.col("_offset") + F.col("_n_before") + F.col("_n") / 2.0)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0).cast("long"))
    out = joined.groupBy(*groups).agg(total("_p").alias("positives"), total("_n").alias("negatives"), F.sum(wins).alias("_wins"))
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return out.select(*groups, "positives", "negatives", auc.alias("auc"))


def binned_auc(df: DataFrame, label: str | Column, score: str | Column, bins: int = 2000, accuracy: int = 20000) -> DataFrame:
    """AUC from score bins, for very large sets: ``positives``, ``negatives``, ``auc``.

    Bin edges are approximate quantiles of the score (one mergeable sketch
    aggregate). Scores in one bin count as ties, so the error is bounded by the
    share of positive/negative pairs that fall into one bin with different
    scores; with few distinct scores every score gets its own bin and the value
    is exact. The final sums run over at most ``bins`` rows.
    """
    base = df.select(_as_col(label).alias("_y"), _as_col(score).cast("double").alias("_s")).filter(
        F.col("_y").isNotNull() & F.col("_s").isNotNull()
    )
    probs = [i / bins for i in range(1, bins)]
    from pyspark.ml.feature import Bucketizer

    # At most ``bins`` edges reach the driver; the binary search runs in the JVM.
    row = base.agg(F.percentile_approx("_s", probs, accuracy).alias("_edges")).first()
    edges = sorted(set(row["_edges"] or []))
    splits = [float("-inf")] + edges + [float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    binned = Bucketizer(splits=splits, inputCol="_s", outputCol="_bin").transform(base)
    per_bin = binned.groupBy("_bin").agg(
        F.sum((F.col("_y") == 1).cast("long")).alias("_p"),
        F.sum((F.col("_y") == 0).cast("long")).alias("_n"),
    )
    w = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("_n_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = per_bin.agg(
        F.sum("_p").alias("positives"),
        F.sum("_n").alias("negatives"),
        F.sum(F.col("_p") * (F.col("_n_before") + F.col("_n") / 2.0)).alias("_wins"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return out.select(
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        auc.alias("auc"),
    )


def quantile_edges(df: DataFrame, score: str, bins: int, accuracy: int = 20000) -> list[float]:
    """Approximate ``bins``-quantile cut points of ``score`` (one mergeable sketch aggregate).

    Only the at most ``bins - 1`` cut points reach the driver.
    """
    probs = [i / bins for i in range(1, bins)]
    row = df.agg(F.percentile_approx(score, probs, accuracy).alias("_edges")).first()
    return sorted(set((row["_edges"] if row is not None else None) or []))


def calibration_bins(df: DataFrame, label: str, score: str, bins: int = 10, accuracy: int = 20000) -> DataFrame:
    """Per score bin: sessions, score range, mean score and observed positive share.

    Bins are cut at approximate quantiles of the score, so each holds about one
    ``bins``-th of the rows (ties keep a score in one bin). Rows with a null
    label or score are left out. A calibrated score has ``mean_score`` close
    to ``observed_rate`` in every bin.
    """
    from pyspark.ml.feature import Bucketizer

    base = df.select(F.col(label).cast("double").alias("_y"), F.col(score).cast("double").alias("_s")).filter(
        F.col("_y").isNotNull() & F.col("_s").isNotNull()
    )
    splits = [float("-inf")] + quantile_edges(base, "_s", bins, accuracy) + [float("inf")]
    binned = Bucketizer(splits=splits, inputCol="_s", outputCol="_bin").transform(base)
    out = binned.groupBy("_bin").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("_s").alias("low"),
        F.max("_s").alias("high"),
        F.avg("_s").alias("mean_score"),
        F.avg("_y").alias("observed_rate"),
    )
    return out.select(
        (F.col("_bin").cast("int") + 1).alias("bin"), "sessions", "low", "high", "mean_score", "observed_rate"
    )


def pearson(df: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` and Pearson ``pearson`` over rows where both are non-null.

    Null when fewer than two pairs or either score is constant.
    """
    both = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    out = both.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp(a, b).alias("_cov"),
        F.stddev_samp(a).alias("_sa"),
        F.stddev_samp(b).alias("_sb"),
    )
    value = F.when(
        (F.col("pairs") >= 2) & (F.col("_sa") > 0) & (F.col("_sb") > 0),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_cov") / (F.col("_sa") * F.col("_sb")))),
    )
    return out.select("pairs", value.alias("pearson"))


def blend(a: str | Column, b: str | Column, weight_a: float = 0.6, weight_b: float = 0.4) -> Column:
    """``weight_a * a + weight_b * b``; null when either is null."""
    return F.lit(weight_a) * _as_col(a) + F.lit(weight_b) * _as_col(b)


def class_balance(df: DataFrame, split: str, label: str) -> DataFrame:
    """Sessions and share per (split, label); shares of a split sum to 1."""
    counts = df.groupBy(split, label).agg(F.count(F.lit(1)).alias("sessions"))
    totals = df.groupBy(split).agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(totals, split).select(
        split, label, "sessions", (F.col("sessions") / F.col("_total")).alias("share")
    )


def rate_by(df: DataFrame, keys: list[str], label: str = "is_click", extra: dict | None = None) -> DataFrame:
    """Sessions, clicks and click rate in percent per key combination."""
    aggs = [
        F.count(F.lit(1)).alias("sessions"),
        F.sum((F.col(label) == 1).cast("long")).alias("clicks"),
    ]
    aggs += [v.alias(k) for k, v in (extra or {}).items()]
    out = df.groupBy(*keys).agg(*aggs)
    return out.withColumn("click_rate", F.lit(100.0) * F.col("clicks") / F.col("sessions"))


def distribution_distance(df: DataFrame, first: str | Column, columns: list[str], gap: float) -> DataFrame:
    """Per column, how far its values differ between the ``first`` rows and the others.

    Returns ``feature_name, distance, first_gaps, other_gaps``. ``distance`` is the largest
    absolute difference between the two shares of rows at or below a value (the two-sample
    Kolmogorov-Smirnov distance); the gaps are each group's share of rows that hold ``gap``.
    All values are compared, none are binned: rows collapse to counts per column and value, and
    running totals over these are cut into slices, so no column is sorted in one task. Nulls are
    left out. A share of an empty group is null, and so is the distance then.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    long = df.select(_as_col(first).alias("_first"), cells.alias("c")).select("_first", "c.*").filter("value IS NOT NULL")
    of_first, of_other = F.col("_first").cast("long"), (~F.col("_first")).cast("long")
    counts = long.groupBy("feature_name", "value").agg(F.sum(of_first).alias("n"), F.sum(of_other).alias("m"))
    counts = materialize(df.sparkSession, counts, "value-counts")
    is_gap = (F.col("value") == gap).cast("long")
    sizes = counts.groupBy("feature_name").agg(
        *[F.sum(c).alias(f"all_{c}") for c in ("n", "m")], *[F.sum(F.col(c) * is_gap).alias(f"gap_{c}") for c in ("n", "m")]
    )
    # Both shares end at 1, so the totals before each value show every difference.
    below = prior_totals(counts, ["feature_name"], "value", {"n": F.col("n"), "m": F.col("m")}).join(sizes, "feature_name")
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    found = below.groupBy("feature_name").agg(
        F.max(F.abs(share("n", "all_n") - share("m", "all_m"))).alias("distance"),
        F.first(share("gap_n", "all_n")).alias("first_gaps"),
        F.first(share("gap_m", "all_m")).alias("other_gaps"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "feature_name string")
    return names.join(found, "feature_name", "left")
