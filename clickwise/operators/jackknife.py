"""How far an AUC depends on single users: the exact AUC with each of them left out.

Leaving a user out takes away the pairs that one of their rows is part of. These follow
from running totals over the scores of all rows and over the user's own, so no
AUC is computed anew. Rows collapse to one per user and score first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.joins import null_safe_join
from clickwise.operators.running import prior_totals
from clickwise.session import materialize


def auc_without_each(df: DataFrame, label: str, score: str, unit: str, groups: list[str]) -> DataFrame:
    """Per group and ``unit``: rows, the group's exact ``auc``, and ``auc_without`` the unit's rows.

    ``label`` is 1 or 0; ties count one half; rows with a null label or score are ignored. An
    AUC is null where a class is empty. The totals of each score are joined to all units that
    hold it: where scores are few, Spark measures a small table and broadcasts it.
    """
    spark = df.sparkSession
    known = df.filter(F.col(label).isNotNull() & F.col(score).isNotNull())
    own = known.groupBy(*groups, unit, score).agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n"))
    own = materialize(spark, own, "unit-scores")
    each = own.groupBy(*groups, score).agg(F.sum("p").alias("all_p"), F.sum("n").alias("all_n"))
    below = prior_totals(each, groups, score, {"p_below": F.col("all_p"), "n_below": F.col("all_n")})
    own_below = prior_totals(own, [*groups, unit], score, {"own_below": F.col("n")})

    rows = null_safe_join(own, null_safe_join(each, below, [*groups, score], "inner"), [*groups, score], "inner")
    rows = null_safe_join(rows, own_below, [*groups, unit, score], "inner")
    units = rows.groupBy(*groups, unit).agg(
        F.sum("p").alias("p"),
        F.sum("n").alias("n"),
        F.sum(F.col("p") * (F.col("n_below") + F.col("all_n") / 2)).alias("won"),  # by the unit's positives, against all
        F.sum(F.col("n") * (F.col("p_below") + F.col("all_p") / 2)).alias("held"),  # by the unit's negatives, against all
        F.sum(F.col("p") * (F.col("own_below") + F.col("n") / 2)).alias("inside"),
    )
    units = materialize(spark, units, "units")
    totals = units.groupBy(*groups).agg(F.sum("p").alias("all_p"), F.sum("n").alias("all_n"), F.sum("won").alias("all_won"))

    def share(won, p, n):
        return F.when((p > 0) & (n > 0), won / (p.cast("double") * n))

    p, n, all_p, all_n = (F.col(c) for c in ("p", "n", "all_p", "all_n"))
    lost = F.col("won") + all_p.cast("double") * n - F.col("held") - F.col("inside")
    return null_safe_join(units, totals, groups, "inner").select(
        *groups,
        unit,
        (p + n).alias("rows"),
        share(F.col("all_won"), all_p, all_n).alias("auc"),
        share(F.col("all_won") - lost, all_p - p, all_n - n).alias("auc_without"),
    )
