"""Click-rate (target) encodings, user exposure counts and one-hot encodings.

Each learner has a fit half that returns a small lookup table and an apply
half that joins it back. Lookups are keyed by categorical codes; Spark broadcasts
them where it measures a small side.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.operators.joins import left_join


@dataclass(frozen=True)
class RateSpec:
    """A click-rate encoding: its output column and the keys it groups by."""

    name: str
    keys: tuple[str, ...]


# The fourteen click-rate encodings, in feature order: output column and keys.
CLICK_RATE_SPECS = (
    RateSpec("campaign_id_event_rate", ("campaign_id",)),
    RateSpec("webpage_id_event_rate", ("webpage_id",)),
    RateSpec("campaign_webpage_id_event_rate", ("campaign_id", "webpage_id")),
    RateSpec("campaign_webpage_product_event_rate", ("campaign_id", "webpage_id", "product")),
    RateSpec("campaign_product_event_rate", ("campaign_id", "product")),
    RateSpec("product_cats_event_rate", ("product", "product_category_1")),
    RateSpec("user_group_event_rate", ("user_group_id",)),
    RateSpec("age_level_event_rate", ("age_level",)),
    RateSpec("user_depth_event_rate", ("user_depth",)),
    RateSpec("user_group_depth_event_rate", ("user_group_id", "user_depth")),
    RateSpec("development_index_event_rate", ("city_development_index",)),
    RateSpec("product_category_1_event_rate", ("product_category_1",)),
    RateSpec("product_event_rate", ("product",)),
    RateSpec("gender_event_rate", ("gender",)),
)
RATE_COLUMNS = [s.name for s in CLICK_RATE_SPECS]
SINGLE_KEY_SPECS = tuple(s for s in CLICK_RATE_SPECS if len(s.keys) == 1)
CROSSED_SPECS = tuple(s for s in CLICK_RATE_SPECS if len(s.keys) > 1)


def _key_columns(specs) -> list[str]:
    cols: list[str] = []
    for s in specs:
        cols.extend(k for k in s.keys if k not in cols)
    return cols


def _grouping_id(spec: RateSpec, key_cols: list[str]) -> int:
    n = len(key_cols)
    return sum(1 << (n - 1 - i) for i, c in enumerate(key_cols) if c not in spec.keys)


def fit_click_rates(df: DataFrame, specs=CLICK_RATE_SPECS, label: str = "is_click", scale: float = 100.0) -> DataFrame:
    """Fit all rate encodings in one pass with grouping sets.

    Returns one row per rate and key value present: ``rate_name``, the typed key
    columns (null outside the rate's own keys), ``sessions`` and ``rate`` =
    ``scale * mean(label)``. Null is a key value of its own; ``grouping_id``
    separates a real null key from a rolled-up one.
    """
    key_cols = _key_columns(specs)
    gid_to_name = {_grouping_id(s, key_cols): s.name for s in specs}
    if len(gid_to_name) != len(specs):
        raise ValueError("two rate encodings share the same keys")
    fitted = df.groupingSets([list(s.keys) for s in specs], *key_cols).agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.avg(F.col(label).cast("double")) * F.lit(scale)).alias("rate"),
        F.grouping_id().alias("_gid"),
    )
    name = F.create_map(*[x for g, n in gid_to_name.items() for x in (F.lit(g), F.lit(n))])[F.col("_gid")]
    return fitted.select(name.alias("rate_name"), *key_cols, "sessions", "rate")


def rate_lookup(fitted: DataFrame, spec: RateSpec) -> DataFrame:
    """The lookup of one rate: its keys and a column named after the rate."""
    return fitted.filter(F.col("rate_name") == spec.name).select(*spec.keys, F.col("rate").alias(spec.name))


def apply_click_rates(df: DataFrame, fitted: DataFrame, specs=CLICK_RATE_SPECS) -> DataFrame:
    """Attach every rate to ``df``; unseen keys get null.

    ``fitted`` should be read from storage, so that it is computed once and Spark knows its
    size when it chooses how to join. A cached table may be computed anew for every rate.
    """
    out = df
    for spec in specs:
        out = left_join(out, rate_lookup(fitted, spec), list(spec.keys))
    return out


def rates_long(fitted: DataFrame, specs, width: int) -> DataFrame:
    """Rates with their keys as text columns ``key_1..key_width`` in key order."""
    parts = []
    for spec in specs:
        keys = [F.col(k).cast("string") for k in spec.keys]
        keys += [F.lit(None).cast("string")] * (width - len(keys))
        parts.append(
            fitted.filter(F.col("rate_name") == spec.name).select(
                "rate_name", *[k.alias(f"key_{i + 1}") for i, k in enumerate(keys)], "sessions", "rate"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _n_distinct(c: str) -> Column:
    """Distinct values of ``c``, counting null as one more value when present."""
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("long"))


EXPOSURE_COUNTS = {
    "products_viewed": "product",
    "number_of_campaigns": "campaign_id",
    "number_of_webpages": "webpage_id",
}


def exposure_counts(df: DataFrame, user: str = "user_id", counts: dict = EXPOSURE_COUNTS) -> DataFrame:
    """Per user: distinct values of each counted column among the user's rows."""
    return df.groupBy(user).agg(*[_n_distinct(c).alias(name) for name, c in counts.items()])


# Categorical columns turned into one 0/1 column per level.
ONE_HOT_COLUMNS = ["product", "gender", "webpage_id", "campaign_id", "user_group_id", "city_development_index"]
#: Most levels per column that become separate columns.
MAX_ONE_HOT_LEVELS = 1000


def _feature_name(column: Column, level: Column) -> Column:
    return F.concat(column, F.lit("_"), F.regexp_replace(F.coalesce(level, F.lit("NA")), "[^A-Za-z0-9_]", "_"))


def one_hot_levels(df: DataFrame, cols: list[str] = ONE_HOT_COLUMNS) -> DataFrame:
    """Levels per column as text, with the feature-column name and session count.

    Columns with a single level give no rows (a constant column carries no
    information). One aggregate over a stacked (column, level) projection.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols])
        ).alias("s")
    ).select("s.*")
    counts = stacked.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("sessions"))
    multi = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_levels")).filter("n_levels > 1")
    kept = counts.join(multi.select("column_name"), "column_name", "left_semi")
    return kept.select(
        "column_name", "level", _feature_name(F.col("column_name"), F.col("level")).alias("feature_name"), "sessions"
    )


@dataclass(frozen=True)
class OneHotLevel:
    column: str
    level: str | None
    feature: str


def collect_levels(levels: DataFrame, cols: list[str] = ONE_HOT_COLUMNS, cap: int = MAX_ONE_HOT_LEVELS) -> list[OneHotLevel]:
    """Bring the level list to the driver, in column order then level order.

    Level lists define the output schema, so they must be known when the plan
    is built; the cap keeps a high-cardinality column from widening the table
    without bound (use ``one_hot_vector`` for such columns).
    """
    rows = (
        levels.select("column_name", "level", "feature_name")
        .limit(cap * len(cols) + 1)
        .collect()
    )
    per_col: dict[str, list] = {c: [] for c in cols}
    for r in rows:
        per_col[r["column_name"]].append(r)
    out: list[OneHotLevel] = []
    seen: set[str] = set()
    for c in cols:
        if len(per_col[c]) > cap:
            raise ValueError(f"{c} has more than {cap} levels; encode it with one_hot_vector")
        for r in sorted(per_col[c], key=lambda r: _level_order(r["level"])):
            name = r["feature_name"]
            while name.lower() in seen:
                name += "_"
            seen.add(name.lower())
            out.append(OneHotLevel(c, r["level"], name))
    return out


def _level_order(level: str | None):
    if level is None:
        return (0, 0, "")
    if re.fullmatch(r"-?\d+", level):
        return (1, int(level), level)
    return (2, 0, level)


def one_hot_encode(df: DataFrame, levels: list[OneHotLevel], drop_source: bool = True) -> DataFrame:
    """One 0/1 column per level; a later unseen level gives all zeros.

    Whole numbers are compared as numbers: as text, each value would be written out once per level.
    """
    whole = {c for c, t in df.dtypes if t in ("tinyint", "smallint", "int", "bigint")}

    def holds(lv: OneHotLevel) -> Column:
        if lv.column in whole and lv.level is not None and re.fullmatch(r"0|-?[1-9][0-9]*", lv.level):
            return F.col(lv.column).eqNullSafe(F.lit(int(lv.level)))
        return F.col(lv.column).cast("string").eqNullSafe(F.lit(lv.level))

    cols = {lv.feature: holds(lv).cast("int") for lv in levels}
    out = df.withColumns(cols)
    if drop_source:
        out = out.drop(*sorted({lv.column for lv in levels}))
    return out


def one_hot_vector(df: DataFrame, cols: list[str], suffix: str = "_vec") -> DataFrame:
    """Sparse one-hot vectors for columns with many levels (no level is dropped)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer

    idx = [f"{c}_idx" for c in cols]
    stages = [
        StringIndexer(inputCols=cols, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=idx, outputCols=[f"{c}{suffix}" for c in cols], dropLast=False, handleInvalid="keep"),
    ]
    casted = df.withColumns({c: F.col(c).cast("string") for c in cols})
    return Pipeline(stages=stages).fit(casted).transform(casted).drop(*idx)
