"""Browsing before an impression, as it stood at that time, and browsing that followed it.

Log and impressions are put on one time line, and each day of a user is worked on in one task:
running totals give what happened earlier that day. Then only one row per user, product and day
goes on, next to the impressions, to add what happened on other days. So the log moves once,
and a very active user's rows are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.timeparts import calendar_day
from clickwise.operators.behaviour import PAIR_KEYS, action_indicators
from clickwise.operators.joins import left_join

_TIME, _DAY, _KIND, _SHOWN = "_time", "_day", "_kind", "_shown"
_SO_FAR = (Window.unboundedPreceding, Window.currentRow)
_WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)

# At one time, rows are in the order of their kind: impressions, actions, impressions.
_BEFORE_ACTIONS, _OTHER, _VIEW, _INTEREST, _AFTER_ACTIONS = range(5)


def _in_day():
    return Window.partitionBy("user_id", _DAY, "product").orderBy(_TIME, _KIND)


def _user_days(shown: DataFrame, kind: int, log: DataFrame) -> DataFrame:
    """Impressions and actions on one time line, each day of a user in one task.

    ``shown`` holds user, product, time and a struct that is null for actions. Repeated log
    rows count once; rows without a time are left out.
    """
    acted = action_indicators(log).select(
        *PAIR_KEYS, F.col("date_time").alias(_TIME), (F.lit(_OTHER) + F.col("viewed") + 2 * F.col("interested")).alias(_KIND)
    )
    line = acted.filter(F.col(_TIME).isNotNull()).unionByName(shown.withColumn(_KIND, F.lit(kind)), allowMissingColumns=True)
    line = line.withColumn(_DAY, calendar_day(_TIME)).repartition("user_id", _DAY)
    again = (F.lag(_TIME).over(_in_day()) == F.col(_TIME)) & (F.lag(_KIND).over(_in_day()) == F.col(_KIND))
    return line.withColumn("_again", F.coalesce(again, F.lit(False))).filter(F.col(_SHOWN).isNotNull() | ~F.col("_again")).drop("_again")


def _flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("long")


def history_before(impressions: DataFrame, log: DataFrame, at: str = "date_time") -> DataFrame:
    """``impressions`` with the pair and user history of log rows strictly before ``at``.

    ``log`` is the cleaned log, in which repeated rows count once. Adds the columns of the per-pair and per-user
    summaries. Counts of a pair without earlier rows are 0; the number of products and the totals of
    a user without earlier rows are null, as is the last activity of such a pair. The day of
    ``at`` counts with its rows so far.
    """
    shown = impressions.select(*PAIR_KEYS, F.col(at).alias(_TIME), F.struct(*impressions.columns).alias(_SHOWN))
    line = _user_days(shown, _BEFORE_ACTIONS, log)
    acted, is_view, is_interest = F.col(_SHOWN).isNull(), _flag(F.col(_KIND) == _VIEW), _flag(F.col(_KIND) == _INTEREST)

    # An impression gets the totals of the day so far, the first action on a product those of its whole day.
    pair = lambda total: F.when(acted, total.over(_in_day().rowsBetween(*_WHOLE))).otherwise(total.over(_in_day().rowsBetween(*_SO_FAR)))
    user_day = Window.partitionBy("user_id", _DAY).orderBy(_TIME, _KIND).rowsBetween(*_SO_FAR)
    line = line.withColumns(
        {
            "_views": pair(F.sum(is_view)),
            "_interests": pair(F.sum(is_interest)),
            "_last": pair(F.max(F.when(acted, F.col(_TIME)))),
            "_nth": F.sum(_flag(acted)).over(_in_day().rowsBetween(*_SO_FAR)),
        }
    ).withColumns(
        {
            "_user_views": F.when(~acted, F.sum(is_view).over(user_day)),
            "_user_interests": F.when(~acted, F.sum(is_interest).over(user_day)),
            "_new_day": _flag(acted & (F.sum(_flag(acted)).over(user_day) == 1)),
        }
    )
    line = line.filter(~acted | (F.col("_nth") == 1)).drop("_nth").withColumn(_DAY, F.datediff(_DAY, F.lit("1970-01-01"))).repartition("user_id")

    earlier_days = lambda *keys: Window.partitionBy(*keys).orderBy(_DAY).rangeBetween(Window.unboundedPreceding, -1)
    of_day = lambda c: F.when(acted, F.col(c))
    total = lambda c, *keys: F.coalesce(F.sum(of_day(c)).over(earlier_days(*keys)), F.lit(0))
    line = line.withColumns(
        {
            "_old_views": total("_views", *PAIR_KEYS),
            "_old_interests": total("_interests", *PAIR_KEYS),
            "_old_days": F.count(of_day(_DAY)).over(earlier_days(*PAIR_KEYS)),
            **{f"_top{c}": F.max(of_day(c)).over(earlier_days(*PAIR_KEYS)) for c in ("_views", "_interests", "_last")},
        }
    ).withColumns({"_all_views": total("_views", "user_id"), "_all_interests": total("_interests", "user_id")})
    by_time = Window.partitionBy("user_id").orderBy(_TIME, _KIND).rowsBetween(*_SO_FAR)
    line = line.withColumns({"_products": F.sum(_flag(acted & (F.col("_old_days") == 0))).over(by_time), "_days": F.sum("_new_day").over(by_time)})

    timed = lambda c: F.when(F.col(_TIME).isNotNull(), c)
    known = lambda c: F.when(F.col("_days") > 0, c)
    return line.filter(~acted).select(
        f"{_SHOWN}.*",
        timed(F.col("_old_views") + F.col("_views")).alias("view_counts"),
        timed(F.col("_old_interests") + F.col("_interests")).alias("interested_counts"),
        timed(F.col("_old_days") + _flag(F.col("_last").isNotNull())).alias("days_viewed"),
        F.coalesce("_last", timed(F.col("_top_last"))).alias("last_viewed_date"),
        timed(known(F.col("_products"))).alias("number_of_products"),
        timed(known(F.col("_all_views") + F.col("_user_views"))).alias("tot_views"),
        timed(known(F.col("_all_interests") + F.col("_user_interests"))).alias("tot_interests"),
        timed(F.col("_days")).alias("days_spent_online"),
        timed(F.greatest("_top_views", "_views")).alias("max_frequent_views"),
        timed(F.greatest("_top_interests", "_interests")).alias("max_frequent_interests"),
    )


def browsing_after(impressions: DataFrame, log: DataFrame) -> DataFrame:
    """Per impression: what its user did on its product afterwards, before the next ad for it.

    Returns ``session_id, views_after, interests_after, first_action_after``. ``log`` is the cleaned log, in
    which repeated rows count once. A log row follows
    the latest strictly earlier impression of its user and product, of several at one time the one with
    the largest ID, and so counts once at most. An impression that nothing follows has counts of 0.
    """
    shown = impressions.select(*PAIR_KEYS, F.col("date_time").alias(_TIME), F.struct("date_time", "session_id").alias(_SHOWN))
    line = _user_days(shown.filter(F.col(_TIME).isNotNull()), _AFTER_ACTIONS, log)
    line = line.withColumn("_latest", F.max(_SHOWN).over(_in_day().rowsBetween(*_SO_FAR)))
    parts = line.groupBy("user_id", _DAY, "product", "_latest").agg(
        F.count_if(F.col(_KIND) == _VIEW).alias("views_after"),
        F.count_if(F.col(_KIND) == _INTEREST).alias("interests_after"),
        F.min(F.when(F.col(_SHOWN).isNull(), F.col(_TIME))).alias("first_action_after"),
    )
    by_day = Window.partitionBy(*PAIR_KEYS).orderBy(_DAY, "_latest").rowsBetween(*_SO_FAR)  # what a day begins with follows an earlier day's ad
    parts = parts.withColumn("_latest", F.max("_latest").over(by_day)).filter("_latest IS NOT NULL AND first_action_after IS NOT NULL")
    followed = parts.groupBy(F.col("_latest.session_id").alias("session_id")).agg(
        *[F.sum(c).alias(c) for c in ("views_after", "interests_after")], F.min("first_action_after").alias("first_action_after")
    )
    return left_join(impressions.select("session_id"), followed, ["session_id"]).fillna(0, ["views_after", "interests_after"])
