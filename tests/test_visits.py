"""Browsing cut into visits."""

from __future__ import annotations

import datetime as dt
import os

from clickwise.plans import history

SCHEMA = "date_time timestamp_ntz, user_id long, product string, action string"


def _visits(spark, folder, rows, **options):
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "browse_log.parquet"))
    return history.browsing_visits(spark, folder, **options)


def test_visits_run_past_midnight_and_move_the_log_once(spark, scratch):
    """Made-up rows: one visit over midnight with a repeated row and a null product, and one a pause later."""
    at = lambda day, hour, minute: dt.datetime(2026, 3, day, hour, minute)
    rows = [(at(1, 23, 40), 1, "A", "view"), (at(1, 23, 40), 1, "A", "view"), (at(1, 23, 59), 1, None, "interest"), (at(2, 0, 29), 1, "A", None)]
    got = _visits(spark, scratch, [*rows, (at(2, 1, 0), 1, "B", "view")])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 2
    assert sorted(map(tuple, got.collect())) == [(1, at(1, 23, 40), at(2, 0, 29), 3, 1, 1, 2), (1, at(2, 1, 0), at(2, 1, 0), 1, 1, 0, 1)]


def test_a_visit_may_last_for_days(spark, scratch):
    """Made-up rows two days apart, with a pause of three days allowed."""
    days = [dt.datetime(2026, 3, d) for d in (1, 3, 5, 9)]
    got = _visits(spark, scratch, [(d, 1, "A", "view") for d in days], pause=dt.timedelta(days=3))
    assert sorted((r.started_at, r.ended_at, r.actions) for r in got.collect()) == [(days[0], days[2], 3), (days[3], days[3], 1)]
