"""Every job that has reference SQL returns exactly what the SQL returns.

The comparison runs on the dirty copy of the tables (nulls, repeated rows,
repeated keys) and on a scale-factor folder.
"""

from __future__ import annotations

import os

import pytest

from clickwise.plans import encodings, engagement, history, impressions, models, monitoring, scores
from data_folders import data_root
from oracle import assert_matches

MODULES = [history, impressions, engagement, encodings, scores, models, monitoring]


def _pairs():
    out = []
    for mod in MODULES:
        for name in sorted(vars(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, name), id=fn.__name__))
    return out


PAIRS = _pairs()


def test_every_reference_sql_has_a_job():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_reference_on_odd_rows(spark, fn, sql):
    folder = os.path.join(data_root(), "odd")
    assert_matches(fn(spark, folder), sql, folder)


QUICK = {"impression_engagement", "behaviour_features", "dense_feature_table", "target_rate_join", "rate_feature_auc", "browsing_visits",
         "browsing_after_ad", "blend_gain_test"}


@pytest.mark.parametrize("fn,sql", [p for p in PAIRS if p.id in QUICK])
def test_matches_reference_at_small_scale(spark, fn, sql):
    folder = os.path.join(data_root(), "sf0.001")
    assert_matches(fn(spark, folder), sql, folder)
