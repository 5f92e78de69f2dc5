"""Feature jobs read the browsing log once, to store its daily rollup."""

from __future__ import annotations

import pytest

from clickwise.plans import encodings, engagement, history


@pytest.mark.parametrize("job", [history.user_history_summary, engagement.behaviour_features, encodings.dense_feature_table])
def test_result_reads_the_stored_rollup(spark, sf0001, job):
    files = job(spark, sf0001).inputFiles()
    assert any("daily-activity" in f for f in files)
    assert not any("browse_log" in f for f in files)
