"""Whole runs that end in submission files."""

from __future__ import annotations

import os

import pytest

from clickwise.operators.models import TreeSettings
from clickwise.plans.models import check_unique_ids, click_propensity, fit_logistic


def test_repeated_template_id_is_an_error(spark):
    with pytest.raises(ValueError, match="repeated session_id"):
        check_unique_ids(spark.createDataFrame([(1,), (2,), (1,)], "session_id long"))
