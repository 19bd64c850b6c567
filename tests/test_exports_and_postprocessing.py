"""Exports that must return the rows they were given, and stages fitted on scored rows."""

from __future__ import annotations

import pytest

from expworks.plans.experiments import postprocess_fit_on_scores
from expworks.sources.tables import load


def test_postprocessor_is_fitted_on_the_scored_rows(spark, sf0001):
    rows = postprocess_fit_on_scores(spark, sf0001).collect()
    low, high = min(r.margin for r in rows), max(r.margin for r in rows)
    assert low < high
    for r in rows:
        assert r.scaled == pytest.approx((r.margin - low) / (high - low), abs=1e-9)
