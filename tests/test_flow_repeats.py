"""Exact repeats in the daily feed; the rows are made up for the test."""

from __future__ import annotations

import pytest

from sightline.plans import backtest, listing

from conftest import data_root


@pytest.mark.parametrize("query", [
     backtest.flow_backtest, listing.city_outlook,
    listing.place_visit_advice])
def test_forecasts_clean_the_feed_once(spark, query):
    """Steps that share the series read its stored rows, not the raw feed again."""
    files = query(spark, data_root("sf0.001")).inputFiles()
    assert files and not [f for f in files if "flow_daily" in f]
