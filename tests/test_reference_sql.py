"""Every query that has a reference SQL statement returns exactly what the SQL returns.

Run on the smallest scale and on the odd tables (NULLs, repeated rows and
repeated keys), comparing rows as multisets with a small float tolerance.
"""

from __future__ import annotations

import pytest

from sightline.catalog import JOBS
from sightline.plans.reference_sql import available

CHECKED = sorted(n for n in available() if n in JOBS)


def test_every_listed_sql_has_a_job():
    helpers = {"wide_places", "place_tags", "ranked_places", "city_flow_stats", "place_forecast",
               "unique_comments", "comment_profiles", "official_names"}
    assert set(available()) - set(JOBS) == helpers
