"""Profile, validation and monitoring views against their reference SQL."""

import pytest

from cardsentry.operators import views_sql as V
from cardsentry.plans import jobs
from tests.helpers import assert_same_rows, duck

NAMES = [
    "enrich_with_profile", "labelled_timeline", "limit_timeline", "location_centroid", "location_density",
    "hourly_frequency", "orphan_transactions", "card_snapshot", "card_status", "time_extent",
]


@pytest.mark.parametrize("name", NAMES)
def test_view_matches_reference_sql(spark, medium_dir, name):
    sql = getattr(V, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, medium_dir), duck(medium_dir, sql))
