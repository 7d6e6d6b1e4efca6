"""Tests for grid-based spatial searches against brute-force pairwise comparison."""

import random

import pytest

from tests import made_up
from tests.compare import assert_matches_sql
from theftmart.analytics import places
from theftmart.audits import addresses


@pytest.mark.parametrize(
    "lat, lon, lon_spread",
    [(43.6, -79.4, 0.3), (0.0, 180.0, 0.3), (89.9, 0.0, 180.0), (-89.7, 170.0, 40.0)],
    ids=["city", "date line", "north pole", "near the south pole"],
)
def test_nearest_postal_area_matches_brute_force_worldwide(
    spark, tmp_path, lat, lon, lon_spread
):
    rng = random.Random(1)

    def sample_point() -> tuple[float, float]:
        unwrapped_lon = lon + rng.uniform(-lon_spread, lon_spread)
        return (
            max(-90.0, min(90.0, lat + rng.uniform(-0.3, 0.3))),
            (unwrapped_lon + 180) % 360 - 180,
        )

    areas = [
        dict(zip(("postal", "latitude", "longitude"), (str(n), *sample_point())))
        for n in range(15)
    ]
    reports = [
        made_up.report(n, **dict(zip(("lat", "lon"), sample_point())))
        for n in range(3_000)
    ]
    data_dir = made_up.write_tables(tmp_path, incidents=reports, postal_areas=areas)
    result_df = addresses.nearest_postal_area(spark, data_dir)
    assert_matches_sql(result_df, data_dir, addresses.NEAREST_AREAS_SQL)


@pytest.mark.parametrize("step", [60, 7 * made_up.DAY], ids=["many times", "few times"])
def test_near_repeat_thefts_match_brute_force_in_dense_cluster(
    spark, tmp_path, tiny_slices, step
):
    rng = random.Random(step)
    reports = [
        made_up.report(
            n,
            occurred_at=made_up.T0 + rng.randrange(0, 60 * made_up.DAY, step),
            lat=43.5 + (n % 3 and rng.gauss(0, 0.006)),
            lon=-79.5 + (n % 3 and rng.gauss(0, 0.006)),
        )
        for n in range(2_000)
    ]
    data_dir = made_up.write_tables(tmp_path, incidents=reports)
    result_df = places.near_repeat_thefts(spark, data_dir)
    assert_matches_sql(result_df, data_dir, places.LATEST_NEARBY_THEFTS_SQL)
