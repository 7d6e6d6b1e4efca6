"""Boundary tests for analytics and audits, using small synthetic inputs and hand-computed results."""

import math

import pytest

from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import DAY, LONG_NAME, T0, landed, report
from theftmart.analytics import makes, places, trends
from theftmart.audits import dry_runs
from theftmart.audits import warehouse as audits
from theftmart.plans.quarantine import report_quarantine

WINDOW = 5 * DAY
DIMENSIONS = {
    "dim_manufacturer": [
        {"id": n, "manufacturer_name": name} for n, name in enumerate("aBCD", 1)
    ],
    "dim_location": [
        {"id": 1, "postal": "A1A", "city": "North", "country": "CA"},
        {"id": 2, "postal": "B2B", "city": None, "country": "CA"},
    ],
}
LEDGER = [
    {"id": 1, "loaded_from": 0, "loaded_until": T0 + 3, "success": True},
    {"id": 2, "loaded_from": 0, "loaded_until": T0 + DAY, "success": False},
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables) -> list:
        input_tables = (
            DIMENSIONS | made_up.LOOKUP_TABLES | {"load_ledger": LEDGER} | tables
        )
        return query(spark, made_up.write_tables(tmp_path, **input_tables)).collect()

    return run_query


def facts(*row_overrides: dict) -> list[dict]:
    defaults = {
        "occurred_at": T0,
        "manufacturer_key": 1,
        "location_key": 1,
        "date_key": 20210629,
    }
    return [
        defaults | {"id": n, "title": f"Bike {n}"} | overrides
        for n, overrides in enumerate(row_overrides, 1)
    ]


def landed_rows(column: str, *values, **overrides) -> list[dict]:
    return [
        landed(n, **{column: value}, **overrides) for n, value in enumerate(values, 1)
    ]


def test_theft_counts_deduplicate_to_first_fact_and_map_unmatched_keys_to_null(run):
    duplicate = {"title": "Bike 1", "manufacturer_key": 2}
    untitled = {"title": None}
    rows = facts(
        {}, duplicate, untitled, untitled, {"manufacturer_key": 9, "date_key": 20190229}
    )
    actual = run(makes.thefts_by_maker_area_month, fact_bike=rows)
    assert_same_rows(actual, [("a", "A1A", 2021, 6, 3), (None, "A1A", None, None, 1)])


def test_tied_manufacturers_rank_by_code_point(run):
    rows = facts(
        *({"manufacturer_key": key} for key in (1, 2, 3, 4, 4)), {"location_key": 2}
    )
    a1a_rankings = [(1, "D", 2, 0.4, 1.2), (2, "B", 1, 0.2, 1.2), (3, "C", 1, 0.2, 1.2)]
    expected = [("A1A", *row) for row in a1a_rankings] + [("B2B", 1, "a", 1, 1.0, 3.0)]
    assert_same_rows(run(makes.top_makers_per_area, fact_bike=rows), expected)


def test_tied_models_share_a_rank(run):
    models = [{"model": name} for name in ("X", " x ", "y", "Y", "z", " ")]
    prior_years = [
        {"model": "z", "date_key": 20201231},
        {"model": "y", "date_key": 20190101},
    ]
    rows = facts(*models, *prior_years)
    expected = [(2021, "a", model, 2, 1, None) for model in "xy"] + [
        (2021, "a", "z", 1, 3, 1)
    ]
    expected += [(2020, "a", "z", 1, 1, None), (2019, "a", "y", 1, 1, None)]
    assert_same_rows(run(makes.most_stolen_models, fact_bike=rows), expected)


def test_colours_are_deduplicated_per_bike(run):
    rows = landed_rows("model_color", "Red, red", "red,Blue,", ",", None)
    expected = [(2021, "red", 2, 1, 1.0), (2021, "blue", 1, 0, 0.5)]
    assert_same_rows(run(makes.colour_shares, landed_bikes=rows), expected)


def test_age_percentiles_interpolate_over_ages_from_minus_one_to_sixty(run):
    rows = landed_rows("model_year", 2023, 2022, 2020, 2017, 1961, 1960, None)
    actual = run(makes.bike_age_at_theft, landed_bikes=rows)
    assert_same_rows(actual, [("Ridge", 7, 4, 16.0, 2.5, 43.2)])


def test_weekly_moving_average_covers_exactly_seven_days(run):
    rows = facts({}, {}, {"date_key": 20210706}, {"location_key": 2})
    actual = sorted(run(trends.daily_theft_trend, fact_bike=rows))
    expected = [
        ("North", 20210705, 0, 2 / 7, 2 / 28, 2),
        ("North", 20210706, 1, 1 / 7, 3 / 28, 3),
    ]
    assert_same_rows(actual[6:], expected)


def test_year_over_year_includes_zero_theft_months_up_to_latest_month(run):
    rows = facts(*({"date_key": key} for key in (20200501, 20200601, 20200701)), {}, {})
    expected = [("A1A", 2020, month, 1, 0, None) for month in (5, 6, 7)]
    expected += [("A1A", 2021, 5, 0, 1, -1.0), ("A1A", 2021, 6, 2, 1, 1.0)]
    assert_same_rows(run(trends.area_year_over_year, fact_bike=rows), expected)


def test_repeated_dst_hour_maps_to_one_bucket(run):
    first_half_past_one = 1_636_263_000
    rows = facts(
        *({"occurred_at": first_half_past_one + hours * 3_600} for hours in range(3))
    )
    actual = run(trends.weekday_hour_profile, fact_bike=rows)
    assert len(actual) == 168 and (1, 0, 0, None) in actual
    assert_same_rows(
        [row for row in actual if row.thefts], [(7, 1, 2, 2 / 3), (7, 2, 1, 1 / 3)]
    )


def test_spike_lookback_is_exactly_twelve_windows(run):
    timestamps = [T0] * 8 + [T0 + 12 * WINDOW] * 2 + [T0 + 13 * WINDOW] * 2
    expected = [
        ("A1A", T0, 8, 0, 8.0),
        ("A1A", T0 + 13 * WINDOW, 2, 2, 11 / 6 / math.sqrt(7 / 6)),
    ]
    actual = run(
        trends.area_theft_spikes, landed_bikes=landed_rows("occurred_at", *timestamps)
    )
    assert_same_rows(actual, expected)


def test_spree_session_gap_is_at_most_six_hours(run):
    rows = landed_rows("occurred_at", T0, T0, T0 + 21_600, T0 + 43_201)
    assert run(trends.theft_sprees, landed_bikes=rows) == [
        ("A1A", T0, T0 + 21_600, 3, 1)
    ]


def test_new_episode_requires_gap_over_thirty_days(run):
    offsets = (0, 0, 2_592_000, 5_184_001)
    rows = [report(n, occurred_at=T0 + offset) for n, offset in enumerate(offsets)]
    actual = run(trends.repeatedly_stolen_bikes, incidents=rows)
    assert actual == [("bike/ridge", " ridge ", 2, 4, T0, T0 + 5_184_001)]


def test_rollup_distinguishes_null_city_from_subtotal(run):
    rows = facts(
        {}, {"manufacturer_key": 2}, {}, {"location_key": 2, "manufacturer_key": None}
    )
    expected = [
        ("total", None, None, None, 4, 2, None),
        ("country", "CA", None, None, 4, 2, 1.0),
        ("city", "CA", "North", None, 3, 2, 0.75),
        ("city", "CA", None, None, 1, 0, 0.25),
        ("postal", "CA", "North", "A1A", 3, 2, 1.0),
        ("postal", "CA", None, "B2B", 1, 0, 1.0),
    ]
    assert_same_rows(run(places.theft_geography_rollup, fact_bike=rows), expected)


def test_area_bounding_box_is_inclusive(run):
    rows = [report(1, lat=43.546875, lon=-79.546875), report(2, lat=43.546876)]
    distant_area = {"postal": "Z9Z", "latitude": 0.0, "longitude": 0.0}
    areas = [*made_up.LOOKUP_TABLES["postal_areas"], distant_area]
    actual = run(places.area_proximity_counts, incidents=rows, postal_areas=areas)
    assert_same_rows(actual, [("A1A", 1, T0 + 1), ("Z9Z", 0, None)])


def test_thefts_in_one_tile_split_at_next_zoom_level(run):
    rows = [report(1), report(2, lon=-79.0)]
    actual = [
        row for row in run(places.theft_map_tiles, incidents=rows) if row.zoom <= 9
    ]
    child_tiles = [(9, 142, 187, 1, 43.5, -79.5), (9, 143, 187, 1, 43.5, -79.0)]
    assert_same_rows(actual, [(8, 71, 93, 2, 43.5, -79.25), *child_tiles])


def test_near_repeat_is_within_fourteen_days_and_two_hundred_metres(run):
    degrees_per_metre = math.degrees(1 / 6_371_000)
    max_gap = 14 * DAY
    offsets = [(0, 0), (0, 0), (max_gap, 199), (max_gap, -201), (2 * max_gap + 1, 199)]
    rows = [
        report(n, occurred_at=T0 + t, lat=43.5 + m * degrees_per_metre)
        for n, (t, m) in enumerate(offsets)
    ]
    expected = [(n, None, None, None) for n in (0, 1, 3, 4)] + [(2, 0, max_gap, 199.0)]
    assert_same_rows(run(places.near_repeat_thefts, incidents=rows), expected)


def test_dense_cells_cluster_diagonally_but_not_across_sparse_cells(run):
    cell_offsets = [0, 0, 1, 1, 2, 3, 3]
    rows = [
        report(n, lat=43.5 + offset / 128, lon=-79.5 + offset / 128)
        for n, offset in enumerate(cell_offsets)
    ]
    expected = [
        (5_568 + offset, -10_176 + offset, 2, 5_568, -10_176, 2, 4) for offset in (0, 1)
    ]
    expected += [(5_571, -10_173, 2, 5_571, -10_173, 1, 2)]
    assert_same_rows(run(places.theft_hotspots, incidents=rows), expected)


def test_null_keys_are_not_counted_as_duplicates(run):
    rows = facts(
        {}, {"title": "Bike 1"}, {"title": "Bike 1"}, {"title": None}, {"title": None}
    )
    actual = run(audits.unique_key_check, fact_bike=rows)
    assert len(actual) == 11
    assert [row for row in actual if not row.passed] == [
        ("fact_bike.title_time", 5, 2, 1, 2, False)
    ]


def test_null_foreign_keys_are_not_violations(run):
    rows = facts({"manufacturer_key": None, "date_key": 20190229}, {"location_key": 3})
    expected = [(1, "date_key", 20190229), (2, "location_key", 3)]
    assert_same_rows(run(audits.foreign_key_check, fact_bike=rows), expected)


def test_length_check_counts_code_points_and_truncates_only_spaces(run):
    rows = landed_rows("address_postal", "🚲🚲🚲", "A1A  ", "A1A\t")
    expected = [
        (2, "address_postal", 3, 5, "cut"),
        (3, "address_postal", 3, 4, "reject"),
    ]
    assert_same_rows(run(audits.dimension_length_check, landed_bikes=rows), expected)


def test_row_at_watermark_is_pending_not_late(run):
    duplicate = {"title": "Bike 1", "occurred_at": T0 + 1}
    rows = facts(duplicate, duplicate, {}, {"occurred_at": None})
    actual = run(
        audits.star_reconciliation,
        fact_bike=rows,
        landed_bikes=[*map(landed, (1, 2, 3))],
    )
    assert_same_rows(actual, [(T0, 3, 1, 1, 1, 3, 1, 1), (None, 0, 0, 0, 0, 1, 1, 0)])


def test_drift_is_reported_even_if_latest_value_matches_dimension(run):
    rows = landed_rows("address_city", "north", None, "North", address_country="CA")
    actual = run(audits.dimension_drift, landed_bikes=rows)
    assert actual == [("location", "A1A", "city", "North", "North", 3, 2)]


def test_report_is_flattened_with_first_rejection_reason(run):
    rows = [report(1, address="\tTown , a 1a1, CA"), report(2, address="", title=None)]
    valid, rejected = sorted(run(dry_runs.incident_flatten, incidents=rows))
    assert (valid.manufacturer_name, valid.model_color, valid.reason) == (
        "Ridge",
        "Red,Black",
        None,
    )
    assert (valid.address_city, valid.address_postal, valid.address_lat) == (
        "Town",
        "A1A",
        43.5,
    )
    assert rejected.reason == "bad_address"


def test_load_funnel_counts_every_report_and_matches_quarantine(run):
    rows = [report(1), report(2), report(2) | {"arrival_no": 3}, report(4, type=None)]
    rows += [report(5, lat=44.1), report(6, address=""), report(7, occurred_at=T0 - 1)]
    tables = {"incidents": rows, "landed_bikes": [landed(1), landed(8, occurred_at=0)]}
    actual = sorted(run(dry_runs.load_funnel, **tables))
    assert actual == [(T0 - WINDOW, 1, *[0] * 8, 1), (T0, 6, 1, 1, 0, 0, 0, 1, 0, 2, 1)]
    outcomes = [row.outcome for row in run(report_quarantine, **tables)]
    for outcome in actual[0].__fields__[4:]:
        assert sum(row[outcome] for row in actual) == outcomes.count(outcome)


def test_duplicate_references_the_retained_row(run):
    rows = [
        report(1),
        report(2),
        report(2, updated_at=T0 + DAY + 1) | {"arrival_no": 3},
    ]
    actual = run(dry_runs.incident_dedup, incidents=rows, landed_bikes=[landed(1)])
    expected = [
        (1, "Bike 1", T0 + 1, 1, None, False),
        (3, "Bike 2", T0 + 2, None, 2, True),
    ]
    assert_same_rows(actual, expected)


def test_failed_load_does_not_advance_watermark(run):
    rows = [landed(2), landed(3), landed(4, manufacturer_name=LONG_NAME)]
    actual = run(dry_runs.watermark_filter, landed_bikes=rows)
    expected = [
        (3, "Bike 3", T0 + 3, None),
        (4, "Bike 4", T0 + 4, "manufacturer_name_too_long"),
    ]
    assert_same_rows(actual, expected)


def test_dimension_keys_are_looked_up_by_exact_name_and_utc_day(run):
    rows = landed_rows("manufacturer_name", "B", "b", occurred_at=T0 - 1)
    expected = [
        (1, "Bike 1", T0 - 1, 2, 1, 20210628),
        (2, "Bike 2", T0 - 1, None, 1, 20210628),
    ]
    assert_same_rows(run(dry_runs.fact_key_lookup, landed_bikes=rows), expected)


def test_backfill_window_end_is_exclusive(run):
    rows = [report(1), report(2), report(3, occurred_at=T0 + WINDOW)]
    actual = run(dry_runs.backfill_windows, incidents=rows, landed_bikes=[landed(1)])
    expected = [(T0, T0 + WINDOW, 2, 1), (T0 + WINDOW, T0 + 2 * WINDOW, 1, 1)]
    assert_same_rows([row for row in actual if row.reports], expected)
