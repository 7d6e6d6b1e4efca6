"""Tests for warehouse state after loads, including failures, reruns and late-arriving data."""

import json
from dataclasses import replace

import pytest

from tests import made_up
from tests.made_up import DAY, T0, landed, report
from tests.support import failing_after, collect_sorted_values
from theftmart.functions.periods import CALENDAR_YEARS, Period
from theftmart.operators.constraints import ConstraintViolation
from theftmart.operators.dimensions import LOCATION, MANUFACTURER
from theftmart.operators.schedule import high_water_mark
from theftmart.plans import edits, quarantine, repairs, setup, star
from theftmart.plans.lookup_refresh import StoredLookups
from theftmart.sources.warehouse import Warehouse

WINDOW = Period(T0, T0 + 5 * DAY)
NEXT_WINDOW = Period(T0 + 5 * DAY, T0 + 10 * DAY)
THIRD_WINDOW = Period(T0 + 10 * DAY, T0 + 15 * DAY)


def make_bike_source(name: str) -> dict:
    return {"source": {"api_url": f"bike/{name}"}}


DUPLICATE_THEFT_FIELDS = {"title": "Twice", "occurred_at": T0}
REPORTS = [
    report(1, **DUPLICATE_THEFT_FIELDS, address="No commas"),
    report(2, **DUPLICATE_THEFT_FIELDS, **make_bike_source("vale")),
    report(3, **DUPLICATE_THEFT_FIELDS, updated_at=T0 + 9 * DAY),
    report(4, address="Southtown, b2b, CA"),
    report(5, **make_bike_source("unknown")),
    report(6, **make_bike_source("absent")),
    report(7, **make_bike_source("colourless")),
    report(8, updated_at=None),
    report(9, **make_bike_source("long")),
    report(10, type="Hazard"),
    report(11, occurred_at=NEXT_WINDOW.since, address="Renamed, A1A, CA"),
]
EXPECTED_FACTS = [("Bike 4", "Ridge", "B2B"), ("Twice", "Vale", "A1A")]


@pytest.fixture(scope="module")
def feed(spark):
    return made_up.table(spark, "incidents", REPORTS), made_up.lookups(spark)


def collect_denormalised_facts(warehouse: Warehouse) -> list:
    facts = warehouse.with_names(warehouse.facts.read())
    return collect_sorted_values(facts, "title", "manufacturer_name", "postal")


def get_row_counts(warehouse: Warehouse) -> list[int]:
    tables = (
        "landing",
        "manufacturers",
        "locations",
        "facts",
        "rejected_reports",
        "unloadable",
    )
    return [getattr(warehouse, name).read().count() for name in (*tables, "staging")]


def get_high_water_mark(warehouse: Warehouse) -> int:
    return high_water_mark(warehouse.ledger.read())


def append_to_landing(warehouse: Warehouse, *rows: dict) -> None:
    warehouse.landing.append(made_up.table(warehouse.spark, "landed_bikes", list(rows)))


def test_missing_calendar_date_fails_load_before_publish(warehouse):
    warehouse.calendar.replace(warehouse.calendar.read().filter("id <> 20210629"))
    append_to_landing(warehouse.initialise(), landed(1))
    with pytest.raises(ConstraintViolation, match="date_key 20210629"):
        star.load_star(warehouse, warehouse.landing.read())
    assert warehouse.facts.read().isEmpty() and warehouse.staging.read().isEmpty()


def test_empty_batch_overwrites_staging(warehouse):
    append_to_landing(warehouse, landed(7), landed(9))
    assert star.stage_facts(warehouse, warehouse.landing.read()) == 2
    assert collect_sorted_values(warehouse.staging.read(), "id", "title") == [
        (1, "Bike 7"),
        (2, "Bike 9"),
    ]
    assert star.stage_facts(warehouse, warehouse.landing.read(NEXT_WINDOW)) == 0
    assert warehouse.staging.read().isEmpty()


def test_dimension_load_and_fact_publish_are_idempotent(warehouse):
    append_to_landing(warehouse, landed(1), landed(2, manufacturer_name="ridge"))
    landed_df = warehouse.landing.read()
    dimensions = (MANUFACTURER, LOCATION) * 2
    assert [
        star.insert_missing_members(warehouse, dim, landed_df) for dim in dimensions
    ] == [2, 1, 0, 0]
    for _ in range(2):
        star.load_star(warehouse, landed_df)
        star.publish_facts(warehouse)
        assert collect_sorted_values(
            warehouse.facts.read(), "id", "manufacturer_key"
        ) == [(1, 1), (2, 2)]


def test_quarantined_thefts_are_published_after_calendar_extension(warehouse):
    calendar_end = CALENDAR_YEARS.until
    timestamps = (calendar_end - 1, calendar_end, 2**40)
    append_to_landing(
        warehouse, *(landed(n, occurred_at=ts) for n, ts in enumerate(timestamps))
    )
    star.load_star(warehouse, warehouse.landing.read())
    assert collect_sorted_values(warehouse.facts.read(), "date_key") == [20211231]
    for _ in range(2):
        setup.extend_calendar(warehouse)
    quarantine.retry_unloadable(warehouse)
    assert warehouse.calendar.read().count() == 5114 + 365
    assert collect_sorted_values(warehouse.facts.read(), "date_key") == [
        20211231,
        20220101,
    ]
    assert collect_sorted_values(warehouse.unloadable.read(), "id") == [2]


def test_repairs_archive_removed_facts_and_are_idempotent(spark, tmp_path):
    fact = {
        "title": "Bike 1",
        "occurred_at": T0 + 1,
        "manufacturer_key": 99,
        "model": "Trail",
    }
    data_dir = made_up.write_tables(
        tmp_path,
        fact_bike=[fact | {"id": fact_id} for fact_id in (8, 3, 5)],
        landed_bikes=[landed(1)],
        dim_manufacturer=[{"id": 4, "manufacturer_name": "Ridge"}],
    )
    warehouse = Warehouse.branch(spark, data_dir).initialise()
    for expected_count in (2, 0):
        assert collect_sorted_values(
            repairs.remove_duplicate_facts(warehouse), "copies_removed"
        ) == [expected_count]
        assert collect_sorted_values(
            repairs.repair_keys(warehouse), "keys_changed"
        ) == [expected_count]
    assert warehouse.facts.read().collect() == [
        (3, "Bike 1", 4, None, 20210629, "Trail", T0 + 1)
    ]
    assert collect_sorted_values(warehouse.removed_facts.read(), "id") == [5, 8]


def test_import_is_idempotent_and_new_ids_skip_orphaned_foreign_keys(spark, warehouse):
    assert warehouse.manufacturers.last_id() == 0
    manufacturers = made_up.table(
        spark, "dim_manufacturer", [{"id": 4, "manufacturer_name": "Vale"}]
    )
    facts = made_up.table(spark, "fact_bike", [{"id": 1, "manufacturer_key": 5}])
    exported_tables = {"prod.dim_manufacturer": manufacturers, "prod.fact_bike": facts}
    for _ in range(2):
        warehouse.initialise().take_over(exported_tables)
    assert get_row_counts(warehouse) == [0, 1, 0, 1, 0, 0, 0]
    assert warehouse.manufacturers.last_id() == 5


def test_merge_details_is_idempotent(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path / "data", **made_up.LOOKUP_TABLES)
    rows = [
        made_up.response(1, "bike", "bike/vale", made_up.bike("Vale", year=None)),
        made_up.response(2, "bike", "bike/vale", None, body=json.dumps({"bikes": {}})),
        made_up.response(3, "bike", "bike/new", made_up.bike()),
    ]
    responses = made_up.table(spark, "lookup_responses", rows)
    for expected_changes in ([("bike/new", "inserted"), ("bike/vale", "updated")], []):
        lookups = StoredLookups(spark, data_dir, str(tmp_path / "warehouse"))
        lookups.merge_details(responses)
        details = lookups.details()
        assert (
            collect_sorted_values(
                details.filter("action <> 'unchanged'"), "api_url", "action"
            )
            == expected_changes
        )
        assert details.count() == 6
        assert collect_sorted_values(lookups.unusable.read(), "body") == [
            rows[1]["body"]
        ]


def test_edits_update_fact_locations_exactly_once_after_failure(spark, warehouse, feed):
    append_to_landing(
        warehouse, landed(1), landed(2), landed(3), landed(4, occurred_at=T0 - 90 * DAY)
    )
    star.load_star(warehouse, warehouse.landing.read())
    updated_fields = {"updated_at": T0 + 2 * DAY, "description": None}
    rows = [
        report(1, **updated_fields, address="Southtown, B2B, CA"),
        report(2, **updated_fields, address="T" * 256 + ", C3C, CA"),
        report(3, address="Easttown, D4D, CA"),
    ]
    edit_args = (warehouse, made_up.table(spark, "incidents", rows), feed[1].areas)
    with failing_after(warehouse.facts, "update"):
        edits.apply_edits(*edit_args)
    assert sorted(edits.apply_edits(*edit_args).collect()) == [(1, 1), (2, 0)]
    files_before = warehouse.landing.read().inputFiles()
    assert (
        edits.apply_edits(*edit_args).isEmpty()
        and warehouse.landing.read().inputFiles() == files_before
    )

    postal_codes = collect_sorted_values(
        warehouse.landing.read(), "id", "address_postal"
    )
    assert postal_codes == [(1, "B2B"), (2, "C3C"), (3, "A1A"), (4, "A1A")]
    assert [postal for *_, postal in collect_denormalised_facts(warehouse)] == [
        "B2B",
        "A1A",
        "A1A",
        "A1A",
    ]
    assert collect_sorted_values(warehouse.locations.read(), "postal") == ["A1A", "B2B"]
