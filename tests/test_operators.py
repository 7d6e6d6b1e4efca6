"""Tests for the skew-handling operators against pure Python reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests import made_up
from tests.support import get_physical_plan, collect_sorted_values
from theftmart.audits.manufacturers import manufacturer_spelling_match
from theftmart.operators.components import connected_components
from theftmart.operators.intervals import (
    make_disjoint_intervals,
    find_gaps,
    join_intervals,
)
from theftmart.operators.joins import filter_new_rows, lookup_join
from theftmart.operators.ordered import (
    number_rows,
    assign_auto_slices,
    with_preceding_aggregate,
)
from theftmart.operators.quantiles import exact_quantiles
from theftmart.operators.sizing import BROADCAST_BYTES_SETTING
from theftmart.operators.titles import with_title_match
from theftmart.operators.versions import build_version_history
from theftmart.session import changed_settings
from theftmart.sources.lookups import deduplicate_catalog


def test_lookup_join_spreads_hot_key_across_partitions(spark, no_broadcasts):
    skewed_df = spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(2_000).selectExpr("id AS key", "-id AS value")
    with changed_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], spread_by=["id"])
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert sorted(row.id for row in rows) == list(range(3_000))
    assert all(
        row.value == (-row.key if row.key in range(2_000) else None) for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < 750


def test_large_table_is_prefiltered_by_semi_join_before_shuffle(spark):
    batch_df = spark.range(95_000, 105_000, 1_000)
    large_df = spark.range(100_000).withColumn("value", -col("id"))
    broadcast_conf = {
        BROADCAST_BYTES_SETTING: 1_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with changed_settings(spark, broadcast_conf):
        joined_df = lookup_join(
            batch_df, large_df, ["id"], spread_by=["id"], how="inner"
        )
        new_rows_df = filter_new_rows(batch_df, large_df.union(large_df), ["id"])
        assert "LeftSemi" in get_physical_plan(
            joined_df
        ) and "LeftSemi" in get_physical_plan(new_rows_df)
        assert collect_sorted_values(joined_df, "value") == list(
            range(-99_000, -94_000, 1_000)
        )
        assert collect_sorted_values(new_rows_df, "id") == list(
            range(100_000, 105_000, 1_000)
        )


def test_mismatched_join_key_types_raise_type_error(spark):
    with pytest.raises(TypeError, match="join key id"):
        filter_new_rows(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


@pytest.mark.parametrize("size", [0, 1, 500])
def test_row_numbers_follow_sort_order_on_skewed_data(spark, tiny_slices, size):
    rng = random.Random(size)
    values = [
        (rng.choice([-(2**63), 2**63 - 1, rng.randrange(99)]), n) for n in range(size)
    ]
    df = spark.createDataFrame(values, "major long, minor int")
    numbered_df, row_count = number_rows(df, ["major", "minor"], "number")
    assert row_count == size
    expected = [
        (row_number, *value) for row_number, value in enumerate(sorted(values), start=1)
    ]
    assert collect_sorted_values(numbered_df, "number", "major", "minor") == expected


def test_slices_are_balanced_on_skewed_data(spark, tiny_slices):
    df = spark.range(400).selectExpr("id * id * id * id AS value")
    sizes = collect_sorted_values(
        df.groupBy(assign_auto_slices(df, "value")).count(), "count"
    )
    assert len(sizes) == 20 and sizes[-1] <= 25


@pytest.mark.parametrize("kind", ["sum", "min", "max"])
def test_running_aggregates_carry_across_slices(spark, tiny_slices, kind):
    rng = random.Random(1)
    values = [rng.choice([None, rng.randrange(-99, 99)]) for _ in range(300)]
    data = [(n, rng.choice("aaab"), value) for n, value in enumerate(values)]
    df = spark.createDataFrame(data, "n long, key string, value long")
    slices = assign_auto_slices(df, "n")
    result_df = with_preceding_aggregate(
        df, "r", kind, col("value"), keys=["key"], order=["n"], slices=slices
    )

    def compute_expected(n: int, key: str):
        preceding = [
            value
            for _, row_key, value in data[:n]
            if row_key == key and value is not None
        ]
        extremes = {
            "min": min(preceding, default=None),
            "max": max(preceding, default=None),
        }
        return extremes.get(kind, sum(preceding))

    assert collect_sorted_values(result_df, "n", "r") == [
        (n, compute_expected(n, key)) for n, key, _ in data
    ]


def test_quantiles_are_exact(spark, tiny_slices):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.choices(range(-80, 80), k=size)) for size in (1, 2, 10, 700)
    }
    value_counts = [
        (key, *item)
        for key, values in groups.items()
        for item in Counter(values).items()
    ]
    histogram = spark.createDataFrame(value_counts, "key int, value long, rows long")
    quantiles = {"half": Fraction(1, 2), "most": Fraction(9, 10)}
    result_df = exact_quantiles(histogram, ["key"], "value", "rows", quantiles)
    assert collect_sorted_values(result_df, "key", *quantiles) == [
        (
            size,
            *(
                values[math.ceil(quantile * size) - 1]
                for quantile in quantiles.values()
            ),
        )
        for size, values in groups.items()
    ]


def test_version_history_of_hot_key_is_merged_across_slices(spark, tiny_slices):
    rng = random.Random(3)
    runs = [
        [rng.choice(["x", "y", None])] * rng.choice([1, 1, 2, 70]) for _ in range(40)
    ]
    texts = list(itertools.chain(*runs))
    data = [
        (rng.choice([0, 0, 1, n // 5 + 2]), n, text) for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(data, "key long, n long, text string")

    expected = []
    for key, key_rows in itertools.groupby(sorted(data), key=lambda row: row[0]):
        versions = [
            list(run) for _, run in itertools.groupby(key_rows, key=lambda row: row[2])
        ]
        starts = [run[0][1] for run in versions] + [None]
        for index, run in enumerate(versions):
            changed_columns = "text" if index else ""
            validity_range = starts[index : index + 2]
            expected.append(
                (key, index + 1, *validity_range, len(run), changed_columns, run[0][2])
            )
    columns = (
        "key",
        "version",
        "first",
        "next",
        "deliveries",
        "changed",
        "values.text",
    )
    assert (
        collect_sorted_values(build_version_history(df, "key", "n", ["text"]), *columns)
        == expected
    )


def test_interval_operators_handle_overlapping_nested_adjacent_and_large_ranges(spark):
    bounds = [(-9, 0), (0, 5), (2, 3), (2, 3), (4, 8), (20, 20), (30, 10), (40, 10**15)]
    timestamps = [-10, -9, 0, 2, 3, 7, 8, 20, 40, 10**15 - 1, 10**15]
    intervals = spark.createDataFrame(bounds, "since long, until long")
    events = spark.createDataFrame([(ts,) for ts in [*timestamps, None]], "time long")

    expected = sorted(
        (ts, start, end)
        for ts in timestamps
        for start, end in bounds
        if start <= ts < end
    )
    joined_df = join_intervals(events, "time", intervals, "since", "until")
    assert collect_sorted_values(joined_df, "time", "since", "until") == expected
    disjoint_df = make_disjoint_intervals(intervals, "since", "until")
    assert collect_sorted_values(disjoint_df, "since", "until") == [
        (-9, 0),
        (0, 5),
        (5, 8),
        (40, 10**15),
    ]
    assert find_gaps(intervals, "since", "until").collect() == [(8, 40)]


def test_connected_components_handle_long_chains_and_large_star_graphs(
    spark, tiny_slices
):
    nodes = random.Random(4).sample(range(-(10**12), 10**12), 420)
    chain = nodes[:200]
    star = nodes[200:400]
    pairs = list(itertools.batched(nodes[400:], 2))
    edges = [*itertools.pairwise(chain), *((star[0], leaf) for leaf in star)]
    edges += [*pairs, *pairs, (7, 7)]
    components = defaultdict(set)
    for row in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        components[row.component].add(row.node)
    assert set(map(frozenset, components.values())) == set(
        map(frozenset, [chain, star, *pairs])
    )
    assert all(component_id in members for component_id, members in components.items())


@pytest.mark.parametrize("blank", [[], [" "]])
def test_title_match_uses_shortest_token_prefix(spark, blank):
    names = ["Vale", "vale", "All City", "Ridge", "Ridge Works", *blank]
    catalog_rows = [
        {"lookup_name": name, "manufacturer": made_up.make_manufacturer(name)}
        for name in names
    ]
    expected = {
        "VALE": ("Vale", 1),
        "2019 All City Tourer": ("All City", 2),
        "Ridge Works Trail": ("Ridge", 1),
        "2019   All City": (" ", 1) if blank else ("All City", 4),
    }
    unmatched_titles = [
        "Stolen 2019 Vale",
        "2019 2020 Vale",
        "Valex",
        "All  City",
        "2019",
        None,
    ]
    expected |= dict.fromkeys(unmatched_titles, (None, None))
    reports = [made_up.report(n, title=title) for n, title in enumerate(expected)]
    matched_df = with_title_match(
        made_up.table(spark, "incidents", reports),
        deduplicate_catalog(made_up.table(spark, "manufacturer_catalog", catalog_rows)),
    )
    rows = matched_df.select(
        "title", "title_match.lookup_name", "title_match.tokens_used"
    ).collect()
    assert {title: (name, tokens_used) for title, name, tokens_used in rows} == expected


def edit_distance(a: str, b: str) -> int:
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        row = [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    previous_row[j] + (char_a != char_b),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        previous_row = row
    return previous_row[-1]


def test_spelling_suggestions_match_brute_force_search(spark, tmp_path):
    rng = random.Random(5)

    def make_random_name() -> str:
        return "".join(rng.choices("abAé🚲 ", k=rng.randrange(11)))

    catalog_names = {make_random_name() for _ in range(60)}
    input_names = [make_random_name() for _ in range(900)]
    details = [
        {"api_url": str(n), "bikes": made_up.bike(name)}
        for n, name in enumerate([*input_names, None])
    ]
    catalog_rows = [{"lookup_name": name} for name in catalog_names]
    data_dir = made_up.write_tables(
        tmp_path, bike_details=details * 2, manufacturer_catalog=catalog_rows
    )

    known_names = {name.strip().lower() for name in catalog_names}
    expected = set()
    for input_name, bike_count in Counter(
        name.strip().lower() for name in input_names
    ).items():
        distance, closest = min(
            (edit_distance(input_name, name), name) for name in known_names
        )
        if input_name and distance:
            suggestion = (closest, distance) if distance <= 2 else (None, None)
            expected.add((input_name, bike_count, *suggestion))
    rows = manufacturer_spelling_match(spark, data_dir).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
    assert {row.distance for row in rows} == {1, 2, None}
