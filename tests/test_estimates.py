"""Check that approximate aggregations stay within their documented error bounds."""

import pytest

from tests import made_up
from tests.compare import fetch_sql_rows
from theftmart import sql_rules as rules
from theftmart.analytics.estimates import approx_distinct_bikes, approx_frequent_models
from theftmart.audits.schedule import approx_delay_quantiles


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, tmp_path) -> str:
    data_dirs = {"large": f"{data_root}/sf0.1", "awkward": awkward_dir}
    return data_dirs.get(request.param) or made_up.write_tables(tmp_path)


def test_approx_distinct_bikes_within_error_bounds(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT period, count(*), count(DISTINCT source.api_url)
            FROM incidents, unnest([strftime({rules.OCCURRED_TIMESTAMP}, '%Y-%m'),
                                    strftime({rules.OCCURRED_TIMESTAMP}, '%Y'), 'all']) AS periods(period)
            WHERE {rules.IS_THEFT} AND {rules.IN_CALENDAR} AND source.api_url IS NOT NULL
            GROUP BY 1 ORDER BY 1""",
    )
    estimates = sorted(approx_distinct_bikes(spark, data_dir).collect())
    assert estimates == [
        (*row[:2], pytest.approx(row[2], rel=0.05, abs=2)) for row in exact
    ]


def test_approx_frequent_models_within_error_bounds(spark, data_dir):
    counts = fetch_sql_rows(
        data_dir,
        f"""SELECT manufacturer_name, {rules.normalise_text("model")} AS name, count(*)
            FROM landed_bikes WHERE name <> '' GROUP BY ALL""",
    )
    exact = {(manufacturer, model): count for manufacturer, model, count in counts}
    total = sum(exact.values())
    estimates = {
        row[:2]: row for row in approx_frequent_models(spark, data_dir).collect()
    }
    assert {item for item, count in exact.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for item, row in estimates.items():
        assert row.total == total and exact[item] >= 0.003 * total
        assert abs(row.thefts_estimate - exact[item]) <= 0.001 * total


def test_approx_delay_quantiles_within_error_bounds(spark, data_dir):
    query = """SELECT lower(type), list_sort(list(updated_at - occurred_at)) FROM incidents
                   WHERE occurred_at BETWEEN 0 AND updated_at GROUP BY 1"""
    exact = dict(fetch_sql_rows(data_dir, query))
    estimates = approx_delay_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == {
        (report_type, p) for report_type in exact for p in (50, 90, 95, 99)
    }
    for report_type, percentile, report_count, delay in estimates:
        ranks = [
            rank
            for rank, value in enumerate(exact[report_type], start=1)
            if value == delay
        ]
        assert report_count == len(exact[report_type])
        assert (
            min(abs(rank - report_count * percentile / 100) for rank in ranks)
            <= 0.005 * report_count + 1
        )
