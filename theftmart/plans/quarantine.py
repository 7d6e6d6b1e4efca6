"""Report why rows were quarantined, and reprocess them once the cause is resolved."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from theftmart import sql_rules as rules
from theftmart.functions.text import normalise
from theftmart.operators.constraints import filter_loadable, with_violation
from theftmart.operators.enrich import ARRIVAL_COLUMNS, REJECT_REASONS, screen_reports
from theftmart.operators.joins import filter_new_rows, lookup_anti_join
from theftmart.operators.scope import first_reports, filter_in_scope
from theftmart.plans import star
from theftmart.plans.landing import (
    PAGE_ARRIVAL,
    append_new_thefts,
    land_reports,
    screen_raw_reports,
)
from theftmart.plans.lookup_refresh import StoredLookups
from theftmart.plans.setup import extend_calendar
from theftmart.schemas import THEFT_KEY
from theftmart.sources.lookups import (
    HTTP_OK,
    MANUFACTURER_RESPONSE,
    Lookups,
    decode_responses,
)
from theftmart.sources.scratch import materialize, materialized
from theftmart.sources.stored import StoredTable
from theftmart.sources.tables import read_tables
from theftmart.sources.warehouse import Warehouse


def triage_reports(
    reports: DataFrame, lookups: Lookups, landed: DataFrame, quarantine: StoredTable
) -> DataFrame:
    """Return the outcome a load would give each theft report, without landing any.

    Rejected reports, including duplicates, are written in full to ``quarantine``. The result
    has exactly one row per theft report, whether rejected or accepted.
    """
    screened = screen_reports(filter_in_scope(reports), lookups).select(
        quarantine.schema.names
    )
    with materialized(screened, "screened-reports") as checked:
        new_reports = filter_new_rows(
            first_reports(checked.filter("reason IS NULL")), landed, THEFT_KEY
        )
        accepted = materialize(new_reports.select("arrival_no"), "accepted-reports")
        dropped = checked.join(accepted, "arrival_no", "left_anti")
        quarantine.replace(dropped.fillna({"reason": "duplicate"}))
    rejected = quarantine.read().select("arrival_no", col("reason").alias("outcome"))
    return rejected.union(accepted.withColumn("outcome", lit("accepted")))


def report_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each theft report's outcome: ``accepted`` or its rejection reason."""
    reports, landed = read_tables(spark, data_dir, "incidents", "landed_bikes")
    quarantine = Warehouse.empty(spark).rejected_reports
    return triage_reports(reports, Lookups.read(spark, data_dir), landed, quarantine)


REPORT_OUTCOMES_SQL = f"""
WITH {rules.build_landing_query("true")}
SELECT arrival_no,
       coalesce(reason, if(arrival_no IN (SELECT arrival_no FROM newly_landed),
                           'accepted', 'duplicate')) AS outcome
FROM screened"""


def find_new_manufacturers(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the latest manufacturer with a non-null name for each key not in the catalog."""
    successful = responses.filter(col("status") == HTTP_OK)
    keyed = successful.withColumn("lookup_key", normalise("request"))
    unmatched = lookup_anti_join(
        keyed, catalog, ["lookup_key"], spread_by=["response_id"]
    )
    decoded = decode_responses(unmatched, MANUFACTURER_RESPONSE)
    named = decoded.filter("manufacturer.name IS NOT NULL")
    latest = max_by("manufacturer", "response_id").alias("manufacturer")
    manufacturers = materialize(
        named.groupBy("lookup_key").agg(latest), "newer-manufacturers"
    )
    return manufacturers.withColumn("problem", lit(None).cast("string"))


def retry_rejected(
    warehouse: Warehouse,
    lookups: Lookups,
    reasons: Iterable[str] = tuple(REJECT_REASONS),
) -> DataFrame:
    """Revalidate quarantined reports against updated lookups; land and return those now valid.

    Reports are removed from quarantine only after landing. A report that fails a different check
    stays with its new reason. A recovered report is a duplicate if its theft has since landed.
    """
    validate = partial(screen_reports, lookups=lookups)
    return _retry_quarantined(
        warehouse.rejected_reports,
        validate,
        ARRIVAL_COLUMNS,
        warehouse.landing,
        reasons,
    )


def retry_rejected_raw(
    warehouse: Warehouse,
    lookups: Lookups,
    reasons: Iterable[str] = tuple(REJECT_REASONS),
) -> DataFrame:
    """Like :func:`retry_rejected`, for reports ingested from raw pages."""
    validate = partial(screen_raw_reports, lookups=lookups)
    return _retry_quarantined(
        warehouse.rejected_raw_reports,
        validate,
        PAGE_ARRIVAL,
        warehouse.landing,
        reasons,
    )


def _retry_quarantined(
    quarantine: StoredTable,
    validate: Callable[[DataFrame], DataFrame],
    arrival_columns: Sequence[str],
    landing: StoredTable,
    reasons: Iterable[str],
) -> DataFrame:
    quarantined = quarantine.read()
    should_retry = col("reason").isin(*reasons)
    retried = materialize(
        validate(quarantined.filter(should_retry).drop("reason")), "retried"
    )
    recovered = retried.filter("reason IS NULL")
    if not retried.isEmpty():
        append_new_thefts(recovered, arrival_columns, landing)
        unresolved = retried.filter("reason IS NOT NULL").select(quarantined.columns)
        quarantine.replace(quarantined.filter(~should_retry).union(unresolved))
    return recovered


def quarantine_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the full feed, retry unknown-manufacturer rejects, and return the recovered thefts."""
    warehouse = Warehouse.branch(spark, data_dir, "landed_bikes")
    reports, responses = read_tables(spark, data_dir, "incidents", "lookup_responses")
    lookups = Lookups.read(spark, data_dir)
    land_reports(warehouse, reports, lookups)
    updated_lookups = replace(
        lookups, makers=find_new_manufacturers(responses, lookups.makers)
    )
    return _retry_and_get_recovered(warehouse, updated_lookups, "unknown_manufacturer")


RECOVERED_THEFTS_SQL = f"""
WITH {rules.build_landing_query("true")}, {rules.RESPONSES_CTE}, newer AS (
    SELECT {rules.normalise_text("request")} AS asked, arg_max(name, response_id) AS name
    FROM maker_responses WHERE name IS NOT NULL GROUP BY 1)
SELECT title, occurred_at, arrival_no, newer.name AS manufacturer_name
FROM (SELECT * FROM screened ANTI JOIN landing USING (title, occurred_at))
JOIN newer ON asked = {rules.normalise_text("given_manufacturer")}
WHERE reason = 'unknown_manufacturer' AND lookup_key IS NULL AND address_postal IS NOT NULL
  AND title IS NOT NULL AND occurred_at IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title, occurred_at ORDER BY arrival_no) = 1"""


def missing_detail_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the full feed, merge newer bike detail responses, and return the recovered thefts."""
    warehouse = Warehouse.branch(spark, data_dir, "landed_bikes")
    reports, responses = read_tables(spark, data_dir, "incidents", "lookup_responses")
    lookups = StoredLookups(spark, data_dir, warehouse.root.path)
    land_reports(warehouse, reports, lookups.current())
    lookups.merge_details(responses)
    return _retry_and_get_recovered(warehouse, lookups.current(), "missing_key")


THEFTS_WITH_LATER_DETAILS_SQL = f"""
WITH {rules.build_landing_query("true")}, {rules.RESPONSES_CTE}, later AS (
    FROM bike_responses WHERE usable
    QUALIFY response_id = max(response_id) OVER (PARTITION BY request))
SELECT title, occurred_at, arrival_no, m.manufacturer.name AS manufacturer_name
FROM (SELECT * FROM screened ANTI JOIN landing USING (title, occurred_at))
JOIN later ON request = source.api_url
JOIN makers m ON m.lookup_key = {rules.normalise_text("later.manufacturer_name")}
WHERE reason = 'missing_key' AND len(frame_colors) = list_count(frame_colors)
  AND m.manufacturer.name IS NOT NULL AND address_postal IS NOT NULL
  AND title IS NOT NULL AND occurred_at IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title, occurred_at ORDER BY arrival_no) = 1"""


def _retry_and_get_recovered(
    warehouse: Warehouse, lookups: Lookups, reason: str
) -> DataFrame:
    last_id = warehouse.landing.last_id()
    recovered = retry_rejected(warehouse, lookups, [reason])
    landed = warehouse.landing.read().filter(col("id") > last_id)
    joined = landed.join(first_reports(recovered), THEFT_KEY)
    return joined.select(*THEFT_KEY, "arrival_no", "manufacturer_name")


def retry_unloadable(warehouse: Warehouse) -> None:
    """Publish quarantined landed rows that now meet all constraints, then unquarantine them."""
    quarantined = warehouse.unloadable.read()
    calendar = warehouse.calendar_period()
    star.load_star(warehouse, filter_loadable(quarantined, calendar), strict=True)
    warehouse.unloadable.replace(
        with_violation(quarantined, calendar).filter("violation IS NOT NULL")
    )


def unloadable_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending rows, extend the calendar, and return the facts recovered on retry."""
    warehouse = Warehouse.branch(spark, data_dir).initialise()
    star.load_star(warehouse, star.get_pending_rows(warehouse))
    last_id = warehouse.facts.last_id()
    extend_calendar(warehouse)
    retry_unloadable(warehouse)
    new_facts = warehouse.with_names(warehouse.facts.read().filter(col("id") > last_id))
    return new_facts.select(*THEFT_KEY, "date_key", "manufacturer_name", "postal")


FACTS_BEYOND_THE_CALENDAR_SQL = f"""
SELECT title, occurred_at, {rules.DATE_KEY} AS date_key, manufacturer_name, address_postal AS postal
FROM ({rules.PENDING}) ANTI JOIN fact_bike USING (title, occurred_at)
WHERE occurred_at >= 1640995200 AND occurred_at < 4102444800 AND {rules.WITHIN_LENGTH_LIMITS}"""
