"""Audit raw lookup responses and find pending lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, max_by, when

from theftmart import sql_rules as rules
from theftmart.operators.joins import filter_new_rows
from theftmart.operators.scope import filter_in_scope
from theftmart.sources.lookups import (
    BIKE_RESPONSE,
    MANUFACTURER_RESPONSE,
    ResponseKind,
    decode_responses,
)
from theftmart.sources.tables import read_table, read_tables


def _flatten_responses(responses: DataFrame, kind: ResponseKind) -> DataFrame:
    decoded = decode_responses(responses, kind)
    cleaned = decoded.withColumn(
        kind.payload, when(isnull("problem"), col(kind.payload))
    )
    return cleaned.select("response_id", "request", "problem", f"{kind.payload}.*")


def _build_flattened_responses_sql(kind: ResponseKind, typed_responses: str) -> str:
    return f"""
    WITH {rules.RESPONSES_CTE}
    SELECT response_id, r.request,
           CASE WHEN a.status IS NULL THEN 'bad_status' WHEN answer IS NULL THEN 'not_json'
                WHEN json_type(answer, '$.{kind.payload}') IS DISTINCT FROM 'OBJECT'
                THEN 'no_object' WHEN usable IS NULL THEN 'missing_key' END AS problem,
           {", ".join(f"t.{name}" for name in kind.schema.names)}
    FROM lookup_responses r LEFT JOIN answered a USING (response_id)
    LEFT JOIN (FROM {typed_responses} WHERE usable) t USING (response_id)
    WHERE r.kind = '{kind.name}'"""


def bike_detail_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten bike detail responses into typed columns, flagging invalid ones in ``problem``."""
    return _flatten_responses(
        read_table(spark, data_dir, "lookup_responses"), BIKE_RESPONSE
    )


FLATTENED_DETAILS_SQL = _build_flattened_responses_sql(BIKE_RESPONSE, "bike_responses")


def manufacturer_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten manufacturer responses into typed columns, flagging invalid ones in ``problem``."""
    return _flatten_responses(
        read_table(spark, data_dir, "lookup_responses"), MANUFACTURER_RESPONSE
    )


FLATTENED_MANUFACTURERS_SQL = _build_flattened_responses_sql(
    MANUFACTURER_RESPONSE, "maker_responses"
)


def find_missing_details(
    reports: DataFrame, details: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return theft report URLs missing from ``details``, with report and fetch attempt counts."""
    urls = filter_in_scope(reports).select("source.api_url").dropna()
    report_counts = urls.groupBy("api_url").agg(count("*").alias("reports"))
    bike_responses = responses.filter(col("kind") == BIKE_RESPONSE.name)
    attempts = bike_responses.groupBy(col("request").alias("api_url")).agg(
        count("*").alias("attempts"),
        max_by("status", "response_id").alias("last_status"),
    )
    missing = filter_new_rows(report_counts, details, ["api_url"])
    return missing.join(attempts, "api_url", "left").fillna({"attempts": 0})


def detail_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bike details to fetch next, deduplicated by URL."""
    table_names = ("incidents", "bike_details", "lookup_responses")
    return find_missing_details(*read_tables(spark, data_dir, *table_names))


MISSING_DETAILS_SQL = f"""
SELECT url AS api_url, reports, count(response_id) AS attempts,
       arg_max_null(status, response_id) AS last_status
FROM (SELECT source.api_url AS url, count(*) AS reports
      FROM incidents ANTI JOIN bike_details d ON d.api_url = source.api_url
      WHERE {rules.IN_SCOPE} AND url IS NOT NULL GROUP BY 1)
LEFT JOIN (FROM lookup_responses WHERE kind = 'bike') ON request = url
GROUP BY ALL"""
