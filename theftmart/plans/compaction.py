"""Compact the small files that incremental loads accumulate in the landing and fact tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lit,
    nullif,
    struct,
    unix_date,
)

from theftmart import sql_rules as rules
from theftmart.functions.periods import SCHEDULE_START, WINDOW_SECONDS, to_epoch
from theftmart.operators.months import UNDATED_MONTH, event_month
from theftmart.session import side_by_side
from theftmart.sources.stored import TARGET_FILE_BYTES, StoredTable
from theftmart.sources.tables import read_table
from theftmart.sources.warehouse import EXPORTED_TABLES, Warehouse


def compact_and_report(
    table: StoredTable, load_id: Column, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a table and return row, distinct ``load_id`` and file statistics per month."""
    usage_before = table.usage()
    table.compact(target_file_bytes)
    file_stats = [
        (month, *usage_before[month], num_files)
        for month, (num_files, _) in table.usage().items()
    ]
    file_stats_df = table.spark.createDataFrame(
        file_stats,
        "month INT, files_before BIGINT, bytes_before BIGINT, files_after BIGINT",
    )
    by_month = table.read().groupBy(event_month().alias("month"))
    row_stats_df = by_month.agg(
        count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        count_distinct(struct(load_id)).alias("loads"),
    )
    return row_stats_df.join(file_stats_df, "month").withColumn(
        "month", nullif("month", lit(UNDATED_MONTH))
    )


def warehouse_compaction(
    spark: SparkSession, data_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write the exported landing and fact rows split by load, compact them and report per month."""
    elapsed_seconds = col("occurred_at").cast("decimal(20)") - to_epoch(SCHEDULE_START)
    load_ids = {
        "landed_bikes": unix_date(col("time_added").cast("date")),
        "fact_bike": floor(elapsed_seconds / WINDOW_SECONDS),
    }
    warehouse = Warehouse.empty(spark)

    def write_and_compact(table_name: str) -> DataFrame:
        table = warehouse.tables[EXPORTED_TABLES[table_name]]
        table.append(
            read_table(spark, data_dir, table_name), apart_by=load_ids[table_name]
        )
        report_df = compact_and_report(table, load_ids[table_name], target_file_bytes)
        return report_df.select(lit(table_name).alias("table_name"), "*")

    landing_report_df, fact_report_df = side_by_side(
        spark,
        lambda: write_and_compact("landed_bikes"),
        lambda: write_and_compact("fact_bike"),
    )
    return landing_report_df.union(fact_report_df)


MONTHLY_CONTENTS_SQL = f"""
SELECT table_name, CASE WHEN year({rules.OCCURRED_TIMESTAMP}) BETWEEN 1900 AND 9999
                        THEN {rules.DATE_KEY} // 100 END AS month,
       count(*) AS row_count, min(id) AS min_id, max(id) AS max_id, count(DISTINCT [load]) AS loads
FROM (SELECT 'landed_bikes' AS table_name, id, occurred_at, epoch(time_added::DATE) AS load
      FROM landed_bikes
      UNION ALL
      SELECT 'fact_bike', id, occurred_at, floor((occurred_at::HUGEINT - 1514764800) / 432000)
      FROM fact_bike)
GROUP BY 1, 2"""
