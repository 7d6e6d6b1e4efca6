"""Run the warehouse's jobs from the command line: ``python -m theftmart --help``."""

import argparse
import importlib
import inspect
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from theftmart.functions.periods import SCHEDULE_START, WINDOW_DAYS, Period, to_epoch
from theftmart.operators.schedule import scheduled_period
from theftmart.plans import (
    edits,
    landing,
    loads,
    publishing,
    quarantine,
    repairs,
    setup,
    star,
)
from theftmart.plans.database_copy import STAR_TABLES, copy_tables
from theftmart.plans.lookup_refresh import StoredLookups
from theftmart.schemas import INCIDENTS
from theftmart.session import build_session
from theftmart.sources.database import Database
from theftmart.sources.feed import read_page_files, read_page_lines
from theftmart.sources.scratch import remove_all_scratch_folders
from theftmart.sources.stored import TARGET_FILE_BYTES
from theftmart.sources.tables import read_table
from theftmart.sources.warehouse import EXPORTED_TABLES, Warehouse, read_export
from theftmart.sql import routines
from theftmart.streaming.loads import keep_loading
from theftmart.streaming.running import start

PASSWORD_ENV_VAR = "THEFTMART_DATABASE_PASSWORD"
_QUERY_PACKAGES = ("analytics", "audits", "models", "plans", "sql", "streaming")
_MAX_DISPLAY_ROWS = 40


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The library's public functions that take a session and a data folder, by name."""
    found = {}
    for package in (
        importlib.import_module(f"theftmart.{name}") for name in _QUERY_PACKAGES
    ):
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            module = importlib.import_module(info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public = function.__module__ == info.name and not name.startswith(
                    "_"
                )
                if is_public and inspect.getfullargspec(function).args[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    found[name] = function
    return found


class Commands:
    """One method per command. The first line of its docstring is the command's help."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse).initialise()

    @cached_property
    def lookups(self) -> StoredLookups:
        return StoredLookups(self.spark, self.options.data, self.options.warehouse)

    def init(self) -> None:
        """Create the warehouse, and optionally take over an export."""
        warehouse = self.warehouse
        if self.options.export:
            warehouse.take_over(read_export(self.spark, self.options.export))

    def load(self) -> None:
        """Load one run's window from the feed into the star."""
        options = self.options
        window = Period.of_run(options.run_time, options.days_back, options.time_delta)
        rules = {"strict": options.strict, "include_late": options.late}
        if not options.raw:
            loads.load_window(*self._feed(), window, **rules)
            return
        pages, lookups = loads.read_raw_feed(self.spark, folder=options.data)
        if not loads.load_pages(self.warehouse, pages, lookups, window, **rules):
            raise SystemExit(
                "Some pages are unreadable, so the high-water mark has not moved."
            )

    def backfill(self) -> None:
        """Load all five-day windows between two runs in one pass."""
        period = scheduled_period(self.options.first_run, self.options.last_run)
        loads.backfill(*self._feed(), period)

    def reload_gaps(self) -> None:
        """Load the windows that the ledger shows were missed."""
        loads.reload_gaps(*self._feed())

    def land_recent(self) -> None:
        """Land the last days' reports without touching the star."""
        as_of = self.options.as_of or datetime.now(UTC)
        landing.land_recent(*self._feed(), as_of, self.options.days_back)

    def land_pages(self) -> None:
        """Land reports from a folder of raw JSON feed pages."""
        read = read_page_lines if self.options.json_lines else read_page_files
        pages = read(self.spark, self.options.pages)
        landing.land_pages(self.warehouse, pages, self.lookups.current())

    def stream(self) -> None:
        """Keep loading the Parquet files of reports that arrive in a folder."""
        arriving = self.spark.readStream.schema(INCIDENTS).parquet(self.options.inbox)
        job = keep_loading(arriving, self.warehouse, self.lookups.current, record=True)
        checkpoint = (self.warehouse.root / "_stream").path
        start(self.spark, job, checkpoint, self.options.every).awaitTermination()

    def load_clean(self) -> None:
        """Publish pending windows up to the first that breaks a rule of the star."""
        self._deliver(publishing.load_clean_windows(self.warehouse))

    def load_late(self) -> None:
        """Publish the landed thefts that the high-water mark has passed."""
        star.load_late(self.warehouse)

    def refresh_lookups(self) -> None:
        """Merge lookup responses, and land the reports that were waiting for them."""
        responses = read_table(self.spark, self.options.data, "lookup_responses")
        self.lookups.merge_details(responses)
        self.lookups.merge_catalog(responses)
        for retry in (quarantine.retry_rejected, quarantine.retry_rejected_raw):
            retry(self.warehouse, self.lookups.current())

    def apply_edits(self) -> None:
        """Carry later edits of description and address into landed and published thefts."""
        warehouse, reports, lookups = self._feed()
        edits.apply_edits(warehouse, reports, lookups.areas)

    def extend_calendar(self) -> None:
        """Add the days that landed thefts need, and publish those thefts."""
        setup.extend_calendar(self.warehouse)
        quarantine.retry_unloadable(self.warehouse)

    def repair(self) -> None:
        """Remove doubled facts and mend keys that point nowhere."""
        repairs.remove_duplicate_facts(self.warehouse)
        repairs.repair_keys(self.warehouse)

    def compact(self) -> None:
        """Merge small files, and print the folders that no table reads any more."""
        for table in self.warehouse.tables.values():
            table.compact(self.options.file_bytes)
            for folder in table.superseded():
                print(folder.path)

    def export(self) -> None:
        """Write the landing table, ledger and star to a data folder."""
        for name, table in EXPORTED_TABLES.items():
            self.warehouse.tables[table].read().write.parquet(
                f"{self.options.to}/{name}.parquet"
            )

    def copy_to_database(self) -> None:
        """Replace the star's tables in a relational database."""
        login = {
            "user": self.options.user,
            "password": os.environ.get(PASSWORD_ENV_VAR),
        }
        database = Database(
            self.options.url, {key: text for key, text in login.items() if text}
        )
        names = (*STAR_TABLES, "dim_date")
        tables = {name: self.warehouse.tables[f"prod.{name}"].read() for name in names}
        copy_tables(self.spark, tables, database)

    def sql(self) -> None:
        """Run a SQL query on the warehouse's tables and functions."""
        self.warehouse.register()
        routines.register_date_key(self.spark)
        routines.register_calendar(self.spark)
        routines.register_high_water_mark(self.spark)
        self._deliver(self.spark.sql(self.options.statement))

    def query(self) -> None:
        """Run a named report, audit, model or trial load on a data folder."""
        self._deliver(find_queries()[self.options.name](self.spark, self.options.data))

    def _feed(self) -> tuple:
        reports = read_table(self.spark, self.options.data, "incidents")
        return self.warehouse, reports, self.lookups.current()

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(_MAX_DISPLAY_ROWS, truncate=False)


def zoned_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    to_epoch(time)
    return time


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "theftmart", description="A warehouse of bicycle thefts."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        method: Callable,
        *,
        warehouse: bool = True,
        data: bool = False,
        output: bool = False,
    ) -> Callable:
        name = method.__name__.replace("_", "-")
        summary = inspect.getdoc(method).splitlines()[0]
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(method=method)
        if warehouse:
            sub.add_argument(
                "--warehouse", required=True, help="the warehouse's root folder"
            )
        if data:
            sub.add_argument("--data", required=True, help="the folder of input tables")
        if output:
            sub.add_argument(
                "--output", help="a new Parquet folder; without it, rows are printed"
            )
        return sub.add_argument

    command(Commands.init)("--export", help="a data folder with tables to take over")

    option = command(Commands.load, data=True)
    option(
        "--run-time", type=zoned_time, required=True, help="like 2021-07-04T00:00:00Z"
    )
    option(
        "--days-back",
        type=int,
        default=WINDOW_DAYS,
        help="days from the window's start",
    )
    option(
        "--time-delta",
        type=int,
        default=WINDOW_DAYS,
        help="the window's length in days",
    )
    option("--raw", action="store_true", help="read feed_pages and lookup_responses")
    option(
        "--strict",
        action="store_true",
        help="fail on a row that breaks a rule of the star",
    )
    option(
        "--late",
        action="store_true",
        help="also publish the window's rows behind the mark",
    )

    option = command(Commands.backfill, data=True)
    option("--first-run", type=zoned_time, default=SCHEDULE_START)
    option("--last-run", type=zoned_time, required=True)

    option = command(Commands.land_recent, data=True)
    option("--as-of", type=zoned_time, help="now, by default")
    option("--days-back", type=int, default=landing.RECENT_DAYS)

    option = command(Commands.land_pages, data=True)
    option(
        "--pages", required=True, help="a folder with one numbered file per response"
    )
    option(
        "--json-lines",
        action="store_true",
        help="each line has page_id, fetched_at and body",
    )

    option = command(Commands.stream, data=True)
    option("--inbox", required=True, help="the folder to watch")
    option(
        "--every", help="like '1 minute'; without it, stop when all files are loaded"
    )

    command(Commands.reload_gaps, data=True)
    command(Commands.refresh_lookups, data=True)
    command(Commands.apply_edits, data=True)
    command(Commands.compact)(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="the target size"
    )
    command(Commands.load_clean, output=True)
    for method in (Commands.load_late, Commands.extend_calendar, Commands.repair):
        command(method)
    command(Commands.export)("--to", required=True, help="the data folder to write to")

    option = command(Commands.copy_to_database)
    option("--url", required=True, help="a JDBC URL")
    option("--user", help=f"the password is read from ${PASSWORD_ENV_VAR}")

    command(Commands.sql, output=True)("statement")
    option = command(Commands.query, warehouse=False, data=True, output=True)
    option(
        "name",
        choices=sorted(find_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    spark = build_session()
    try:
        options.method(Commands(spark, options))
    finally:
        remove_all_scratch_folders(spark)
