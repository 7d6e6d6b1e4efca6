"""Small helpers shared by the tests."""

from contextlib import contextmanager

import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from tests import made_up
from theftmart.streaming.running import start


def evaluate(
    spark: SparkSession, data_type: str, values: list, expression: Column
) -> list:
    """Evaluate the expression for each input value, exposed as the column ``value``."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect and sort the given columns: scalars for one column, tuples for several."""
    values = [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]
    try:
        return sorted(values)
    except TypeError:
        return sorted(values, key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def failing_after(target: object, method: str):
    """Expect the block to end in a made-up failure right after the method has done its work."""
    original = getattr(target, method)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise OSError("made-up failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(target, method, call_then_fail)
        yield


class BatchInputDirectory:
    """A streaming file source directory that a test appends to one batch at a time."""

    def __init__(self, spark, folder, table_name: str):
        self._spark, self._table = spark, table_name
        self._path = folder / table_name
        self._checkpoint = str(folder / "checkpoint")
        self._path.mkdir()
        self.stream = spark.readStream.schema(made_up.TABLES[table_name]).parquet(
            str(self._path)
        )

    def add(self, *rows: dict) -> None:
        made_up.table(self._spark, self._table, list(rows)).write.parquet(
            str(self._path), "append"
        )

    def work_off(self, job):
        query = start(self._spark, job, self._checkpoint)
        query.awaitTermination()
        return query
