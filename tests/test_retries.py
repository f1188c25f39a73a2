"""Tests for writes whose tasks fail midway and are retried, as happens on executor loss."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from barlake.schemas import BARS
from barlake.storage.lake import read_lake
from barlake.storage.partitioned import append_nonempty_rows, replace_partitions
from tests.builders import bar, table
from tests.compare import assert_rows

NUM_TASKS = 3
ROWS = [
    bar(ticker, f"2024-05-{day:02}", float(day))
    for ticker in "AB"
    for day in range(1, 31)
]


@pytest.fixture
def steady(spark):
    return table(spark, BARS, ROWS)


@pytest.fixture
def dying_once(steady, tmp_path):
    """Yield the `steady` bars, with each task failing its first attempt after emitting its rows."""
    failures_dir = tmp_path / "deaths"
    failures_dir.mkdir()

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            Path(failures_dir, str(task_context.taskAttemptId())).touch()
            raise OSError("made up for the test")

    yield steady.repartition(NUM_TASKS, "date").mapInArrow(fail_first_attempt, BARS)
    assert len(list(failures_dir.iterdir())) == NUM_TASKS


@pytest.mark.parametrize("few_partitions", [True, False])
def test_append_writes_and_counts_each_row_once(
    spark, steady, dying_once, folder, few_partitions
):
    count = append_nonempty_rows(
        dying_once, folder("lake"), "ticker", few_partitions=few_partitions
    )
    assert count == len(ROWS)
    assert_rows(read_lake(spark, folder("lake")), steady)


def test_partition_overwrite_writes_and_counts_each_row_once(
    spark, steady, dying_once, folder
):
    append_nonempty_rows(steady.withColumn("close", lit(0.0)), folder("lake"), "ticker")
    assert replace_partitions(dying_once, folder("lake")) == len(ROWS)
    assert_rows(read_lake(spark, folder("lake")), steady)
