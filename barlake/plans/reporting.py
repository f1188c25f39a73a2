"""What a job tells its caller and its log."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row

log = logging.getLogger(__name__)

MAX_LOGGED_REJECTS = 20
MAX_LOG_COLUMN_WIDTH = 60


class LoadError(RuntimeError):
    """A job could not read its source or write its target. The cause is chained."""


@dataclass(frozen=True)
class LoadReport:
    """The outcome of a load: how many rows it wrote, the first few, and what it turned away.

    `rejects` has at least the columns `ticker` and `reason`, and is None if nothing was screened.
    """

    rows: int
    first_rows: list[Row] = field(default_factory=list)
    rejects: DataFrame | None = None


@contextmanager
def reporting_failure(action: str) -> Iterator[None]:
    """Log and raise a failed read or write, so that a failed load never looks like a quiet one."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as failure:
        log.error("could not %s", action)
        raise LoadError(f"could not {action}") from failure


def format_rows(rows: Sequence[Row]) -> str:
    """A few rows as a table for the log. Long values, such as an error page, are shortened."""
    table = pd.DataFrame([row.asDict() for row in rows], dtype=object)
    return table.to_string(index=False, max_colwidth=MAX_LOG_COLUMN_WIDTH)


def log_rejects(rejects: DataFrame) -> None:
    """Count the rejects in the log and name the first. The report holds all of them."""
    first = rejects.take(MAX_LOGGED_REJECTS)
    if first:
        count = len(first) if len(first) < MAX_LOGGED_REJECTS else rejects.count()
        log.warning("rejected %d, among them:\n%s", count, format_rows(first))
