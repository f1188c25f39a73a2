"""Compare registered queries with their reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barlake.registry import discover_queries
from barlake.sqlfiles import load_query_sql
from tests.compare import assert_matches_sql, fetch_sql_rows

QUERIES = discover_queries()
EXACT_QUERIES = [name for name, query in QUERIES.items() if load_query_sql(query)]
APPROXIMATE_QUERIES = [name for name in QUERIES if name not in EXACT_QUERIES]

# Edge-case runs disable auto-broadcast to exercise large-table plans, and use a time zone with DST.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    query = QUERIES[name]
    assert fetch_sql_rows(
        query, awkward_dir
    ), "the odd tables should give this query work"

    def check_dataset(data_dir: str) -> None:
        session = spark.newSession()
        for key, value in (
            NON_DEFAULT_SPARK_CONF.items() if data_dir == awkward_dir else ()
        ):
            session.conf.set(key, value)
        try:
            assert_matches_sql(session, query, data_dir)
        except AssertionError as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    # Planning dominates these short jobs, so check the three datasets concurrently. Streaming
    # queries run sequentially because the first one initializes the Py4J callback server.
    with ThreadPoolExecutor(1 if name.startswith("stream") else 3) as pool:
        list(pool.map(check_dataset, (sample_dir, awkward_dir, empty_dir)))


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_handles_empty_input(spark, empty_dir, name):
    expected = [(0, 0, None, None)] if name == "hit_ratio_estimate" else []
    assert [tuple(row) for row in QUERIES[name](spark, empty_dir).collect()] == expected
