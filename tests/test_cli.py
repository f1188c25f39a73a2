import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

import barlake
from barlake.cli import main
from barlake.operators.versions import newest_bars
from barlake.schemas import SYMBOL_CHANGES
from barlake.sources.replies import UNADJUSTED_LABELS
from barlake.storage.lake import read_lake
from tests.compare import assert_rows


def made_up_download(symbol, start, end):
    return pd.DataFrame(dict.fromkeys(UNADJUSTED_LABELS, 1.0), index=[end])


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a CLI runner that expands @name to an input table path and %name to a temp path."""

    def expand_arg(arg: str) -> str:
        if arg.startswith("@"):
            return f"{awkward_dir}/{arg[1:]}.parquet"
        return str(tmp_path / arg[1:]) if arg.startswith("%") else arg

    return lambda line: main([expand_arg(arg) for arg in line.split()])


@pytest.mark.parametrize(
    "line",
    [
        "ingest-replies --watchlist @watchlists --replies @provider_replies --quarantine %rejects",
        f"ingest-provider --symbols A B --provider {__name__}:made_up_download --as-of 2024-05-31",
        f"ingest-groups --symbols A B --provider {__name__}:made_up_download --as-of 2024-05-31 "
        "--group-size 2 --connections 1 --calls-per-second 50 --retries 1",
        "ingest-wide --symbols ZUQA YBRO --source @wide_frames --quarantine %rejects",
        "ingest-symbol --symbol A --source @bar_history",
        "ingest-bars --watchlist @watchlists --as-of 2024-05-31 --source @bar_history",
        "ingest-trades --symbols ZUQA --as-of 2024-05-31 --trades @ticks",
        "backfill --symbols ZUQA --runs @load_runs --landed @landed_bars --history @bar_history",
        "validate --history @bar_history --quarantine %quarantine",
        "screen-trades --trades @ticks --quarantine %quarantine",
        "risk-factors --history @bar_history --output %loadings",
        "daily-refresh --landing @landed_* --checkpoint %checkpoint",
        "stream-upsert --landing @landed_* --checkpoint %checkpoint --files-per-batch 1",
        "stream-replies --landing @provider_* --checkpoint %checkpoint --quarantine %bad",
        "stream-bars --landing @tick* --checkpoint %checkpoint",
        "stream-last-trade --landing @tick* --checkpoint %checkpoint",
        "stream-alerts --landing @tick* --checkpoint %checkpoint --watchlist @watchlists "
        "--history @bar_history --actions @corporate_actions",
    ],
    ids=lambda line: line.split()[0],
)
def test_jobs_write_rows_to_target(spark, run, folder, line):
    assert run(f"{line} --target %target") == 0
    assert not spark.read.parquet(folder("target")).isEmpty()


def test_ingest_maintain_and_publish_lake_end_to_end(spark, run, folder):
    date_args = "--start 2024-05-01 --end 2024-05-31"
    for line in (
        "ingest-wide --symbols ZUQA QEVU --source @wide_frames --target %lake",
        "ingest-wide --symbols ZUQA --source @wide_frames --target %lake",
        "profile-symbols --source @bar_history --output %profile",
        "ingest-bars --watchlist @watchlists --as-of 2024-05-31 --source @bar_history "
        "--profile %profile --target %lake",
        "unify-volume --lake %lake",
        f"reload-splits --lake %lake --actions @corporate_actions --history @bar_history {date_args}",
        "refile --lake %lake --changes @symbol_changes",
        "compact --lake %lake --spare-files 1",
        "compact --lake %lake",
        "upsert --lake %lake --landed @landed_bars --target %prices",
        "publish --lake %lake --database command_line",
        "register --lake %lake --database command_line --table in_place",
    ):
        assert run(line) == 0
    for table_name in ("daily_prices", "in_place"):
        published = spark.table(f"command_line.{table_name}")
        assert published.count() == read_lake(spark, folder("lake")).count() > 0


def test_ingest_provider_resolves_symbol_changes_as_of_date(spark, run, folder):
    changes = [(1, "A", "Z", date(2024, 5, 31)), (2, "B", "NOT_YET", date(2024, 6, 1))]
    spark.createDataFrame(changes, SYMBOL_CHANGES).write.parquet(folder("changes"))
    line = f"ingest-provider --symbols A B Z --provider {__name__}:made_up_download --adjusted"
    assert run(f"{line} --changes %changes --as-of 2024-05-31 --target %lake") == 0
    assert_rows(read_lake(spark, folder("lake")).select("ticker"), [("B",), ("Z",)])


def test_warehouse_load_accepts_literal_rows(spark, run, caplog):
    assert (
        run(
            'warehouse-load --rows [["Ada",4200]] --columns name salary --database typed'
        )
        == 0
    )
    assert spark.table("typed.employees").dtypes == [
        ("name", "string"),
        ("salary", "bigint"),
    ]
    assert "without a metastore" in caplog.text


def test_load_below_min_row_ratio_fails_without_publishing(spark, run):
    line = (
        "warehouse-load --columns number --database guarded --keep-at-least 0.9 --rows"
    )
    assert [run(f"{line} {rows}") for rows in ("[[1],[2]]", "[[3]]")] == [0, 1]
    assert_rows(spark.table("guarded.employees"), [(1,), (2,)])


def test_newest_bars_returns_latest_versions_after_refresh(
    spark, run, awkward_dir, folder
):
    line = "daily-refresh --landing @landed_* --checkpoint %checkpoint --tail-batches 2"
    assert run(f"{line} --spare-files 4 --target %lake") == 0
    assert run("newest-bars --lake %lake --output %newest") == 0
    landed_bars = spark.read.parquet(f"{awkward_dir}/landed_bars.parquet")
    assert_rows(spark.read.parquet(folder("newest")), newest_bars(landed_bars))


def test_query_prints_or_writes_results(spark, run, awkward_dir, folder, capsys):
    assert run(f"query --name hit_ratio --data {awkward_dir}") == 0
    assert "samples" in capsys.readouterr().out
    assert run(f"query --name hit_ratio --data {awkward_dir} --output %result") == 0
    assert spark.read.parquet(folder("result")).count() == 1


@pytest.mark.parametrize("source", ["%absent", "@staff"])
def test_job_fails_on_missing_source_or_schema_mismatch(run, folder, source):
    line = (
        f"ingest-trades --symbols A --as-of 2024-05-31 --trades {source} --target %lake"
    )
    assert run(line) == 1
    assert not os.path.exists(folder("lake"))


def test_publish_fails_on_nonexistent_lake_path(spark, run):
    assert run("publish --lake %absent --database mistyped") == 1
    assert not spark.catalog.databaseExists("mistyped")


def test_package_runs_as_main_module():
    root = Path(barlake.__file__).parent.parent
    output = subprocess.check_output(
        [sys.executable, "-m", "barlake", "list"], cwd=root, text=True
    )
    assert "daily_returns" in output


def test_initial_change_feed_read_returns_all_latest_bars(
    spark, run, awkward_dir, folder
):
    assert (
        run("daily-refresh --landing @landed_* --checkpoint %checkpoint --target %lake")
        == 0
    )
    assert run("changed-bars --lake %lake --after-batch -1 --output %changes") == 0
    expected = newest_bars(spark.read.parquet(f"{awkward_dir}/landed_bars.parquet"))
    assert_rows(
        spark.read.parquet(folder("changes")).select(*expected.columns), expected
    )
    assert run("changed-bars --lake %lake --after-batch 0 --until-batch 5") == 1
