"""Tests for the command-line interface."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from pathlib import Path

import pytest

from martsmith.cli import main
from martsmith.jobs import JOBS, get_job_summary
from martsmith.sources.feeds import Feeds
from tests.support import assert_rows_equal, settings, get_data_file_mtimes


@pytest.fixture
def run(spark, capsys) -> Callable[..., str]:
    def run_cli(*args: object) -> str:
        # The CLI sets the shared session's time zone to UTC, so restore it on exit.
        with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_lists_and_describes_jobs(run):
    assert set(JOBS) <= set(run("list").split())
    assert "min_orders = 3" in run("list", "product_basket_pairs")


def test_readme_lists_every_job_with_summary():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    rows = [
        f"| `{name}` | {get_job_summary(job).replace('``', '`')} |"
        for name, job in JOBS.items()
    ]
    assert [row for row in rows if row not in readme] == []


def test_stream_deduplicates_appended_files_across_compaction(
    run, spark, store, tmp_path
):
    feeds_dir = tmp_path / "feeds"

    def ingest_orders(*order_ids: str, options: Sequence[str] = ("--append",)) -> None:
        csv_path = tmp_path / "orders.csv"
        manifest_path = tmp_path / "manifest.json"
        csv_path.write_text("\n".join(["order_id", *order_ids]))
        manifest_path.write_text(
            json.dumps({"order_data": [{"path": str(csv_path), "file_format": "csv"}]})
        )
        run("land", manifest_path, "--feeds", feeds_dir, *options)
        run("run", "stream_order_dedup", "--feeds", feeds_dir, "--output", store.folder)

    ingest_orders("a", "b")
    ingest_orders("b", "c")
    assert len(get_data_file_mtimes(store["distinct_orders"])) == 2
    run("compact", "distinct_orders", "--output", store.folder)
    assert len(get_data_file_mtimes(store["distinct_orders"])) == 1
    ingest_orders("a", "d")

    landed_df = Feeds(spark, str(feeds_dir))["order_data"]
    assert_rows_equal(landed_df.select("row_no", "order_id"), enumerate("abbcad"))
    assert_rows_equal(store["distinct_orders"].read().select("order_id"), zip("abcd"))
    with pytest.raises(Exception, match="already exists"):
        ingest_orders("e", options=())
