"""Streaming results match batch results regardless of micro-batch boundaries or crash points."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from martsmith.plans.mart import orders_sql
from martsmith.star.lines import LINE_ITEM_FEEDS
from martsmith.streaming import matching, order_streams, streams_sql, totals
from tests.awkward import generate_edge_case_feeds
from tests.plain_intake import delivered_orders
from tests.support import (
    assert_rows_equal,
    crash_at_commit,
    create_feed_table,
    run_sql,
    get_data_file_mtimes,
)

# Each case is (job, streamed feeds, table whose commits trigger a crash, expected-result SQL).
STREAMS = [
    (
        order_streams.stream_order_file_intake,
        ["feed_files"],
        "streamed_order_records",
        None,
    ),
    (
        order_streams.stream_order_dedup,
        ["order_data"],
        "distinct_orders",
        streams_sql.STREAM_ORDER_DEDUP_SQL,
    ),
    (
        order_streams.stream_transaction_fact,
        ["order_data"],
        "streamed_fact",
        orders_sql.TRANSACTION_FACT_SQL,
    ),
    (
        totals.stream_weekly_billed_revenue,
        ["line_item_prices"],
        "weekly_billed_revenue",
        streams_sql.STREAM_WEEKLY_BILLED_REVENUE_SQL,
    ),
    (
        totals.stream_daily_order_arrivals,
        ["order_data"],
        "daily_order_arrivals",
        streams_sql.STREAM_DAILY_ORDER_ARRIVALS_SQL,
    ),
    (
        totals.stream_merchant_upsert,
        ["merchant_data"],
        "current_merchants",
        streams_sql.STREAM_MERCHANT_UPSERT_SQL,
    ),
    (
        matching.stream_line_pairing,
        ["line_item_products", "line_item_prices"],
        "waiting_line_halves",
        orders_sql.LINE_ITEMS_PAIRED_SQL,
    ),
    (
        matching.stream_order_campaign_match,
        ["order_data", "campaign_transactions"],
        "order_campaign_history",
        streams_sql.STREAM_ORDER_CAMPAIGN_MATCH_SQL,
    ),
]


def write_incremental_feeds(
    folder: Path, streamed_feeds: list[str], in_order: bool
) -> Iterator[None]:
    """Write static feeds in full on the first step, and one file per streamed feed on every step."""
    rng, chunks_by_feed = Random(0), {}
    for feed, rows in generate_edge_case_feeds().items():
        (folder / f"{feed}.parquet").mkdir(parents=True)
        table = create_feed_table(feed, rows).take(
            rng.sample(range(len(rows)), len(rows))
        )
        table = table.sort_by(table.column_names[0]) if in_order else table
        split_points = (
            sorted(rng.sample(range(1, len(rows)), 3)) if feed in streamed_feeds else []
        )
        chunks_by_feed[feed] = [
            table[start:end] for start, end in pairwise([0, *split_points, len(rows)])
        ]
    for step in range(4):
        for feed in streamed_feeds if step else chunks_by_feed:
            path = folder / f"{feed}.parquet" / f"{step}.parquet"
            pq.write_table(chunks_by_feed[feed][step], path)
            # Unless order matters, backdate each file's mtime to about a year before the previous one.
            os.utime(path, (0, 1.7e9 + step * (1 if in_order else -3e7)))
        yield


@pytest.mark.parametrize(
    ("job", "streamed", "table", "sql"),
    STREAMS,
    ids=[stream[0].__name__ for stream in STREAMS],
)
def test_stream_recovers_from_crashes(
    spark, awkward_dir, store, tmp_path, job, streamed, table, sql
):
    feed_writer = write_incremental_feeds(
        tmp_path / "feeds", streamed, job is matching.stream_line_pairing
    )

    def run_stream():
        return job(spark, str(tmp_path / "feeds"), store.folder, files_per_batch=1)

    next(feed_writer)
    next(feed_writer)
    with crash_at_commit(table, 2):
        run_stream()
    next(feed_writer)
    with crash_at_commit(table, 3, committed=True):
        run_stream()
    next(feed_writer)
    assert_rows_equal(
        run_stream(),
        run_sql(sql, awkward_dir) if sql else delivered_orders(awkward_dir),
    )
    mtimes_before = get_data_file_mtimes(store)
    run_stream()
    assert get_data_file_mtimes(store) == mtimes_before
    for static_table in ("unclaimed_fact", "order_times"):
        assert not list(Path(store.folder, "_history", static_table).rglob("*.parquet"))


def test_merchant_upsert_rewrites_only_affected_buckets(spark, store, tmp_path):
    folder = tmp_path / "merchant_data.parquet"
    folder.mkdir()

    def ingest_batch(file_name: str, records: list[dict]):
        pq.write_table(create_feed_table("merchant_data", records), folder / file_name)
        return totals.stream_merchant_upsert(spark, str(tmp_path), store.folder)

    ingest_batch("first", [{"merchant_id": f"M{n}", "name": "old"} for n in range(40)])
    mtimes_before = get_data_file_mtimes(store["current_merchants"])
    merchants = ingest_batch(
        "second", [{"row_no": -1, "merchant_id": "M7", "name": "earlier"}]
    )
    assert_rows_equal(
        merchants.groupBy("name", "rows_seen").count(),
        [("old", 1, 39), ("earlier", 2, 1)],
    )
    assert len(mtimes_before) > 1
    assert (
        len(
            mtimes_before.keys()
            - get_data_file_mtimes(store["current_merchants"]).keys()
        )
        == 1
    )


def test_line_pairing_fails_on_out_of_order_row(spark, store, tmp_path):
    def ingest_batch(file_name: str, *row_numbers: int):
        for feed, row_no in zip(LINE_ITEM_FEEDS, row_numbers):
            (tmp_path / f"{feed}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                create_feed_table(feed, [{"row_no": row_no}]),
                tmp_path / f"{feed}.parquet" / file_name,
            )
        return matching.stream_line_pairing(spark, str(tmp_path), store.folder)

    ingest_batch("first", 5, 50)
    with pytest.raises(
        Exception, match="row 7 of line_item_prices has arrived after row 50"
    ):
        ingest_batch("second", 6, 7)
    assert store["streamed_line_pairs"].read().count() == 1
