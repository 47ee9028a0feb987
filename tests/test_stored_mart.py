"""Jobs given a refreshed mart read its stored tables instead of recomputing them."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest
from martsmith.plans.mart.orders import (
    order_dimension,
    order_merchant_bridge,
    transaction_fact,
)
from martsmith.star.lines import LINE_ITEM_FEEDS
from martsmith.star.mart import Mart
from tests.awkward import generate_edge_case_feeds
from tests.support import write_feeds

# This check compares the catalogue with raw line items, which are not stored in any table.
NEEDS_RAW_LINES = "line_price_deviation"


def write_feeds_with_empty_tables(folder: Path, *empty_feeds: str) -> str:
    return write_feeds(
        folder, **{**generate_edge_case_feeds(), **dict.fromkeys(empty_feeds, [])}
    )


def test_mart_folder_without_tables_raises(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no tables"):
        Mart(spark, awkward_dir, str(tmp_path / "mistyped"))
