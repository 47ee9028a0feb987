"""Tests for identity and data quality job behavior that the reference SQL cannot express."""

from __future__ import annotations

import re
from itertools import count

import pytest
from martsmith.plans.identity.catalogue import product_ids_made_unique
from martsmith.plans.mart.dimensions_sql import (
    FIRST_LISTINGS_SQL,
    PRODUCT_DIMENSION_SQL,
)
from martsmith.plans.quality import dimension_checks
from martsmith.sinks.quarantine import get_accepted_rows, get_quarantined_rows
from tests.awkward import generate_edge_case_feeds
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    create_df,
    run_sql,
    write_feeds,
)


@pytest.mark.parametrize("feeds", ["awkward_dir", "sample_dir"])
def test_duplicate_product_ids_get_next_available_id_in_order(spark, request, feeds):
    data_dir = request.getfixturevalue(feeds)
    listings = sorted(
        to_multiset(
            run_sql(f"SELECT row_no, product_id FROM ({FIRST_LISTINGS_SQL})", data_dir)
        )
    )
    reserved_ids = {
        old_id
        for _, old_id in listings
        if re.fullmatch("PRODUCT[0-9]{5}", old_id or "")
    }
    unseen_ids, expected = set(reserved_ids), []
    for row_no, old_id in listings:
        new_id, increment = old_id, 0
        if old_id in reserved_ids - unseen_ids:
            candidates = (
                (f"PRODUCT{int(old_id[7:]) + step:05}", step) for step in count(1)
            )
            new_id, increment = next(
                candidate
                for candidate in candidates
                if candidate[0] not in reserved_ids
            )
            reserved_ids.add(new_id)
        unseen_ids.discard(old_id)
        expected.append((row_no, old_id, new_id, increment))
    assert_rows_equal(product_ids_made_unique(spark, data_dir), expected)


def test_rows_exceeding_column_length_are_quarantined_untruncated(
    spark, awkward_dir, store
):
    dimension_checks.declared_schema_enforcement(spark, awkward_dir, store.folder)
    stored_df = store["product_dimension_enforced"].read()
    base_sql = f"FROM ({PRODUCT_DIMENSION_SQL}) WHERE coalesce(length(product_name), 0)"
    assert_matches_sql(get_accepted_rows(stored_df), f"{base_sql} <= 255", awkward_dir)
    assert_matches_sql(
        get_quarantined_rows(stored_df),
        f"SELECT *, 'PRODUCT_NAME' AS reason {base_sql} > 255",
        awkward_dir,
    )


def test_rows_with_type_mismatch_are_quarantined(spark, store):
    df = create_df(spark, "n string, text string", [("7", "fits"), ("seven", "fits")])
    counts_df = dimension_checks.enforce_schema(
        df, {"text": "string", "n": "int"}, store["t"]
    )
    assert_rows_equal(
        counts_df.select("accepted_rows", "rejected_rows", "failing_columns"),
        [(1, 1, "n")],
    )
    assert_rows_equal(get_accepted_rows(store["t"].read()), [("fits", 7)])


def test_countries_are_standardized_and_transliterated_to_ascii(spark, tmp_path):
    countries = {
        "Велория (юг)": "Veloria",
        "Korea, Republic of": "Korea",
        "Œland": "OEland",
        None: None,
    }
    data_dir = write_feeds(
        tmp_path, user_data=[{"country": country} for country in countries]
    )
    result_df = dimension_checks.country_ascii_transliteration(spark, data_dir)
    assert_rows_equal(result_df.select("country", "ascii_country"), countries.items())


@pytest.fixture(scope="module")
def exhausted_dir(tmp_path_factory) -> str:
    """Write edge-case feeds that use every five-digit user ID suffix, so no user can be re-keyed."""
    feeds = generate_edge_case_feeds()
    feeds["user_data"] += [
        {"row_no": n, "user_id": f"GUEST{n}"} for n in range(10_000, 100_000)
    ]
    return write_feeds(tmp_path_factory.mktemp("exhausted"), **feeds)
