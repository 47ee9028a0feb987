"""Edge-case and empty corpus fixtures used to test every operator."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import create_df


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, make_edge_case_rows()).coalesce(2)
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, [])
