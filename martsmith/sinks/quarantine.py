"""Write accepted and quarantined rows to the same table in one pass and one commit."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martsmith.sinks.tables import Table

log = logging.getLogger(__name__)

OUTCOME_COLUMN = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def with_outcome(df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: accepted if ``reason`` is null, otherwise quarantined."""
    return df.withColumn(
        OUTCOME_COLUMN, F.when(F.isnull("reason"), ACCEPTED).otherwise(QUARANTINED)
    )


def write_with_quarantine(
    df: DataFrame, table: Table, notes: Mapping | None = None, append: bool = False
) -> DataFrame:
    """Write ``df`` partitioned by outcome, log the rejected row count, and return the table."""
    observation = Observation()
    observed_df = with_outcome(df).observe(
        observation, F.count("reason").alias("rejects")
    )
    (table.append if append else table.replace)(observed_df, OUTCOME_COLUMN, notes)
    if reject_count := observation.get["rejects"]:
        log.warning("%d rejects were quarantined in %s", reject_count, table.path)
    return table.read()


def get_accepted_rows(df: DataFrame) -> DataFrame:
    """Return the accepted rows, without the quarantine metadata columns."""
    return df.filter(F.col(OUTCOME_COLUMN) == ACCEPTED).drop(
        OUTCOME_COLUMN, "reason", "raw_fields"
    )


def get_quarantined_rows(df: DataFrame) -> DataFrame:
    """Return the quarantined rows, without the ``outcome`` column."""
    return df.filter(F.col(OUTCOME_COLUMN) == QUARANTINED).drop(OUTCOME_COLUMN)
