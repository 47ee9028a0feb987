"""The staff dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions import standards
from martsmith.functions.times import parse_time
from martsmith.operators.duplicates import keep_first
from martsmith.sources.deliveries import STAFF_FILES, read_records
from martsmith.star.schemas import prefix_columns


def staff_records(files: DataFrame) -> DataFrame:
    """Parse the staff exports into records. Rejected files have a ``reason``."""
    return read_records(files, STAFF_FILES)


def build_staff(records: DataFrame) -> DataFrame:
    """Keep the first valid record for each staff id and standardise it."""
    deduped = keep_first(
        records.filter(F.isnull("reason")), ["staff_id"], ["file_no", "record_no"]
    )
    staff = deduped.select(*STAFF_FILES.columns).withColumns(
        {
            "street": standards.street(F.col("street")),
            "city": standards.city(F.col("city")),
            "country": standards.staff_country(F.col("country")),
            "contact_number": standards.phone(F.col("contact_number")),
            "creation_date": parse_time(F.col("creation_date")),
        }
    )
    return prefix_columns(staff, "STAFF_")
