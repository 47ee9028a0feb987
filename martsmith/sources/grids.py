"""The common intermediate representation that every file format is parsed into.

A grid is a struct of ``header`` (the column names) and ``rows`` (the cells of each record, in
header order). A file that can't be parsed has a null grid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martsmith.functions.arrays import drop_first, let


def make_grid(header: Column, rows: Column) -> Column:
    """Build a grid struct from a header and data rows."""
    return F.struct(header.alias("header"), rows.alias("rows"))


def make_grid_from_rows(rows: Column) -> Column:
    """Build a grid using the first row as the header; null if ``rows`` is null."""
    return let(
        rows,
        lambda all_rows: F.when(
            all_rows.isNotNull(),
            make_grid(F.coalesce(F.get(all_rows, 0), F.array()), drop_first(all_rows)),
        ),
    )


def cell(header: Column, cells: Column, name: str) -> Column:
    """Return the value of the first column called ``name``; null if the column or cell is missing."""
    names = (
        header
        if name
        else F.transform(header, lambda col_name: F.coalesce(col_name, F.lit("")))
    )
    return F.get(cells, (F.array_position(names, name) - 1).cast("int"))
