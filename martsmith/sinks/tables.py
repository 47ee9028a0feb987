"""Tables stored as plain Parquet directories that hold only current rows and work with any reader.

Each write goes to a staging directory and is committed by renaming it into place. A failed write
therefore leaves the table unchanged, and a job can read a table while writing its next version.
Replaced data is moved to ``_history`` in the same output directory, for retention to expire.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from threading import RLock
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martsmith.session import NO_SUCCESS_FILE, get_compact_codec, new_scratch_dir
from martsmith.sinks.paths import StoragePath

# Holds the table's schema and notes. Stored in the table directory, where Parquet readers skip it.
METADATA_FILE = "_table.json"

_rename_lock = RLock()


class Table:
    """A Parquet table. Supports only one writer at a time."""

    def __init__(self, store: Store, name: str):
        self.spark = store.spark
        self._store = store
        self._name = name
        self._root = StoragePath(store.spark, store.folder)
        self.path = self._root / name
        self.checkpoint = f"{store.folder}/_checkpoints/{name}"
        self._due_renames = self._root / f"_staging/{name}/renames.json"

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._about())

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata from the last commit, such as its load number."""
        return self._about().get("notes", {})

    def read(self) -> DataFrame:
        """Read the current table version. Rows replaced by a later write become unreadable."""
        if not (metadata := self._about()):
            raise FileNotFoundError(f"no complete table at {self.path}")
        schema = StructType.fromJson(metadata["schema"])
        df = self.spark.read.schema(schema).parquet(str(self.path))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def read_or_create(
        self, build_df: Callable[[], DataFrame], partition_by: str | None = None
    ) -> DataFrame:
        """Read the table, first creating it from ``build_df()`` if it doesn't exist."""
        return self.read() if self.exists() else self.replace(build_df(), partition_by)

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result."""
        self._put_in_place(self._stage(df, partition_by, notes), old=[""], new=[""])
        return self.read()

    def append(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Append ``df``, committing its rows and ``notes`` together."""
        write_id = self._stage(df, partition_by, notes)
        staging_dir = self._root / f"_staging/{write_id}"
        subdirs = _list_partitions(staging_dir) if partition_by else [""]
        files = [
            f"{subdir}/{name}"
            for subdir in subdirs
            for name in (staging_dir / subdir).names()
        ]
        data_files = [file for file in files if file.endswith(".parquet")]
        self._put_in_place(
            write_id, old=[METADATA_FILE], new=[*data_files, METADATA_FILE]
        )

    def replace_partitions(
        self, df: DataFrame, column: str, values: Iterable, notes: Mapping | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` and those listed in ``values``.

        A listed partition with no rows in ``df`` is dropped. All other partitions are unchanged.
        """
        write_id = self._stage(df, column, notes)
        new = _list_partitions(self._root / f"_staging/{write_id}")
        replaced = {*(f"{column}={value}" for value in values), *map(unquote, new)}
        old = [
            subdir
            for subdir in _list_partitions(self.path)
            if unquote(subdir) in replaced
        ]
        self._put_in_place(
            write_id, old=[*old, METADATA_FILE], new=[*new, METADATA_FILE]
        )

    def compact(self) -> None:
        """Rewrite the table as evenly sized files, merging the small files left by appends."""
        df = self.read()
        column = self._about()["partition_by"]
        self.replace(
            df.hint("rebalance", *filter(None, [column])), column, self.notes()
        )

    def _stage(
        self, df: DataFrame, partition_by: str | None, notes: Mapping | None
    ) -> str:
        """Write ``df`` to a new staging directory and return its path relative to ``_staging``."""
        version = self._about().get("version", 0) + 1
        write_id = f"{self._name}/{version}-{uuid.uuid4().hex}"
        staging_dir = self._root / f"_staging/{write_id}"
        writer = df.write.options(
            compression=get_compact_codec(self.spark), **NO_SUCCESS_FILE
        )
        writer.parquet(str(staging_dir), partitionBy=partition_by)
        metadata = {
            "version": version,
            "schema": df.schema.jsonValue(),
            "partition_by": partition_by,
        }
        (staging_dir / METADATA_FILE).create_json(
            {**metadata, "notes": dict(notes or {})}
        )
        return write_id

    def _put_in_place(self, write_id: str, old: list[str], new: list[str]) -> None:
        """Commit a staged write, journaling the renames first to allow crash recovery."""
        existing = [part for part in old if (self.path / part).exists()]
        renames = [
            (f"{self._name}/{part}", f"_history/{write_id}/{part}") for part in existing
        ]
        renames += [
            (f"_staging/{write_id}/{part}", f"{self._name}/{part}") for part in new
        ]
        with _rename_lock:
            self._due_renames.create_json({"write": write_id, "renames": renames})
            self._finish_renames()

    def _finish_renames(self) -> None:
        journal = self._due_renames.read_json()
        for source, target in journal["renames"]:
            if not (self._root / target).exists():
                (self._root / source).rename(self._root / target)
        self._due_renames.rename(self._root / f"_history/{journal['write']}.json")

    def _about(self) -> dict:
        with _rename_lock:
            if self._due_renames.exists():
                if self._store.read_only:
                    raise OSError(f"a write to {self.path} is not finished")
                self._finish_renames()
            metadata_path = self.path / METADATA_FILE
            return metadata_path.read_json() if metadata_path.exists() else {}


def _list_partitions(directory: StoragePath) -> list[str]:
    return [name for name in directory.names() if "=" in name]


class Store:
    """An output directory of named tables. Defaults to a new scratch directory.

    Open another job's directory as ``read_only``: only the writer may finish an interrupted commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        read_only: bool = False,
    ):
        self.spark, self.read_only = spark, read_only
        self.folder = (
            str(output_dir).rstrip("/") if output_dir else new_scratch_dir(spark)
        )

    def __getitem__(self, name: str) -> Table:
        return Table(self, name)

    def tables(self) -> list[Table]:
        """List all tables in the output directory."""
        names = StoragePath(self.spark, self.folder).names()
        return [self[name] for name in names if not name.startswith(("_", "."))]
