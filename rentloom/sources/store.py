"""Versioned Parquet tables with atomic multi-table commits.

A job writes its tables to a new directory, then commits a small JSON manifest listing each
table's paths. Readers use the highest-numbered manifest, so they see the previous version until
the commit completes. Nothing is overwritten, and earlier versions stay readable.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentloom.errors import CommitConflictError, JobError
from rentloom.operators.frames import create_empty_df
from rentloom.schemas import TABLE_SCHEMAS, TableSchema, to_ddl
from rentloom.sources import files


@dataclass
class Version:
    """A snapshot of a store: its tables and metadata (``notes``) on the work already applied."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def paths(self, table: str) -> list[str]:
        """Return the table's data directories or files."""
        return self.tables[table]["paths"] if table in self.tables else []

    def read(self, table: str) -> DataFrame:
        """Read the table as of this version."""
        return self._scan(self._schema(table), self.paths(table))

    def read_paths(self, table: str, paths: list[str]) -> DataFrame:
        """Read a subset of the directories or files written for the table."""
        return self._scan(self._schema(table), paths)

    def _schema(self, table: str) -> StructType:
        if table not in self.tables:
            raise JobError(f"the store at {self.root} has no table {table}")
        return StructType.fromJson(self.tables[table]["schema"])

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        return create_empty_df(self.spark, schema)


class Draft(Version):
    """An uncommitted version, not yet visible to other readers."""

    def link(self, table: str, schema: StructType, paths: list[str]) -> None:
        """Register existing files as the table's data without copying or modifying them."""
        self.tables[table] = {"schema": schema.jsonValue(), "paths": paths}

    def declare(self, table: str, schema: TableSchema | None = None) -> None:
        """Create an empty table if it does not exist, using its declared schema by default."""
        if table not in self.tables:
            self.link(
                table, StructType.fromDDL(to_ddl(schema or TABLE_SCHEMAS[table])), []
            )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents and return a DataFrame backed by the new files."""
        return self._write(table, df, [])

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append to the table and return a DataFrame backed by the new files only."""
        return self._write(table, df, self.paths(table))

    def keep(self, table: str, paths: list[str]) -> None:
        """Retain only the table's data in ``paths``. Earlier versions are unaffected."""
        self.link(table, self._schema(table), paths)

    def narrow(self, table: str) -> None:
        """Hide columns from the last write that are not in the table's declared schema."""
        schema = self._schema(table)
        self.link(
            table,
            StructType([schema[name] for name in TABLE_SCHEMAS[table]]),
            self.paths(table),
        )

    def _write(self, table: str, df: DataFrame, existing_paths: list[str]) -> DataFrame:
        path = f"{self.root}/{table}/{files.unique_name(f'v{self.number}')}"
        df.write.parquet(path)
        self.link(table, df.schema, [*existing_paths, path])
        return self._scan(df.schema, [path])


class Store:
    """A directory of versioned tables that supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def version(self, number: int | None = None) -> Version:
        """Load a committed version, defaulting to the latest. Version 0 has no tables."""
        number = self._newest() if number is None else number
        manifest = (
            json.loads(files.read_text(self.spark, self._listing(number)))
            if number
            else {}
        )
        return Version(self.spark, self.root, number, **manifest)

    def read(self, table: str) -> DataFrame:
        """Read the latest version of the table."""
        return self.version().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Draft]:
        """Yield a draft and commit it on exit, unless the block raises."""
        base = self.version()
        draft = Draft(self.spark, self.root, base.number + 1, base.tables, base.notes)
        yield draft
        manifest = json.dumps({"tables": draft.tables, "notes": draft.notes}).encode()
        if not files.create_if_absent(
            self.spark, self._listing(draft.number), manifest
        ):
            raise CommitConflictError(
                f"version {draft.number} of {self.root} exists already"
            )

    def _listing(self, number: int) -> str:
        return f"{self.root}/_versions/{number:09d}.json"

    def _newest(self) -> int:
        """Find the latest version. Numbers are contiguous, so exponential search avoids a listing."""
        latest, step = 0, 1
        while step:
            if files.exists(self.spark, self._listing(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest
