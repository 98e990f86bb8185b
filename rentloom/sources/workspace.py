"""The job output directory, containing stores, dated files and reports."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentloom.concurrency import run_concurrently
from rentloom.errors import JobError
from rentloom.operators.frames import create_small_df
from rentloom.schemas import STORE_TABLES
from rentloom.sources import files
from rentloom.sources.scratch import materialize, new_folder
from rentloom.sources.store import Draft, Store
from rentloom.sources.tables import STORES_DIR, table_path

log = logging.getLogger(__name__)


class Workspace:
    """The output directory of one deployment.

    If ``root`` is omitted, a new workspace is created in the shared scratch directory and expires
    with it. New stores are seeded from their tables in ``data_dir``, which are never modified.
    Tables missing from ``data_dir`` start empty.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, root: str | None = None
    ):
        if data_dir and not files.exists(spark, data_dir):
            raise JobError(f"there is no data folder at {data_dir}")
        self.spark = spark
        self.data_dir = data_dir
        self.root = root or new_folder(spark, "workspace")
        if not root:
            log.info("no workspace was named, so the output goes to %s", self.root)

    def path(self, *parts: str) -> str:
        """Build a path under the workspace root."""
        return "/".join((self.root, *parts))

    def store(self, name: str) -> Store:
        """Return the named store, initializing it on first use."""
        store = Store(self.spark, self.path(STORES_DIR, name))
        if name in STORE_TABLES and not store.version().number:
            with store.transaction() as draft:
                seed_tasks = [
                    partial(self._adopt, draft, table) for table in STORE_TABLES[name]
                ]
                run_concurrently(self.spark, seed_tasks)
        return store

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Append to ``reports/<name>`` and return a DataFrame backed by the new files."""
        return materialize(df, self.path("reports", name, files.unique_name("report")))

    def report_values(self, name: str, rows: Iterable[tuple], schema: str) -> DataFrame:
        """Write a small collection of driver-side rows with :meth:`report`."""
        return self.report(name, create_small_df(self.spark, rows, schema))

    def read_report(self, name: str) -> DataFrame:
        """Read all rows written to the named report so far."""
        return self.spark.read.parquet(
            self.path("reports", name), recursiveFileLookup=True
        )

    def _adopt(self, draft: Draft, table: str) -> None:
        path = self.data_dir and files.qualify_path(
            self.spark, table_path(self.data_dir, table)
        )
        if path and files.exists(self.spark, path):
            draft.link(table, self.spark.read.parquet(path).schema, [path])
        else:
            draft.declare(table)
