"""Daily load of saved pages or landed files into the clean store, star schema and feature store."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.cleaning.runs import clean_deduplicated_runs
from rentloom.concurrency import run_concurrently
from rentloom.errors import CleanValidationError, IntegrityError, JobError
from rentloom.operators.frames import create_small_df
from rentloom.plans import stages
from rentloom.quality import rules, suites
from rentloom.schemas import STORE_TABLES
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources import bronze
from rentloom.sources.files import unique_name
from rentloom.sources.store import Draft
from rentloom.sources.workspace import Workspace
from rentloom.warehouse.loads import truncate_staging, read_staged_run
from rentloom.warehouse.migrations import migrate

log = logging.getLogger(__name__)

HANDLED_FILES = "handled_files"
# Metadata key that records the open run when only the star schema export is still pending.
WITHHELD = "withheld"


@dataclass(frozen=True)
class LoadResult:
    """A run's loaded listings and any ``orphans`` error that blocked the star schema export."""

    survivors: DataFrame
    orphans: IntegrityError | None


class DailyLoad:
    """Processes one run at a time: a ``stage_*`` method opens it and :meth:`finish` completes it.

    The open run and its committed stages are persisted in the stores rather than on this object,
    so a new process can resume after any interruption by calling :meth:`finish`.
    """

    def __init__(self, workspace: Workspace, settings: Settings = DEFAULTS):
        self.workspace = workspace
        self.settings = settings

    def open_run(self) -> str | None:
        """Return the id of the staged but unfinished run, if any."""
        return self._note(stages.RUN)

    def migrate(self) -> list[str]:
        """Apply pending schema migrations to all stores and return the migration names."""

        def migrate_store(name: str) -> list[str]:
            return migrate(self.workspace.store(name))

        steps = [partial(migrate_store, name) for name in STORE_TABLES]
        return list(chain.from_iterable(run_concurrently(self.workspace.spark, steps)))

    def stage_crawls(self, anchors: DataFrame, pages: DataFrame) -> str:
        """Open a run with new listings from saved crawls. Raise :class:`JobError` if none exist."""
        run_id = self._new_run()
        new_listings = stages.harvest(self.workspace, anchors, pages, self.settings)
        if new_listings.isEmpty():
            raise JobError("the harvest found no new listings")
        stages.stage_harvest(self.workspace, new_listings, run_id, self.settings)
        return run_id

    def stage_new_files(
        self, data_dir: str, landed_before: datetime | None = None
    ) -> str | None:
        """Open a run with the landed files that have not been processed yet, if there are any.

        ``landed_before`` defers newer files, which may be only partially written, to a later run.
        """
        run_id = self._new_run()
        files = bronze.read_new_files(
            self.workspace.spark, data_dir, self.handled_files()
        )
        if landed_before:
            files = files.filter(
                f"written_at < TIMESTAMP_NTZ '{landed_before.isoformat()}'"
            )
        if files.isEmpty():
            log.info("no new file has landed")
            return None
        stages.stage_files(self.workspace, files, run_id, self.settings)
        return run_id

    def handled_files(self) -> DataFrame:
        """Return the ``file_path`` of every file from completed or rejected runs."""
        staging = self.workspace.store("staging").version()
        if HANDLED_FILES in staging.tables:
            return staging.read(HANDLED_FILES)
        return create_small_df(self.workspace.spark, [], "file_path string")

    def clean(self) -> DataFrame:
        """Idempotently clean the open run into silver and the clean store; return the cleaned rows.

        Rows without a URL are dropped because later loads could not match them. If the run fails a
        blocking rule, :class:`CleanValidationError` is raised and no listings change. The run
        remains in staging for a retry, but later runs skip its files.
        """
        run_id = self._require_open_run()
        clean_store = self.workspace.store("clean")
        if stages.is_run_committed(clean_store, run_id):
            return clean_store.read(stages.RUN_BATCH)
        staging = self.workspace.store("staging")
        staged_df = read_staged_run(staging.version()).filter(F.col("lien").isNotNull())
        try:
            if staged_df.isEmpty():
                raise CleanValidationError("min_rows", f"{run_id} staged no rows")
            cleaned = clean_deduplicated_runs(staged_df, self._cities(), self.settings)
            published = stages.publish_cleaned(
                self.workspace, cleaned, run_id, self.settings
            )
            rules.require_passed(cleaned.funnel, CleanValidationError)
        except CleanValidationError:
            with staging.transaction() as txn:
                _mark_files_handled(txn)
            raise
        return published.rows

    def finish(self) -> LoadResult:
        """Execute the open run's remaining stages and truncate staging if all succeed.

        Orphaned rows in the star schema block only its export. The run then stays open so that the
        export can be retried once they are fixed.
        """
        run_id = self._require_open_run()
        batch = self.clean()
        steps = [
            partial(stages.publish_star, self.workspace, batch, run_id, self.settings)
        ]
        if self._note(WITHHELD) != run_id:
            steps += [
                partial(
                    stages.publish_features,
                    self.workspace,
                    batch,
                    run_id,
                    self.settings,
                ),
                partial(self._check_silver, batch),
            ]
        integrity_error = run_concurrently(self.workspace.spark, steps)[0].orphans
        if integrity_error:
            with self.workspace.store("staging").transaction() as txn:
                _mark_files_handled(txn)
                txn.notes[WITHHELD] = run_id
        else:
            self._close()
        return LoadResult(batch, integrity_error)

    def _check_silver(self, batch: DataFrame) -> None:
        stages.warn_of_failures(
            "silver", suites.check_silver(batch, self._cities(), self.settings)
        )

    def _close(self) -> None:
        with self.workspace.store("staging").transaction() as txn:
            _mark_files_handled(txn)
            truncate_staging(txn)
            log.info("%s is complete", txn.notes.pop(stages.RUN))

    def _note(self, key: str) -> str | None:
        return self.workspace.store("staging").version().notes.get(key)

    def _cities(self) -> DataFrame:
        lookups = self.workspace.store("lookups").version()
        if not lookups.paths("cities"):
            log.warning(
                "the workspace has no cities table, so no spelling or region is known"
            )
        return lookups.read("cities")

    def _new_run(self) -> str:
        self.migrate()
        # Extraction skips listings in the clean store, so a run committed there must not be dropped.
        pending_run_id = self.open_run()
        was_cleaned = stages.is_run_committed(
            self.workspace.store("clean"), pending_run_id
        )
        if was_cleaned and self._note(WITHHELD) != pending_run_id:
            log.warning("finishing the stopped %s first", pending_run_id)
            self.finish()
        return unique_name("run")

    def _require_open_run(self) -> str:
        run_id = self.open_run()
        if run_id is None:
            raise JobError("no run is staged")
        return run_id


class CleanStoreLoad(DailyLoad):
    """A load that ends at the clean store, for workspaces with no downstream star schema or models."""

    def finish(self) -> LoadResult:
        """Clean the open run and truncate staging."""
        clean_df = self.clean()
        self._close()
        return LoadResult(clean_df, None)

    def load_new_files(
        self, data_dir: str, landed_before: datetime | None = None
    ) -> DataFrame:
        """Load new files end to end and return each written ``lien`` with its ``file_path``.

        An empty or rejected batch writes no listings and does not block later loads.
        """
        try:
            if self.stage_new_files(data_dir, landed_before):
                clean_df = self.finish().survivors
                lineage_df = self.workspace.store("staging").read(stages.RUN_ORIGINS)
                return lineage_df.join(clean_df, "lien", "left_semi")
        except CleanValidationError as error:
            log.warning("the new files were not loaded: %s", error)
        return create_small_df(
            self.workspace.spark, [], "lien string, file_path string"
        )


def _mark_files_handled(txn: Draft) -> None:
    """Move the open run's file list into the handled files table."""
    if txn.paths(stages.RUN_FILES):
        part_paths = txn.paths(HANDLED_FILES) + txn.paths(stages.RUN_FILES)
        txn.link(HANDLED_FILES, txn.read(stages.RUN_FILES).schema, part_paths)
        txn.keep(stages.RUN_FILES, [])
