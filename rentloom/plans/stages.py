"""Stages of the daily load. Each validates its batch, commits to one store and writes its files.

Each commit records its run ID in the store's metadata, which is all a restarted run needs to skip
a completed stage.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.cleaning.runs import FUNNEL_STEPS, CleanedRuns
from rentloom.concurrency import run_concurrently
from rentloom.errors import IntegrityError
from rentloom.harvest import crawls, landing
from rentloom.operators.frames import replace_nan_with_null
from rentloom.quality import gates, landed, suites
from rentloom.schemas import FEATURE_FIELDS
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources import bronze, exports, snapshots
from rentloom.sources.scratch import checkpoint, materialize
from rentloom.sources.store import Draft, Store
from rentloom.sources.tables import SILVER_DIR
from rentloom.sources.workspace import Workspace
from rentloom.warehouse import loads, star, views

log = logging.getLogger(__name__)

RUN = "run"
RUN_BATCH = "run_batch"
BACKLOG_BATCH = "backlog_batch"
# Auxiliary staging tables: the current run's input files, and the source file of each link.
RUN_FILES = "run_files"
RUN_ORIGINS = "run_origins"


@dataclass(frozen=True)
class PublishResult:
    """The cleaned rows and soft-rule findings written by the clean stage."""

    rows: DataFrame
    findings: DataFrame


@dataclass(frozen=True)
class StarLoadResult:
    """The star schema tables after a load, and any ``orphans`` error that blocked the export."""

    tables: star.Star
    orphans: IntegrityError | None


def is_run_committed(store: Store, run_id: str | None) -> bool:
    """Return whether the given daily run has already committed to the store."""
    return run_id is not None and store.version().notes.get(RUN) == run_id


@contextmanager
def _run_transaction(store: Store, run_id: str | None) -> Iterator[Draft]:
    """Open a transaction that records ``run_id``. Without one, the stored run ID is unchanged."""
    with store.transaction() as draft:
        if run_id:
            draft.notes[RUN] = run_id
        yield draft


def harvest(
    workspace: Workspace,
    anchors: DataFrame,
    pages: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Land new listings from the saved crawls in bronze and return the parsed files."""
    history_df = workspace.store("clean").read("clean_annonces")
    visited_df = checkpoint(crawls.visit_pages(anchors, pages, history_df, settings))
    records_df = crawls.to_bronze_records(visited_df)
    tasks = [
        partial(landing.land_harvest, workspace, records_df, settings.clock),
        partial(_report_crawls, workspace, anchors, visited_df, settings),
        lambda: workspace.report("harvest_fill_rates", crawls.fill_rates(records_df)),
    ]
    return run_concurrently(workspace.spark, tasks)[0]


def _report_crawls(
    workspace: Workspace, anchors: DataFrame, visited: DataFrame, settings: Settings
) -> None:
    summary_df = workspace.report(
        "crawls", crawls.summarise_crawls(anchors, visited, settings)
    )
    totals = [F.zeroifnull(F.sum(name)) for name in ("visits", "kept", "daily")]
    visit_count, record_count, daily_rental_count = summary_df.select(totals).first()
    log.info(
        "harvest: kept %d records and skipped %d visits",
        record_count,
        visit_count - record_count,
    )
    if record_count < settings.expected_harvest:
        log.warning(
            "only %d listings were harvested; the crawler may have been blocked",
            record_count,
        )
    if daily_rental_count:
        log.warning(
            "%d of the %d harvested listings are daily rentals",
            daily_rental_count,
            record_count,
        )


def stage_harvest(
    workspace: Workspace,
    harvested_df: DataFrame,
    run_id: str,
    settings: Settings = DEFAULTS,
) -> None:
    """Validate a harvest as one batch and stage the first record for each link."""
    records_df = landing.visited_records(harvested_df)
    batch_df = loads.to_staging_rows(records_df).withColumn("run_id", F.lit(run_id))
    dedup_order = [F.bitwise_not("crawl_id"), F.bitwise_not("visit_no")]

    def validate() -> None:
        is_incremental = not workspace.store("clean").read("clean_annonces").isEmpty()
        if warnings := landed.require_valid_batch(records_df, settings, is_incremental):
            log.warning("bronze records with problems: %s", warnings)

    # A validation failure prevents the commit, so the other tasks can run alongside validation.
    with _run_transaction(workspace.store("staging"), run_id) as draft:
        tasks = [
            validate,
            partial(
                _stage_as_run, harvested_df, draft, batch_df, dedup_order, settings
            ),
            lambda: workspace.report(
                "bronze_warnings", landed.file_warnings(harvested_df, settings)
            ),
            lambda: warn_of_failures(
                "bronze", suites.check_bronze(records_df, [], settings)
            ),
        ]
        run_concurrently(workspace.spark, tasks)


def stage_each_crawl(
    workspace: Workspace, harvested_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each crawl separately and upsert the valid ones into staging, one run per file.

    Duplicate links resolve to the first record in the latest crawl. Returns each crawl's
    validation result, warnings, fields with low fill rates and row count in staging.
    """
    records_df = landing.visited_records(harvested_df)
    validation_df = materialize(
        landed.validate_batches(records_df, ["crawl_id"], settings)
    )
    valid_df = records_df.join(validation_df.filter("passed"), "crawl_id", "left_semi")
    batch_df = loads.to_staging_rows(valid_df).withColumn("run_id", F.col("file_path"))
    runs_df = harvested_df.select("crawl_id", "file_path", "written_at")
    failed_df = runs_df.join(
        validation_df.select("crawl_id", "failed_rule").dropna(), "crawl_id"
    )
    store = workspace.store("staging")
    with store.transaction() as draft:
        tasks = [
            partial(
                loads.load_staging,
                draft,
                batch_df,
                ["crawl_id", -F.col("visit_no")],
                settings,
            ),
            lambda: workspace.report("failed_crawls", failed_df),
            lambda: workspace.report(
                "bronze_warnings", landed.file_warnings(harvested_df, settings)
            ),
        ]
        run_concurrently(workspace.spark, tasks)

    counts_by_file = (
        store.read(loads.STAGING).groupBy(F.col("run_id").alias("file_path")).count()
    )
    counts_by_crawl = runs_df.join(counts_by_file, "file_path", "left").groupBy(
        "crawl_id"
    )
    counts_by_crawl = counts_by_crawl.agg(F.zeroifnull(F.sum("count")).alias("staged"))
    field_summary_df = crawls.field_summary(bronze.with_text_fields(records_df))
    return validation_df.join(field_summary_df, "crawl_id").join(
        counts_by_crawl, "crawl_id"
    )


def stage_files(
    workspace: Workspace,
    files: DataFrame,
    run_id: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate each landed file, stage the valid ones and return the staging table.

    Duplicate links resolve to the first record in the file whose path sorts last. With a
    ``run_id``, the records are appended as a single run. Otherwise they are upserted, with each
    file's path as its run ID. Failed files, warnings and fill rates are written to reports.
    """
    validated_df = checkpoint(
        landed.validate_files(bronze.parse_files(files), settings, incremental=True)
    )
    records_df = loads.to_staging_rows(
        bronze.explode_records(validated_df.filter("passed"))
    )
    batch_df = records_df.withColumn(
        "run_id", F.lit(run_id) if run_id else F.col("file_path")
    )
    store = workspace.store("staging")
    load_batch = partial(_stage_as_run, validated_df) if run_id else loads.load_staging
    with _run_transaction(store, run_id) as draft:
        tasks = [
            partial(
                load_batch, draft, batch_df, ["file_path", -F.col("seq")], settings
            ),
            lambda: workspace.report(
                "failed_files", validated_df.filter("NOT passed").drop("records")
            ),
            lambda: workspace.report(
                "bronze_warnings", landed.file_warnings(validated_df, settings)
            ),
            lambda: workspace.report(
                "bronze_fill_rates", landed.file_fill_rates(validated_df)
            ),
        ]
        run_concurrently(workspace.spark, tasks)
    return store.read(loads.STAGING)


def _stage_as_run(
    files: DataFrame,
    draft: Draft,
    batch: DataFrame,
    order: loads.SortOrder,
    settings: Settings,
) -> None:
    tasks = [
        partial(loads.stage_run, draft, batch, order, settings),
        partial(draft.replace, RUN_FILES, files.select("file_path").hint("rebalance")),
    ]
    lineage_df = run_concurrently(draft.spark, tasks)[0].select("lien", "file_path")
    draft.link(RUN_ORIGINS, lineage_df.schema, [draft.notes[loads.RUN_PATH]])


def warn_of_failures(layer: str, results_df: DataFrame) -> None:
    """Log a warning listing the failed expectations, without failing the load."""
    failures = (
        results_df.filter(~F.col("success")).select("expectation").distinct().collect()
    )
    if failures:
        log.warning(
            "%s expectations failed: %s", layer, sorted(row[0] for row in failures)
        )


def publish_cleaned(
    workspace: Workspace,
    cleaned: CleanedRuns,
    run_id: str | None = None,
    settings: Settings = DEFAULTS,
) -> PublishResult:
    """Write the cleaned rows to silver and upsert them into the clean store.

    Each run's funnel metrics, any failure reason and the soft-rule findings are reported before
    the commit. The cleaned batch is also committed as a separate table, which downstream stages
    and restarted runs read from.
    """
    passed_count = F.count_if(F.col("outcome") == "passed").alias("runs_passed")
    step_sums = [
        F.sum(step).alias(step) for step in ("staged", "duplicates", *FUNNEL_STEPS)
    ]
    totals = cleaned.funnel.select(
        F.count("*").alias("runs"), passed_count, *step_sums
    ).first()
    log.info("cleaning: %s", totals.asDict())
    report_funnel = partial(workspace.report, "cleaning_funnel", cleaned.funnel)
    if not totals.runs_passed:
        report_funnel()
        findings_df = workspace.report("clean_findings", cleaned.findings(settings))
        return PublishResult(cleaned.survivors, findings_df)

    with _run_transaction(workspace.store("clean"), run_id) as draft:
        batch_df = draft.replace(
            RUN_BATCH if run_id else BACKLOG_BATCH, cleaned.survivors
        )
        snapshot_df = batch_df.withColumns(
            {"row_id": F.col("id"), "snapshot_at": settings.now}
        )
        snapshot_date = settings.clock.date() if totals.survivors else None
        persisted_runs = replace(cleaned, survivors=batch_df)
        tasks = [
            partial(_report_quality, workspace, persisted_runs, settings),
            partial(loads.load_clean, draft, batch_df, ["loaded_at", "id"], settings),
            partial(
                snapshots.write_snapshots,
                snapshot_df,
                workspace.path(SILVER_DIR),
                snapshot_date,
            ),
            report_funnel,
        ]
        findings_df = run_concurrently(workspace.spark, tasks)[0]
    return PublishResult(batch_df, findings_df)


def _report_quality(
    workspace: Workspace, cleaned: CleanedRuns, settings: Settings
) -> DataFrame:
    """Report fill rates and findings from one pass over the cleaned rows; return the findings."""
    counts_df = materialize(
        gates.compute_survivor_metrics(cleaned.survivors, cleaned.cities, settings)
    )
    workspace.report(
        "clean_fill_rates", gates.model_readiness(cleaned.survivors, counts_df)
    )
    return workspace.report("clean_findings", cleaned.findings(settings, counts_df))


def publish_star(
    workspace: Workspace,
    listings: DataFrame,
    run_id: str | None = None,
    settings: Settings = DEFAULTS,
) -> StarLoadResult:
    """Load listings into the star schema, check referential integrity, define and export views.

    A load fails rather than create orphaned rows, so any orphans predate it. They block the
    export but do not roll back the load, and the error is returned for the caller to handle.
    """
    store = workspace.store("star")
    if not is_run_committed(store, run_id):
        with _run_transaction(store, run_id) as draft:
            star.load_star(draft, listings, ["id"], settings)
    tables = star.read_star_version(store.version())
    tasks = [
        partial(views.define_views, tables),
        lambda: star.orphan_error(
            workspace.report("star_integrity", star.build_integrity_report(tables))
        ),
    ]
    named_views, integrity_error = run_concurrently(workspace.spark, tasks)
    if integrity_error:
        log.error("the star is loaded but not exported: %s", integrity_error)
    else:
        exports.export_tables(
            named_views, workspace.path("exports", "star"), settings.clock
        )
    return StarLoadResult(tables, integrity_error)


def publish_features(
    workspace: Workspace,
    listings: DataFrame,
    run_id: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load listings into the feature store, export the batch, and return the store."""
    store = workspace.store("features")
    if not is_run_committed(store, run_id):
        with _run_transaction(store, run_id) as draft:
            loads.load_features(draft, listings, ["id"], settings)
    batch_df = replace_nan_with_null(listings.select(*FEATURE_FIELDS))
    exports.export_table(
        batch_df, workspace.path("exports", "features"), "features", settings.clock
    )
    return store.read("feature_store")
