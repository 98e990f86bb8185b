"""Run-level cleaning steps and the quality gates applied before and after them.

All runs are cleaned independently in one set of Spark jobs. Rows are parsed and materialized
once. Per-run medians and cutoffs are then aggregated from a few columns of that table and joined
back with a salted join, so even a heavily skewed run is distributed across all tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.cleaning.fields import to_typed_listings
from rentloom.cleaning.trimming import exact_cutoffs, is_within_cutoffs
from rentloom.errors import CleanValidationError, JobError
from rentloom.functions.listings import floor_label, floor_number
from rentloom.functions.statistics import reaches_pct
from rentloom.functions.text import first_matching_label, or_default
from rentloom.operators import grouping
from rentloom.operators.frames import alias_columns
from rentloom.quality import gates
from rentloom.quality.rules import require_columns
from rentloom.schemas import LISTING_SCHEMA
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.scratch import materialize

RUN_KEY = ["run_id"]
IMPUTATION_FLAGS = {
    "etage": "etage_filled",
    "nb_chambres": "rooms_filled",
    "nb_salles_bain": "baths_filled",
}
TRIM_VERDICTS = {"prix": "price_trimmed", "surface_m2": "surface_trimmed"}
FUNNEL_STEPS = {
    "bad_price": ("no_price", "low_price"),
    "sale_price": ("sale_price",),
    "bad_city": ("bad_city",),
    "oversize": ("oversize",),
    "price_trimmed": ("price_trimmed",),
    "surface_trimmed": ("surface_trimmed",),
    "survivors": ("kept",),
}
SURFACE_STATUSES = {"ok": 60, "low": 30}


@dataclass(frozen=True)
class CleanedRuns:
    """Cleaned rows from runs that passed both quality gates, plus one funnel row for every run.

    ``funnel`` holds the number of rows dropped at each step, the run's ``outcome`` and
    ``failed_rule``, its warnings and its surface area coverage. ``staged_counts`` holds the
    pre-cleaning gate's per-run counts, collected while reading staging. ``cities`` is the
    input lookup table.
    """

    survivors: DataFrame
    funnel: DataFrame
    staged_counts: DataFrame
    cities: DataFrame

    def findings(
        self, settings: Settings = DEFAULTS, metrics: DataFrame | None = None
    ) -> DataFrame:
        """Return soft-rule counts for runs that passed the pre-cleaning gate and for cleaned rows.

        Pass ``metrics`` from :func:`gates.compute_survivor_metrics` to avoid rescanning
        ``survivors``.
        """
        if metrics is None:
            metrics = gates.compute_survivor_metrics(
                self.survivors, self.cities, settings
            )
        staged_findings = gates.staged_findings(self.staged_counts, settings)
        return staged_findings.unionByName(gates.cleaned_findings(metrics, settings))


def filter_by_run(staged: DataFrame, run_id: str | None) -> DataFrame:
    """Filter to ``run_id`` if given, raising :class:`JobError` if that run is not staged."""
    if run_id is None:
        return staged
    filtered = staged.filter(F.col("run_id") == run_id)
    if filtered.isEmpty():
        raise JobError(f"no run {run_id} is staged")
    return filtered


def latest_per_link(staged: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each link, with its ``versions`` count."""
    return grouping.keep_last(
        staged, ["lien"], ["loaded_at", "id"], versions=F.count("*")
    )


def clean_runs(
    staged: DataFrame, cities: DataFrame, settings: Settings = DEFAULTS
) -> CleanedRuns:
    """Deduplicate and clean each run independently.

    Keeps the earliest loaded row for each link, breaking ties by highest ID.
    """
    conditions, violation_ids = _staging_checks(staged, settings)
    counts = {name: F.count_if(condition) for name, condition in conditions.items()}
    min_ids = {name: F.min(row_id) for name, row_id in violation_ids.items()}
    order_by = ["loaded_at", F.bitwise_not("id")]
    deduped = grouping.keep_first(
        staged, [*RUN_KEY, "lien"], order_by, **counts, **min_ids
    )
    return _clean(deduped, list(counts), list(violation_ids), cities, settings)


def clean_deduplicated_runs(
    staged: DataFrame, cities: DataFrame, settings: Settings = DEFAULTS
) -> CleanedRuns:
    """Like :func:`clean_runs`, but skip the deduplication shuffle. Links must be unique per run."""
    conditions, violation_ids = _staging_checks(staged, settings)
    counts = {
        name: F.zeroifnull(condition.cast("bigint"))
        for name, condition in conditions.items()
    }
    return _clean(
        staged.withColumns(counts | violation_ids),
        list(counts),
        list(violation_ids),
        cities,
        settings,
    )


def clean_as_one_run(
    staged: DataFrame, cities: DataFrame, run_id: str, settings: Settings = DEFAULTS
) -> CleanedRuns:
    """Take the latest row per link across all runs and clean them as a single run, ``run_id``."""
    require_columns(staged, gates.STAGED_COLUMNS, CleanValidationError)
    latest = latest_per_link(staged).withColumn("run_id", F.lit(run_id))
    return clean_deduplicated_runs(latest, cities, settings)


def impute_by_run(df: DataFrame) -> DataFrame:
    """Parse floors, then impute missing floors, rooms and bathrooms with per-run medians."""
    df = materialize(_parse_floor_and_salt(df))
    medians = df.groupBy(RUN_KEY).agg(
        *_median_aggregates(F.lit(True)), grouping.collect_salts()
    )
    return _impute_with_medians(grouping.join_by_salt(df, medians, RUN_KEY))


def _staging_checks(
    staged: DataFrame, settings: Settings
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the staging conditions to count and the row ID expressions for soft-rule violations."""
    conditions = gates.staged_conditions(staged, settings)
    violation_ids = gates.violating_ids(
        {rule: conditions[rule] for rule in gates.STAGED_SOFT_RULES}
    )
    return {"staged": F.lit(True), **conditions}, violation_ids


def _parse_floor_and_salt(df: DataFrame) -> DataFrame:
    parsed = df.withColumn("etage", floor_number("etage"))
    return grouping.with_salt(parsed, RUN_KEY, [grouping.id_block("id")])


def _median_aggregates(condition: Column) -> list[Column]:
    """Build median aggregates over rows matching ``condition``, defaulting to 1.

    Memory use is bounded: Spark's median keeps one counter per distinct value, and these fields
    have at most 32,767 distinct values.
    """
    return [
        or_default(F.median(F.when(condition, F.col(field))).cast("int"), 1).alias(
            f"_{field}_median"
        )
        for field in IMPUTATION_FLAGS
    ]


def _impute_with_medians(df: DataFrame) -> DataFrame:
    values = {
        field: F.coalesce(field, f"_{field}_median") for field in IMPUTATION_FLAGS
    }
    flags = {flag: F.col(field).isNull() for field, flag in IMPUTATION_FLAGS.items()}
    imputed = df.withColumns(values | flags | {"etage": floor_label(values["etage"])})
    return imputed.drop(*[f"_{field}_median" for field in IMPUTATION_FLAGS])


def _clean(
    deduped: DataFrame,
    count_cols: list[str],
    id_cols: list[str],
    cities: DataFrame,
    settings: Settings,
) -> CleanedRuns:
    """Clean rows that are already deduplicated by run and link.

    The counts in ``count_cols`` and the violating row IDs in ``id_cols`` must cover all staged
    rows, including removed duplicates.
    """
    output_cols = ["id", "run_id", *LISTING_SCHEMA, "loaded_at"]
    typed = to_typed_listings(deduped, cities, settings)
    salted = materialize(
        _parse_floor_and_salt(
            typed.select(*output_cols, "verdict", *count_cols, *id_cols)
        )
    )
    run_stats = salted.groupBy(RUN_KEY).agg(
        *[F.sum(name).alias(name) for name in count_cols],
        *[F.min(name).alias(name) for name in id_cols],
        *_median_aggregates(F.col("verdict").isin("kept", "oversize")),
        grouping.collect_salts(),
    )
    salted = salted.drop(*count_cols, *id_cols)

    verdict, classified = F.col("verdict"), salted
    for field, trim_verdict in TRIM_VERDICTS.items():
        cutoffs = exact_cutoffs(
            classified.filter(F.col("verdict") == "kept"), RUN_KEY, field, settings
        )
        low_col = f"_{field}_low"
        high_col = f"_{field}_high"
        run_stats = materialize(
            run_stats.join(cutoffs.toDF(*RUN_KEY, low_col, high_col), RUN_KEY, "left")
        )
        is_outlier = (verdict == "kept") & ~is_within_cutoffs(
            field, F.col(low_col), F.col(high_col)
        )
        verdict = F.when(is_outlier, trim_verdict).otherwise(verdict)
        classified = grouping.join_by_salt(salted, run_stats, RUN_KEY).withColumn(
            "verdict", verdict
        )

    staged_counts = run_stats.select(*RUN_KEY, *count_cols, *id_cols).withColumnRenamed(
        "staged", "row_count"
    )
    funnel_counts = run_stats.drop(*id_cols).join(
        _count_verdicts(classified, settings), RUN_KEY
    )
    run_stats = materialize(_with_outcome(funnel_counts, settings))
    passed_run_rows = grouping.join_by_salt(
        salted, run_stats.filter(F.col("outcome") == "passed"), RUN_KEY
    )
    cleaned = _impute_with_medians(passed_run_rows.filter(verdict == "kept")).select(
        *output_cols
    )
    funnel = run_stats.select(
        *[name for name in run_stats.columns if not name.startswith("_")]
    )
    return CleanedRuns(cleaned, funnel, staged_counts, cities)


def _count_verdicts(classified: DataFrame, settings: Settings) -> DataFrame:
    """Count each run's deduplicated rows by verdict and report any failed post-cleaning rule."""
    verdict = F.col("verdict")
    is_valid = verdict == "kept"
    gate_metrics = {
        name: F.count_if(is_valid & c)
        for name, c in gates.cleaned_conditions(classified).items()
    }
    # Links are already deduplicated, so skip the duplicate check, the gate's only shuffle.
    gate_metrics |= {"row_count": F.count_if(is_valid), "duplicate_rows": F.lit(0)}
    return classified.groupBy(RUN_KEY).agg(
        F.count("*").alias("_distinct"),
        *alias_columns(
            {
                step: F.count_if(verdict.isin(*labels))
                for step, labels in FUNNEL_STEPS.items()
            }
        ),
        F.count(F.when(is_valid, F.col("surface_m2"))).alias("with_surface"),
        F.count(F.when(is_valid, F.col("prix_par_m2"))).alias("with_price_m2"),
        first_matching_label(gates.cleaned_rules(gate_metrics, settings)).alias(
            "failed_rule"
        ),
    )


def _with_outcome(funnel: DataFrame, settings: Settings) -> DataFrame:
    total_count = F.col("staged")
    valid_count = F.col("survivors")
    staged_counts = {"row_count": total_count, "with_prix": F.col("with_prix")}
    pre_clean_failure = first_matching_label(
        gates.staged_rules(staged_counts, settings)
    )
    drop_rate_exceeded = ~reaches_pct(
        valid_count, total_count, settings.min_survivor_pct
    )
    post_clean_failure = F.coalesce(
        "failed_rule", F.when(drop_rate_exceeded, "drop_rate")
    )
    failures = {
        "failed_before": pre_clean_failure.isNotNull(),
        "failed_after": post_clean_failure.isNotNull(),
    }
    coverage = {
        status: (valid_count > 0) & reaches_pct(F.col("with_surface"), valid_count, pct)
        for status, pct in SURFACE_STATUSES.items()
    }
    return funnel.withColumns(
        {
            "duplicates": total_count - F.col("_distinct"),
            "drop_rate": (total_count - valid_count) / total_count,
            "outcome": first_matching_label(failures, "passed"),
            "failed_rule": F.coalesce(pre_clean_failure, post_clean_failure),
            "surface_status": first_matching_label(coverage, "critical"),
        }
    )
