"""Derive row-level listing features and evaluate them as price predictors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentloom.functions.listings import title_flag
from rentloom.functions.statistics import correlation, percentage
from rentloom.operators.frames import labels, stack_rows
from rentloom.vocabulary import FURNISHED_WORDS, OFFICE_WORDS

LABEL = "log_prix"
DERIVED = (
    LABEL,
    "log_surface",
    "total_rooms",
    "is_meuble",
    "is_bureau",
    "has_surface",
    "prix_par_chambre",
)
NUMERIC_CANDIDATES = (
    "surface_m2",
    "log_surface",
    "nb_chambres",
    "nb_salles_bain",
    "total_rooms",
    "prix_par_m2",
    "prix_par_chambre",
    "is_meuble",
    "is_bureau",
    "is_grande_ville",
    "has_surface",
)
CATEGORICAL_CANDIDATES = ("ville", "region_label", "categorie_prix")
MAX_NULL_PCT = 50


def with_features(listings: DataFrame) -> DataFrame:
    """Add the seven derived columns. Log transforms reduce the skew of price and surface area."""
    bedrooms = F.col("nb_chambres")
    bathrooms = F.col("nb_salles_bain")
    return listings.withColumns(
        {
            LABEL: F.log1p("prix"),
            "log_surface": F.log1p("surface_m2"),
            "total_rooms": F.zeroifnull(bedrooms).cast("bigint")
            + F.zeroifnull(bathrooms),
            "is_meuble": title_flag("titre", FURNISHED_WORDS),
            "is_bureau": title_flag("titre", OFFICE_WORDS),
            "has_surface": F.col("surface_m2").isNotNull().cast("int"),
            "prix_par_chambre": F.when(bedrooms > 0, F.try_divide("prix", bedrooms)),
        }
    )


def summarise_derived_features(df: DataFrame) -> DataFrame:
    """Return the non-null count and the min, first (by id) and max value per derived feature."""

    def build_aggs(name: str) -> dict:
        value = F.col(name).cast("double")
        first = F.min_by(value, F.when(value.isNotNull(), F.col("id")))
        examples = {"least": F.min(value), "first": first, "greatest": F.max(value)}
        return {"value_count": F.count(value), **examples}

    return df.select(
        stack_rows("feature", {name: build_aggs(name) for name in DERIVED})
    )


def evaluate_candidate_features(df: DataFrame) -> DataFrame:
    """Return each candidate feature's null percentage and correlation with the log price."""
    candidates = {name: F.col(name).cast("double") for name in NUMERIC_CANDIDATES}
    # Encode categorical values as a constant, preserving nulls and leaving correlation undefined.
    candidates |= {
        name: F.when(F.col(name).isNotNull(), 0.0) for name in CATEGORICAL_CANDIDATES
    }
    value = F.col("value")
    abs_corr = F.round(F.abs("corr_target"), 9)
    feature_stats = (
        df.select(
            LABEL,
            stack_rows("feature", {n: {"value": v} for n, v in candidates.items()}),
        )
        .groupBy("feature")
        .agg(
            percentage(F.count_if(value.isNull()), F.count("*")).alias("null_pct"),
            correlation(value, F.col(LABEL)).alias("corr_target"),
        )
    )
    kind = F.when(F.col("feature").isin(*NUMERIC_CANDIDATES), "numeric").otherwise(
        "categorical"
    )
    rank_window = Window.partitionBy(kind).orderBy(abs_corr.desc(), "feature")
    rank = F.when(abs_corr.isNotNull(), F.row_number().over(rank_window))
    return (
        labels(df.sparkSession, "feature", list(candidates))
        .join(feature_stats, "feature", "left")
        .select(
            "feature",
            kind.alias("kind"),
            "null_pct",
            (F.col("null_pct") <= MAX_NULL_PCT).alias("usable"),
            "corr_target",
            rank.alias("strength_rank"),
        )
    )
