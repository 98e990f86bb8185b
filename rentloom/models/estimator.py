"""Estimate rents from the attributes available before a listing is priced.

Fits a ridge regression of log price on size, rooms, floor and title keywords, then applies city and
district corrections. To avoid leakage, no feature is derived from a listing's own price, and
imputation values, corrections and coefficients are fitted on the training split only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom import vocabulary as words
from rentloom.functions.listings import floor_number, property_type, title_flag
from rentloom.functions.text import or_default
from rentloom.models import splits
from rentloom.models.features import LABEL
from rentloom.models.ridge import fit_ridge
from rentloom.models.trees import PREDICTION
from rentloom.operators.frames import alias_columns
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.scratch import checkpoint, materialize

UNPRICED = "unpriced"

# Shrink each location's correction as if it had this many extra listings with zero residual.
PRIOR_LISTINGS = 10


def _home_features() -> dict[str, Column]:
    log_sizes = {
        name: F.log(name) for name in ("surface_m2", "nb_chambres", "nb_salles_bain")
    }
    home_type = property_type("titre")
    return {
        **{f"log_{name}": log_size for name, log_size in log_sizes.items()},
        "no_surface": log_sizes["surface_m2"].isNull(),
        "rooms_without_surface": F.when(
            log_sizes["surface_m2"].isNull(), log_sizes["nb_chambres"]
        ),
        "floor": floor_number("etage"),
        "furnished": title_flag("titre", words.FURNISHED_WORDS),
        "daily": title_flag("titre", words.DAILY_WORDS),
        **{
            f"kind_{index}": home_type == name
            for index, name in enumerate(words.PROPERTY_TYPES)
        },
    }


def estimate_rents(listings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each listing's ``split_name``, price and ``estimated_prix``, plus both log prices."""
    is_priced = F.col("prix") > 0
    features = {name: value.cast("double") for name, value in _home_features().items()}
    features_df = checkpoint(
        listings.select(
            "id",
            F.when(is_priced, splits.split_name(settings))
            .otherwise(UNPRICED)
            .alias("split_name"),
            "prix",
            F.when(is_priced, F.log1p("prix")).alias(LABEL),
            or_default("ville").alias("ville"),
            or_default("quartier").alias("quartier"),
            *alias_columns(features),
        )
    )
    means = [F.zeroifnull(F.avg(name)) for name in features]
    train = splits.part(features_df, splits.TRAIN)
    min_label, max_label, *fill_values = train.select(
        F.min(LABEL), F.max(LABEL), *means
    ).first()
    features_df = features_df.fillna(dict(zip(features, fill_values)))

    model = fit_ridge(splits.part(features_df, splits.TRAIN), list(features), LABEL)
    scored = features_df.withColumn(PREDICTION, model.prediction())
    for location_cols in (["ville"], ["ville", "quartier"]):
        scored = _with_location_correction(scored, location_cols)
    clipped = F.least(F.greatest(PREDICTION, F.lit(min_label)), F.lit(max_label))
    estimates = {"estimated_prix": F.expm1(clipped), PREDICTION: clipped}
    return scored.select("id", "split_name", "prix", *alias_columns(estimates), LABEL)


def _with_location_correction(scored: DataFrame, location_cols: list[str]) -> DataFrame:
    """Add the location's smoothed mean training residual to the prediction (0 if unseen)."""
    offset = F.sum(F.col(LABEL) - F.col(PREDICTION)) / (F.count("*") + PRIOR_LISTINGS)
    offsets = (
        splits.part(scored, splits.TRAIN)
        .groupBy(location_cols)
        .agg(offset.alias("_level"))
    )
    corrected = F.col(PREDICTION) + F.zeroifnull("_level")
    joined = scored.join(materialize(offsets), location_cols, "left")
    return joined.withColumn(PREDICTION, corrected).drop("_level")
