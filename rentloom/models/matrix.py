"""Build the null-free numeric feature matrix used to train the baseline price models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom import vocabulary as words
from rentloom.functions.listings import ordinal_encode
from rentloom.models.features import LABEL, with_features
from rentloom.operators.frames import unpivot_numeric_fields
from rentloom.operators.quantiles import exact_quantiles
from rentloom.reports.scopes import filter_market_listings
from rentloom.sources.scratch import checkpoint, materialize
from rentloom.sources.workspace import Workspace

FEATURES = (
    "log_surface",
    "surface_m2",
    "nb_chambres",
    "nb_salles_bain",
    "total_rooms",
    "is_meuble",
    "is_bureau",
    "is_grande_ville",
    "has_surface",
    "ville_target_enc",
    "categorie_prix_enc",
    "prix_type_enc",
)

# Categories in ascending price order; the unknown category comes first and is encoded as -1.
BAND_ORDER = (words.UNKNOWN_BAND, *words.PRICE_BANDS)
TYPE_ORDER = (words.UNKNOWN_TYPE, words.DAILY, words.MONTHLY)


def get_labelled_listings(listings: DataFrame) -> DataFrame:
    """Return market listings that have a valid log price, with derived features added."""
    return with_features(filter_market_listings(listings).filter(F.col("prix") > -1))


def with_ordinals(df: DataFrame) -> DataFrame:
    """Add ordinal encodings of the price band and price type; unlisted categories become null."""
    return df.withColumns(
        {
            "categorie_prix_enc": ordinal_encode(
                F.col("categorie_prix"), BAND_ORDER, -1
            ),
            "prix_type_enc": ordinal_encode(F.col("prix_type"), TYPE_ORDER, -1),
        }
    )


def build_feature_matrix(
    listings: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """Return ``id``, the twelve features and the log price, with no nulls.

    Nulls are imputed with each feature's exact median, which is reported if ``workspace`` is given.
    The city is target-encoded with its median log price over all rows, and the price band is
    derived from the price. This target leakage makes scores on the matrix optimistic;
    :mod:`rentloom.models.estimator` avoids it.
    """
    labelled = get_labelled_listings(listings)
    city_encodings = materialize(
        exact_quantiles(labelled, ["ville"], LABEL, {"ville_target_enc": 0.5})
    )
    encoded = with_ordinals(labelled.join(city_encodings, "ville", "left"))
    numeric = encoded.selectExpr(
        "id", *[f"double({name}) AS {name}" for name in FEATURES], LABEL
    )
    numeric = checkpoint(numeric)
    imputations = _compute_imputation_medians(numeric, FEATURES)
    if workspace:
        workspace.report_values(
            "feature_fills", imputations, "feature string, nulls long, median double"
        )
    medians = {field: median for field, _, median in imputations if median is not None}
    return (numeric.fillna(medians) if medians else numeric).dropna()


def _compute_imputation_medians(
    df: DataFrame, fields: Sequence[str]
) -> list[tuple[str, int, float | None]]:
    """Return the name, null count and exact median of each field that contains nulls."""
    null_counts = df.selectExpr(
        *[f"count_if({field} IS NULL) AS {field}" for field in fields]
    ).first()
    null_fields = [field for field in fields if null_counts[field]]
    if not null_fields:
        return []
    medians_df = exact_quantiles(
        unpivot_numeric_fields(df, [], null_fields), ["field"], "value", {"median": 0.5}
    )
    medians = {row.field: row.median for row in medians_df.collect()}
    return [(field, null_counts[field], medians.get(field)) for field in null_fields]
