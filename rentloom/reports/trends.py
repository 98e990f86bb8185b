"""Monthly rent trends and district comparisons from the star schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentloom.operators.frames import unpivot_numeric_fields
from rentloom.operators.quantiles import exact_quantiles
from rentloom.vocabulary import MONTHLY
from rentloom.warehouse.dimensions import DATE, LOCATION
from rentloom.warehouse.star import FACT_TABLE, Star
from rentloom.warehouse.views import MIN_DISTRICT_LISTINGS


def _monthly_rents(star: Star, measure: str) -> DataFrame:
    rents = star[FACT_TABLE].filter(
        (F.col("prix_type") == MONTHLY) & (F.col(measure) > 0)
    )
    return rents.join(star[LOCATION.table], LOCATION.id_column)


def monthly_trend(star: Star) -> DataFrame:
    """Return median rents by city and month, with the ratio to the previous calendar month."""
    rents = _monthly_rents(star, "prix").join(star[DATE.table], DATE.id_column)
    keys = ["ville", "month_start"]
    monthly = rents.withColumn("month_start", F.trunc("date_jour", "month"))
    unpivoted = unpivot_numeric_fields(monthly, keys, ["prix", "prix_par_m2"])
    is_price = F.col("field") == "prix"
    medians = (
        exact_quantiles(unpivoted, [*keys, "field"], "value", {"median": 0.5})
        .groupBy(keys)
        .agg(
            F.max("value_count").alias("listings"),
            F.max(F.when(is_price, F.col("median"))).alias("median_prix"),
            F.max(F.when(~is_price, F.col("median"))).alias("median_prix_m2"),
        )
    )
    city_window = Window.partitionBy("ville").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(city_window) == F.add_months(
        "month_start", -1
    )
    ratio = F.col("median_prix") / F.lag("median_prix").over(city_window)
    return medians.withColumn("price_ratio", F.when(is_consecutive, ratio))


def district_premiums(star: Star) -> DataFrame:
    """Rank each city's known districts by median rent per square metre relative to the city's."""
    rents = _monthly_rents(star, "prix_par_m2")
    city_medians = exact_quantiles(
        rents, ["ville"], "prix_par_m2", {"city_median_prix_m2": 0.5}
    )
    district_medians = exact_quantiles(
        rents.filter("quartier_known"),
        [LOCATION.id_column, *LOCATION.keys],
        "prix_par_m2",
        {"median_prix_m2": 0.5},
    ).filter(F.col("value_count") >= MIN_DISTRICT_LISTINGS)
    rank_window = Window.partitionBy("ville").orderBy(
        F.round("median_prix_m2", 6).desc(), "quartier", LOCATION.id_column
    )
    return district_medians.join(city_medians.drop("value_count"), "ville").select(
        "ville",
        "quartier",
        F.col("value_count").alias("listings"),
        "median_prix_m2",
        "city_median_prix_m2",
        (F.col("median_prix_m2") / F.col("city_median_prix_m2")).alias("premium"),
        F.row_number().over(rank_window).alias("city_rank"),
    )
