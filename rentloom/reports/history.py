"""Asking price history, rebuilt from snapshots because the stored tables overwrite old prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentloom.operators.grouping import keep_last


def build_price_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per link and period of unchanged price and price type.

    ``valid_to`` is the start of the next period. ``price_ratio`` is the price divided by the
    previous period's, or null if the price type changed. Rows are first deduplicated by link and
    snapshot time, so even a heavily skewed link has no more rows than there are snapshots.
    """
    priced = snapshots.filter(F.col("lien").isNotNull() & (F.col("prix") > 0))
    offers = priced.selectExpr(
        "lien", "snapshot_at", "row_id", "struct(prix, prix_type) AS offer"
    )
    deduped = keep_last(offers, ["lien", "snapshot_at"], ["row_id"])

    offer = F.col("offer")
    time_window = Window.partitionBy("lien").orderBy("snapshot_at")
    flagged = deduped.withColumn(
        "changed", ~offer.eqNullSafe(F.lag(offer).over(time_window))
    )
    numbered = flagged.withColumn(
        "period_no", F.count_if("changed").over(time_window).cast("int")
    )
    periods = numbered.groupBy("lien", "period_no", "offer").agg(
        F.min("snapshot_at").alias("valid_from"),
        F.max("snapshot_at").alias("last_seen"),
        F.count("*").alias("sightings"),
    )

    period_window = Window.partitionBy("lien").orderBy("period_no")
    prev_offer = F.lag(offer).over(period_window)
    ratio = F.when(
        offer.prix_type.eqNullSafe(prev_offer.prix_type), offer.prix / prev_offer.prix
    )
    return periods.select(
        *(
            "lien",
            "period_no",
            "offer.prix",
            "offer.prix_type",
            "valid_from",
            "last_seen",
        ),
        F.lead("valid_from").over(period_window).alias("valid_to"),
        "sightings",
        ratio.alias("price_ratio"),
    )
