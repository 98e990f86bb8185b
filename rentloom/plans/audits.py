"""Audit job outputs by reading back the written data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.text import empty_to_null
from rentloom.operators.frames import union_all
from rentloom.operators.upsert import BatchKeyFilter
from rentloom.sources.exports import ExportPaths, read_export
from rentloom.sources.workspace import Workspace
from rentloom.warehouse import star

PRICE_STORES = {
    "clean_prix": ("clean", "clean_annonces"),
    "fact_prix": ("star", "fact_annonce"),
    "feature_prix": ("features", "feature_store"),
}


def reconstruct_stored_listings(workspace: Workspace, batch: DataFrame) -> DataFrame:
    """Reconstruct a loaded batch's listings from the star schema, feature store and clean store."""
    key_filter = BatchKeyFilter(batch, "lien")
    tables = star.read_star_version(workspace.store("star").version())
    facts_df = star.flatten(
        {**tables, star.FACT_TABLE: key_filter.affected(tables[star.FACT_TABLE])}
    ).select(
        *("lien", "titre", "prix", "prix_type", "categorie_prix"),
        *("ville", "quartier", "region_label", "date_jour"),
    )
    features_df = key_filter.affected(workspace.store("features").read("feature_store"))
    clean_df = key_filter.affected(workspace.store("clean").read("clean_annonces"))
    return (
        facts_df.join(batch, "lien", "left_semi")
        .join(features_df.select("lien", "surface_m2", "nb_chambres", "etage"), "lien")
        .join(clean_df.select("lien", "prix_par_m2", "scraped_at"), "lien")
    )


def get_prices_by_store(workspace: Workspace, batch: DataFrame) -> DataFrame:
    """Return each stored listing's price per store and whether the loaded batch refreshed it."""
    price_dfs = [
        workspace.store(store)
        .read(table)
        .select("lien", "prix", F.lit(column).alias("store"))
        for column, (store, table) in PRICE_STORES.items()
    ]
    store = F.col("store")
    return (
        union_all([batch.select("lien"), *price_dfs])
        .dropna(subset="lien")
        .groupBy("lien")
        .agg(
            *[
                F.max(F.when(store == name, F.col("prix"))).alias(name)
                for name in PRICE_STORES
            ],
            F.count(store).cast("int").alias("stores"),
            F.bool_or(store.isNull()).alias("refreshed"),
        )
    )


def compute_control_totals(
    views: Mapping[str, DataFrame], exports: Mapping[str, ExportPaths]
) -> DataFrame:
    """Compute row count, city count, price sum and total title length per exported view and format."""
    return union_all(
        _compute_view_totals(
            read_export(
                views[name].sparkSession, file_format, path, views[name].schema
            ),
            name,
            file_format,
        )
        for name, export_paths in exports.items()
        for file_format, path in export_paths.items()
    )


def _compute_view_totals(df: DataFrame, view_name: str, file_format: str) -> DataFrame:
    price, title = (
        ("prix", F.col("titre")) if "titre" in df.columns else ("prix_max", F.lit(""))
    )
    return df.select(
        F.lit(view_name).alias("view_name"),
        F.lit(file_format).alias("file_format"),
        F.count("*").alias("row_count"),
        F.count_distinct(empty_to_null("ville")).alias("city_count"),
        F.zeroifnull(F.sum(price)).alias("price_total"),
        F.zeroifnull(F.sum(F.length(title))).alias("title_chars"),
    )
