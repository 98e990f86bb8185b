"""DuckDB reference queries that produce the expected final tables for the streaming tests."""

from rentloom.cleaning.sql import TYPED_STAGING
from rentloom.functions.sql import (
    SILVER,
    count,
    filled,
    is_city,
    expand_template,
    parse_timestamp,
)
from rentloom.harvest.sql import RENTAL_ANCHORS
from rentloom.quality.sql import STAGEABLE_RECORDS
from rentloom.schemas import STAGED_FIELDS
from rentloom.warehouse.sql import with_natural_keys

_IS_CURRENT = (
    "row_number() OVER (PARTITION BY lien ORDER BY snapshot_at DESC, row_id DESC) = 1"
)

STREAM_BRONZE_STAGING = f"""
SELECT file_path, seq, {expand_template("$", STAGED_FIELDS)}
FROM {STAGEABLE_RECORDS}
QUALIFY lien IS NULL OR row_number() OVER (PARTITION BY lien ORDER BY file_path DESC, seq) = 1"""

STREAM_CLEAN_LISTINGS = f"""
SELECT lien, id, titre, prix, prix_type, ville, quartier, surface_m2, nb_chambres, nb_salles_bain,
    scraped_at, prix_par_m2, categorie_prix, region_label
FROM {TYPED_STAGING}
WHERE lien IS NOT NULL AND verdict = 'kept'
QUALIFY row_number() OVER (PARTITION BY lien ORDER BY loaded_at DESC, id DESC) = 1"""

STREAM_STAR_LOAD = f"""
SELECT row_id, lien, titre, prix, prix_type, surface_m2, prix_par_m2, categorie_prix, ville,
    quartier, nb_chambres, nb_salles_bain, etage, date_jour
FROM {with_natural_keys(SILVER)}
QUALIFY lien IS NULL OR {_IS_CURRENT}"""

STREAM_CITY_PRICES = f"""
SELECT ville, prix_type, count(*) AS nb_annonces, avg(prix) AS prix_moyen, min(prix) AS prix_min,
    max(prix) AS prix_max
FROM (FROM {SILVER} WHERE lien IS NOT NULL QUALIFY {_IS_CURRENT})
WHERE ville IS NOT NULL AND prix IS NOT NULL AND prix_type <> 'journalier_suspect'
GROUP BY ville, prix_type"""

STREAM_NEW_LISTING_URLS = f"""
SELECT href AS url FROM {RENTAL_ANCHORS} EXCEPT SELECT lien FROM clean_annonces"""

STREAM_DAILY_QUALITY = f"""
SELECT coalesce(read_time::DATE::VARCHAR, 'unknown') AS scrape_day, count(*) AS row_count,
    {count(filled("prix"))} AS with_prix, {count(filled("surface"))} AS with_surface,
    {count(is_city("ville"))} AS with_ville,
    {count("loaded_at > read_time + INTERVAL 24 HOUR")} AS late_rows,
    2 * least(with_prix, with_ville) < row_count AS alert
FROM (SELECT *, {parse_timestamp("scraped_at")} AS read_time FROM raw_annonces)
GROUP BY scrape_day"""
