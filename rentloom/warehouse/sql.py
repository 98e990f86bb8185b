"""DuckDB reference SQL that tests use to verify this package's queries."""

from rentloom.functions.sql import (
    CLEAN,
    FIXED_TIMESTAMP,
    FACTS,
    SILVER,
    count,
    expand_template,
    mean,
    parse_timestamp,
    trimmed,
    with_nan_as_null,
)
from rentloom.schemas import FACT_FIELDS, LISTING_SCHEMA, TABLE_SCHEMAS
from rentloom.warehouse.dimensions import DIMENSIONS
from rentloom.warehouse.reconciliation import COMPARED_FIELDS


def upsert_sql(target: str, batch: str, order: str) -> str:
    """Build SQL keeping the first row per link in ``order``, preferring batch rows (``is_new``)."""
    return f"""(
    SELECT *, lien IS NOT NULL AND NOT bool_and(is_new) OVER (PARTITION BY lien) AS was_stored
    FROM (SELECT *, false AS is_new FROM {target}
          UNION ALL BY NAME
          SELECT COLUMNS(lambda c: c <> 'loaded_at'), {FIXED_TIMESTAMP} AS loaded_at, true AS is_new
          FROM {batch})
    QUALIFY lien IS NULL OR row_number() OVER (PARTITION BY lien ORDER BY is_new DESC, {order}) = 1
)"""


def with_natural_keys(listings: str) -> str:
    """Build SQL that adds all three dimensions' natural keys and defaults the price type."""
    floor = trimmed("etage")
    return f"""(
    SELECT * REPLACE (coalesce(ville, '') AS ville, coalesce(quartier, '') AS quartier,
            nb_chambres::BIGINT AS nb_chambres, nb_salles_bain::BIGINT AS nb_salles_bain,
            if(regexp_full_match({floor}, '[+-]?[0-9]+'),
                try_cast({floor} AS HUGEINT)::VARCHAR, '') AS etage,
            coalesce(prix_type, 'mensuel') AS prix_type),
        coalesce(scraped_at, {FIXED_TIMESTAMP})::DATE AS date_jour
    FROM {listings})"""


SCHEMA_MIGRATION = f"""
SELECT {expand_template("$", TABLE_SCHEMAS["feature_store"])}
FROM (SELECT *, 'mensuel' AS prix_type FROM feature_store)"""

CLEAN_STORE_UPSERT = f"""
SELECT {expand_template("$", LISTING_SCHEMA)}, loaded_at,
    CASE WHEN NOT is_new THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS outcome
FROM {upsert_sql(CLEAN, SILVER, "snapshot_at DESC, row_id DESC, id DESC")}"""

# Surrogate keys of new members are arbitrary, so the three dimension queries leave them null.
LOCATION_MEMBERS = f"""
WITH given AS (
    SELECT ville, quartier, {trimmed("quartier")} <> '' AS quartier_known,
        coalesce(nullif(last(region_label ORDER BY id), ''), 'Autre') AS region_label,
        coalesce(last(is_grande_ville ORDER BY id), false) AS is_grande_ville
    FROM {with_natural_keys(CLEAN)} GROUP BY ville, quartier)
SELECT ville, quartier, id_localisation,
    {expand_template("coalesce(given.$, old.$) $", ("quartier_known", "region_label", "is_grande_ville"))},
    CASE WHEN id_localisation IS NULL THEN 'inserted' WHEN given.region_label IS NULL THEN 'kept'
        ELSE 'updated' END AS outcome
FROM dim_localisation AS old FULL JOIN given USING (ville, quartier)"""

_FEATURE_KEYS = ("nb_chambres", "nb_salles_bain", "etage")

FEATURE_MEMBERS = f"""
WITH given AS (
    SELECT {expand_template("$", _FEATURE_KEYS)}, count(*) AS n FROM {with_natural_keys(CLEAN)} GROUP BY ALL)
SELECT {expand_template("coalesce(old.$, given.$) AS $", _FEATURE_KEYS)}, id_caracteristiques,
    id_caracteristiques IS NULL AS is_new, coalesce(n, 0) AS listings
FROM (SELECT {expand_template("$", _FEATURE_KEYS)}, min(id_caracteristiques) AS id_caracteristiques
      FROM dim_caracteristiques GROUP BY ALL) AS old
FULL JOIN given ON {expand_template("old.$ IS NOT DISTINCT FROM given.$", _FEATURE_KEYS, " AND ")}"""

DATE_MEMBERS = f"""
SELECT date_jour, id_temps, annee, trimestre, mois, jour, jour_semaine, false AS is_new
FROM dim_temps
UNION ALL
SELECT DISTINCT date_jour, NULL, {expand_template("$(date_jour)::INT", ("year", "quarter", "month", "day"))},
    isodow(date_jour)::INT - 1, true
FROM {with_natural_keys(CLEAN)} ANTI JOIN dim_temps USING (date_jour)"""

REJECT_OR_COMMIT = f"""
SELECT run_id, count(*) AS row_count, {count("date_key IS NULL")} AS rejected,
    min(id) FILTER (date_key IS NULL) AS first_rejected_id, rejected = 0 AS committed,
    if(committed, row_count, 0) AS rows_written,
    if(committed, count(DISTINCT date_key), 0) AS dates_written
FROM (SELECT *, if(scraped_at IS NULL, {FIXED_TIMESTAMP}, {parse_timestamp("scraped_at")})::DATE AS date_key
      FROM raw_annonces)
GROUP BY run_id"""

STAR_INTEGRITY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS dimension, count(*) AS facts, count(*) - count(f.{key}) AS null_keys,
        count(f.{key}) FILTER (d.{key} IS NULL) AS orphans,
        count(DISTINCT f.{key}) FILTER (d.{key} IS NULL) AS orphan_keys,
        (SELECT count(*) FROM {table}) AS members,
        (SELECT count(*) FROM {table}) - count(DISTINCT d.{key}) AS unused_members,
        orphans = 0 AS passed
    FROM fact_annonce AS f LEFT JOIN {table} AS d ON f.{key} = d.{key}"""
    for table, key in (
        (dimension.table, dimension.id_column) for dimension in DIMENSIONS
    )
)

FLAT_STAR = f"""(
    FROM {FACTS} LEFT JOIN dim_localisation USING (id_localisation)
    LEFT JOIN dim_caracteristiques USING (id_caracteristiques)
    LEFT JOIN dim_temps USING (id_temps))"""


def _reconciliation_sql(
    store: str, expected: str, actual: str, time_column: str
) -> str:
    dedup_template = """(FROM $ WHERE lien IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY lien ORDER BY id DESC) = 1)"""
    mismatches = expand_template(
        "if(a.$ IS DISTINCT FROM b.$, '$', NULL)",
        sorted([*COMPARED_FIELDS, time_column]),
    )
    return f"""
    SELECT '{store}' AS store, lien,
        CASE WHEN b.id IS NULL THEN 'missing' WHEN a.id IS NULL THEN 'extra' ELSE 'stale' END
            AS problem,
        if(problem = 'stale', concat_ws(',', {mismatches}), NULL) AS differing
    FROM {dedup_template.replace("$", expected)} AS a FULL JOIN {dedup_template.replace("$", actual)} AS b USING (lien)
    WHERE differing IS DISTINCT FROM ''"""


_STORED_FACTS = f"(SELECT *, id_annonce AS id FROM {FLAT_STAR})"

STORE_RECONCILIATION = f"""
{_reconciliation_sql("star", with_natural_keys(CLEAN), _STORED_FACTS, "date_jour")}
UNION ALL
{_reconciliation_sql("feature_store", CLEAN, with_nan_as_null(f"({SCHEMA_MIGRATION})"), "scraped_at")}"""

LISTINGS_FULL_VIEW = f"""
SELECT id_annonce, ville, quartier, quartier_known, region_label, is_grande_ville, nb_chambres,
    nb_salles_bain, etage, date_jour, annee, trimestre, mois, {expand_template("$", FACT_FIELDS)}
FROM {FLAT_STAR}
WHERE prix_type <> 'journalier_suspect'"""

_PRICES = f"""region_label, prix_type, count(*) AS nb_annonces, round({mean("prix")}) AS prix_moyen,
    round({mean("prix_par_m2")}) AS prix_m2_moyen, min(prix) AS prix_min, max(prix) AS prix_max
FROM ({LISTINGS_FULL_VIEW})
WHERE prix IS NOT NULL"""

PRICE_BY_CITY = f"SELECT ville, {_PRICES} AND ville IS NOT NULL GROUP BY ALL"

PRICE_BY_DISTRICT = f"""
SELECT ville, quartier, {_PRICES} AND quartier_known GROUP BY ALL HAVING count(*) >= 3"""
