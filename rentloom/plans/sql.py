"""DuckDB reference queries that give the tests the expected results of this package's jobs."""

from rentloom.cleaning.sql import STAGING_LATEST_PER_LIEN, survivors
from rentloom.functions.sql import (
    CLEAN,
    FIXED_TIMESTAMP,
    FACTS,
    count,
    is_city,
    expand_template,
    trimmed,
    with_nan_as_null,
)
from rentloom.harvest.crawls import MONITORED_FIELDS
from rentloom.harvest.sql import VISITS
from rentloom.quality import sql as quality
from rentloom.quality.sql import STAGEABLE_RECORDS
from rentloom.schemas import (
    FEATURE_FIELDS,
    LISTING_SCHEMA,
    SCRAPED_FIELDS,
    STAGED_FIELDS,
)
from rentloom.warehouse import sql as warehouse
from rentloom.warehouse.sql import upsert_sql, with_natural_keys

_FEATURES = with_nan_as_null(f"({warehouse.SCHEMA_MIGRATION})")


def cleaned_run_sql(records: str, order_by: str) -> str:
    """Build SQL that stages the first record per link by ``order_by`` and cleans the run."""
    return survivors(f"""(
        SELECT {expand_template("$", STAGED_FIELDS)}, 0 AS id, '' AS run_id, {FIXED_TIMESTAMP} AS loaded_at
        FROM {records} WHERE lien IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY lien ORDER BY {order_by}) = 1)""")


HARVEST_TO_BRONZE = f"""
SELECT crawl_id, visit_no, {expand_template("$", SCRAPED_FIELDS)}, url AS lien,
    replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS scraped_at
FROM {VISITS}
WHERE status = 'kept'"""

_FILL_PCT = "100 * count(nullif($, '')) // count(*)"

HARVEST_TO_STAGING = f"""
WITH records AS (
    SELECT *, NULL AS error, {trimmed("ville")} AS city,
        count(*) OVER (PARTITION BY crawl_id, lien) AS copies
    FROM ({HARVEST_TO_BRONZE})),
crawls AS (
    SELECT crawl_id, count(*) AS records, CASE WHEN count(*) < 5 THEN 'min_records'
            WHEN 2 * {count(is_city("ville"))} < count(*) THEN 'ville_fill_rate' END AS failed_rule,
        {quality.counts(quality.SOFT_RULES)},
        count(DISTINCT lien) FILTER (copies > 1) AS repeated_liens,
        {count("prix_type = 'journalier'")} AS daily,
        concat_ws(',', {expand_template(f"if({_FILL_PCT} BETWEEN 40 AND 79, '$', NULL)", MONITORED_FIELDS)})
            AS low_fields,
        concat_ws(',', {expand_template(f"if({_FILL_PCT} < 40, '$', NULL)", MONITORED_FIELDS)})
            AS critical_fields
    FROM records GROUP BY crawl_id),
winners AS (
    SELECT max(crawl_id) AS winner FROM records JOIN crawls USING (crawl_id)
    WHERE failed_rule IS NULL GROUP BY lien)
SELECT crawl_id, records, failed_rule, bad_prix, bad_lien, artefact_ville, repeated_liens,
    {expand_template("($ > 0)::INT", [*quality.SOFT_RULES, "repeated_liens"], " + ")} AS warnings,
    daily, low_fields, critical_fields,
    (SELECT count(*) FROM winners WHERE winner = crawl_id) AS staged
FROM crawls"""

END_TO_END_LOAD = f"""
SELECT lien, titre, prix, prix_type, categorie_prix, ville, quartier, region_label,
    scraped_at::DATE AS date_jour, surface_m2, nb_chambres, etage, prix_par_m2, scraped_at
FROM {cleaned_run_sql(f"({HARVEST_TO_BRONZE})", "crawl_id, visit_no")}"""

_STORES = ("clean", "fact", "feature")

RESTART_AFTER_STOP = f"""
WITH prices AS (
    SELECT lien, prix, 'clean' AS store, false AS is_new, id FROM {CLEAN}
    UNION ALL SELECT lien, prix, 'fact', false, id_annonce FROM {FACTS}
    UNION ALL SELECT lien, prix, 'feature', false, id FROM {_FEATURES}
    UNION ALL SELECT lien, prix, unnest({list(_STORES)}), true, id
        FROM {cleaned_run_sql(STAGEABLE_RECORDS, "file_path DESC, seq")})
SELECT lien, {expand_template("last(prix ORDER BY is_new, id) FILTER (store = '$') AS $_prix", _STORES)},
    count(DISTINCT store)::INT AS stores, bool_or(is_new) AS refreshed
FROM prices
WHERE lien IS NOT NULL
GROUP BY lien"""

STAGING_LOAD = f"""
SELECT run_id, {expand_template("$", STAGED_FIELDS)}
FROM {upsert_sql(
    "raw_annonces",
    f"(SELECT *, file_path AS run_id FROM {STAGEABLE_RECORDS})",
    "file_path DESC, seq, loaded_at DESC, id DESC",
)}"""

CLEAN_BY_RUN = f"SELECT * FROM {survivors('raw_annonces')}"


def _findings_sql(stage: str, conditions: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT run_id, '{stage}' AS stage, '{rule}' AS rule, count(*) AS checked,
            {count(condition)} AS violations, min(id) FILTER ({condition}) AS first_id
        FROM rows_{stage} GROUP BY run_id"""
        for rule, condition in conditions.items()
        if rule != "bad_age"
    )


CLEAN_RUN_WARNINGS = f"""
WITH rows_before AS (
    FROM raw_annonces SEMI JOIN (FROM ({quality.PRE_CLEAN_GATE}) WHERE passed) USING (run_id)),
rows_after AS {quality.with_deviation(f"({CLEAN_BY_RUN})")}
{_findings_sql("before", quality.STAGED_WARNINGS)}
UNION ALL {_findings_sql("after", quality.CLEANED_WARNINGS)}"""

_BACKLOG = survivors(
    f"(SELECT * REPLACE ('' AS run_id) FROM ({STAGING_LATEST_PER_LIEN}))"
)

CLEAN_WHOLE_STAGING = f"""
SELECT {expand_template("$", LISTING_SCHEMA)}, loaded_at FROM {upsert_sql(CLEAN, _BACKLOG, "id DESC")}"""

STAR_LOAD = f"""
SELECT lien, titre, prix, prix_type, surface_m2, prix_par_m2, categorie_prix, ville, quartier,
    places.region_label, nb_chambres, nb_salles_bain, etage, date_jour, loaded_at
FROM {upsert_sql(warehouse.FLAT_STAR, with_natural_keys(CLEAN), "id DESC, id_annonce DESC")}
LEFT JOIN ({warehouse.LOCATION_MEMBERS}) AS places USING (ville, quartier)"""

FEATURE_STORE_LOAD = f"""
SELECT {expand_template("$", FEATURE_FIELDS)}, loaded_at FROM {upsert_sql(_FEATURES, CLEAN, "id DESC")}"""

BI_EXPORT = f"""
SELECT view_name, unnest(['csv', 'parquet']) AS file_format, count(*) AS row_count,
    count(DISTINCT nullif(ville, '')) AS city_count, coalesce(sum(prix), 0) AS price_total,
    coalesce(sum(length(titre)), 0)::BIGINT AS title_chars
FROM (SELECT 'annonces_full' AS view_name, ville, prix, titre FROM ({warehouse.LISTINGS_FULL_VIEW})
    UNION ALL SELECT 'prix_par_ville', ville, prix_max, NULL FROM ({warehouse.PRICE_BY_CITY})
    UNION ALL SELECT 'prix_par_quartier', ville, prix_max, NULL
        FROM ({warehouse.PRICE_BY_DISTRICT}))
GROUP BY view_name"""
