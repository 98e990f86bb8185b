"""DuckDB SQL equivalents of this package's queries, used as reference results in tests."""

from itertools import combinations

from rentloom.functions.sql import (
    CLEAN,
    FACTS,
    MARKET,
    SILVER,
    STUDY,
    count,
    normalize_digits,
    round_half_even,
    expand_template,
    mean,
    trimmed,
    union,
)
from rentloom.models.sql import LISTINGS_WITH_FEATURES
from rentloom.quality.sql import SILVER_SCORECARD
from rentloom.reports.exploration import ATTRIBUTE_FIELDS
from rentloom.reports.queries import (
    AUDITED_FIELDS,
    CORRELATED_FIELDS,
    LABEL_FIELDS,
    NUMERIC_FIELDS,
)
from rentloom.schemas import TABLE_SCHEMAS
from rentloom.sources.sql import BRONZE_OBJECTS

_EXCLUDE_COURSES = "ville IS DISTINCT FROM 'COURS ET FORMATIONS'"

KPI_SUMMARY = f"""
FROM (
    SELECT count(*)::DOUBLE AS total_listings, count(DISTINCT ville)::DOUBLE AS cities_covered,
        {round_half_even(mean("prix"))} AS avg_price, {round_half_even("median(prix)")} AS median_price,
        {round_half_even(mean("surface_m2", 10))} / 10 AS avg_surface,
        {round_half_even(mean("prix_par_m2", 10))} / 10 AS avg_price_m2,
        {round_half_even(mean("is_grande_ville::INT", 100))} AS big_city_pct,
        {round_half_even(mean("(surface_m2 IS NOT NULL)::INT", 100))} AS surface_fill_pct
    FROM {MARKET}
) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))"""

CITY_MARKET_STATS = f"""
SELECT ville, count(*) AS listings, {round_half_even("median(prix)")} AS median_prix,
    {round_half_even(mean("prix"))} AS mean_prix, {round_half_even("min(prix)")} AS min_prix,
    {round_half_even("max(prix)")} AS max_prix, {round_half_even(mean("surface_m2"))} AS mean_surface,
    {round_half_even(mean("prix_par_m2"))} AS mean_prix_m2,
    median(prix_par_m2) FILTER (surface_m2 IS NOT NULL) AS median_prix_m2
FROM {MARKET}
WHERE ville IS NOT NULL
GROUP BY ville"""

CATEGORY_BY_CITY = f"""
SELECT ville, categorie_prix,
    list_position(['Très Bas', 'Bas', 'Moyen', 'Élevé', 'Luxe'], categorie_prix) AS band_order,
    count(*) AS listings, count(*) / sum(count(*)) OVER (PARTITION BY ville) AS city_share
FROM {MARKET}
WHERE ville IS NOT NULL AND categorie_prix IS NOT NULL
GROUP BY ville, categorie_prix"""

DASHBOARD_EXPORT = f"""
SELECT * EXCLUDE (id, titre, loaded_at), CASE
    WHEN regexp_matches(lower(titre), 'bureau|plateau|local|professionnel|commercial|immeuble')
        THEN 'Bureau / Commercial'
    WHEN regexp_matches(lower(titre), 'villa|riad') THEN 'Villa / Riad'
    WHEN contains(lower(titre), 'studio') THEN 'Studio'
    WHEN contains(lower(titre), 'appart') THEN 'Appartement' ELSE 'Autre' END AS property_type
FROM {MARKET}"""

PROPERTY_TYPE_STATS = f"""
SELECT property_type, count(*) AS listings, count(*) / sum(count(*)) OVER () AS share,
    {round_half_even("median(prix)")} AS median_prix, {round_half_even(mean("surface_m2"))} AS mean_surface
FROM ({DASHBOARD_EXPORT})
GROUP BY property_type"""

# The two inner CTEs shadow the tables, so the queries above read only the latest snapshot.
LATEST_SNAPSHOT_REVIEW = f"""
WITH newest AS (
    FROM silver_annonces
    QUALIFY run_id = first(run_id) OVER (ORDER BY snapshot_at DESC, run_id DESC))
SELECT section, item, (SELECT min(run_id) FROM newest) AS run_id, figure::DOUBLE AS figure,
    CASE WHEN section IN ('city', 'property_type') THEN row_number() OVER (
        PARTITION BY section ORDER BY figure DESC, item)::INT END AS line_no
FROM (
    WITH silver_annonces AS (FROM newest),
        clean_annonces AS (SELECT *, row_id AS id, snapshot_at AS loaded_at FROM newest)
    SELECT 'check' AS section, check_name AS item, violations AS figure FROM ({SILVER_SCORECARD})
    UNION ALL SELECT 'kpi', metric, metric_value FROM ({KPI_SUMMARY})
    UNION ALL SELECT 'city', ville, median_prix FROM ({CITY_MARKET_STATS})
    UNION ALL SELECT 'property_type', property_type, listings FROM ({PROPERTY_TYPE_STATS}))"""

LISTING_PRICE_HISTORY = f"""
WITH sightings AS (
    FROM {SILVER} WHERE lien IS NOT NULL AND prix > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY lien, snapshot_at)),
periods AS (
    SELECT lien, prix, prix_type, min(snapshot_at) AS valid_from, max(snapshot_at) AS last_seen,
        count(*) AS sightings
    FROM (SELECT *, row_number() OVER (PARTITION BY lien ORDER BY snapshot_at)
              - row_number() OVER (PARTITION BY lien, prix, prix_type ORDER BY snapshot_at) AS gap
          FROM sightings)
    GROUP BY lien, prix, prix_type, gap)
SELECT lien, (row_number() OVER in_time)::INT AS period_no, prix, prix_type, valid_from, last_seen,
    lead(valid_from) OVER in_time AS valid_to, sightings,
    CASE WHEN prix_type IS NOT DISTINCT FROM lag(prix_type) OVER in_time
        THEN prix / lag(prix) OVER in_time END AS price_ratio
FROM periods
WINDOW in_time AS (PARTITION BY lien ORDER BY valid_from)"""

CITY_PRICE_TREND = f"""
WITH months AS (
    SELECT ville, date_trunc('month', date_jour)::DATE AS month_start, count(*) AS listings,
        median(prix) AS median_prix, median(prix_par_m2) AS median_prix_m2
    FROM {FACTS} JOIN dim_localisation USING (id_localisation) JOIN dim_temps USING (id_temps)
    WHERE prix_type = 'mensuel' AND prix > 0
    GROUP BY ALL)
SELECT this.*, this.median_prix / earlier.median_prix AS price_ratio
FROM months AS this LEFT JOIN months AS earlier
    ON this.ville = earlier.ville AND this.month_start = earlier.month_start + INTERVAL 1 MONTH"""

HIGH_VALUE_DISTRICTS = f"""
WITH rents AS (
    SELECT *, median(prix_par_m2) OVER (PARTITION BY ville) AS city_median_prix_m2
    FROM {FACTS} JOIN dim_localisation USING (id_localisation)
    WHERE prix_type = 'mensuel' AND prix_par_m2 > 0)
SELECT *, median_prix_m2 / city_median_prix_m2 AS premium, row_number() OVER (
    PARTITION BY ville ORDER BY round(median_prix_m2, 6) DESC, quartier)::INT AS city_rank
FROM (SELECT ville, quartier, count(*) AS listings, median(prix_par_m2) AS median_prix_m2,
          city_median_prix_m2
      FROM rents WHERE quartier_known GROUP BY ALL HAVING listings >= 3)"""

_UNPIVOTED_LABELS = f"""(SELECT field, label, prix
    FROM {STUDY} UNPIVOT (label FOR field IN ({expand_template("$", LABEL_FIELDS)})))"""

CATEGORY_VALUE_COUNTS = f"""
SELECT *, listings / sum(listings) OVER (PARTITION BY field) AS share,
    row_number() OVER (PARTITION BY field ORDER BY listings DESC, label)::INT AS frequency_rank
FROM (SELECT field, label, count(*) AS listings FROM {_UNPIVOTED_LABELS} GROUP BY ALL)"""


def _with_fences_sql(relation: str, partition_by: str) -> str:
    return f"""(
    SELECT *, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high,
        value NOT BETWEEN fence_low AND fence_high AS is_outlier
    FROM (SELECT *, quantile_cont(value, 0.25::DOUBLE) OVER alike AS q1,
              quantile_cont(value, 0.75::DOUBLE) OVER alike AS q3,
              count(*) OVER alike AS value_count
          FROM {relation} WHERE value IS NOT NULL WINDOW alike AS (PARTITION BY {partition_by})))"""


PRICE_BOX_STATS = f"""
SELECT *,
    row_number() OVER (PARTITION BY field ORDER BY median_prix DESC, label)::INT AS median_rank
FROM (SELECT field, label, count(*) AS listings, q1, median(value) AS median_prix, q3,
          least(q1, min(value) FILTER (value >= fence_low)) AS whisker_low,
          greatest(q3, max(value) FILTER (value <= fence_high)) AS whisker_high,
          {count("is_outlier")} AS outliers
      FROM {_with_fences_sql(f"(SELECT field, label, prix AS value FROM {_UNPIVOTED_LABELS})", "field, label")}
      GROUP BY field, label, q1, q3)"""

TOP_DISTRICTS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, quartier)::INT AS place, quartier,
    count(*) AS listings
FROM raw_annonces
WHERE quartier IS NOT NULL AND {_EXCLUDE_COURSES}
GROUP BY quartier
QUALIFY place <= 10"""

_PRICE_DIGITS = f"regexp_replace({normalize_digits('prix')}, '[^0-9]', '', 'g')"

TOP_PRICED_LISTINGS = f"""
SELECT row_number() OVER (ORDER BY prix_digits DESC, id)::INT AS place, id, prix_digits, titre,
    prix, ville, lien
FROM (SELECT *, try_cast({_PRICE_DIGITS} AS BIGINT) AS prix_digits FROM raw_annonces)
WHERE prix_digits IS NOT NULL AND {_EXCLUDE_COURSES}
QUALIFY place <= 5"""

SCRAPE_SESSIONS = f"""
SELECT run_id, count(*) AS listings, min(scraped_at) AS started_at, max(scraped_at) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS duration_minutes,
    listings / nullif(duration_minutes, 0) AS listings_per_minute
FROM {SILVER}
WHERE prix IS NOT NULL AND {_EXCLUDE_COURSES} AND ville IS DISTINCT FROM 'Cours Et Formations'
GROUP BY run_id"""

CUMULATIVE_LISTINGS = f"""
SELECT id, scraped_at, row_number() OVER (ORDER BY scraped_at NULLS LAST, id) AS listing_num
FROM {MARKET}"""

_UNPIVOTED_NUMBERS = f"""(WITH featured AS {LISTINGS_WITH_FEATURES}
    {union("SELECT '$' field, $::DOUBLE AS value FROM featured", [*NUMERIC_FIELDS, "log_prix"])})"""
_SKEW = "CASE WHEN count(value) >= 3 THEN if(min(value) = max(value), 0, skewness(value)) END"

NUMERIC_PROFILE = f"""
SELECT field, count(value) AS value_count, 100 * avg((value IS NULL)::INT) AS missing_pct,
    avg(value) AS mean_value, stddev_samp(value) AS std_dev, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value, {_SKEW} AS skew
FROM {_UNPIVOTED_NUMBERS}
GROUP BY field"""

NUMERIC_HISTOGRAMS = f"""
WITH numbers AS (FROM {_UNPIVOTED_NUMBERS} WHERE value IS NOT NULL),
scales AS (
    SELECT field, if(field = 'log_prix', 20, 15) AS k,
        if(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS lo, max(value) + margin AS hi
    FROM numbers GROUP BY field),
binned AS (
    SELECT field, value, least(k, 1 + floor(k * (value - lo) / (hi - lo)))::INT AS bin_no
    FROM numbers JOIN scales USING (field))
SELECT field, bin_no, lo + (bin_no - 1) * (hi - lo) / k AS bin_low,
    lo + bin_no * (hi - lo) / k AS bin_high, count(value) AS listings
FROM (SELECT *, unnest(range(1, k + 1))::INT AS bin_no FROM scales)
LEFT JOIN binned USING (field, bin_no)
GROUP BY ALL"""

SURFACE_PRICE_DENSITY = f"""
WITH points AS (
    SELECT min(surface_m2) OVER () AS left_edge, max(surface_m2) OVER () - left_edge AS width,
        min(prix) OVER () AS bottom, max(prix) OVER () - bottom AS height,
        if(width = 0, 0, 40 * (surface_m2 - left_edge) / width) AS x,
        if(height = 0, 0, 23 * (prix - bottom) / height) AS y
    FROM {CLEAN} WHERE surface_m2 > 0 AND prix > 0 AND {_EXCLUDE_COURSES}),
centres AS (
    SELECT *, {round_half_even("x")} AS x1, {round_half_even("y")} AS y1,
        floor(x) + 0.5 AS x2, floor(y) + 0.5 AS y2
    FROM points),
cells AS (
    SELECT *, (x - x1) ** 2 + 3 * (y - y1) ** 2 < (x - x2) ** 2 + 3 * (y - y2) ** 2 AS is_first,
        (2 * if(is_first, x1, x2))::INT AS cell_x, (2 * if(is_first, y1, y2))::INT AS cell_y
    FROM centres)
SELECT cell_x, cell_y, left_edge + cell_x * width / 80 AS centre_surface,
    bottom + cell_y * height / 46 AS centre_prix, count(*) AS listings
FROM cells
GROUP BY ALL"""

CORRELATION_MATRIX = f"WITH featured AS {LISTINGS_WITH_FEATURES} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count({a}::DOUBLE + {b}) AS pair_count,
        nullif(corr({a}::DOUBLE, {b}), 'NaN') AS correlation FROM featured"""
    for b, a in combinations(CORRELATED_FIELDS, 2)
)

_AUDITED_VALUES = _with_fences_sql(
    f"""({union(f"SELECT *, '$' AS field, $ AS value FROM {SILVER}", AUDITED_FIELDS)})""",
    "field",
)

IQR_OUTLIER_AUDIT = f"""
SELECT field, value_count, q1, q3, fence_low, fence_high, {count("is_outlier")} AS outliers,
    100 * outliers / (SELECT count(*) FROM silver_annonces) AS outlier_pct
FROM {_AUDITED_VALUES}
WHERE value_count >= 4
GROUP BY field, value_count, q1, q3, fence_low, fence_high"""

IQR_OUTLIER_ROWS = f"""
SELECT row_id, run_id, titre, ville, field, value
FROM {_AUDITED_VALUES}
WHERE value_count >= 4 AND is_outlier"""

_MISSING_FIELD_EXPRS = expand_template(
    "if($ IS NULL, '$', NULL)", (*NUMERIC_FIELDS, "age_bien")
)

MISSING_VALUE_PATTERNS = f"""
SELECT *, 100 * row_count / sum(row_count) OVER () AS share_pct
FROM (SELECT concat_ws(',', {_MISSING_FIELD_EXPRS}) AS missing_fields, list_count([{_MISSING_FIELD_EXPRS}])::INT AS missing_count,
          count(*) AS row_count
      FROM {SILVER} GROUP BY ALL)"""

MISSING_VALUE_SHARES = union(
    f"""SELECT '$' AS field, count(*) - count($) AS missing,
        100 * avg(($ IS NULL)::INT) AS missing_pct FROM {CLEAN}""",
    TABLE_SCHEMAS["clean_annonces"],
)

DUPLICATE_LIENS = """
SELECT id, run_id, lien, count(*) OVER alike AS copies, count(DISTINCT run_id) OVER alike AS runs,
    id > min(id) OVER alike AS is_extra
FROM raw_annonces
WINDOW alike AS (PARTITION BY lien)
QUALIFY copies > 1"""

NEAR_DUPLICATE_LISTINGS = f"""
SELECT id, lien, ville, prix, surface_m2, count(*) OVER alike AS group_size,
    min(id) OVER alike AS group_id
FROM {CLEAN}
WINDOW alike AS (PARTITION BY ville, prix, surface_m2)
QUALIFY group_size > 1"""

_STRICT_NUMBER_SQL = rf"""SELECT '$', ville, price, CASE
    WHEN regexp_full_match({trimmed("$")}, '-?[0-9]{{1,18}}(\.[0-9]+)?')
    THEN try_cast({trimmed("$")} AS DOUBLE) END FROM records"""

BRONZE_EXPLORATION = f"""
WITH records AS (SELECT *, try_cast({_PRICE_DIGITS} AS DOUBLE) AS price FROM {BRONZE_OBJECTS}),
numbers AS (
    SELECT 'prix' AS field, ville, price, price AS value FROM records
    UNION ALL {union(_STRICT_NUMBER_SQL, ATTRIBUTE_FIELDS)}),
unfilled AS (
    SELECT field, {count("value IS NULL")} AS missing, 100 * missing / count(*) AS missing_pct,
        {_SKEW} AS skew, CASE
            WHEN field IN ('surface', 'nb_chambres', 'nb_salles_bain') THEN median(value)
            WHEN field = 'etage' THEN (
                SELECT value FROM numbers WHERE field = 'etage' AND value IS NOT NULL
                GROUP BY value ORDER BY count(*) DESC, value LIMIT 1) END AS fill_value
    FROM numbers GROUP BY field)
SELECT unfilled.*, avg(value) AS mean_value, median(value) AS median_value,
    nullif(corr(value, price), 'NaN') AS corr_prix
FROM unfilled LEFT JOIN (
    SELECT field, price, coalesce(value, fill_value) AS value
    FROM numbers JOIN unfilled USING (field) WHERE {_EXCLUDE_COURSES}
) USING (field)
GROUP BY ALL"""
