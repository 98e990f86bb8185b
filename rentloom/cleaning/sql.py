"""DuckDB SQL reference implementations of this package's queries, used to verify them in tests."""

from rentloom.functions.sql import (
    FIXED_TIMESTAMP,
    SPACE,
    count,
    normalize_digits,
    round_half_even,
    is_city,
    expand_template,
    number,
    parse_timestamp,
    trimmed,
)
from rentloom.schemas import LISTING_SCHEMA

_COUNTS = ("nb_chambres", "nb_salles_bain")


def _typed(staged: str) -> str:
    """Build a subquery that applies all row-level cleaning steps."""
    return rf"""(
    WITH parsed AS (
        SELECT id, run_id, lien, loaded_at,
            {number("prix")} AS price, {number("surface")} AS surface_m2,
            {expand_template(f"floor({number('$')}) AS read_$", _COUNTS)},
            try_cast(regexp_extract({normalize_digits("etage")}, '[0-9]+') AS DOUBLE) AS read_floor,
            contains(lower(etage), 'rez') AS is_ground,
            {trimmed("coalesce(ville, '')")} AS city,
            {trimmed("coalesce(quartier, '')")} AS district,
            coalesce(nullif({trimmed("titre")}, ''), 'Sans titre') AS titre,
            coalesce(prix_type, 'mensuel') AS given_type, {parse_timestamp("scraped_at")} AS read_time
        FROM {staged}),
    spelt AS (
        SELECT *, standard IS NOT NULL AS matched, coalesce(standard, array_to_string([
            if(i > 1 AND regexp_matches(city[i - 1], '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]'),
                lower(city[i]), upper(city[i]))
            FOR i IN range(1, length(city) + 1)], ''), '') AS ville
        FROM parsed LEFT JOIN (
            SELECT spelling, min(ville) AS standard
            FROM (SELECT ville, unnest(spellings) AS spelling FROM cities) GROUP BY spelling
        ) ON spelling = lower(city))
    SELECT id, run_id, lien, loaded_at, titre, price AS prix, surface_m2, ville, matched,
        given_type,
        {expand_template("CASE WHEN read_$ BETWEEN 1 AND 32767 THEN read_$::INT END AS $", _COUNTS)},
        CASE WHEN is_ground THEN 0 WHEN read_floor <= 50 THEN read_floor::INT END AS etage,
        if(surface_m2 > 0, {round_half_even("price / surface_m2 * 100")} / 100, NULL) AS prix_par_m2,
        coalesce(region_label, 'Autre') AS region_label,
        coalesce(cities.is_grande_ville, false) AS is_grande_ville,
        CASE WHEN lower(district) IN ('', 'toute la ville', 'tout la ville', 'toutes les villes',
                'autre secteur', 'non précisé') THEN ''
            WHEN regexp_full_match(lower(district), 'centre([ -]?ville)?') THEN 'Centre Ville'
            ELSE array_to_string(list_transform(regexp_split_to_array(district, '{SPACE}+'),
                lambda word, i: if(
                    i > 1 AND regexp_full_match(lower(word), 'de|du|la|les?|aux?|en|et|sur'),
                    lower(word), upper(word[1]) || lower(word[2:]))), ' ') END AS quartier,
        coalesce(read_time, {FIXED_TIMESTAMP}) AS scraped_at, read_time IS NULL AS time_defaulted,
        if(given_type = 'mensuel' AND price < if(cities.is_grande_ville, 1000, 400),
            'journalier_suspect', given_type) AS prix_type,
        CASE WHEN price IS NULL THEN 'Inconnu'
            ELSE ['Très Bas', 'Bas', 'Moyen', 'Élevé', 'Luxe'][1 + len(list_filter(CASE
                WHEN given_type IN ('mensuel', 'journalier_suspect') THEN [3000, 6000, 12000, 25000]
                WHEN given_type = 'journalier' THEN [200, 400, 800, 1500]
                ELSE [0, 300000, 800000, 2000000] END, lambda bound: bound <= price))]
            END AS categorie_prix,
        CASE WHEN price IS NULL THEN 'no_price' WHEN price < 200 THEN 'low_price'
            WHEN price > 150000 AND given_type = 'mensuel' THEN 'sale_price'
            WHEN ville IN ('', 'Cours Et Formations', 'Stages') THEN 'bad_city'
            WHEN surface_m2 > 800 THEN 'oversize' ELSE 'kept' END AS verdict
    FROM spelt LEFT JOIN cities USING (ville))"""


def _with_medians(relation: str, condition: str) -> str:
    median = f"floor(median($) FILTER ({condition}) OVER (PARTITION BY run_id))::INT"
    return f"""(
    SELECT * REPLACE (if(etage = 0, 'Non précisé', etage::VARCHAR) AS etage)
    FROM (SELECT * REPLACE ({expand_template(f"coalesce($, {median}, 1) AS $", ("etage", *_COUNTS))}),
              etage IS NULL AS etage_filled, nb_chambres IS NULL AS rooms_filled,
              nb_salles_bain IS NULL AS baths_filled
          FROM {relation}))"""


def _with_quantile_trim(relation: str, field: str, verdict: str) -> str:
    """Build a subquery that labels each run's outliers in ``field`` with ``verdict``.

    A value is within bounds if its rank range, including ties, overlaps the range between the
    lower and upper quantile ranks.
    """
    return f"""(
    SELECT * EXCLUDE (n, below, through) REPLACE (if(verdict = 'kept' AND {field} IS NOT NULL
        AND n >= 30 AND (100 * (through - 1) < n - 1 OR 100 * below > 99 * (n - 1)),
        '{verdict}', verdict) AS verdict)
    FROM (SELECT *, count({field}) OVER (PARTITION BY run_id, verdict) AS n,
              rank() OVER rising - 1 AS below, count({field}) OVER rising AS through
          FROM {relation}
          WINDOW rising AS (PARTITION BY run_id, verdict ORDER BY {field} NULLS LAST)))"""


def _trim_price_and_surface(relation: str) -> str:
    return _with_quantile_trim(
        _with_quantile_trim(relation, "prix", "price_trimmed"),
        "surface_m2",
        "surface_trimmed",
    )


def _with_verdicts(staged: str) -> str:
    """Build a subquery with one row per run and link, adding its verdict, run counts and outcome."""
    deduped = f"""(FROM {staged}
        QUALIFY row_number() OVER (PARTITION BY run_id, lien ORDER BY loaded_at, id DESC) = 1)"""
    classified = _trim_price_and_surface(
        _with_medians(_typed(deduped), "verdict IN ('kept', 'oversize')")
    )
    return f"""(
    SELECT *, CASE WHEN staged < 3 OR 2 * with_prix < staged THEN 'failed_before'
        WHEN survivors < 2 OR 5 * survivors < staged THEN 'failed_after'
        ELSE 'passed' END AS outcome
    FROM (SELECT *, {count("verdict = 'kept'")} OVER (PARTITION BY run_id) AS survivors FROM {classified})
    JOIN (SELECT run_id, count(*) AS staged, count(prix) AS with_prix FROM {staged} GROUP BY run_id)
        USING (run_id))"""


def survivors(staged: str) -> str:
    """Build a subquery that selects the cleaned rows from runs that pass both quality gates."""
    return f"""(SELECT id, run_id, {expand_template("$", LISTING_SCHEMA)} FROM {_with_verdicts(staged)}
        WHERE verdict = 'kept' AND outcome = 'passed')"""


TYPED_STAGING = _typed("raw_annonces")

STAGING_LATEST_PER_LIEN = """
SELECT *, count(*) OVER (PARTITION BY lien) AS versions
FROM raw_annonces
QUALIFY row_number() OVER (PARTITION BY lien ORDER BY loaded_at DESC, id DESC) = 1"""

PARSE_LISTING_NUMBERS = f"""
SELECT id, prix, surface_m2, nb_chambres, nb_salles_bain, prix_par_m2 FROM {TYPED_STAGING}"""

STANDARDIZE_CITIES = f"""
SELECT id, ville, matched, region_label, is_grande_ville FROM {TYPED_STAGING}"""

CLEAN_DISTRICTS = (
    f"SELECT id, quartier, quartier <> '' AS quartier_known FROM {TYPED_STAGING}"
)

LISTING_DEFAULTS = f"""
SELECT id, titre, given_type AS prix_type, scraped_at, time_defaulted FROM {TYPED_STAGING}"""

CLASSIFY_PRICES = f"""
SELECT id, prix, is_grande_ville, prix_type, categorie_prix FROM {TYPED_STAGING}"""

PLAUSIBILITY_FILTER = (
    f"SELECT id, prix, surface_m2, ville, verdict FROM {TYPED_STAGING}"
)

IMPUTE_FLOOR_ROOMS = f"""
SELECT id, run_id, etage, nb_chambres, nb_salles_bain, etage_filled, rooms_filled, baths_filled
FROM {_with_medians(TYPED_STAGING, "true")}"""

_SINGLE_BATCH = (
    f"(SELECT * REPLACE ('' AS run_id, 'kept' AS verdict) FROM {TYPED_STAGING})"
)

QUANTILE_TRIM = f"""
SELECT id, prix, surface_m2 FROM {_trim_price_and_surface(_SINGLE_BATCH)} WHERE verdict = 'kept'"""

_DROP_REASONS = (
    "sale_price",
    "bad_city",
    "oversize",
    "price_trimmed",
    "surface_trimmed",
)

CLEANING_FUNNEL = f"""
SELECT run_id, staged, staged - count(*) AS duplicates,
    {count("verdict IN ('no_price', 'low_price')")} AS bad_price,
    {expand_template(count("verdict = '$'") + " AS $", _DROP_REASONS)},
    survivors, (staged - survivors) / staged AS drop_rate, outcome,
    count(surface_m2) FILTER (verdict = 'kept') AS with_surface,
    count(prix_par_m2) FILTER (verdict = 'kept') AS with_price_m2,
    CASE WHEN survivors = 0 OR 10 * with_surface < 3 * survivors THEN 'critical'
        WHEN 10 * with_surface < 6 * survivors THEN 'low' ELSE 'ok' END AS surface_status
FROM {_with_verdicts("raw_annonces")}
GROUP BY run_id, staged, survivors, outcome"""

UNMAPPED_CITY_SPELLINGS = f"""
SELECT spelling, count(*) AS row_count, count(DISTINCT lien) AS listings,
    count(DISTINCT run_id) AS runs, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM (SELECT *, lower({trimmed("ville")}) AS spelling FROM raw_annonces WHERE {is_city("ville")})
WHERE NOT EXISTS (FROM cities WHERE list_contains(spellings, spelling))
GROUP BY spelling"""
