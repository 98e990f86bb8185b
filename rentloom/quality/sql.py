"""DuckDB reference SQL for this package's queries, used by tests to compute expected results."""

from rentloom.functions.sql import (
    PRICE_BANDS,
    FIXED_TIMESTAMP,
    COURSE_SECTION_NAMES,
    SILVER,
    SITE_URL,
    SPACE,
    count,
    filled,
    round_half_even,
    is_city,
    expand_template,
    parse_timestamp,
    trimmed,
    union,
)
from rentloom.quality.gates import MODEL_FIELDS
from rentloom.quality.scorecard import IMPORTANT_FIELDS, REQUIRED_FIELDS
from rentloom.schemas import BRONZE_FIELDS, SCRAPED_FIELDS, STAGED_FIELDS
from rentloom.sources.sql import BRONZE_OBJECTS, READABLE_FILES

_REQUIRED_KEYS = ["titre", "prix", "ville", "lien", "scraped_at"]
_SCRAPED_PRICE_TYPES = "('mensuel', 'journalier', 'inconnu')"
_PRICE_TYPES = "('mensuel', 'journalier', 'journalier_suspect', 'inconnu')"
_REGIONS = "(SELECT region_label FROM cities UNION SELECT 'Autre')"
_FILL_STATUS = "CASE WHEN fill_pct >= 80 THEN 'ok' WHEN fill_pct >= 40 THEN 'low' ELSE 'critical' END"


def counts(conditions: dict[str, str]) -> str:
    return ", ".join(
        f"{count(condition)} AS {name}" for name, condition in conditions.items()
    )


BRONZE_SCHEMA_DRIFT = f"""
WITH objects AS (SELECT written_at::DATE AS landed_on, object, keys FROM {BRONZE_OBJECTS}),
fields AS (SELECT DISTINCT landed_on, unnest(keys || {list(BRONZE_FIELDS)}) AS field FROM objects)
SELECT landed_on, field, field IN {BRONZE_FIELDS} AS expected, {count("kind IS NULL")} AS absent,
    {count("kind = 'NULL'")} AS json_null, {count("kind = 'VARCHAR'")} AS text_values,
    {count("kind NOT IN ('NULL', 'VARCHAR')")} AS other_values,
    NOT expected OR absent > 0 OR other_values > 0 AS drifted
FROM (SELECT *, json_type(object, '/' || field) AS kind FROM objects JOIN fields USING (landed_on))
GROUP BY landed_on, field"""

BRONZE_HARD_GATE = f"""
SELECT *, failed_rule IS NULL AS passed FROM (
    SELECT file_path, count(seq) AS records, {count("error <> ''")} AS error_records,
        {count(f"NOT list_has_all(keys, {_REQUIRED_KEYS})")} AS missing_keys,
        {count(filled("prix"))} AS with_prix, {count(is_city("ville"))} AS with_ville,
        CASE WHEN file_path NOT IN (SELECT file_path FROM {READABLE_FILES}) THEN 'unreadable'
            WHEN records < 5 THEN 'min_records' WHEN missing_keys > 0 THEN 'required_keys'
            WHEN 2 * with_prix < records THEN 'prix_fill_rate'
            WHEN 2 * with_ville < records THEN 'ville_fill_rate' END AS failed_rule
    FROM bronze_files LEFT JOIN {BRONZE_OBJECTS} USING (file_path)
    GROUP BY file_path)"""

STAGEABLE_RECORDS = f"""(
    SELECT * REPLACE (if(list_contains(keys, 'prix_type'), prix_type, 'mensuel') AS prix_type)
    FROM {BRONZE_OBJECTS}
    WHERE error IS NULL AND file_path IN (
        SELECT file_path FROM ({BRONZE_HARD_GATE})
        WHERE missing_keys = 0 AND 2 * least(with_prix, with_ville) >= records))"""

_PRICE_TEXT_PATTERN = rf"'(\p{{Nd}}|{SPACE})+([Dd][Hh])?'"
SOFT_RULES = {
    "with_error": "error IS NOT NULL",
    "bad_prix": f"prix <> '' AND NOT regexp_full_match({trimmed('prix')}, {_PRICE_TEXT_PATTERN})",
    "bad_prix_type": f"prix_type <> '' AND prix_type NOT IN {_PRICE_TYPES}",
    "bad_lien": f"lien IS NULL OR NOT prefix(lien, {SITE_URL})",
    "bad_scraped_at": f"(length(scraped_at) > 10 AND {parse_timestamp('scraped_at')} <= {FIXED_TIMESTAMP}) IS NOT TRUE",
    "artefact_ville": f"city IN {COURSE_SECTION_NAMES} OR city IN ('STAGES', 'Stages')",
}

BRONZE_SOFT_WARNINGS = f"""
SELECT file_path, {counts(SOFT_RULES)},
    count(DISTINCT lien) FILTER (lien <> '' AND copies > 1) AS repeated_liens,
    {expand_template("($ > 0)::INT", [*SOFT_RULES, "repeated_liens"], " + ")} AS warnings
FROM (SELECT *, {trimmed("ville")} AS city, count(*) OVER (PARTITION BY file_path, lien) AS copies
      FROM {BRONZE_OBJECTS})
GROUP BY file_path"""

BRONZE_FILL_RATES = f"""
WITH objects AS (FROM {BRONZE_OBJECTS})
SELECT file_path, field, {count(filled("value"))} AS filled, count(*) - filled AS missing,
    (100 * filled // count(*))::INT AS fill_pct, {_FILL_STATUS} AS status,
    {count("kind = 'mensuel'")} AS monthly, {count("kind = 'journalier'")} AS daily,
    count(*) - monthly - daily AS other_type
FROM ({union("SELECT *, prix_type AS kind, '$' AS field, $ AS value FROM objects", SCRAPED_FIELDS)})
GROUP BY file_path, field"""

_FILE_EXPECTATIONS = {
    **{
        f"exists_{key}": f"bool_or(list_contains(keys, '{key}'))"
        for key in _REQUIRED_KEYS
    },
    "column_set": f"list_has_all(flatten(list(keys)), {list(BRONZE_FIELDS[:-1])})",
    "row_count": "count(*) BETWEEN 5 AND 10000",
}
_TIMESTAMP_PATTERN = r"^D{4}-DD-DD[T ]DD:DD:DD".replace("D", r"\p{Nd}")
_RECORD_EXPECTATIONS = {
    "not_null_prix": ("prix IS NOT NULL", 50),
    "not_null_ville": ("ville IS NOT NULL", 50),
    "not_null_titre": ("titre IS NOT NULL", 80),
    "not_null_scraped_at": ("scraped_at IS NOT NULL", 100),
    "set_prix_type": (f"prix_type IN {_SCRAPED_PRICE_TYPES}", 95),
    "match_lien": (f"prefix(lien, {SITE_URL} || '/')", 95),
    "match_scraped_at": (f"regexp_matches(scraped_at, '{_TIMESTAMP_PATTERN}')", 100),
    "unique_lien": ("if(lien IS NULL, NULL, copies = 1)", 100),
}


def _meets_pass_rate_sql(condition: str, min_pct: int) -> str:
    return f"100 * {count(condition)} >= {min_pct} * count({condition})"


_BRONZE_OUTCOMES = [
    f"'{name}', NULL::BIGINT, NULL::BIGINT, {condition}"
    for name, condition in _FILE_EXPECTATIONS.items()
] + [
    f"'{name}', count({condition}), {count(f'NOT ({condition})')}, {_meets_pass_rate_sql(condition, min_pct)}"
    for name, (condition, min_pct) in _RECORD_EXPECTATIONS.items()
]

BRONZE_EXPECTATIONS = f"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY file_path, lien) AS copies FROM {BRONZE_OBJECTS})
FROM ({union("SELECT file_path, $ FROM objects GROUP BY file_path", _BRONZE_OUTCOMES)})
    AS outcomes (file_path, expectation, evaluated, unexpected, success)"""

_SNAPSHOT_EXPECTATIONS = {
    "not_null_prix": _meets_pass_rate_sql("prix IS NOT NULL", 99),
    "not_null_ville": _meets_pass_rate_sql("ville IS NOT NULL", 99),
    "not_null_lien": _meets_pass_rate_sql("lien IS NOT NULL", 100),
    "not_null_prix_type": _meets_pass_rate_sql("prix_type IS NOT NULL", 100),
    "range_prix": _meets_pass_rate_sql("prix BETWEEN 100 AND 500000", 99),
    "range_surface_m2": _meets_pass_rate_sql("surface_m2 BETWEEN 5 AND 5000", 90),
    "range_prix_par_m2": _meets_pass_rate_sql("prix_par_m2 BETWEEN 1 AND 50000", 90),
    "set_prix_type": _meets_pass_rate_sql(f"prix_type IN {_SCRAPED_PRICE_TYPES}", 100),
    "set_categorie_prix": _meets_pass_rate_sql(f"categorie_prix IN {PRICE_BANDS}", 100),
    "set_region_label": _meets_pass_rate_sql(f"region_label IN {_REGIONS}", 100),
    "match_lien": _meets_pass_rate_sql(f"prefix(lien, {SITE_URL} || '/')", 100),
    "unique_lien": "count(lien) = count(DISTINCT lien)",
    "row_count": "count(*) BETWEEN 2 AND 100000",
}
_FAILURES = ", ".join(
    f"if({condition}, NULL, '{name}')"
    for name, condition in _SNAPSHOT_EXPECTATIONS.items()
)

SILVER_EXPECTATIONS = f"""
SELECT run_id, 25 - len(names)::INT AS passed, len(names)::INT AS failed, failed = 0 AS success,
    coalesce(array_to_string(list_sort(names), ','), '') AS failed_names
FROM (SELECT run_id, list_distinct([{_FAILURES}]) AS names FROM {SILVER} GROUP BY run_id)"""

STAGED_WARNINGS = {
    "all_null_rows": "coalesce(prix, ville, surface, lien) IS NULL",
    "bad_liens": f"lien IS NULL OR NOT prefix(lien, {SITE_URL})",
    "artefact_villes": f"ville IN {COURSE_SECTION_NAMES}",
}

PRE_CLEAN_GATE = f"""
SELECT run_id, count(*) AS row_count, count(prix) AS with_prix,
    CASE WHEN row_count < 3 THEN 'min_rows' WHEN 2 * with_prix < row_count THEN 'prix_fill' END
        AS failed_rule,
    failed_rule IS NULL AS passed,
    {counts(STAGED_WARNINGS)}
FROM raw_annonces
GROUP BY run_id"""

_WITH_DUPLICATE_COUNTS = (
    f"(SELECT *, count(*) OVER (PARTITION BY run_id, lien) AS copies FROM {SILVER})"
)

POST_CLEAN_GATE = f"""
SELECT run_id, count(*) AS row_count, count(prix) AS with_prix,
    {count(filled("ville"))} AS with_ville, {count("prix <= 0")} AS non_positive,
    {count("copies > 1")} AS duplicate_rows, {count(f"ville IN {COURSE_SECTION_NAMES}")} AS artefact_rows,
    CASE WHEN row_count < 2 THEN 'min_rows' WHEN 10 * with_prix < 9 * row_count THEN 'prix_fill'
        WHEN 10 * with_ville < 9 * row_count THEN 'ville_fill'
        WHEN non_positive > 0 THEN 'prix_positive' WHEN duplicate_rows > 0 THEN 'no_duplicate_liens'
        WHEN artefact_rows > 0 THEN 'no_artefact_villes' END AS failed_rule,
    failed_rule IS NULL AS passed
FROM {_WITH_DUPLICATE_COUNTS}
GROUP BY run_id"""

CLEANED_WARNINGS = {
    "bad_prix_type": f"prix_type IS NULL OR prix_type NOT IN {_PRICE_TYPES}",
    "bad_category": f"categorie_prix NOT IN {PRICE_BANDS}",
    "bad_region": f"region_label NOT IN {_REGIONS}",
    "bad_surface": "surface_m2 <= 0",
    "bad_rooms": "nb_chambres NOT BETWEEN 1 AND 20",
    "bad_baths": "nb_salles_bain NOT BETWEEN 1 AND 10",
    "bad_age": "age_bien NOT BETWEEN 0 AND 200",
    "bad_time": f"scraped_at IS NULL OR scraped_at > {FIXED_TIMESTAMP}",
    "bad_price_m2": "deviation > 1",
}


def with_deviation(listings: str) -> str:
    """Return a subquery adding ``deviation``, the absolute error in price per square metre."""
    return f"""(SELECT *, CASE WHEN surface_m2 > 0
        THEN abs(prix_par_m2 - {round_half_even("prix / surface_m2 * 100")} / 100) END AS deviation
        FROM {listings})"""


POST_CLEAN_WARNINGS = f"""
SELECT run_id, {counts(CLEANED_WARNINGS)}, max(deviation) FILTER (deviation > 1) AS max_deviation,
    {expand_template("($ > 0)::INT", CLEANED_WARNINGS, " + ")} AS warnings
FROM {with_deviation(SILVER)}
GROUP BY run_id"""

UNKNOWN_LABELS = f"""
SELECT field, label, count(*) AS row_count, count(DISTINCT run_id) AS runs
FROM silver_annonces UNPIVOT (label FOR field IN (prix_type, categorie_prix, region_label))
WHERE CASE field WHEN 'prix_type' THEN label NOT IN {_PRICE_TYPES}
    WHEN 'categorie_prix' THEN label NOT IN {PRICE_BANDS} ELSE label NOT IN {_REGIONS} END
GROUP BY field, label"""

_NON_NULL_COUNTS_SQL = f"SELECT run_id, '$' field, count(*) row_count, count($) filled FROM {SILVER} GROUP BY 1"

ML_READINESS_REPORT = f"""
SELECT *, (100 * filled // row_count)::INT AS fill_pct, {_FILL_STATUS} AS status
FROM ({union(_NON_NULL_COUNTS_SQL, MODEL_FIELDS)})"""

_NON_BLANK_COUNTS_SQL = f"""SELECT run_id, '$' field, count(*) row_count, {count(filled("$"))} filled
    FROM raw_annonces GROUP BY run_id"""

STAGING_FILL_RATES = f"""
SELECT *, (100 * filled // row_count)::INT AS fill_pct, {_FILL_STATUS} AS status
FROM ({union(_NON_BLANK_COUNTS_SQL, STAGED_FIELDS)})"""

SILVER_COMPLETENESS = union(
    f"""SELECT '$' AS field, field IN {REQUIRED_FIELDS} AS required, count(*) AS row_count,
        count($) AS filled, (100 * filled // nullif(row_count, 0))::INT AS fill_pct,
        if(required AND filled < row_count, 'critical', {_FILL_STATUS}) AS status FROM {SILVER}""",
    (*REQUIRED_FIELDS, *IMPORTANT_FIELDS),
)

_CHECKS = {
    "prix_filled": "prix IS NULL",
    "ville_filled": "ville IS NULL",
    "lien_filled": "lien IS NULL",
    "prix_positive": "prix <= 0",
    "surface_positive": "surface_m2 <= 0",
    "monthly_cap": "prix_type = 'mensuel' AND prix > 500000",
    "surface_cap": "surface_m2 > 5000",
    "rooms_range": "nb_chambres NOT BETWEEN 1 AND 20",
    "baths_range": "nb_salles_bain NOT BETWEEN 1 AND 10",
    "prix_type_valid": f"prix_type IS NULL OR prix_type NOT IN {_SCRAPED_PRICE_TYPES}",
    "category_valid": f"categorie_prix NOT IN {PRICE_BANDS}",
    "lien_prefix": f"NOT prefix(lien, {SITE_URL})",
    "ville_not_blank": f"NOT {filled('ville')}",
    "price_m2_consistent": """abs(prix_par_m2 - CASE WHEN surface_m2 <> 0 THEN prix / surface_m2
        WHEN surface_m2 = 0 AND prix <> 0 THEN 'Infinity'::DOUBLE END) > 1""",
    "lien_unique": "copies > 1",
    "region_consistent": "listed_region NOTNULL AND region_label IS DISTINCT FROM listed_region",
    "big_city_consistent": "is_grande_ville <> coalesce(listed_big, false)",
    "not_future": f"scraped_at > {FIXED_TIMESTAMP}",
}
_VIOLATION_EXPRS = ", ".join(
    f"if({condition}, '{name}', NULL)" for name, condition in _CHECKS.items()
)

RULE_OFFENDERS = f"""
SELECT row_id, unnest(names) AS check_name, run_id, lien, titre, prix, prix_type, ville, surface_m2,
    len(names)::INT AS checks_failed
FROM (SELECT *, list_distinct([{_VIOLATION_EXPRS}]) AS names
      FROM {_WITH_DUPLICATE_COUNTS} LEFT JOIN (
          SELECT ville, region_label AS listed_region, is_grande_ville AS listed_big FROM cities
      ) USING (ville))"""

SILVER_SCORECARD = f"""
SELECT check_name, count(row_id) AS violations, violations = 0 AS passed
FROM (SELECT unnest({list(_CHECKS)}) AS check_name) LEFT JOIN ({RULE_OFFENDERS}) USING (check_name)
GROUP BY check_name"""
