"""Reference DuckDB SQL for this package's queries, used to compute expected results in tests."""

from rentloom.functions.sql import MARKET, STUDY, expand_template, union
from rentloom.models.features import CATEGORICAL_CANDIDATES, DERIVED, NUMERIC_CANDIDATES
from rentloom.models.matrix import FEATURES


def _with_features_sql(listings: str) -> str:
    office_pattern = "bureau|local|plateau|commercial|professionnel"
    return f"""(
    SELECT *, CASE WHEN prix > -1 THEN ln(1 + prix) END AS log_prix,
        CASE WHEN surface_m2 > -1 THEN ln(1 + surface_m2) END AS log_surface,
        coalesce(nb_chambres, 0)::BIGINT + coalesce(nb_salles_bain, 0) AS total_rooms,
        coalesce(contains(lower(titre), 'meubl'), false)::INT AS is_meuble,
        coalesce(regexp_matches(lower(titre), '{office_pattern}'), false)::INT AS is_bureau,
        (surface_m2 IS NOT NULL)::INT AS has_surface,
        CASE WHEN nb_chambres > 0 THEN prix / nb_chambres END AS prix_par_chambre
    FROM {listings})"""


LISTINGS_WITH_FEATURES = _with_features_sql(STUDY)
_LABELLED = _with_features_sql(f"(FROM {MARKET} WHERE prix > -1)")

ENGINEERED_FEATURES = (
    f"SELECT id, {expand_template('$', DERIVED)} FROM {LISTINGS_WITH_FEATURES}"
)

_OVERVIEW = """SELECT '$' AS feature, count($) AS value_count, min($)::DOUBLE AS least,
    arg_min($, id)::DOUBLE AS first, max($)::DOUBLE AS greatest FROM featured"""

ENGINEERED_FEATURE_OVERVIEW = (
    f"WITH featured AS {LISTINGS_WITH_FEATURES} {union(_OVERVIEW, DERIVED)}"
)

_NUMERIC = """SELECT '$' AS feature, 'numeric' AS kind, 100 * avg(($ IS NULL)::INT) AS null_pct,
    nullif(corr($::DOUBLE, log_prix), 'NaN') AS corr_target FROM featured"""
_CATEGORICAL = (
    "SELECT '$', 'categorical', 100 * avg(($ IS NULL)::INT), NULL FROM featured"
)

FEATURE_ANALYSIS = f"""
WITH featured AS {LISTINGS_WITH_FEATURES}
SELECT feature, kind, null_pct, null_pct <= 50 AS usable, corr_target,
    CASE WHEN corr_target IS NOT NULL THEN row_number() OVER (
        ORDER BY round(abs(corr_target), 9) DESC NULLS LAST, feature)::INT END AS strength_rank
FROM ({union(_NUMERIC, NUMERIC_CANDIDATES)}
    UNION ALL {union(_CATEGORICAL, CATEGORICAL_CANDIDATES)})"""

ML_READY_EXPORT = f"""
WITH encoded AS (
    SELECT *,
        if(ville IS NULL, NULL, median(log_prix) OVER (PARTITION BY ville)) AS ville_target_enc,
        list_position(['Inconnu', 'Très Bas', 'Bas', 'Moyen', 'Élevé', 'Luxe'], categorie_prix) - 2
            AS categorie_prix_enc,
        list_position(['inconnu', 'journalier', 'mensuel'], prix_type) - 2 AS prix_type_enc
    FROM {_LABELLED})
FROM (SELECT id, {expand_template("coalesce($::DOUBLE, median($::DOUBLE) OVER ()) AS $", FEATURES)}, log_prix
      FROM encoded)
WHERE COLUMNS(*) IS NOT NULL"""

CITY_TARGET_ENCODING = f"""
WITH folded AS (SELECT ville, log_prix, ntile(5) OVER (ORDER BY id) AS own FROM {_LABELLED}),
training AS (
    SELECT fold::INT AS fold, ville, if(fold = own, NULL, log_prix) AS label,
        median(label) OVER (PARTITION BY fold) AS overall
    FROM (SELECT *, unnest(range(6)) AS fold FROM folded))
SELECT fold, ville, count(label) AS train_rows, coalesce(median(label), min(overall)) AS encoding
FROM training
WHERE ville IS NOT NULL
GROUP BY fold, ville"""
