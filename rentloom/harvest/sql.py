"""DuckDB SQL reference implementations of this package's queries, used by the tests."""

from rentloom.functions.sql import SPACE, count, expand_template, trimmed
from rentloom.vocabulary import ATTRIBUTE_LABELS, LOCATION_STOP_WORDS

RENTAL_ANCHORS = """(
    FROM crawl_links
    WHERE suffix(href, '.htm') AND (contains(href, 'louer') OR contains(href, 'location')
        AND regexp_matches(href, 'appartement|maison|villa|studio|bureau|riad|local|immobilier'))
)"""

SELECT_LISTING_URLS = f"""
SELECT crawl_id, page_no, href AS url, min(link_pos) AS first_pos,
    row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY min(link_pos))::INT AS page_order
FROM {RENTAL_ANCHORS}
GROUP BY crawl_id, page_no, href"""

_WALK = f"""(
    WITH links AS (
        SELECT *, EXISTS (FROM clean_annonces WHERE lien = url) AS known
        FROM ({SELECT_LISTING_URLS})
        WHERE page_no >= 1
        QUALIFY page_no = dense_rank() OVER (PARTITION BY crawl_id ORDER BY page_no)),
    streaks AS (
        SELECT *, 5 = sum(known::INT) OVER (
            PARTITION BY crawl_id ORDER BY page_no, first_pos ROWS 4 PRECEDING) AS is_fifth
        FROM links)
    SELECT *, bool_or(is_fifth) OVER (PARTITION BY crawl_id ORDER BY page_no, first_pos) AS stopped
    FROM streaks)"""

INCREMENTAL_CRAWL_CUT = f"""
SELECT crawl_id,
    row_number() OVER (PARTITION BY crawl_id ORDER BY page_no, first_pos)::INT AS visit_no,
    page_no, url
FROM {_WALK}
WHERE NOT known AND NOT stopped"""

_TEXTS = f"""(
    SELECT fetch_id, place, element.tag, {trimmed("coalesce(element.txt, '')")} AS txt
    FROM (SELECT fetch_id, generate_subscripts(elements, 1) AS place, unnest(elements) AS element
          FROM listing_pages))"""

_WITHOUT_CODE = (
    rf"regexp_replace(heading, '^[A-Z]{{2,5}}-[A-Z]{{2,5}}-\p{{Nd}}+{SPACE}*[-–]', '')"
)

PAGE_TITLE_PRICE = rf"""
SELECT fetch_id, {trimmed(_WITHOUT_CODE)} AS titre,
    if(regexp_matches(lower(titre), 'jour|quotidien|vacances|nuit|week-end'),
        'journalier', 'mensuel') AS prix_type,
    prix
FROM (
    SELECT fetch_id,
        coalesce(first(txt ORDER BY place) FILTER (tag = 'h1'), '') AS heading,
        coalesce(first(txt ORDER BY length(txt), place) FILTER (tag IN ('span', 'p')
            AND length(txt) < 50 AND regexp_matches(txt, '(\p{{Nd}}|{SPACE})DH')), '') AS prix
    FROM listing_pages LEFT JOIN {_TEXTS} USING (fetch_id)
    GROUP BY fetch_id)"""

_LOCATION_PART = rf"'([\pL\pN_.''-]|{SPACE})+'"

PAGE_LOCATION = f"""
WITH sides AS (
    SELECT fetch_id, place, {trimmed("split_part(txt, ',', 1)")} AS district,
        {trimmed("split_part(txt, ',', 2)")} AS city
    FROM {_TEXTS}
    WHERE tag IN ('span', 'p', 'a') AND length(txt) BETWEEN 4 AND 49 AND len(split(txt, ',')) = 2
        AND NOT regexp_matches(lower(txt), '{"|".join(LOCATION_STOP_WORDS)}'))
SELECT fetch_id, coalesce(arg_min(district, place), '') AS quartier,
    coalesce(arg_min(city, place), '') AS ville
FROM listing_pages LEFT JOIN (
    FROM sides WHERE regexp_full_match(district, {_LOCATION_PART}) AND regexp_full_match(city, {_LOCATION_PART})
) USING (fetch_id)
GROUP BY fetch_id"""

PAGE_ATTRIBUTES = f"""
WITH boxes AS (
    SELECT fetch_id, place, list_filter(
        [{trimmed("line")} FOR line IN split(txt, chr(10))], lambda line: line <> '') AS lines
    FROM {_TEXTS}
    WHERE tag IN ('span', 'div', 'p') AND length(txt) <= 60),
labelled AS (
    SELECT fetch_id, place, lines[1] AS value, lower(lines[2]) AS label, CASE
        WHEN contains(label, 'surface') THEN 'surface'
        WHEN regexp_matches(label, 'chambre|pièce') THEN 'nb_chambres'
        WHEN regexp_matches(label, 'salle|bain') THEN 'nb_salles_bain'
        WHEN regexp_matches(label, 'étage|etage') THEN 'etage'
        WHEN regexp_matches(label, 'année|construction') THEN 'annee_construction' END AS field
    FROM boxes WHERE len(lines) = 2)
SELECT fetch_id,
    {expand_template("coalesce(arg_max(value, place) FILTER (field = '$'), '') AS $", ATTRIBUTE_LABELS)}
FROM listing_pages LEFT JOIN labelled USING (fetch_id)
GROUP BY fetch_id"""

VISITS = f"""(
    SELECT *, CASE WHEN fetch_id IS NULL THEN 'unfetched' WHEN fetch_error <> '' THEN 'failed'
        WHEN prix = '' OR ville = '' THEN 'invalid' ELSE 'kept' END AS status
    FROM ({INCREMENTAL_CRAWL_CUT})
    LEFT JOIN (
        SELECT * EXCLUDE (elements) FROM listing_pages
        QUALIFY row_number() OVER (
            PARTITION BY crawl_id, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
    ) USING (crawl_id, url)
    LEFT JOIN ({PAGE_TITLE_PRICE}) USING (fetch_id)
    LEFT JOIN ({PAGE_LOCATION}) USING (fetch_id)
    LEFT JOIN ({PAGE_ATTRIBUTES}) USING (fetch_id))"""


def _fill_rate(field: str) -> str:
    return (
        f"100.0 * count(nullif({field}, '')) FILTER (status = 'kept') / nullif(kept, 0)"
    )


CRAWL_SUMMARY = f"""
SELECT crawl_id, crawl_id IN (SELECT crawl_id FROM {_WALK} WHERE stopped) AS stopped_early,
    count(visit_no) AS visits,
    {expand_template(count("status = '$'") + " AS $", ("unfetched", "failed", "invalid", "kept"))},
    {count("status = 'kept' AND prix_type = 'journalier'")} AS daily,
    {_fill_rate("quartier")} AS quartier_pct, {_fill_rate("surface")} AS surface_pct,
    {_fill_rate("nb_chambres")} AS rooms_pct, {_fill_rate("nb_salles_bain")} AS baths_pct,
    {_fill_rate("annee_construction")} AS year_pct
FROM (SELECT DISTINCT crawl_id FROM crawl_links) LEFT JOIN {VISITS} USING (crawl_id)
GROUP BY crawl_id"""
