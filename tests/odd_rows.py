"""Synthetic malformed and edge-case rows that the tests add to the sample tables."""

from datetime import datetime
from itertools import count, cycle, islice

from tests.rows import (
    NBSP,
    THIN_SPACE,
    make_crawl_link,
    cleaned,
    fetch,
    make_bronze_file,
    link,
    record,
    staged,
    omit_keys,
)

FIRST_ID = 10**12
NAN = float("nan")
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 0, 120_000)

RAW_TEXT_VALUES = {
    "titre": [
        None,
        "",
        NBSP,
        ' "a", \\ b\r\nc ',
        "IMMEUBLE MEUBLÉ 🏠",
        "riad\tséjour",
        "#",
    ],
    "prix": [
        None,
        "",
        "200",
        "199,99",
        "150000",
        "150001",
        "٤٥٠٠",
        f"1{THIN_SPACE}000",
        "9" * 20,
    ],
    "prix_type": [None, "", "journalier", "Mensuel", "mensuel"],
    "ville": [
        None,
        " ",
        "STAGES",
        " m'zor-PLAGE",
        f"{NBSP}ZELMA",
        "e\N{COMBINING ACUTE ACCENT}a",
    ],
    "quartier": [
        None,
        "CENTRE",
        "de DE  la\tl'oasis",
        " Autre Secteur",
        "centre  ville",
        "حي",
    ],
    "surface": [
        None,
        "0",
        "800",
        "800,5",
        "85m2",
        "²",
        "-3.",
        "1e3",
        "۷۵",
        "7" * 19,
        " 12.50 ",
    ],
    "nb_chambres": [None, "0", "32767", "32768", "2,9", "0.5", "３"],
    "etage": [None, "REZ", "RDC", "50", "51", "-1", "007", "1 2", "9" * 30],
    "scraped_at": [
        None,
        "2026-02-30",
        "0000-01-01",
        "2026-03-08 02:30:00.12Z",
        "2026-03-08T24:00:00",
        "2026-03-08\n",
        "2026",
        "2030-01-01T00:00:00.000001",
    ],
    "lien": [None, "", link("odd"), link("odd").upper(), *map(link, range(40))],
}
CLEANED_VALUES = {
    "titre": RAW_TEXT_VALUES["titre"],
    "prix": [None, NAN, 0.0, -1.0, -0.5, 2500.5, 500_001.0],
    "prix_type": [*RAW_TEXT_VALUES["prix_type"], "journalier_suspect"],
    "ville": [
        None,
        "",
        NBSP,
        "Cours Et Formations",
        "Seule",
        "Seule",
        "Seule",
        "Dar Zelmane",
    ],
    "quartier": [None, "", " ", "Port"],
    "surface_m2": [None, NAN, 0.0, -2.0, 0.25],
    "nb_chambres": [None, 0, -1, 21],
    "etage": [None, " 03 ", "+0", "-00", "-07", "3.0", "٣"],
    "scraped_at": [
        None,
        DST_GAP_TIMESTAMP,
        datetime(2099, 12, 31, 23, 59, 59, 999_999),
    ],
    "prix_par_m2": [None, NAN, 0.1, 10_002.0, 1 / 3],
    "categorie_prix": [None, "", "Inconnu"],
    "region_label": [None, "", "Autre", "Ailleurs"],
    "is_grande_ville": [None, True, False],
    "lien": RAW_TEXT_VALUES["lien"],
}


def _combine_column_values(
    values_by_column: dict[str, list], num_rows: int = 90
) -> list[dict]:
    """Build rows by cycling through each column's values to cover many combinations."""
    columns = [islice(cycle(values), num_rows) for values in values_by_column.values()]
    return [dict(zip(values_by_column, row)) for row in zip(*columns)]


def _make_rows_with_ids(row_factory, overrides: list[dict]) -> list[dict]:
    return [
        row_factory(row_id, **fields)
        for row_id, fields in zip(count(FIRST_ID), overrides)
    ]


_EDGE_CASE_PAGE = [
    (None, "1 DH"),
    ("h1", f" AB-CDE-١٢{NBSP}– AB-CD-3 - Séjour "),
    ("span", None),
    ("p", " DH"),
    ("p", "900 DH"),
    ("span", "800 DH"),
    ("a", "Agence, Centre"),
    ("a", "a,b"),
    ("p", f"L'Oasis_2{NBSP},\nzelma"),
    ("div", " 3 \r\n \n SALLE de bain et PIÈCES "),
    ("div", "1\n2\nEtage"),
]
_LISTINGS = _make_rows_with_ids(cleaned, _combine_column_values(CLEANED_VALUES))

EDGE_CASE_ROWS = {
    "raw_annonces": _make_rows_with_ids(
        staged, _combine_column_values(RAW_TEXT_VALUES)
    ),
    "silver_annonces": _LISTINGS,
    "clean_annonces": [
        row | {"lien": row["lien"] and row["lien"] + "?"} for row in _LISTINGS
    ],
    "feature_store": _LISTINGS,
    "fact_annonce": [
        row | {"id_annonce": row["id"], "id_localisation": key, "id_temps": key}
        for row, key in zip(_LISTINGS, cycle([None, 1, 1, -5, 276]))
    ],
    "bronze_files": [
        make_bronze_file(
            "odd", _make_rows_with_ids(record, _combine_column_values(RAW_TEXT_VALUES))
        ),
        make_bronze_file(
            "typed",
            [omit_keys(record(1, prix=4500, etage=True, Prix="x"), "prix_type")],
        ),
        make_bronze_file(
            "errors", [record(2, error=""), record(3, error="timeout"), record(3)]
        ),
        make_bronze_file("bare", "[{}]"),
        *[
            make_bronze_file(f"broken{index}", body)
            for index, body in enumerate(
                ['{"prix": "1"}', "[{}] x", "[{}, 5]", "[null]", "null"]
            )
        ],
    ],
    "crawl_links": [
        *[
            make_crawl_link(FIRST_ID, page, 70_000 * n, link(n))
            for page in (0, 1, 2, 4)
            for n in (1, 2, 3)
        ],
        make_crawl_link(FIRST_ID + 1, 2, 1, link(1)),
        make_crawl_link(FIRST_ID + 2, 1, 1, None),
    ],
    "listing_pages": [
        fetch(
            FIRST_ID,
            _EDGE_CASE_PAGE,
            crawl_id=FIRST_ID,
            url=link(1),
            fetched_at=DST_GAP_TIMESTAMP,
        ),
        fetch(FIRST_ID + 1, crawl_id=FIRST_ID, url=link(2)),
        fetch(FIRST_ID + 2, crawl_id=FIRST_ID, url=link(2), fetch_error="timeout"),
        fetch(
            FIRST_ID + 3,
            [("h1", None), ("h1", "Second")],
            crawl_id=FIRST_ID,
            url=link(3),
        ),
    ],
}
