"""Table schemas for each data layer."""

from collections.abc import Mapping

TableSchema = Mapping[str, str]

SCRAPED_FIELDS = (
    "titre",
    "prix",
    "prix_type",
    "ville",
    "quartier",
    "surface",
    "nb_chambres",
    "nb_salles_bain",
    "etage",
    "annee_construction",
)
BRONZE_FIELDS = (*SCRAPED_FIELDS, "lien", "scraped_at", "error")
STAGED_FIELDS = tuple(
    f for f in BRONZE_FIELDS if f not in ("annee_construction", "error")
)

LISTING_SCHEMA: TableSchema = {
    "titre": "string",
    "prix": "double",
    "prix_type": "string",
    "ville": "string",
    "quartier": "string",
    "surface_m2": "double",
    "nb_chambres": "int",
    "nb_salles_bain": "int",
    "etage": "string",
    "lien": "string",
    "scraped_at": "timestamp_ntz",
    "prix_par_m2": "double",
    "categorie_prix": "string",
    "region_label": "string",
    "is_grande_ville": "boolean",
}
FEATURE_FIELDS = (
    "prix",
    "ville",
    "quartier",
    "surface_m2",
    "nb_chambres",
    "nb_salles_bain",
    "etage",
    "prix_par_m2",
    "categorie_prix",
    "prix_type",
    "titre",
    "lien",
    "scraped_at",
)
FACT_KEYS = ("id_localisation", "id_caracteristiques", "id_temps")
FACT_FIELDS = (
    "titre",
    "prix",
    "prix_type",
    "surface_m2",
    "prix_par_m2",
    "categorie_prix",
    "lien",
)

TABLE_SCHEMAS: Mapping[str, TableSchema] = {
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "saved_pages": {
        "page_id": "bigint",
        "crawl_id": "bigint",
        "page_no": "int",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "fetch_error": "string",
        "html": "string",
    },
    "crawl_links": {
        "crawl_id": "bigint",
        "page_no": "int",
        "link_pos": "int",
        "href": "string",
        "seen_at": "timestamp_ntz",
    },
    "listing_pages": {
        "fetch_id": "bigint",
        "crawl_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "fetch_error": "string",
        "elements": "array<struct<tag: string, txt: string>>",
    },
    "bronze_files": {
        "file_path": "string",
        "written_at": "timestamp_ntz",
        "body": "string",
    },
    "raw_annonces": {
        "id": "bigint",
        "run_id": "string",
        **dict.fromkeys(STAGED_FIELDS, "string"),
        "loaded_at": "timestamp_ntz",
    },
    "silver_annonces": {
        "row_id": "bigint",
        "run_id": "string",
        "snapshot_at": "timestamp_ntz",
        **LISTING_SCHEMA,
        "age_bien": "int",
    },
    "clean_annonces": {"id": "bigint", **LISTING_SCHEMA, "loaded_at": "timestamp_ntz"},
    "feature_store": {
        "id": "bigint",
        **{field: LISTING_SCHEMA[field] for field in FEATURE_FIELDS},
        "loaded_at": "timestamp_ntz",
    },
    "fact_annonce": {
        "id_annonce": "bigint",
        **dict.fromkeys(FACT_KEYS, "bigint"),
        **{field: LISTING_SCHEMA[field] for field in FACT_FIELDS},
        "loaded_at": "timestamp_ntz",
    },
    "dim_localisation": {
        "id_localisation": "bigint",
        "ville": "string",
        "quartier": "string",
        "quartier_known": "boolean",
        "region_label": "string",
        "is_grande_ville": "boolean",
    },
    "dim_caracteristiques": {
        "id_caracteristiques": "bigint",
        "nb_chambres": "bigint",
        "nb_salles_bain": "bigint",
        "etage": "string",
    },
    "dim_temps": {
        "id_temps": "bigint",
        "date_jour": "date",
        **dict.fromkeys(("annee", "trimestre", "mois", "jour", "jour_semaine"), "int"),
    },
    "cities": {
        "ville": "string",
        "region_label": "string",
        "is_grande_ville": "boolean",
        "spellings": "array<string>",
    },
}

# Maps each workspace store to the tables it commits together
STORE_TABLES = {
    "staging": ("raw_annonces",),
    "clean": ("clean_annonces",),
    "star": ("fact_annonce", "dim_localisation", "dim_caracteristiques", "dim_temps"),
    "features": ("feature_store",),
    "lookups": ("cities",),
}


def to_ddl(schema: TableSchema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
