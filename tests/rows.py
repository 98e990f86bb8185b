"""Row factories and test helpers. All listings, locations and URLs are synthetic."""

import csv
import io
import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentloom.schemas import TABLE_SCHEMAS, to_ddl
from rentloom.sources.workspace import Workspace

NOON = datetime(2026, 5, 2, 12)
CLOCK = datetime(2030, 1, 1)
NBSP = "\N{NO-BREAK SPACE}"
THIN_SPACE = "\N{NARROW NO-BREAK SPACE}"
CITIES = [
    {
        "ville": "Grandville",
        "region_label": "Nord",
        "is_grande_ville": True,
        "spellings": ["grandville", "gv", "غراندفيل"],
    },
    {
        "ville": "Pétitbourg",
        "region_label": "Sud",
        "is_grande_ville": False,
        "spellings": ["pb"],
    },
]


def link(number: object) -> str:
    return f"https://listings.example/fr/appartement_a_louer_{number}.htm"


def record(number: int, **changes) -> dict:
    """Build a valid bronze record, with optional field overrides."""
    return {
        "titre": f"Appartement {number}",
        "prix": "4 500 DH",
        "prix_type": "mensuel",
        "ville": "Grandville",
        "quartier": "centre",
        "surface": "90",
        "nb_chambres": "2",
        "nb_salles_bain": "1",
        "etage": "3",
        "annee_construction": "",
        "lien": link(number),
        "scraped_at": NOON.isoformat(),
        "error": None,
    } | changes


def omit_keys(row: dict, *keys: str) -> dict:
    return {key: value for key, value in row.items() if key not in keys}


def make_bronze_file(name: str, body: list[dict] | str) -> dict:
    """Build a bronze file row from a list of records or raw text."""
    text = body if isinstance(body, str) else json.dumps(body, indent=2)
    return {
        "file_path": f"bronze/2026/05/02/{name}.json",
        "written_at": NOON,
        "body": text,
    }


def staged(number: int, **changes) -> dict:
    """Build a valid staging row, with optional field overrides."""
    return record(number, id=number, run_id="run", loaded_at=NOON) | changes


def cleaned(number: int, **changes) -> dict:
    """Build a valid row for the clean store or a snapshot, with optional field overrides."""
    return {
        "id": number,
        "row_id": number,
        "run_id": "run",
        "snapshot_at": NOON,
        "loaded_at": NOON,
        "titre": f"Appartement {number}",
        "prix": 4500.0,
        "prix_type": "mensuel",
        "ville": "Grandville",
        "quartier": "Centre Ville",
        "surface_m2": 90.0,
        "nb_chambres": 2,
        "nb_salles_bain": 1,
        "etage": "3",
        "lien": link(number),
        "scraped_at": NOON,
        "prix_par_m2": 50.0,
        "categorie_prix": "Bas",
        "region_label": "Nord",
        "is_grande_ville": True,
    } | changes


def make_crawl_link(
    crawl_id: int, page_no: int, link_pos: int, href: str | None
) -> dict:
    return dict(
        crawl_id=crawl_id, page_no=page_no, link_pos=link_pos, href=href, seen_at=NOON
    )


def fetch(number: int, elements: Iterable[tuple] | None = None, **changes) -> dict:
    """Build a fetched page row, defaulting to the elements of a valid listing."""
    defaults = [
        ("h1", f"Appartement {number}"),
        ("p", "4 500 DH"),
        ("span", "Centre, Grandville"),
    ]
    return {
        "fetch_id": number,
        "crawl_id": 1,
        "url": link(number),
        "fetched_at": NOON,
        "elements": [{"tag": tag, "txt": txt} for tag, txt in elements or defaults],
    } | changes


def build_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to the table's Arrow schema. Extra keys are ignored; missing ones are null."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table])))
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table, rows), to_ddl(TABLE_SCHEMAS[table])
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table in ``data_dir``."""
    for table, rows in tables.items():
        path = data_dir / f"{table}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            build_arrow_table(table, rows),
            path / f"{len(list(path.iterdir()))}.parquet",
        )
    return str(data_dir)


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its row, or to the values of ``columns`` if given. Keys must be unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {
        row[key]: tuple(row[name] for name in columns) if columns else row
        for row in rows
    }


def read_exported_csv(export_dir: Path) -> list[dict]:
    """Read all rows from a CSV export directory, in part file order."""
    parts = [part.read_bytes().decode() for part in sorted(export_dir.glob("*.csv"))]
    return [
        row for text in parts for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def read_report(spark: SparkSession, out_dir: Path | str, name: str) -> DataFrame:
    return Workspace(spark, root=str(out_dir)).read_report(name)
