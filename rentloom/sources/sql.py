"""DuckDB reference queries that produce the expected results for this package's tests."""

from rentloom.functions.sql import SILVER, expand_template
from rentloom.schemas import BRONZE_FIELDS, LISTING_SCHEMA

READABLE_FILES = """(
    SELECT file_path, written_at, json_extract(doc, '$[*]') AS objects
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM bronze_files)
    WHERE json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]')))"""

BRONZE_OBJECTS = f"""(
    SELECT *, {expand_template("object ->> '$' AS $", BRONZE_FIELDS)}, json_keys(object) AS keys
    FROM (SELECT file_path, written_at, generate_subscripts(objects, 1)::INT AS seq,
              unnest(objects) AS object
          FROM {READABLE_FILES}))"""

READ_BRONZE_RECORDS = f"SELECT file_path, seq, {expand_template('$', BRONZE_FIELDS)} FROM {BRONZE_OBJECTS}"

READ_LATEST_BRONZE = f"""{READ_BRONZE_RECORDS}
WHERE file_path = (SELECT max(file_path) FROM bronze_files WHERE suffix(file_path, '.json'))"""

_STRING_COLUMNS = [name for name in LISTING_SCHEMA if LISTING_SCHEMA[name] == "string"]

SILVER_SNAPSHOT_FILES = f"""
SELECT row_id, run_id, snapshot_at::DATE AS snapshot_day,
    run_id = first(run_id) OVER (ORDER BY snapshot_at DESC, run_id DESC) AS is_latest,
    {expand_template("$", LISTING_SCHEMA)}
FROM (SELECT * REPLACE ({expand_template("nullif($, '') AS $", _STRING_COLUMNS)}) FROM {SILVER})"""
