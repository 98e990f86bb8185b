"""Write harvested records to the bronze layer as JSON arrays in the crawler's output format."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.schemas import BRONZE_FIELDS
from rentloom.sources import bronze
from rentloom.sources.exports import dated_path
from rentloom.sources.scratch import materialize
from rentloom.sources.workspace import Workspace

# Each file is read in full, so crawls with more visits than this are split across files.
VISITS_PER_FILE = 50_000


def land_harvest(
    workspace: Workspace, records: DataFrame, clock: datetime
) -> DataFrame:
    """Write each crawl's records to bronze files in visit order and return the parsed files.

    Each file is returned with its ``crawl_id`` and its records' visit numbers (``visits``).
    These are not part of the record schema, so they are stored in the ``harvest_files`` report.
    """
    raw_dir = dated_path(bronze.TREE, "raw", clock)
    bronze_records = records.withColumn("error", F.lit(None).cast("string"))
    visit = F.struct("visit_no", F.struct(*BRONZE_FIELDS).alias("record"))
    part_no = F.floor((F.col("visit_no") - 1) / VISITS_PER_FILE).alias("part")
    sorted_visits = F.sort_array(F.collect_list(visit)).alias("all")
    grouped = bronze_records.groupBy("crawl_id", part_no).agg(sorted_visits)
    files = grouped.select(
        F.format_string("%s/%012d_%04d.json", F.lit(raw_dir), "crawl_id", "part").alias(
            "file_path"
        ),
        "crawl_id",
        F.col("all.visit_no").alias("visits"),
        F.to_json("all.record", {"ignoreNullFields": "false"}).alias("body"),
    )
    manifest = workspace.report(
        "harvest_files", bronze.land_files(files, workspace.root)
    )
    return materialize(
        bronze.parse_files(bronze.with_file_contents(manifest, workspace.root))
    )


def visited_records(landed_files: DataFrame) -> DataFrame:
    """Explode :func:`land_harvest` output into rows of file, crawl, ``visit_no`` and ``record``."""
    visit_records = F.inline(F.arrays_zip("visits", "records")).alias(
        "visit_no", "record"
    )
    return landed_files.select("file_path", "crawl_id", visit_records)
