"""Distribute this package to Python workers on clusters where it is not installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from rentloom.sources import files
from rentloom.sources.scratch import local_folder, shared_folder

PACKAGE_DIR = Path(__file__).resolve().parent

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and send it to the executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(PACKAGE_DIR.parent))
        folder = local_folder(spark) or shared_folder(spark)
        path = f"{folder}/{files.unique_name('rentloom-code')}.zip"
        files.create_if_absent(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
