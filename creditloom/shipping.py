"""Distribute this package to executors for stages that run Python code."""

import io
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from creditloom.sources.storage import qualify_path, new_scratch_folder, write_file

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts = weakref.WeakSet()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all current and future executors, once per application."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = (
            f"{new_scratch_folder(spark)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        )
        write_file(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(qualify_path(spark, zip_path))
        _shipped_contexts.add(spark.sparkContext)
