"""Distribute this package to executors where it is not installed."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tieout.sources import files
from tieout.sources.scratch import get_application_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and ship it to the executors, once per application.

    Skipped if the package was loaded from an archive, as with ``--py-files``, since executors already have it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{get_application_folder(spark)}/{_PACKAGE_DIR.name}-source.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualified(spark, path))
        _shipped_app_ids.add(sc.applicationId)
