"""Distribute this package to the executors so that Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from daybook.sources import files
from daybook.sources.workspace import new_folder

_PACKAGE = Path(__file__).parent
_ARCHIVE = "daybook-code.zip"
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to executors via shared storage, once per application.

    Does nothing if the package was submitted as an archive, since the executors already have it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if not _PACKAGE.is_dir() or any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        path = f"{new_folder(spark, 'code')}/{_ARCHIVE}"
        files.create(spark, path, buffer.getvalue())
        sc.addPyFile(path)
