"""Distribute the library's code to executors for the few operators that run Python on them."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from rowferry.files import Location
from rowferry.session import new_run_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip and ship the package once per SparkContext, so it does not need to be installed on the executors."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    location = Location(spark, f"{new_run_folder(spark)}.zip")
    location.write_new(buffer.getvalue())
    spark.sparkContext.addPyFile(location.path)
    _shipped_contexts.add(spark.sparkContext)
