"""Making this package known to Python workers that don't have it installed."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Sends the package's code to the workers, once for each application.

    Column functions refer to their modules by name. Call this before making any, unless the
    package is installed on all machines.
    """
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    root = Path(__file__).parents[1]
    archive = Path(tempfile.mkdtemp(prefix=f"{root.name}-")) / f"{root.name}.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as package:
        for file in sorted(root.rglob("*.py")):
            package.write(file, file.relative_to(root.parent))
    context.addPyFile(str(archive))
    _sent.add(context.applicationId)
