"""Sending this package to the executors."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parent.parent
_SENT: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Let Spark send this package to every executor, once for each application.

    Functions that run in tasks import it there. A package that was itself sent as an
    archive, with ``--py-files``, is there already.
    """
    context = spark.sparkContext
    if context.applicationId in _SENT or not PACKAGE.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="package-")) / PACKAGE.name
    context.addPyFile(shutil.make_archive(str(archive), "zip", PACKAGE.parent, PACKAGE.name))
    _SENT.add(context.applicationId)
