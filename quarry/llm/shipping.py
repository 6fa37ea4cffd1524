"""Making this package importable on the executors."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import quarry

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the library's source to the executors, once for each application.

    Functions that run in tasks are then imported there, so that what a module keeps
    between calls (such as a loaded tokenizer) lasts as long as its Python worker.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(quarry.__file__))
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="quarry-source-")), "quarry_source.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)
