"""Session helpers: making the package importable by Python workers.

Jobs that run Python on executors (vectorised UDFs, ``mapInPandas``,
``applyInPandas``) ship this package to the workers once per Spark context,
so they work however the driver was started.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the context's Python path (once per context)."""
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        root = os.path.dirname(os.path.abspath(__file__))
        folder = tempfile.mkdtemp(prefix="tillroll-py-")
        target = os.path.join(folder, "tillroll.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _, files in os.walk(root):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(root)))
        sc.addPyFile(target)
        _shipped.add(key)
