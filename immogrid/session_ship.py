"""Make the package importable by the Python workers of the active session.

Arrow UDFs are pickled by reference to their module, so every Python worker
must be able to import ``immogrid``. When the package is not installed on the
executors, it is zipped once per session and shipped with ``addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _zip_package() -> str:
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="immogrid-py-"), "immogrid.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, base))
    return out


def ensure_shipped(spark: SparkSession | None = None) -> None:
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    spark.sparkContext.addPyFile(_zip_package())
    _SHIPPED.add(app)
