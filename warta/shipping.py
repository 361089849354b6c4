"""Making the package importable by Python workers.

Arrow-batched Python tasks (``mapInArrow``) unpickle functions of this
package on the executors.  When the package is not installed there, it is
zipped once per Spark context and added with ``SparkContext.addPyFile``,
which distributes it with the job.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_ATTR = "_warta_package_shipped"


def _zip_package(pkg_dir: str) -> str:
    out_dir = tempfile.mkdtemp(prefix="warta-pyfiles-")
    path = os.path.join(out_dir, "warta.zip")
    parent = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    return path


def ship_package(spark: SparkSession) -> None:
    """Add this package to the context's Python files, once per context."""
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    import warta
    sc.addPyFile(_zip_package(os.path.dirname(os.path.abspath(warta.__file__))))
    setattr(sc, _SHIPPED_ATTR, True)
