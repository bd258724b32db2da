"""Session settings the operators rely on.

Adaptive execution re-plans joins and shuffles from runtime sizes and splits
skewed join partitions.  Union output partitioning is turned off: when a
union's children share a hash partitioning, adaptive coalescing can give
them different partition counts, and a partition-aware union then fails.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.unionOutputPartitioning": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply :data:`SETTINGS` to ``spark`` (idempotent) and return it."""
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


_shipped: set[str] = set()


def prepare_workers(spark: SparkSession) -> SparkSession:
    """:func:`prepare`, and hand this package to the executors once per
    application, so that their Python workers can import it wherever the
    application was started from."""
    app = spark.sparkContext.applicationId
    if app not in _shipped:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="package-"), "venuelens_package.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for folder, _, names in os.walk(package):
                for name in names:
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        out.write(path, os.path.relpath(path, os.path.dirname(package)))
        spark.sparkContext.addPyFile(archive)
        _shipped.add(app)
    return prepare(spark)
