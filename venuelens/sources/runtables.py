"""Intermediate tables of one job run, in the shared workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuelens.sources.sinks import new_run_dir


class RunTables:
    """Stores intermediate results as Parquet in a fresh folder of its own, so
    that later steps start from files every executor can read.

    ``store`` writes a table and returns it as read back.  ``drop`` removes a
    table this object wrote, once nothing will read it again; tables behind a
    returned DataFrame must stay.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._root = new_run_dir(spark, label)
        self._paths: dict[int, str] = {}
        self._count = 0

    def store(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self._root}/{self._count:03d}"
        df.write.parquet(path)
        out = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self._paths.pop(id(table), None)
            if path is None:
                continue
            target = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
