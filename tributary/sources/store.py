"""Parquet table store: one folder per table under ``<root>/<layer>/<table>``.

Writes go through Spark's writers, so they are parallel and each write job
commits as a whole.  A table that is rebuilt from its own contents is first
cut from its lineage with a reliable checkpoint, so the overwrite never reads
the files it is replacing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableStore:
    """Named Parquet tables of the warehouse layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        """Folder of the table: its newest finished version if it was replaced."""
        version = self._version(layer, table)
        return f"{self.root}/{layer}/{table}" + (f"@{version}" if version else "")

    def _version(self, layer: str, table: str) -> int:
        """Number of the newest version whose write was committed, 0 without any."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{layer}/{table}@*/_SUCCESS")
        found = hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(hadoop)
        return max((int(f.getPath().getParent().getName().rsplit("@", 1)[1]) for f in found or []), default=0)

    def exists(self, layer: str, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(layer, table)).schema
            return True
        except AnalysisException:
            return False

    def read(self, layer: str, table: str, schema: T.StructType | str | None = None) -> DataFrame:
        """The stored table; an empty frame of ``schema`` when it was never written."""
        if schema is not None and not self.exists(layer, table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.path(layer, table))

    def full_refresh(self, df: DataFrame, layer: str, table: str,
                     partition_by: Sequence[str] = ()) -> None:
        """Replace the table's contents with ``df``, all partitions included; repeatable."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, table))

    def append(self, df: DataFrame, layer: str, table: str,
               partition_by: Sequence[str] = ()) -> None:
        """Add ``df``'s rows, keeping existing rows."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, table))

    def overwrite_partitions(self, df: DataFrame, layer: str, table: str,
                             partition_by: Sequence[str]) -> None:
        """Replace only the partitions present in ``df`` (dynamic overwrite)."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by).parquet(self.path(layer, table)))

    def clear_partitions(self, layer: str, table: str, column: str, values: Sequence) -> None:
        """Empty the partitions ``column = value`` of a stored partitioned table.

        A dynamic overwrite only replaces partitions that receive rows, so a
        partition whose last rows go away is emptied here: a static-partition
        ``INSERT OVERWRITE`` of no rows through a temporary external catalog
        entry (dropping the entry keeps the files).
        """
        if not values:
            return
        stored = self.read(layer, table)
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema.fields)
        data = [f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in stored.schema.fields if f.name != column]
        name = f"tributary_clear_{uuid.uuid4().hex[:12]}"
        self.spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet PARTITIONED BY (`{column}`) "
                       f"LOCATION '{self.path(layer, table)}'")
        try:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
            for value in values:
                self.spark.sql(f"INSERT OVERWRITE {name} PARTITION (`{column}` = {value!r}) "
                               f"SELECT {', '.join(data)} WHERE false")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def replace_from_self(self, df: DataFrame, layer: str, table: str,
                          partition_by: Sequence[str] = ()) -> None:
        """Replace a table with rows derived from its own contents.

        The new contents go to a new version folder, which readers use once its
        write is committed; a stop before that leaves the old contents in
        place.  Old versions are kept.
        """
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{layer}/{table}@{self._version(layer, table) + 1}")

    def read_parts(self, layer: str, table: str, schema: T.StructType) -> DataFrame:
        """A table kept part by part (``replace_parts``), with its column ``part``.

        Of every part, the newest finished version counts.
        """
        columns = [*schema.fields, T.StructField("part", T.StringType()), T.StructField("version", T.LongType())]
        newest = self._part_versions(layer, table).groupBy("part").agg(F.max("version").alias("version"))
        stored = self.read(layer, table, T.StructType(columns)).withColumn("part", F.col("part").cast("string"))
        return stored.join(F.broadcast(newest), ["part", "version"], "left_semi").select(*[c.name for c in columns[:-1]])

    def replace_parts(self, df: DataFrame, layer: str, table: str) -> None:
        """Write new versions of the parts (column ``part``) that ``df`` holds; others keep their files.

        Nothing stored is touched: readers use the new versions once their
        list is written, in one file, so a stop at any point leaves the old
        contents, and the next call takes the unfinished number over.
        """
        version = (self._part_versions(layer, table).agg(F.max("version")).first()[0] or 0) + 1
        self.overwrite_partitions(df.withColumn("version", F.lit(version).cast("bigint")), layer, table, ["version", "part"])
        written = self.read(layer, table).where(F.col("version") == version)
        parts = written.select(F.col("part").cast("string").alias("part")).distinct()
        self.append(parts.withColumn("version", F.lit(version).cast("bigint")).coalesce(1), layer, f"{table}.parts")

    def _part_versions(self, layer: str, table: str) -> DataFrame:
        return self.read(layer, f"{table}.parts", "part string, version bigint")
