"""Readers of the raw tables stored as Parquet.

Only the path is fixed here; column pruning and predicate pushdown into the
Parquet scan come from Catalyst when later steps select and filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.schemas import DELIVERED_SCHEMAS, EXTRACT_LINE_SCHEMA, RAW_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<source_dir>/<name>.parquet``.

    Known raw tables are read with their declared column order.
    """
    df = spark.read.parquet(table_path(source_dir, name))
    schema = DELIVERED_SCHEMAS.get(name) or RAW_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    elif name == "sales_extract_lines":
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                         for f in EXTRACT_LINE_SCHEMA.fields])
    return df


class RawLayer:
    """The six raw tables of one source folder, read lazily by name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def table(self, name: str) -> DataFrame:
        return self[name]

    @property
    def customers(self) -> DataFrame:
        return self["crm_cust_info"]

    @property
    def products(self) -> DataFrame:
        return self["crm_prd_info"]

    @property
    def sales(self) -> DataFrame:
        return self["crm_sales_details"]

    @property
    def demographics(self) -> DataFrame:
        return self["erp_cust_az12"]

    @property
    def locations(self) -> DataFrame:
        return self["erp_loc_a101"]

    @property
    def categories(self) -> DataFrame:
        return self["erp_px_g1v2"]

    @property
    def extract_lines(self) -> DataFrame:
        return self["sales_extract_lines"]
