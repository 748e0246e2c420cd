"""Warehouse loads: raw extracts to stored raw, clean and presentation tables.

Every load is a full refresh of its tables (rerunning gives the same tables)
and appends one audit row per table to ``audit/load_report``.  A failing
table is recorded and stops the load (the error is raised after recording).
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.plans import gold, quality, silver
from tributary.schemas import RAW_SCHEMAS, RAW_TABLES, SILVER_TABLES
from tributary.sources.csv_extract import read_extract
from tributary.sources.store import TableStore

MAX_REJECTED_ROWS = 10
"""A raw load fails when more rows than this are rejected from one extract."""

LOAD_REPORT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("seconds", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])


def now_utc() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def record_load(store: TableStore, rows: list[tuple]) -> None:
    """Append load-report rows (run_id, layer, table, status, rows, rejected,
    seconds, error) stamped with the finish time."""
    stamped = [(*r, now_utc()) for r in rows]
    store.append(store.spark.createDataFrame(stamped, LOAD_REPORT_SCHEMA), "audit", "load_report")


def load_report(store: TableStore, run_id: str | None = None) -> DataFrame:
    """Rows of the stored load report, of one run when ``run_id`` is given."""
    report = store.read("audit", "load_report", LOAD_REPORT_SCHEMA)
    if run_id is not None:
        report = report.where(F.col("run_id") == run_id)
    return report


def load_bronze(spark: SparkSession, extracts_dir: str, store: TableStore,
                run_id: str | None = None) -> DataFrame:
    """Reload the six raw tables from ``<extracts_dir>/<table>.csv``.

    Writing a table empties it first, and rows are counted while they are written,
    so an extract is parsed once.  With more than ``MAX_REJECTED_ROWS`` rejects,
    or an extract that cannot be read, it is left empty and counts as failed;
    later tables still load.  Returns (table_name, status, rows_loaded,
    rows_rejected) and appends the same facts to the load report, with one
    more row, named ``batch``, for the whole load.
    """
    run_id = run_id or uuid.uuid4().hex
    results, report, began = [], [], time.perf_counter()
    for table in RAW_TABLES:
        start = time.perf_counter()
        status, loaded, rejected = "failed", 0, 0
        try:
            counts = Observation()
            rows = read_extract(spark, f"{extracts_dir.rstrip('/')}/{table}.csv", table).observe(
                counts, F.count_if("accepted").alias("ok"), F.count_if(~F.col("accepted")).alias("rejected"))
            store.full_refresh(rows.where("accepted").drop("accepted", "reason"), "bronze", table)
            rejected = counts.get["rejected"]
            if rejected > MAX_REJECTED_ROWS:
                error = f"{rejected} rows rejected"
            else:
                status, loaded, error = "loaded", counts.get["ok"], None
        except (PySparkException, Py4JJavaError) as exc:
            error = str(exc)
        if status == "failed":
            store.full_refresh(spark.createDataFrame([], RAW_SCHEMAS[table]), "bronze", table)
        results.append((table, status, int(loaded), int(rejected)))
        report.append((run_id, "bronze", table, "ok" if status == "loaded" else "failed",
                       int(loaded), int(rejected), int(time.perf_counter() - start), error))
    failed = [table for table, status, _, _ in results if status == "failed"]
    report.append((run_id, "bronze", "batch", "failed" if failed else "ok", sum(r[2] for r in results),
                   sum(r[3] for r in results), int(time.perf_counter() - began),
                   f"Failed tables: {', '.join(failed)}" if failed else None))
    record_load(store, report)
    schema = "table_name string, status string, rows_loaded bigint, rows_rejected bigint"
    return spark.createDataFrame(results, schema)


def layer_schemas(spark: SparkSession) -> dict[str, dict[str, T.StructType]]:
    """Declared schemas of the raw tables and of the stored clean tables (the
    clean rules' output plus the ``dwh_create_date`` load stamp)."""
    empty = {t: spark.createDataFrame([], schema) for t, schema in RAW_SCHEMAS.items()}
    stamp = T.StructField("dwh_create_date", T.TimestampNTZType())
    clean = {name: T.StructType([*df.schema.fields, stamp])
             for name, df in clean_tables(empty).items()}
    return {"bronze": dict(RAW_SCHEMAS), "silver": clean}


def create_layer_tables(spark: SparkSession, store: TableStore) -> DataFrame:
    """Create the raw and clean layers as databases with empty typed tables.

    Each layer is a database located under the store's root; each table is
    emptied (an empty write replaces its files) and registered again, so
    rerunning gives the same empty layers.  Returns (layer, table_name,
    columns) read back from the catalog.
    """
    rows = []
    for layer, tables in layer_schemas(spark).items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{store.root}/{layer}'")
        for name, schema in tables.items():
            store.full_refresh(spark.createDataFrame([], schema), layer, name)
            spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
            spark.sql(f"CREATE TABLE {layer}.{name} USING parquet "
                      f"LOCATION '{store.path(layer, name)}'")
            rows.append((layer, name, len(spark.table(f"{layer}.{name}").columns)))
    return spark.createDataFrame(rows, "layer string, table_name string, columns bigint")


def stored_raw(store: TableStore) -> dict[str, DataFrame]:
    return {t: store.read("bronze", t) for t in RAW_TABLES}


def clean_tables(raw: Mapping[str, DataFrame], as_of=None) -> dict[str, DataFrame]:
    """The six clean tables built from the raw tables, keyed by clean name."""
    return {
        "silver_customers": silver.silver_customers(raw["crm_cust_info"]),
        "silver_products": silver.silver_products(raw["crm_prd_info"]),
        "silver_sales": silver.silver_sales(raw["crm_sales_details"]),
        "silver_demographics": silver.silver_demographics(raw["erp_cust_az12"], as_of),
        "silver_locations": silver.silver_locations(raw["erp_loc_a101"]),
        "silver_categories": silver.silver_categories(raw["erp_px_g1v2"]),
    }


def load_silver(spark: SparkSession, raw: Mapping[str, DataFrame], store: TableStore,
                as_of=None, loaded_at: _dt.datetime | None = None,
                run_id: str | None = None) -> DataFrame:
    """Build and store the six clean tables, each row stamped ``dwh_create_date``.

    All six tables are overwritten, so a rerun never doubles rows.  Returns
    (table_name, rows_written) read back from the stored tables.
    """
    run_id = run_id or uuid.uuid4().hex
    loaded_at = loaded_at or now_utc()
    stamp = F.lit(loaded_at).cast("timestamp_ntz").alias("dwh_create_date")
    report = []
    for name, df in clean_tables(raw, as_of).items():
        start = time.perf_counter()
        try:
            store.full_refresh(df.select("*", stamp), "silver", name)
            written = store.read("silver", name).count()
        except Exception as exc:
            report.append((run_id, "silver", name, "failed", 0, 0,
                           int(time.perf_counter() - start), str(exc)))
            record_load(store, report)
            raise
        report.append((run_id, "silver", name, "ok", written, 0,
                       int(time.perf_counter() - start), None))
    record_load(store, report)
    return spark.createDataFrame([(table, rows) for _, _, table, _, rows, *_ in report],
                                 "table_name string, rows_written bigint")


def stored_clean(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read("silver", name).drop("dwh_create_date")
            for name in SILVER_TABLES.values()}


GOLD_OBJECTS = ("dim_customers", "dim_product", "fact_sales")


def publish_gold(spark: SparkSession, store: TableStore, database: str = "gold") -> DataFrame:
    """Store and name the dimensions and the fact as ``<database>.<object>``.

    The dimensions are stored first and the fact is built from the stored
    copies, so its surrogate keys agree with the published dimensions.
    Returns (object_name, row_count) read back by name.
    """
    clean = stored_clean(store)
    store.full_refresh(gold.dim_customers(clean["silver_customers"], clean["silver_demographics"],
                                          clean["silver_locations"]), "gold", "dim_customers")
    store.full_refresh(gold.dim_product(clean["silver_products"], clean["silver_categories"]),
                       "gold", "dim_product")
    fact = gold.fact_sales(clean["silver_sales"], store.read("gold", "dim_customers"),
                           store.read("gold", "dim_product"))
    store.full_refresh(fact, "gold", "fact_sales")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{store.root}/gold'")
    rows = []
    for name in GOLD_OBJECTS:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(f"CREATE TABLE {database}.{name} USING parquet "
                  f"LOCATION '{store.path('gold', name)}'")
        rows.append((f"{database}.{name}", spark.table(f"{database}.{name}").count()))
    return spark.createDataFrame(rows, "object_name string, row_count bigint")


def silver_quality_report(clean: Mapping[str, DataFrame], raw: Mapping[str, DataFrame]) -> DataFrame:
    """Failures of the five clean-layer checks, one row per check.

    Every clean table is read once; spaces are looked for in the raw tables.
    """
    return quality.union_all([
        quality.clean_layer_summary(clean),
        quality.summary_row("whitespace", quality.check_whitespace(raw), "violations"),
    ])


def gold_quality_report(dim_customers: DataFrame, dim_product: DataFrame,
                        fact: DataFrame) -> DataFrame:
    """Failures of the three presentation-layer checks, one row per check."""
    return quality.union_all([
        quality.summary_row("customer_keys", quality.check_customer_keys(dim_customers), None),
        quality.summary_row("product_keys", quality.check_product_keys(dim_product), None),
        quality.summary_row("fact_integrity", quality.check_fact_integrity(fact), None),
    ])


RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])


def warehouse_refresh(spark: SparkSession, raw: Mapping[str, DataFrame], store: TableStore,
                      run_id: str, as_of=None, loaded_at: _dt.datetime | None = None,
                      database: str = "gold") -> DataFrame:
    """Rebuild clean and presentation layers, run all checks and record the run.

    Stages run in order and each is logged when it finishes; rerunning with
    the same ``run_id`` skips finished stages, so a stopped run resumes and
    ends with the same tables as an uninterrupted one.  Returns (layer,
    object_name, row_count) for the six clean tables and three gold objects;
    only tables stored by an earlier call are counted again for it.
    """
    loaded_at = loaded_at or now_utc()
    log = store.read("audit", "run_log", RUN_LOG_SCHEMA)
    done = {r["stage"] for r in log.where(F.col("run_id") == run_id).select("stage").collect()}

    def stage(name: str, work: Callable[[], None]) -> None:
        if name in done:
            return
        work()
        store.append(spark.createDataFrame([(run_id, name, now_utc())], RUN_LOG_SCHEMA),
                     "audit", "run_log")

    counted: dict[str, int] = {}
    stage("load_silver", lambda: counted.update(
        load_silver(spark, raw, store, as_of, loaded_at, run_id).collect()))
    stage("publish_gold", lambda: counted.update(
        (name.removeprefix(f"{database}."), rows) for name, rows in publish_gold(spark, store, database).collect()))
    stage("silver_checks", lambda: store.full_refresh(
        silver_quality_report(stored_clean(store), raw), "audit", "silver_quality"))
    stage("gold_checks", lambda: store.full_refresh(
        gold_quality_report(*[store.read("gold", g) for g in GOLD_OBJECTS]),
        "audit", "gold_quality"))
    stored = [*(("silver", name) for name in SILVER_TABLES.values()), *(("gold", name) for name in GOLD_OBJECTS)]
    rows = [(layer, name, counted[name] if name in counted else store.read(layer, name).count())
            for layer, name in stored]
    return spark.createDataFrame(rows, "layer string, object_name string, row_count bigint")
