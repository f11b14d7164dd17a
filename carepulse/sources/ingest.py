"""Ingestion of the raw extract into typed, de-duplicated tables with a quarantine for bad keys.

For each table: read with the declared schema; compare the smallest and the largest row of every key, which are
combined before the shuffle however often a key was delivered; write the row where the two are equal; set aside all
different rows of the other keys and those without a key. Only narrow lists of keys are compared to find those.

Each run writes into a new run folder under the target and marks it complete at the end; ``latest_run``
finds the newest complete run. A run that stopped half-way is never read, and a rerun supersedes earlier
runs without duplicating rows and without deleting anything.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.runtime import job_dir, latest_complete, mark_complete, new_output_dir
from carepulse.sources.schema import TABLE_NAMES, primary_key
from carepulse.sources.tables import Tables, load, table_path


RUN_LABEL = "run"


def loadable(rows: DataFrame, key: str) -> DataFrame:
    """One row for every key whose rows are all identical."""
    row = F.struct(*rows.columns)
    return (rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(row).alias("_row"), F.max(row).alias("_last"))
            .where("_row <=> _last").select("_row.*"))


def quarantined(rows: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """The distinct rows whose key is null or was not loaded."""
    left_out = rows.select(key).distinct().join(loaded.select(key), key, "left_anti").withColumnRenamed(key, "_key")
    return rows.join(left_out, F.col(key).eqNullSafe(F.col("_key")), "left_semi").distinct()


def ingest_tables(spark: SparkSession, source: str, target: str,
                  tables: tuple[str, ...] = TABLE_NAMES, parallel: int = 4) -> None:
    """Write ``target/tables/<name>.parquet`` and ``target/quarantine/<name>.parquet`` for every table.

    Tables are independent, so their jobs are submitted from a few threads and share the cluster.
    """
    def one(name: str) -> None:
        rows, key = load(spark, table_path(source, name), name), primary_key(name)
        path = table_path(f"{target}/tables", name)
        loadable(rows, key).write.parquet(path)
        quarantined(rows, load(spark, path, name), key).write.parquet(table_path(f"{target}/quarantine", name))

    with ThreadPoolExecutor(max_workers=min(parallel, len(tables))) as pool:
        for done in [pool.submit(one, name) for name in tables]:
            done.result()


def ingest_report(spark: SparkSession, source: str, target: str,
                  tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Rows read, loaded and quarantined per table, counted from the files themselves.

    Each count is a one-row aggregate; they are stacked and folded into one row per table by a single
    small aggregate.
    """
    counts = []
    for name in tables:
        for kind, df in (("read", load(spark, table_path(source, name), name)),
                         ("loaded", load(spark, table_path(f"{target}/tables", name), name)),
                         ("quarantined", load(spark, table_path(f"{target}/quarantine", name), name))):
            counts.append(df.agg(F.count(F.lit(1)).alias("n"))
                          .select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n"))
    stacked = reduce(lambda a, b: a.unionByName(b), counts)

    def of(kind: str):
        return F.sum(F.when(F.col("kind") == kind, F.col("n"))).cast("bigint").alias(f"rows_{kind}")

    return (stacked.groupBy("table_name").agg(of("read"), of("loaded"), of("quarantined"))
            .orderBy("table_name"))


def ingest_clinical_extract(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Load every extract table into typed tables plus quarantine, and report the counts per table.

    Writes a new complete run under ``target`` (by default a stable folder for ``source`` in the session's
    shared folder) and reports the counts of that run.
    """
    base = target or job_dir(spark, "clinical_extract", source)
    run = new_output_dir(base, RUN_LABEL)
    ingest_tables(spark, source, run)
    mark_complete(spark, run)
    return ingest_report(spark, source, run)


def latest_run(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest complete ingestion run under ``target`` (holding ``tables/`` and ``quarantine/``)."""
    return latest_complete(spark, target, RUN_LABEL)


def ingested_tables(spark: SparkSession, target: str) -> Tables:
    """The typed, de-duplicated tables of the newest complete ingestion run, ready for the reports.

    Their rows carry no identical copies, so reports read through them skip the collapsing shuffle: ingest
    once, then report many times.
    """
    run = latest_run(spark, target)
    if run is None:
        raise FileNotFoundError(f"no complete ingestion run under {target}")
    return Tables(spark, location=f"{run}/tables", deduplicated=True)


def _ingest_counts_sql(name: str) -> str:
    key = primary_key(name)
    distinct = f"(SELECT DISTINCT * FROM {name}) d"
    single = f"(SELECT {key} FROM {distinct} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) = 1) g"
    return (f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name})::BIGINT AS rows_read, "
            f"(SELECT count(*) FROM {single})::BIGINT AS rows_loaded, "
            f"((SELECT count(*) FROM {distinct}) - (SELECT count(*) FROM {single}))::BIGINT AS rows_quarantined")


# The counts the ingestion reports, computed directly from the raw tables.
INGEST_CLINICAL_EXTRACT_SQL = "\nUNION ALL\n".join(_ingest_counts_sql(name) for name in TABLE_NAMES)
