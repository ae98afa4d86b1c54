"""CSV reports for end users and dashboards."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, lit, struct, to_csv
from pyspark.sql.types import StructType

from stayscout.sources.filesystem import FileStore
from stayscout.sources.tables import conform_to_schema, create_small_df

log = logging.getLogger(__name__)

REPORT_FILE = "report.csv"

_CSV_OPTIONS = {"header": "true", "escape": '"', "timeZone": "UTC"}
_RAW_LINE_OPTIONS = {"sep": "\x1f", "quote": "", "partitionOverwriteMode": "static"}


def write_report(df: DataFrame, folder: str, sort_col: str) -> None:
    """Overwrite the report in ``folder`` with a single CSV file that has a header.

    The new file is staged and renamed over the old one, so readers always see a complete report,
    even after a failure. A report has one row per zone or per day. Only the final stage runs as a
    single task: unlike ``coalesce``, ``repartition`` preserves upstream parallelism.
    """
    store = FileStore(df.sparkSession, folder)

    def write_and_rename(staging_dir: str) -> None:
        writer = df.repartition(1).sortWithinPartitions(sort_col).write
        writer.options(**_CSV_OPTIONS).csv(staging_dir, mode="overwrite")
        [part_file] = _list_csv_files(store, staging_dir)
        store.overwrite(f"{staging_dir}/{part_file}", f"{folder}/{REPORT_FILE}")

    if _list_csv_files(store, folder) == [REPORT_FILE]:
        with store.own_folder(f"{folder}/_staged") as temp_dir:
            write_and_rename(temp_dir)
    else:
        write_and_rename(folder)


def write_reports(df: DataFrame, groups: DataFrame, folder: str, sort_col: str) -> None:
    """Overwrite ``folder`` with one CSV file per group. Empty groups get a header-only file.

    Spark writes no file for an empty partition, so the headers are written as data rows.
    """
    partition_cols = groups.columns
    report_cols = df.drop(*groups.columns).columns
    headers = groups.distinct().withColumn("line", lit(",".join(report_cols)))
    body = df.select(
        *partition_cols,
        sort_col,
        to_csv(struct(*report_cols), _CSV_OPTIONS).alias("line"),
    )
    lines = headers.unionByName(body, allowMissingColumns=True).repartition(
        *partition_cols
    )
    writer = (
        lines.sortWithinPartitions(*partition_cols, asc_nulls_first(sort_col))
        .drop(sort_col)
        .write
    )
    writer.partitionBy(*partition_cols).options(**_RAW_LINE_OPTIONS).csv(
        folder, mode="overwrite"
    )


def read_report(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all CSV files in ``folder``. A missing report is empty, and missing columns are null."""
    if not _list_csv_files(FileStore(spark, folder), folder):
        log.warning("There is no report in %s yet", folder)
        return create_small_df(spark, [], schema)
    df = spark.read.options(pathGlobFilter="*.csv", **_CSV_OPTIONS).csv(folder)
    if missing := [
        name for name in StructType.fromDDL(schema).names if name not in df.columns
    ]:
        log.warning("The report in %s lacks the columns %s", folder, ", ".join(missing))
    return conform_to_schema(df, schema)


def _list_csv_files(store: FileStore, folder: str) -> list[str]:
    return [name for name in store.names(folder) if name.endswith(".csv")]
