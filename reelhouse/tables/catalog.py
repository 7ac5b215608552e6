"""Catalog entries over lakehouse folders: tables, views and materialised queries.

Storage stays path-based; the catalog only names it. External tables point at
existing folders (dropping them keeps the data), and partitioned folders need their
partitions recovered before they read as anything but empty.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelhouse.tables.table import ParquetTable, sql_literal


def _ident(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def new_database(spark: SparkSession, prefix: str, location: str) -> str:
    """Create a uniquely named database (schema) whose managed tables live at ``location``.

    The location is explicit so that managed data lands on the lakehouse's shared
    storage, never in a warehouse folder relative to the process's working directory.
    """
    name = f"{_ident(prefix)}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '" + location.replace("'", "\\'") + "'")
    return name


def register_external(spark: SparkSession, database: str, name: str, table: ParquetTable) -> str:
    """Name an existing folder as an external table and recover its partitions.

    Partitions emptied by a delete leave a folder without files; the catalog doesn't list them.
    """
    full = f"`{_ident(database)}`.`{_ident(name)}`"
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
    parts = f" PARTITIONED BY (`{table.partition_by}`)" if table.partition_by else ""
    location = table.path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {full} ({ddl}) USING parquet{parts} LOCATION '{location}'")
    if table.partition_by:
        spark.catalog.recoverPartitions(f"{database}.{name}")
        drop_emptied_partitions(spark, full, table)
    return f"{database}.{name}"


def drop_emptied_partitions(spark: SparkSession, full: str, table: ParquetTable) -> None:
    """Takes partitions without data files off an external table's list; no file is touched."""
    listed = [r["partition"].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {full}").collect()]
    emptied = [value for value in listed if not table.has_partition(value)]
    if emptied:
        specs = ", ".join(f"PARTITION (`{table.partition_by}` = {sql_literal(value)})" for value in emptied)
        spark.sql(f"ALTER TABLE {full} DROP IF EXISTS {specs}")


def register_location(spark: SparkSession, database: str, name: str, path: str) -> str:
    """Name existing Parquet files as a table, schema and partitions taken from the files.

    Partition values are inferred from folder names (a date-like delivery folder reads as
    a date); use :func:`register_external` to keep a declared schema instead.
    """
    full = f"{_ident(database)}.{_ident(name)}"
    spark.catalog.createTable(full, path=path, source="parquet")
    try:
        spark.catalog.recoverPartitions(full)
    except AnalysisException:
        # an unpartitioned folder has no partitions to recover
        pass
    return full


def reopen_saved(spark: SparkSession, database: str, name: str, path: str) -> str:
    """Name the files of an earlier run as a table: columns and types come from the files.

    The values of a partition folder are text, as written; the files stay where they are.
    """
    saved = spark.read.parquet(path)
    folders = re.findall(r"/([^/=]+)=[^/]*(?=/)", saved.inputFiles()[0])
    text = T.StringType()
    fields = [T.StructField(f.name, text if f.name in folders else f.dataType) for f in saved.schema]
    table = ParquetTable(spark, path, T.StructType(fields), folders[-1] if folders else None)
    return register_external(spark, database, name, table)


def create_table_as(spark: SparkSession, database: str, name: str, query: DataFrame) -> DataFrame:
    """Materialise a query as a new managed table; an existing name is an error."""
    full = f"{_ident(database)}.{_ident(name)}"
    query.write.format("parquet").mode("errorifexists").saveAsTable(full)
    return spark.table(full)


def publish_views(spark: SparkSession, sql: str, name: str, database: str) -> dict[str, str]:
    """Publish a query as a session view, an application-wide view and a permanent view.

    ``sql`` must read only catalog tables, since a permanent view cannot depend on
    temporary ones. Returns the name to read each view by.
    """
    _ident(name)
    query = spark.sql(sql)
    query.createOrReplaceTempView(name)
    query.createOrReplaceGlobalTempView(name)
    spark.sql(f"CREATE OR REPLACE VIEW `{_ident(database)}`.`{name}` AS {sql}")
    return {
        "session": name,
        "application": f"global_temp.{name}",
        "permanent": f"{database}.{name}",
    }


def declare_raw_feeds(spark: SparkSession, database: str, landing_root: str, delivery: str) -> list[str]:
    """(Re)declare one table per raw feed over a landed delivery's CSV and JSON files.

    Each table has the feed's declared schema, so reading it needs no inference; CSV
    feeds keep their header option and multi-line JSON feeds their ``multiLine`` option.
    """
    from reelhouse.sources.feeds import FEEDS
    from reelhouse.sources.readers import CSV_TEXT

    names = []
    for feed in FEEDS.values():
        name = f"{_ident(database)}.{_ident(feed.raw_table)}"
        path = f"{landing_root.rstrip('/')}/{delivery}/{feed.file}"
        if feed.fmt == "csv":
            options = {"header": str(feed.header).lower(), **CSV_TEXT}
        else:
            options = {"multiLine": str(feed.multiline).lower()}
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source=feed.fmt, schema=feed.raw_schema, **options)
        names.append(name)
    return names


def save_external(df: DataFrame, database: str, name: str, path: str, partition_by: str | None = None) -> str:
    """Save rows as an external table at ``path``: dropping the table keeps the files."""
    writer = df.write.format("parquet").mode("errorifexists").option("path", path)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    full = f"{_ident(database)}.{_ident(name)}"
    writer.saveAsTable(full)
    return full


def save_and_declare_again(df: DataFrame, database: str, name: str, path: str, partition_by: str) -> DataFrame:
    """Save rows at ``path``, drop their catalog table and declare it anew over the files.

    The files outlive the first table; the second has the rows' declared schema, so a
    date-like text partition stays text.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE {save_external(df, database, name, path, partition_by)}")
    return spark.table(register_external(spark, database, name, ParquetTable(spark, path, df.schema, partition_by)))


def reset_database(spark: SparkSession, database: str) -> str:
    """Drop a database with every table in it (managed tables lose their data), then
    recreate it empty at the same location."""
    location = (
        spark.sql(f"DESCRIBE DATABASE `{_ident(database)}`")
        .where("info_name = 'Location'").select("info_value").first()[0]
    )
    spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '" + location.replace("'", "\\'") + "'")
    return database
