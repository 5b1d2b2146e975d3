"""The assets table as a named table of the session's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestream.schema import ASSETS_SCHEMA
from candlestream.session import new_run_folder

KEY = "id"


def create_assets_table(
    spark: SparkSession, database: str = "assets", table: str = "assets", fmt: str = "parquet", location: str | None = None
) -> str:
    """Creates the database and the table if they are missing and returns the table's full name.

    ``location`` is the folder of a new database; the warehouse folder is used by default. What exists stays.
    """
    at = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{at}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ASSETS_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) USING {fmt}")
    return f"`{database}`.`{table}`"


def describe(spark: SparkSession, name: str) -> DataFrame:
    """Column names and types of the table."""
    return spark.sql(f"DESCRIBE TABLE {name}").select("col_name", "data_type")


def store_rows(spark: SparkSession, rows: DataFrame, name: str) -> None:
    """Stores ``rows`` (one per id) in the table; each replaces a stored row that has the same id.

    The new content is written to the shared work folder first, since a table cannot be overwritten while it is read.
    """
    new = rows.select(*ASSETS_SCHEMA.fieldNames())
    kept = spark.table(name).join(new.select(KEY), KEY, "left_anti").select(*new.columns)
    staged = new_run_folder(spark, "table-content")
    kept.unionByName(new).write.parquet(staged)
    spark.read.schema(ASSETS_SCHEMA).parquet(staged).write.insertInto(name, overwrite=True)
