"""Manage databases and tables in the Spark session catalog."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brickbeta import schemas
from brickbeta.errors import MissingInputError
from brickbeta.storage.paths import INVALIDATED_MARKER, HadoopPath
from brickbeta.storage.scratch import register_scope_cleanup, create_scratch_folder
from brickbeta.storage.sinks import check_replaceable

PRICE_TABLE = "stock_prices"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Database:
    """A catalog database whose Parquet tables are folders under one location.

    The tables are external, so later sessions can read the data even if the catalog was not persisted.
    """

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, name: str | None = None
    ) -> Database:
        """Open the database, creating it if it does not exist. The default name is based on a hash of the location."""
        location = HadoopPath(spark, location).absolute()
        name = name or f"brickbeta_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {_quote_literal(location)}"
        )
        return cls(spark, name, location)

    def qualified(self, table: str) -> str:
        """Return the fully qualified table name, quoted for SQL."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.location}/{table}"

    def declare(
        self, table: str, schema: str | None = None, path: str | None = None
    ) -> None:
        """Create an external table if it does not exist. If ``schema`` is omitted, infer it from existing files."""
        qualified_name = self.qualified(table)
        columns_ddl = f"({schema})" if schema else ""
        location = _quote_literal(path or self.path(table))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} {columns_ddl} USING parquet LOCATION {location}"
        )
        self.spark.catalog.refreshTable(qualified_name)

    def read(self, table: str) -> DataFrame:
        """Read a table written by this session or an earlier one."""
        is_registered = self.spark.catalog.tableExists(self.qualified(table))
        folder = HadoopPath(self.spark, self.path(table))
        if (folder / INVALIDATED_MARKER).exists() or not (
            is_registered or folder.is_complete()
        ):
            raise MissingInputError(
                f"There is no current table {table} in {self.location}"
            )
        self.declare(table)
        return self.spark.table(self.qualified(table))

    def insert(self, df: DataFrame, table: str, replace: bool = False) -> DataFrame:
        """Append to or overwrite a table, matching columns by position, and return the updated table."""
        if replace:
            check_replaceable(self.spark, self.path(table))
        df.write.insertInto(self.qualified(table), overwrite=replace)
        return self.spark.table(self.qualified(table))


def create_scratch_database(spark: SparkSession) -> Database:
    """Create a database in scratch space. Inside a ``scratch_scope``, it is dropped when the scope exits."""
    database = Database.open(spark, create_scratch_folder(spark, "database"))
    register_scope_cleanup(
        lambda: spark.sql(f"DROP DATABASE {_quote_identifier(database.name)} CASCADE")
    )
    return database


def create_price_table(database: Database, table: str = PRICE_TABLE) -> None:
    """Create the typed eight-column price table if it does not exist. Tickers have no length limit."""
    database.declare(table, schemas.PRICES_SCHEMA)


def materialize(df: DataFrame, database: Database, table: str) -> DataFrame:
    """Save a stage as a catalog table, overwriting any previous run's output, and return the saved table."""
    check_replaceable(df.sparkSession, database.path(table))
    df.write.saveAsTable(
        database.qualified(table),
        format="parquet",
        mode="overwrite",
        path=database.path(table),
    )
    return df.sparkSession.table(database.qualified(table))
