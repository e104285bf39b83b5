"""The warehouse as catalog tables over the published versions.

Tables are external Parquet tables: their data lives in the version folders
of a :class:`~caredock.sources.tables.TableStore`, and publishing a new
version repoints a table with ``ALTER TABLE ... SET LOCATION``, a single
catalog update. Dropping a table or the database removes catalog entries
only; the data folders stay.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from caredock.schemas import WAREHOUSE
from caredock.sources.tables import TableStore


def _ddl_columns(name: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in WAREHOUSE[name].schema.fields)


def create_warehouse(spark: SparkSession, database: str, store: TableStore, location: str | None = None) -> list[str]:
    """Create the database and one typed table per published warehouse table.

    ``location`` is the database folder (the session's warehouse folder by
    default). Tables not yet published are left out; :func:`refresh_warehouse`
    adds and repoints them later. Returns the tables created or repointed.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    return refresh_warehouse(spark, database, store)


def create_tables(spark: SparkSession, database: str) -> None:
    """Create the database with the nine typed tables, empty. The catalog owns their data and drops it with them."""
    spark.sql(f"CREATE DATABASE `{database}`")
    for name in WAREHOUSE:
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({_ddl_columns(name)}) USING parquet")


def refresh_warehouse(spark: SparkSession, database: str, store: TableStore) -> list[str]:
    """Point every catalog table at its currently published version."""
    store.current(refresh=True)
    store.compact()  # a catalog table reads one folder
    current = store.current()
    existing = {t.name for t in spark.catalog.listTables(database)}
    done = []
    for name in WAREHOUSE:
        if name not in current:
            continue
        path = current[name]["path"]
        if name in existing:
            spark.sql(f"ALTER TABLE `{database}`.`{name}` SET LOCATION '{path}'")
            spark.catalog.refreshTable(f"`{database}`.`{name}`")
        else:
            spark.sql(f"CREATE TABLE `{database}`.`{name}` ({_ddl_columns(name)}) USING parquet LOCATION '{path}'")
        done.append(name)
    return done


def drop_warehouse(spark: SparkSession, database: str, table: str | None = None) -> None:
    """Drop one table, or the database with all its tables.

    Only :func:`create_tables` gives the catalog data to drop; the version
    folders of a store stay.
    """
    if table is not None:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
        return
    for t in spark.catalog.listTables(database):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{t.name}`")
    spark.sql(f"DROP DATABASE IF EXISTS `{database}`")
