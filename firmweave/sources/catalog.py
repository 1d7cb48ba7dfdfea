"""Expose a warehouse in Spark SQL without a server: each layer is a database, and each table or view `layer.name`."""

from __future__ import annotations

from collections.abc import Iterable
from threading import RLock

from pyspark.sql import DataFrame

from firmweave.operators.merge import union_all
from firmweave.sources.files import Folder
from firmweave.sources.scratch import create_scratch_folder
from firmweave.sources.warehouse import Warehouse

# (application id, view name) of each unprefixed view created here. An application's sessions share one catalog.
_attached: set[tuple[str, str]] = set()
_catalog_lock = RLock()


def attach(warehouse: Warehouse, prefix: str = "") -> None:
    """Register the current version of every published table and view for use in `spark.sql`.

    Replaces existing views with the same names, but fails rather than replace a table. To query
    two warehouses in one statement, attach one with a `prefix` for its database names.
    """
    _attach(warehouse, _list_published_tables(warehouse), prefix)


def query(warehouse: Warehouse, sql: str) -> DataFrame:
    """Run SQL against this warehouse's current data, regardless of which warehouse is attached before or after."""
    spark = warehouse.spark
    referenced_tables = [
        table for table in _list_published_tables(warehouse) if table[1] in sql.lower()
    ]
    with _catalog_lock:
        warehouse_views = {_view_name(*table) for table in referenced_tables}
        for app_id, view in list(_attached):
            is_stale_reference = view not in warehouse_views and view.replace(
                "`", ""
            ) in sql.lower().replace("`", "")
            if app_id == spark.sparkContext.applicationId and is_stale_reference:
                spark.sql(f"DROP VIEW IF EXISTS {view}")
                _attached.remove((app_id, view))
        _attach(warehouse, referenced_tables)
        return spark.sql(sql)


def describe(warehouse: Warehouse, tables: Iterable[tuple[str, str]]) -> DataFrame:
    """Return the type, row count and non-null count of each column of these tables and views, queried through SQL."""

    def describe_table(layer: str, name: str) -> DataFrame:
        df = query(warehouse, f"SELECT * FROM {layer}.{name}")
        table_type = (
            "view" if "view" in warehouse.require(layer, name).notes else "table"
        )
        column_stats = ", ".join(
            f"struct('{column}' AS column_name, {position}L AS position, '{data_type}' AS data_type, "
            f"count(*) AS row_count, count(`{column}`) AS filled)"
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        )
        metadata_exprs = (
            f"'{layer}' AS layer",
            f"'{name}' AS model",
            f"'{table_type}' AS kind",
        )
        return df.selectExpr(f"array({column_stats}) AS columns").selectExpr(
            *metadata_exprs, "inline(columns)"
        )

    return union_all(describe_table(*table) for table in tables)


def _list_published_tables(warehouse: Warehouse) -> list[tuple[str, str]]:
    layers = Folder(warehouse.spark, warehouse.root).subfolders()
    return [
        (layer, name)
        for layer in layers
        if not layer.endswith("_store")
        for name in warehouse.names(layer)
    ]


def _view_name(layer: str, name: str) -> str:
    return f"`{layer}`.`{name}`"


def _attach(
    warehouse: Warehouse, tables: Iterable[tuple[str, str]], prefix: str = ""
) -> None:
    spark = warehouse.spark
    with _catalog_lock:
        for layer, name in tables:
            view, definition = _view_name(prefix + layer, name), warehouse.definition(
                layer, name
            )
            if not spark.catalog.databaseExists(prefix + layer):
                # Dropping a database deletes its location, so use a scratch folder, never the layer's data folder.
                location = create_scratch_folder(spark, "database").path.replace(
                    "'", r"\'"
                )
                spark.sql(f"CREATE DATABASE `{prefix + layer}` LOCATION '{location}'")
            spark.sql(f"CREATE OR REPLACE VIEW {view} AS {definition}")
            if not prefix:
                _attached.add((spark.sparkContext.applicationId, view))
