"""SQL queries over warehouse tables referenced as `dataset.table`."""

import re
import threading
from contextlib import ExitStack

from pyspark.sql import DataFrame

from adloom.functions.sql import literal, quoted
from adloom.sinks.warehouse import Warehouse

# All threads of an application share one catalog.
_CATALOG_LOCK = threading.Lock()


def run_sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a query against a snapshot of the warehouse tables; later loads don't affect the result.

    Referenced tables are registered as views in Spark's catalog only while the query is resolved,
    so the views cannot go stale. Existing catalog tables and views are never replaced. In dataset
    and table names, use '_' in place of any character other than ASCII letters and digits.
    """
    spark = warehouse.spark
    query_tokens = set(re.findall(r"\w+", query.lower()))
    with _CATALOG_LOCK, ExitStack() as cleanup_stack:
        for table in warehouse.tables():
            dataset, name = (
                re.sub(r"\W", "_", part, flags=re.ASCII).lower()
                for part in table.split(".", 1)
            )
            if {dataset, name} <= query_tokens:
                location = literal(f"{warehouse.root}/_catalog/{dataset}")
                spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {quoted(dataset)} LOCATION {location}"
                )
                spark.sql(
                    f"CREATE VIEW {quoted(dataset, name)} AS {warehouse.select_statement(table)}"
                )
                cleanup_stack.callback(spark.sql, f"DROP VIEW {quoted(dataset, name)}")
        return spark.sql(query)
