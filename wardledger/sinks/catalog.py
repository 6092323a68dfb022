"""Registration of warehouse tables and their constraints in the Spark SQL catalog."""

from pyspark.sql.types import StructField, StructType

from wardledger.model import Table
from wardledger.sinks.warehouse import Warehouse


def register_tables(warehouse: Warehouse, database: str, replace: bool = False) -> None:
    """Create `database` and register each table under its label, if they do not already exist.

    After a reset, pass `replace` to recreate the catalog entries so they point at the new tables.
    The tables are external, so dropping them deletes no files. A session that has already read a
    table must call this again to see later loads.
    """
    spark = warehouse.spark
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
        args={"database": database, "location": f"{warehouse.location}/catalog"},
    )
    for table in warehouse.tables:
        name = f"{database}.{table.label}"
        if replace and spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is not a warehouse's table; dropping it would lose data"
                )
            spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)
        else:
            path = warehouse.rows(table).folder.path
            schema = _schema_with_rules(table)
            spark.catalog.createTable(
                name, path, "parquet", schema, recursiveFileLookup="true"
            )


def _schema_with_rules(table: Table) -> StructType:
    """Return the table's schema with constraints stored as column metadata."""
    columns = []
    for field, column in zip(table.fields, StructType.fromDDL(table.schema)):
        constraints = {
            "key": field.name == table.key,
            "required": field.required,
            "unique": field.unique,
            "max_length": field.max_length,
            "refers_to": field.refers_to,
        }
        metadata = {
            name: value for name, value in constraints.items() if value is not None
        }
        columns.append(StructField(column.name, column.dataType, metadata=metadata))
    return StructType(columns)
