"""The five landed raw tables and the topics they come from.

Each raw table holds the JSON members of its topic's records as columns, plus
the record position (``partition``, ``offset``) and the table's short name in
``table``.  The sink delivered at least once, so whole batches can appear
twice; rows with equal ``(partition, offset)`` are copies of one record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSITION_COLUMNS = (("offset", "bigint"), ("partition", "int"), ("table", "string"))

SPARK_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
}


@dataclass(frozen=True)
class RawTable:
    """A landed table: its catalog name, short label, topic and data columns."""

    name: str
    label: str
    topic: str
    id_member: str
    columns: tuple[tuple[str, str], ...]

    @property
    def all_columns(self) -> tuple[tuple[str, str], ...]:
        return self.columns + POSITION_COLUMNS

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(n, SPARK_TYPES[t], True) for n, t in self.all_columns]
        )


# Topic to table routing and the declared column types of each raw table.
ORDER = RawTable("raw_order", "order", "OrderEventStream", "orderID", (
    ("orderID", "string"), ("customerID", "string"), ("orderDate", "bigint"), ("status", "string"),
))
ORDER_STATUS = RawTable("raw_orderstatus", "orderstatus", "OrderStatusEventStream", "orderID", (
    ("orderID", "string"), ("status", "string"),
))
ORDER_LINE = RawTable("raw_orderline", "orderline", "OrderLineEventStream", "orderLineID", (
    ("orderLineID", "string"), ("productID", "string"), ("quantityOrdered", "bigint"),
    ("priceEach", "double"), ("sales", "double"), ("dealSize", "string"),
))
PRODUCT = RawTable("raw_product", "product", "ProductEventStream", "productID", (
    ("productID", "string"), ("productCode", "string"), ("productLine", "string"), ("msrp", "double"),
))
CUSTOMER = RawTable("raw_customer", "customer", "CustomerEventStream", "customerID", (
    ("customerID", "string"), ("customerName", "string"), ("phone", "string"),
    ("addressLine1", "string"), ("addressLine2", "string"), ("city", "string"),
    ("state", "string"), ("postalCode", "string"), ("country", "string"), ("territory", "string"),
))

RAW_TABLES: tuple[RawTable, ...] = (ORDER, ORDER_STATUS, ORDER_LINE, PRODUCT, CUSTOMER)
BY_NAME = {t.name: t for t in RAW_TABLES}
BY_TOPIC = {t.topic: t for t in RAW_TABLES}
BY_LABEL = {t.label: t for t in RAW_TABLES}

TOPIC_LOG = "topic_log"
OFFSET_COMMITS = "offset_commits"
SINK_GROUP = "lake-sink-connector"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<data_dir>/<name>.parquet``).

    Raw tables are read with their declared schema so that a folder written
    before a member appeared still reads it as a NULL column.
    """
    path = table_path(data_dir, name)
    if name in BY_NAME:
        return spark.read.schema(BY_NAME[name].schema).parquet(path)
    return spark.read.parquet(path)


def read_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All five raw tables of a data folder, keyed by table name."""
    return {t.name: read_table(spark, data_dir, t.name) for t in RAW_TABLES}
