"""The order model as a stored table that follows newly landed records.

A batch of new records reaches some orders: those it names, all orders of a
customer with a new record, and all orders with a line of a product with a new
record.  Only these are modelled again.  Their new rows are added, and a list of
reached orders says which rows of an order count: those of its latest refresh.
Other orders' rows are neither read nor written again, so a refresh costs in
proportion to what it reaches, not to the table.  Repeated rows are stored once,
with their number of copies.

Raw tables only grow, so an order never leaves a day that it had rows on.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.weights import WEIGHT, expand
from orderlake.plans.model import MODEL_COLUMNS, weighted_model
from orderlake.sources import raw
from orderlake.sources.catalog import Catalog

DAY = "order_day"
CHANGE = "change"
CHANGES_TABLE = "model_changes"
# Which orders each refresh modelled again.  ``refresh`` marks the rows it wrote,
# and ``number`` grows from one refresh to the next.
REACHED_TABLE = "model_reached"
REFRESH = "refresh"
FIRST_BUILD = 0
# Ids up to this number are sent to every task that filters a raw table by them;
# more are met by a shuffle.
BROADCAST_IDS = 500_000

# Which ids of a new record lead to orders, and through which table's columns.
ORDER_IDS = {raw.ORDER: "orderID", raw.ORDER_STATUS: "orderID", raw.ORDER_LINE: "orderLineID"}
REACHED_THROUGH = {raw.PRODUCT: (raw.ORDER_LINE, "productID", "orderLineID"), raw.CUSTOMER: (raw.ORDER, "customerID", "orderID")}


def model_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct model rows whose number of copies differs, with the difference.
    Rows may come one by one or with a weight."""
    copies = lambda df: (F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1)).cast("long")
    return net_changes(before.select(*MODEL_COLUMNS, (-copies(before)).alias(CHANGE)).union(
        after.select(*MODEL_COLUMNS, copies(after).alias(CHANGE))
    ))


def net_changes(changes: DataFrame) -> DataFrame:
    """Changes added up over batches; those that cancel out are left out."""
    return changes.groupBy(*MODEL_COLUMNS).agg(F.sum(CHANGE).alias(CHANGE)).where(F.col(CHANGE) != 0)


class ModelTable:
    """The stored model of the raw tables on the main branch of ``catalog``.

    With ``keep_changes``, each refresh also compares the reached orders' rows
    before and after, for ``changes``.  Only such a table is partitioned by the
    day of the order, since nothing else reads a part of it.
    """

    def __init__(self, catalog: Catalog, keep_changes: bool = True):
        self.catalog, self.spark, self.keep_changes = catalog, catalog.spark, keep_changes
        self.path = f"{catalog.root}/order-model-by-day"
        self.steps = f"{catalog.root}/order-model-steps"

    def read(self) -> DataFrame:
        """The model as it is now, with the column ``order_day``."""
        reached = self.catalog.read(REACHED_TABLE)
        return expand(self._latest(self._stored(), reached, reached.count()))

    def _stored(self) -> DataFrame:
        """The weighted rows of all refreshes, outdated ones included."""
        columns = weighted_model(self.catalog.tables()).schema.add(REFRESH, "long").add(DAY, "date")
        return self.spark.read.schema(columns).parquet(self.path)

    def _latest(self, rows: DataFrame, reached: DataFrame, n: int) -> DataFrame:
        """Those ``rows`` that their order's latest refresh wrote."""
        latest = reached.groupBy("id").agg(F.max_by(REFRESH, "number").alias("latest"))
        latest = F.broadcast(latest) if n <= BROADCAST_IDS else latest
        return rows.join(latest, rows["order_number"] == latest["id"], "left").where(
            F.col(REFRESH) == F.coalesce("latest", F.lit(FIRST_BUILD))
        ).drop("id", "latest", REFRESH)

    def changes(self) -> DataFrame:
        """What all refreshes so far changed, net."""
        return net_changes(self.catalog.read(CHANGES_TABLE))

    def build(self) -> None:
        """Model all orders; does nothing if that was done before."""
        if self.catalog.exists(REACHED_TABLE):
            if self.keep_changes and not self.catalog.exists(CHANGES_TABLE):
                raise ValueError("earlier refreshes of this model kept no changes")
            self.keep_changes = self.catalog.exists(CHANGES_TABLE)
            return
        model = weighted_model(self.catalog.tables())
        self._store(model, FIRST_BUILD, "overwrite")
        if self.keep_changes:
            self.catalog.create_table(CHANGES_TABLE, model_changes(model, model).schema)
        self.catalog.create_table(REACHED_TABLE, T.StructType().add("id", "string").add("number", "long").add(REFRESH, "long"))

    def refresh(self, arrived: dict[str, DataFrame], key: str) -> None:
        """Bring the orders up to date that the ``arrived`` rows of each raw
        table reach.  The rows must have landed.

        One commit under ``key`` records the changes and makes the new rows
        count.  Rows of a batch that failed before it never count, so the batch
        can be repeated; after it, a repetition does nothing.
        """
        if self.catalog.committed(f"refresh {key}"):
            return
        folder = f"{self.steps}/{key.replace(' ', '-').replace(':', '-')}"
        refresh, number = uuid.uuid4().int >> 65, self.catalog.head().version
        reached = self.reached_orders(arrived, folder).select(
            "id", F.lit(number).cast("long").alias("number"), F.lit(refresh).cast("long").alias(REFRESH)
        )
        orders = self._written(reached, f"{folder}/orders")
        n = orders.count()
        if not n:
            return
        tables = self.catalog.tables()
        after = weighted_model(tables | {
            table.name: self._having(tables[table.name], column, orders, n) for table, column in ORDER_IDS.items()
        })
        published = {REACHED_TABLE: (f"{folder}/orders", orders.schema)}
        if self.keep_changes:
            after = self._written(after.withColumn(DAY, F.to_date("order_date")), f"{folder}/rows")
            changes = self._written(model_changes(self._before(after, orders, n), after), f"{folder}/changes")
            published[CHANGES_TABLE] = (f"{folder}/changes", changes.schema)
        self._store(after, refresh, "append")
        self.catalog.add_batches(published, key=f"refresh {key}")

    def _before(self, after: DataFrame, orders: DataFrame, n: int) -> DataFrame:
        """The stored rows of the ``n`` reached orders, which lie on the days of
        the new ones."""
        # Calendar days, whatever the number of orders.
        days = [r[0] for r in after.select(DAY).distinct().collect()]
        dated = F.col(DAY).isin([d for d in days if d is not None])
        stored = self._stored().where(dated | F.col(DAY).isNull() if None in days else dated)
        earlier = self._having(self.catalog.read(REACHED_TABLE), "id", orders, n)
        return self._latest(self._having(stored, "order_number", orders, n), earlier, n)

    def reached_orders(self, arrived: dict[str, DataFrame], folder: str) -> DataFrame:
        """``id`` of every order whose model rows the new rows may change."""
        named = [arrived[t.name].select(F.col(column).alias("id")) for t, column in ORDER_IDS.items()]
        tables = self.catalog.tables()
        for table, (through, column, order) in REACHED_THROUGH.items():
            ids = self._written(arrived[table.name].select(F.col(column).alias("id")).where("id IS NOT NULL").distinct(), f"{folder}/{table.label}")
            if n := ids.count():
                named.append(self._having(tables[through.name].select(column, order), column, ids, n).select(F.col(order).alias("id")))
        return reduce(DataFrame.union, named).where("id IS NOT NULL").distinct()

    def _having(self, df: DataFrame, column: str, ids: DataFrame, n: int, how: str = "left_semi") -> DataFrame:
        ids = F.broadcast(ids) if n <= BROADCAST_IDS else ids
        return df.join(ids, df[column] == ids["id"], how)

    def _written(self, df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _store(self, rows: DataFrame, refresh: int, mode: str) -> None:
        """Write weighted rows, to the days that they lie on if days are read."""
        rows = rows.select(*MODEL_COLUMNS, WEIGHT, F.lit(refresh).cast("long").alias(REFRESH), F.to_date("order_date").alias(DAY))
        if self.keep_changes:
            rows.hint("rebalance", DAY).write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(self.path)
        else:
            rows.write.mode(mode).parquet(self.path)
