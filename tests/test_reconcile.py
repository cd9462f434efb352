"""Landed-vs-log reconciliation on small made-up rows."""

from pyspark.sql import functions as F

from orderlake.plans.topics import landed_topic_reconcile
from orderlake.sources import raw


def _log(spark, rows):
    return spark.createDataFrame(
        [(k, v, t, p, o) for t, p, o, k, v in rows],
        "key binary, value binary, topic string, partition int, offset bigint",
    ).withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0))


def _empty(spark, table):
    return spark.createDataFrame([], table.schema)


def test_missing_differs_and_not_in_log(spark):
    # Product events made up for the test.
    log = _log(spark, [
        ("ProductEventStream", 0, 5, b"P1", b'{"productID":"P1","productCode":"C1","msrp":120}'),
        ("ProductEventStream", 0, 6, b"P2", b'{"productID":"P2","productCode":"C2","msrp":9.5}'),
        ("ProductEventStream", 0, 7, b"P3", b'{"productID":"P3","productCode":"C3"}'),
        ("ProductEventStream", 0, 9, b"P4", b'{"productID":"P4"'),
        ("ProductEventStream", 0, 12, b"P5", b'{"productID":"P5"}'),
    ])
    products = spark.createDataFrame([
        ("P1", "C1", None, 120.0, 5, 0, "product"),
        ("P1", "C1", None, 120.0, 5, 0, "product"),
        ("P2", "C2", None, 9.75, 6, 0, "product"),
        ("P9", "C9", None, 1.0, 8, 0, "product"),
        ("P4", None, None, None, 9, 0, "product"),
        ("P0", "C0", None, 1.0, 4, 0, "product"),
        ("P3", "C3", None, None, 10, 0, "product"),
    ], raw.PRODUCT.schema)
    tables = {t.name: _empty(spark, t) for t in raw.RAW_TABLES}
    tables[raw.PRODUCT.name] = products
    got = sorted(
        (r.offset, r.issue) for r in landed_topic_reconcile(log, tables).collect()
    )
    # 5 agrees (120 == 120.0), 6 differs, 7 is not landed, 8 has no record,
    # 9 is undecodable (no issue), 4 lies before the log, 12 after the landed end,
    # 10 is landed with no retained record.
    assert got == [(6, "differs"), (7, "missing"), (8, "not_in_log"), (10, "not_in_log")]


def test_members_of_other_tables_and_repeated_positions(spark):
    # Order events made up for the test; "city" is no column of their table.
    log = _log(spark, [
        ("OrderEventStream", 0, 0, b"O1", b'{"orderID":"O1","city":"Oslo"}'),
        ("OrderEventStream", 0, 1, b"O2", b'{"orderID":"O2"}'),
        ("CustomerEventStream", 0, 1, b"C1", b'{"customerID":"C1","city":"Oslo"}'),
    ])
    tables = {t.name: _empty(spark, t) for t in raw.RAW_TABLES}
    tables[raw.ORDER.name] = spark.createDataFrame([
        ("O1", None, None, None, 0, 0, "order"),
        ("O2", "X", None, None, 1, 0, "order"), ("O2", "Y", None, None, 1, 0, "order"),
    ], raw.ORDER.schema)
    got = [tuple(r) for r in landed_topic_reconcile(log, tables).collect()]
    assert got == [("OrderEventStream", 0, 1, "differs")]
