"""Reports on how customers, orders and topics changed over time, and on what
was bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.json import has_member, member_is_null, member_text
from orderlake.operators.latest import distinct_positions, latest_per_key
from orderlake.operators.scan import prior_max
from orderlake.plans.topics import INCIDENT_START
from orderlake.session import prepare
from orderlake.sources import raw
from orderlake.sources.raw import read_raw, read_table
from orderlake.sources.topics import decodable, read_commits, read_log, resume_positions, with_payload
from orderlake.streaming.ingest import from_positions
from orderlake.streaming.recovery import match_statuses

PROFILE_FIELDS = ("phone", "addressLine1", "addressLine2", "city", "state", "postalCode", "country")
DELIVERY_FIELDS = (
    ("address_line1", "addressLine1"), ("address_line2", "addressLine2"), ("city", "city"), ("state", "state"),
    ("postal_code", "postalCode"), ("country", "country"),
)
# A status and the stage it stands for; a history should not go back a stage.
STAGES = {"PLACED": 1, "PAID": 2, "SHIPPED": 3, "DELIVERED": 4, "CANCELLED": 5, "RETURNED": 5}
RECOVERY_LOG = "recovery_log"


def topic_partition_skew(log: DataFrame) -> DataFrame:
    """Per topic: partitions, records, and the partition with most records
    (the smallest number of equals) with its share."""
    per = log.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    largest = F.max(F.struct("n", (-F.col("partition")).alias("p")))
    return per.groupBy("topic").agg(
        F.count(F.lit(1)).alias("partitions"), F.sum("n").alias("records"), largest.alias("largest")
    ).select(
        "topic", "partitions", "records", (-F.col("largest.p")).alias("largest_partition"),
        F.col("largest.n").alias("largest_records"), (F.col("largest.n") / F.col("records")).alias("share"),
    )


def customer_address_changes(customers: DataFrame) -> DataFrame:
    """A row for each field in which a customer's version differs from the one
    before it.  A customer has few versions, so its window is small."""
    versions = distinct_positions(customers, "customerID", *PROFILE_FIELDS).where("customerID IS NOT NULL")
    w = Window.partitionBy("customerID").orderBy("offset", "partition")
    before = F.lag(F.struct(*PROFILE_FIELDS)).over(w).alias("before")
    fields = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"before.{f}").alias("old_value"), F.col(f).alias("new_value"))
        for f in PROFILE_FIELDS
    ])
    return (
        versions.select("*", before).where("before IS NOT NULL")
        .select("customerID", "partition", "offset", F.inline(fields))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def status_regressions(statuses: DataFrame) -> DataFrame:
    """Steps of an order's status history that go back a stage; statuses are
    recognised in any ASCII case and between blanks, others are left out."""
    known = F.col("status").rlike(rf"(?i)^ *({'|'.join(STAGES)}) *$")
    stage = F.create_map(*[F.lit(x) for pair in STAGES.items() for x in pair])
    events = distinct_positions(statuses, "orderID", "status").where(F.col("orderID").isNotNull() & known)
    w = Window.partitionBy("orderID").orderBy("offset", "partition")
    steps = events.withColumn("to_status", F.upper(F.trim("status"))).withColumn("from_status", F.lag("to_status").over(w))
    return steps.where(F.element_at(stage, F.col("to_status")) < F.element_at(stage, F.col("from_status"))).select(
        "orderID", "partition", "offset", "from_status", "to_status"
    )


def null_status_runs(log: DataFrame) -> DataFrame:
    """Unbroken runs of order events with a null status, per partition.

    Events of one run have the same last event with another status before
    them, which is found chunk by chunk, not in one task for each partition.
    """
    recs = with_payload(log.where(F.col("topic") == raw.ORDER.topic))
    events = recs.where(decodable(recs) & has_member("parsed", "status")).select(
        "partition", "offset", "timestamp", member_is_null("parsed", "status").alias("is_null")
    ).withColumn("other", F.when(~F.col("is_null"), F.col("offset")))
    marked = prior_max(events, ["partition"], "offset", "other", "since")
    return marked.where("is_null").groupBy("partition", "since").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("events"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
    ).drop("since")


def _versions(log: DataFrame, table: raw.RawTable, fields: list[str]) -> DataFrame:
    """Per id, its records in the log as an array ordered by time."""
    recs = with_payload(log.where(F.col("topic") == table.topic))
    types = dict(table.columns)
    values = [F.try_variant_get("parsed", f"$.{f}", types[f]).alias(f) for f in fields]
    return recs.where(decodable(recs)).select(
        member_text("parsed", table.id_member).alias("id"), F.struct("timestamp", "offset", "partition", *values).alias("v")
    ).where("id IS NOT NULL").groupBy("id").agg(F.sort_array(F.collect_list("v")).alias("versions"))


def order_lines_at_purchase(tables: dict[str, DataFrame], log: DataFrame) -> DataFrame:
    """Each landed order line with the list price and the delivery address in
    force when its order was placed.

    A product or customer has few versions, so they travel as one array per id
    and the one in force is picked after a plain join.
    """
    orders = latest_per_key(tables[raw.ORDER.name], "orderID", ["customerID", "orderDate"]).select(
        F.col("orderID").alias("order_id"), F.col("customerID").alias("customer_id"),
        F.timestamp_seconds(F.expr("orderDate div 1000")).alias("purchased_at"),
    )
    lines = distinct_positions(tables[raw.ORDER_LINE.name], "orderLineID", "productID", "priceEach").select(
        "partition", "offset", F.col("orderLineID").alias("order_id"), F.col("productID").alias("product_id"),
        F.col("priceEach").alias("price_each"),
    )
    in_force = lambda versions: F.element_at(F.filter(versions, lambda v: v["timestamp"] <= F.col("purchased_at")), -1)
    last = lambda versions: F.when(F.exists(versions, lambda v: v["timestamp"] <= F.col("purchased_at")), in_force(versions))
    customers = _versions(log, raw.CUSTOMER, [f for _, f in DELIVERY_FIELDS]).toDF("customer_id", "addresses")
    products = _versions(log, raw.PRODUCT, ["msrp"]).toDF("product_id", "prices")
    placed = orders.join(customers, "customer_id", "left").select("*", last(F.col("addresses")).alias("address"))
    return (
        lines.join(placed, "order_id").join(products, "product_id", "left")
        .select("partition", "offset", "order_id", "purchased_at", "product_id", "price_each",
                last(F.col("prices"))["msrp"].alias("list_price"), "customer_id",
                *[F.col(f"address.{source}").alias(name) for name, source in DELIVERY_FIELDS])
    )


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by
    chance.  Pairs are formed inside an order, which holds a few products."""
    baskets = lines.where("orderLineID IS NOT NULL AND productID IS NOT NULL").select("orderLineID", "productID").distinct()
    bought = baskets.groupBy("productID").agg(F.count(F.lit(1)).alias("n"))
    pairs = baskets.withColumnRenamed("productID", "product_a").join(
        baskets.withColumnRenamed("productID", "product_b"), "orderLineID"
    ).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.countDistinct("orderLineID").alias("baskets")).withColumn("_all", F.lit(1))
    return (
        pairs.join(bought.toDF("product_a", "orders_a"), "product_a").join(bought.toDF("product_b", "orders_b"), "product_b")
        .withColumn("_all", F.lit(1)).join(F.broadcast(total), "_all")
        .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                (F.col("orders") * F.col("baskets") / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))
    )


def recovery_topic_audit(staged: DataFrame, statuses: DataFrame, order_events: DataFrame) -> DataFrame:
    """Compare a staged recovery topic with the status table, per partition.

    ``order_events`` are the events that the replay covers.  Every staged
    record counts once, under the first reason that applies; ``missing`` counts
    expected order statuses that no staged record carries.
    """
    recs = with_payload(staged)
    staged = recs.select(
        "partition", decodable(recs).alias("readable"), member_text("parsed", "orderID").alias("orderID"),
        member_text("parsed", "status").alias("status"),
    )
    known = statuses.where("orderID IS NOT NULL").select("orderID", "status").distinct()
    orders = known.select("orderID").distinct().withColumn("known_order", F.lit(True))
    pairs = known.where("status IS NOT NULL").withColumn("known_status", F.lit(True))
    reason = (
        F.when(~F.col("readable"), "unreadable").when(F.col("status").isNull(), "null_status")
        .when(F.col("known_order").isNull(), "unknown_order").when(F.col("known_status").isNull(), "wrong_status")
        .otherwise("confirmed")
    )
    # Reduced to distinct entries before the joins: a restart stages many twice.
    entries = staged.groupBy("partition", "readable", "orderID", "status").agg(F.count(F.lit(1)).alias("n"))
    judged = entries.join(orders, "orderID", "left").join(pairs, ["orderID", "status"], "left").select(
        "partition", "n", reason.alias("reason"), F.lit(0).alias("missing")
    )
    expected = match_statuses(order_events, statuses).where("s_status IS NOT NULL").select(
        "partition", "orderID", F.col("s_status").alias("status")
    ).distinct()
    missing = expected.join(entries.where("readable"), ["partition", "orderID", "status"], "left_anti").select(
        "partition", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("string").alias("reason"), F.lit(1).alias("missing")
    )
    count = lambda r: F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("n"))), F.lit(0)).alias(r)
    return judged.union(missing).groupBy("partition").agg(
        F.sum("n").alias("staged"), *[count(r) for r in ("unreadable", "null_status", "unknown_order", "wrong_status", "confirmed")],
        F.sum("missing").alias("missing"),
    )


# --- jobs -------------------------------------------------------------------


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, raw.table_path(data_dir, raw.TOPIC_LOG))


def topic_partition_skew_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return topic_partition_skew(_log(spark, data_dir))


def customer_address_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return customer_address_changes(read_table(spark, data_dir, raw.CUSTOMER.name))


def status_regressions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return status_regressions(read_table(spark, data_dir, raw.ORDER_STATUS.name))


def null_status_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return null_status_runs(_log(spark, data_dir))


def order_lines_at_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return order_lines_at_purchase(read_raw(spark, data_dir), _log(spark, data_dir))


def products_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return products_bought_together(read_table(spark, data_dir, raw.ORDER_LINE.name))


def recovery_topic_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the staged recovery log against what the replay should hold."""
    prepare(spark)
    log, commits = _log(spark, data_dir), read_commits(spark, raw.table_path(data_dir, raw.OFFSET_COMMITS))
    orders = log.where(F.col("topic") == raw.ORDER.topic)
    events = from_positions(orders, resume_positions(orders, commits, raw.SINK_GROUP, INCIDENT_START))
    staged = read_log(spark, raw.table_path(data_dir, RECOVERY_LOG))
    return recovery_topic_audit(staged, read_table(spark, data_dir, raw.ORDER_STATUS.name), events)


# --- reference SQL (DuckDB over views named like the tables) ----------------

TOPIC_PARTITION_SKEW_SQL = """
WITH p AS (SELECT topic, "partition", count(*) AS n FROM topic_log GROUP BY ALL)
SELECT topic, count(*) AS partitions, CAST(sum(n) AS BIGINT) AS records,
       first("partition" ORDER BY n DESC, "partition") AS largest_partition, max(n) AS largest_records, max(n) / sum(n) AS share
FROM p GROUP BY topic
"""
CUSTOMER_ADDRESS_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT * FROM raw_customer WHERE customerID IS NOT NULL),
     f AS (""" + " UNION ALL ".join(
    f"SELECT customerID, \"partition\", \"offset\", '{f}' AS field, {f} AS new_value FROM v" for f in PROFILE_FIELDS
) + """),
     l AS (SELECT *, lag(new_value) OVER w AS old_value, row_number() OVER w AS k FROM f
           WINDOW w AS (PARTITION BY customerID, field ORDER BY "offset", "partition"))
SELECT customerID, "partition", "offset", field, old_value, new_value FROM l
WHERE k > 1 AND old_value IS DISTINCT FROM new_value
"""
STATUS_REGRESSIONS_SQL = """
WITH s(name, stage) AS (VALUES ('PLACED', 1), ('PAID', 2), ('SHIPPED', 3), ('DELIVERED', 4), ('CANCELLED', 5), ('RETURNED', 5)),
     e AS (SELECT DISTINCT orderID, "partition", "offset", name, stage FROM raw_orderstatus JOIN s ON upper(trim(status)) = name
           WHERE orderID IS NOT NULL),
     l AS (SELECT *, lag(name) OVER w AS before, lag(stage) OVER w AS stage_before FROM e
           WINDOW w AS (PARTITION BY orderID ORDER BY "offset", "partition"))
SELECT orderID, "partition", "offset", before AS from_status, name AS to_status FROM l WHERE stage < stage_before
"""
NULL_STATUS_RUNS_SQL = """
WITH t AS (SELECT "partition", "offset", "timestamp", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
           FROM topic_log WHERE topic = 'OrderEventStream'),
     e AS (SELECT *, json_type(v, '$.status') = 'NULL' AS is_null FROM t
           WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.status') IS NOT NULL),
     g AS (SELECT *, count(*) FILTER (WHERE NOT is_null) OVER (PARTITION BY "partition" ORDER BY "offset") AS run FROM e)
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS events,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM g WHERE is_null GROUP BY "partition", run
"""
ORDER_LINES_AT_PURCHASE_SQL = """
WITH o AS (SELECT orderID, arg_max(struct_pack(c := customerID, d := orderDate), ("offset", "partition")) AS x
           FROM raw_order WHERE orderID IS NOT NULL GROUP BY orderID),
     l AS (SELECT DISTINCT "partition", "offset", orderLineID, productID, priceEach FROM raw_orderline),
     j AS (SELECT l.*, x.c AS customerID, make_timestamptz((x.d // 1000) * 1000000) AS bought_at FROM l JOIN o ON orderLineID = orderID),
     t AS (SELECT topic, "timestamp" AS ts, "offset" AS o, "partition" AS p,
                  CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
           FROM topic_log WHERE topic IN ('ProductEventStream', 'CustomerEventStream')),
     r AS (SELECT * FROM t WHERE json_type(v) = 'OBJECT'),
     pr AS (SELECT j."partition", j."offset", arg_max(v, (ts, o, p)) AS v FROM j JOIN r
            ON topic = 'ProductEventStream' AND json_extract_string(v, '$.productID') = productID AND ts <= bought_at GROUP BY ALL),
     cu AS (SELECT j."partition", j."offset", arg_max(v, (ts, o, p)) AS v FROM j JOIN r
            ON topic = 'CustomerEventStream' AND json_extract_string(v, '$.customerID') = customerID AND ts <= bought_at GROUP BY ALL)
SELECT j."partition", j."offset", orderLineID AS order_id, bought_at AS purchased_at, productID AS product_id, priceEach AS price_each,
       CAST(json_extract(pr.v, '$.msrp') AS DOUBLE) AS list_price, customerID AS customer_id, """ + ", ".join(
    f"json_extract_string(cu.v, '$.{source}') AS {name}" for name, source in DELIVERY_FIELDS
) + """
FROM j LEFT JOIN pr USING ("partition", "offset") LEFT JOIN cu USING ("partition", "offset")
"""
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT orderLineID AS o, productID AS p FROM raw_orderline WHERE orderLineID IS NOT NULL AND productID IS NOT NULL),
     n AS (SELECT p, count(*) AS n FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders, any_value(nx.n) AS orders_a, any_value(ny.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT o) FROM b) / (any_value(nx.n) * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.o = y.o AND x.p < y.p JOIN n nx ON nx.p = x.p JOIN n ny ON ny.p = y.p GROUP BY x.p, y.p
"""
RECOVERY_TOPIC_AUDIT_SQL = """
WITH start AS (SELECT "partition", arg_max("offset", (commit_time, "offset")) AS o FROM offset_commits
               WHERE group_id = 'lake-sink-connector' AND topic = 'OrderEventStream'
                 AND commit_time <= TIMESTAMPTZ '2026-03-24 08:00:00+00' GROUP BY 1),
     r AS (SELECT "partition", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM recovery_log),
     s AS (SELECT "partition", coalesce(json_type(v) = 'OBJECT', false) AS ok, json_extract_string(v, '$.orderID') AS id,
                  json_extract_string(v, '$.status') AS status FROM r),
     c AS (SELECT "partition", CASE WHEN NOT ok THEN 'unreadable' WHEN status IS NULL THEN 'null_status'
                  WHEN id IS NULL OR id NOT IN (SELECT orderID FROM raw_orderstatus WHERE orderID IS NOT NULL) THEN 'unknown_order'
                  WHEN NOT EXISTS (SELECT 1 FROM raw_orderstatus x WHERE x.orderID = id AND x.status = s.status) THEN 'wrong_status'
                  ELSE 'confirmed' END AS reason FROM s),
     ev AS (SELECT l."partition", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
            FROM topic_log l LEFT JOIN start USING ("partition") WHERE topic = 'OrderEventStream' AND "offset" >= coalesce(o, 0)),
     e AS (SELECT DISTINCT ev."partition", orderID, status FROM ev JOIN raw_orderstatus ON json_extract_string(v, '$.orderID') = orderID
           WHERE status IS NOT NULL),
     m AS (SELECT "partition", 'missing' AS reason FROM e WHERE NOT EXISTS
           (SELECT 1 FROM s WHERE ok AND s."partition" = e."partition" AND s.id = e.orderID AND s.status = e.status)),
     u AS (SELECT * FROM c UNION ALL SELECT * FROM m UNION ALL SELECT DISTINCT "partition", 'expected' FROM e)
SELECT "partition", count(*) FILTER (WHERE reason NOT IN ('missing', 'expected')) AS staged, """ + ", ".join(
    f"count(*) FILTER (WHERE reason = '{r}') AS {r}"
    for r in ("unreadable", "null_status", "unknown_order", "wrong_status", "confirmed", "missing")
) + """
FROM u GROUP BY "partition"
"""
