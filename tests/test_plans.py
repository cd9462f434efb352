"""The order model's physical plan: pruned scans, pushed filters, and no
extra shuffle of the order side for the line join."""

import contextlib
import io
import re

from orderlake.plans.approximate import sales_quantiles_by_product_line
from orderlake.plans.dashboards import deal_size_mix, status_counts
from orderlake.plans.documents import order_documents
from orderlake.plans.entities import price_above_msrp_lines
from orderlake.plans.maintenance import backfill_status
from orderlake.plans.model import order_model
from orderlake.plans.topics import landed_topic_reconcile, late_record_report, topic_lag
from orderlake.session import prepare
from orderlake.sources.raw import read_raw
from orderlake.sources.topics import read_log


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_model_plan_prunes_and_reuses_partitioning(spark, sf_small):
    prepare(spark)
    text = formatted_plan(order_model(read_raw(spark, sf_small)))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert len(scans) == 5
    assert all("table" not in s and "offset" not in s for s in scans)
    assert "PushedFilters: [IsNotNull(orderID)]" in text
    # Orders and status weights shuffle once each on orderID, lines once on
    # orderLineID; the order side is not shuffled again for the line join.  The
    # joins with products and customers are planned as shuffles of both sides,
    # which adaptive execution turns into broadcasts by measured size.
    assert len(re.findall(r"^\(\d+\) Exchange$", text, re.M)) == 7
    assert "BroadcastExchange" not in text


def test_backfill_shuffles_statuses_once(spark, sf_small):
    prepare(spark)
    tables = read_raw(spark, sf_small)
    text = formatted_plan(backfill_status(tables["raw_order"], tables["raw_orderstatus"]))
    # Order rows shuffle to become distinct and for the join, statuses only for the join.
    assert len(re.findall(r"^\(\d+\) Exchange$", text, re.M)) == 3


def test_backfill_keeps_each_distinct_status(spark):
    orders = spark.createDataFrame(
        [("a", "c1", 5, None, 1, 0, "order")] * 2 + [("a", None, 5, "PAID", 2, 0, "order"), ("b", "c1", 6, None, 3, 0, "order"), (None, "c2", 7, None, 4, 0, "order")],
        "orderID string, customerID string, orderDate bigint, status string, offset bigint, partition int, table string",
    )
    statuses = spark.createDataFrame(
        [("a", "PAID")] * 50 + [("a", None), ("a", None), ("a", ""), (None, "PAID"), ("z", "PAID")], "orderID string, status string"
    )
    got = [(r.orderID, r.offset, r.customerID, r.status) for r in backfill_status(orders, statuses).collect()]
    assert sorted(got, key=str) == sorted([("a", o, c, s) for o, c in ((1, "c1"), (2, None)) for s in ("PAID", None, "")], key=str)


def test_order_documents_broadcast_small_tables(spark, sf_small):
    prepare(spark)
    documents = order_documents(read_raw(spark, sf_small))
    documents.collect()
    # Latest products and customers too, not only gathered lines and statuses.
    final = formatted_plan(documents).split("Initial Plan")[0]
    assert final.count("BroadcastHashJoin LeftOuter") == 4


def test_building_a_report_starts_no_job(spark, sf_small):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "reports that are not read")
    tables, log = read_raw(spark, sf_small), read_log(spark, f"{sf_small}/topic_log.parquet")
    before = len(tracker.getJobIdsForGroup("building"))
    order_model(tables), status_counts(tables), topic_lag(log, tables), landed_topic_reconcile(log, tables)
    late_record_report(log), sales_quantiles_by_product_line(tables), price_above_msrp_lines(tables)
    assert len(tracker.getJobIdsForGroup("building")) == before


def test_reports_read_their_tables_once_or_twice(spark, sf_small):
    prepare(spark)
    tables, log = read_raw(spark, sf_small), read_log(spark, f"{sf_small}/topic_log.parquet")
    scans = lambda df, name: len(re.findall(rf"^Location: .*/{name}\.parquet", formatted_plan(df), re.M))
    assert scans(deal_size_mix(tables), "raw_orderline") == 1
    # The bounds of each topic partition are broadcast to both sides; the
    # second broadcast reuses the first when the plan runs.
    assert scans(landed_topic_reconcile(log, tables), "topic_log") == 3
