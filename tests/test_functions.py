"""Payload and time expressions on small hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from orderlake.session import prepare
from orderlake.functions import (
    epoch_millis_to_timestamp, has_member, is_json_object, member_is_null, member_text,
    null_status_marker, parse_payload, to_record_json,
)

# (payload, substring marker, status member as text)
PAYLOADS = [
    ('{"status":null}', True, None),
    ('{"status": null}', False, None),
    ('{"k":1}', False, None),
    ('{"status":"a"}', False, "a"),
    ('{"status":"a","n":{"status":null}}', True, "a"),
    ('{"status":"null"}', False, "null"),
    ('{"STATUS":"a"}', False, None),
    ('{"status":null', True, None),
    (None, None, None),
]


def test_marker_and_member_text(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PAYLOADS], "value string")
    out = df.select(
        "value",
        null_status_marker("value").alias("marker"),
        member_text(parse_payload("value"), "status").alias("status"),
    ).collect()
    got = {r.value: (r.marker, r.status) for r in out}
    for payload, marker, status in PAYLOADS:
        assert got[payload] == (marker, status), payload


def test_text_after_the_value_is_invalid_and_repeated_members_are_not(spark):
    prepare(spark)
    rows = [('{"status":"a"} x',), ('{"status":"a"}{"b":2}',), ('{"status":"a","status":"b"}',), (' {"status":"c"} ',), ("",), ('{"status":"a"},"b":2',), ('{"status":"a"},"b"',), ('{"status":"a"}] x',)]
    out = spark.createDataFrame(rows, "value string").select(member_text(parse_payload("value"), "status")).collect()
    assert [r[0] for r in out] == [None, None, "b", "c", None, None, None, None]


def test_object_and_member_presence(spark):
    rows = [('{"status":null}',), ('{"k":1}',), ("[1,2]",), ("5",), ('{"a":1',), (None,), ('  {"status":"x"}',)]
    df = spark.createDataFrame(rows, "value string").withColumn("p", parse_payload("value"))
    got = {
        r.value: (r.obj, r.has, r.isnull)
        for r in df.select(
            "value", is_json_object("value", "p").alias("obj"),
            has_member("p", "status").alias("has"), member_is_null("p", "status").alias("isnull"),
        ).collect()
    }
    assert got['{"status":null}'] == (True, True, True)
    assert got['{"k":1}'] == (True, False, False)
    assert got["[1,2]"][0] is False and got["5"][0] is False
    assert got['{"a":1'] == (False, False, False)
    assert got[None] == (False, False, False)
    assert got['  {"status":"x"}'] == (True, True, False)


def test_epoch_millis_drop_toward_zero(spark):
    df = spark.createDataFrame([(1700000000999,), (-1500,), (None,)], "ms bigint")
    got = [r.t for r in df.select(epoch_millis_to_timestamp("ms").alias("t")).collect()]
    assert got[0] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert got[1] == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert got[2] is None


def test_record_json_leaves_nulls_out(spark):
    df = spark.createDataFrame([("o1", None, 3)], "orderID string, status string, offset bigint")
    assert df.select(to_record_json("orderID", "status", "offset").alias("j")).first().j == '{"orderID":"o1","offset":3}'
