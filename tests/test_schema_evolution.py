"""Tables that widen with the members of their topics.  All payloads are made up."""

import pytest
from pyspark.errors import StreamingQueryException

from orderlake.session import prepare
from orderlake.sources.topics import ENVELOPE
from orderlake.streaming.schemas import MemberTable, member_kinds, member_types, stream_schema_evolution_job, with_kinds


def records(spark, *payloads, first=0, topic="shop.prices"):
    prepare(spark)
    rows = [(None, bytearray(p.encode()), topic, 0, first + i, None, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


def types(log):
    return {r.column_name: (r.data_type, r.records_with) for r in member_types(member_kinds(with_kinds(log))).collect()}


def test_types_follow_the_written_numbers(spark):
    log = records(
        spark, '{"a": 5.0, "b": 1, "c": 120, "d": null, "e": 1, "f": "x"}', '{"a": 120.0, "b": 2, "c": 95.5, "e": "x"}',
        '{"A": "other case", "g": true, "h": 1e3}', "{}", "[1]", "not json",
    )
    assert types(log) == {
        "a": ("double", 2), "b": ("bigint", 2), "c": ("double", 2), "e": ("string", 2), "f": ("string", 1),
        "A": ("string", 1), "g": ("string", 1), "h": ("double", 1),
    }


def test_new_member_becomes_a_column_and_older_rows_read_null(spark, scratch):
    old, new = records(spark, '{"price": 120}', "{}"), records(spark, '{"price": 95.5, "status": "sold"}', first=2)
    table = MemberTable(spark, scratch)
    table(old, 0)
    assert table.read("shop.prices").dtypes[:-1] == [("price", "bigint")]
    table(new, 1)
    table(new, 1)
    rows = table.read("shop.prices").orderBy("_record.offset").collect()
    assert [(r.price, r.status) for r in rows] == [(120.0, None), (None, None), (95.5, "sold")]


def test_job_resumes_and_refuses_a_changed_type(spark, scratch):
    log, work = f"{scratch}/topic_log.parquet", f"{scratch}/work"
    records(spark, '{"n": 1, "N": "x"}').write.parquet(log)
    columns = lambda: {r.column_name: r.records_with for r in stream_schema_evolution_job(spark, scratch, work).collect()}
    assert columns() == {"n": 1, "N": 1}
    records(spark, '{"n": 2, "m": "y"}', first=1).write.mode("append").parquet(log)
    assert columns() == columns() == {"n": 2, "N": 1, "m": 1}
    records(spark, '{"n": "three"}', first=2).write.mode("append").parquet(log)
    with pytest.raises(StreamingQueryException, match="changes type from bigint to string"):
        columns()
