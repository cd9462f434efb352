import hashlib

from orderlake.llm import warc_archive as warc

SCHEMA = "page_id long, url string, html string, digest string, first int"


def test_records_come_back_byte_for_byte(spark, scratch):
    long, short = "é" * 60, "<p>x</p>"
    pages = {4: long, 2: long, 9: long, 5: short, 6: short, 7: None, 8: "", 10: "a" * 100, 11: "a" * 99, 12: "a" * 99}
    table = spark.createDataFrame([(i, f"http://x.example/{i} b", t, "x", 1) for i, t in pages.items()], SCHEMA)
    warc.write_archive(table, scratch + "/a")
    records = warc.read_archive(spark, scratch + "/a")
    found = {r["page_id"]: r for r in records.collect()}
    assert set(found) == set(pages)
    for i, html in pages.items():
        payload = (html or "").encode()
        assert bytes(found[i]["payload"]) == payload and found[i]["payload_bytes"] == len(payload)
        assert found[i]["payload_digest"] == hashlib.sha256(payload).hexdigest()
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {4: 2, 9: 2}
    stored = warc.read_payloads(spark, scratch + "/a").count()
    assert stored == len({t or "" for t in pages.values()})

    whole = {r["page_id"]: bytes(r["record"]) for r in warc.record_bytes(records).collect()}
    for i, record in whole.items():
        header, _, body = record.partition(b"\r\n\r\n")
        length = int(header.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert header.startswith(b"WARC/1.1\r\n") and body[length:] == b"\r\n\r\n"
        assert body[:length] == (b"" if i in (4, 9) else (pages[i] or "").encode())


def test_empty_table_missing_values_and_repeated_rows(spark, scratch):
    warc.write_archive(spark.createDataFrame([], SCHEMA), scratch + "/none")
    assert warc.read_archive(spark, scratch + "/none").count() == 0
    rows = [(1, None, "b" * 200, None, None)] * 2 + [(None, None, "c" * 200, None, None)] * 2
    warc.write_archive(spark.createDataFrame(rows, SCHEMA), scratch + "/odd")
    found = warc.read_archive(spark, scratch + "/odd").collect()
    assert sorted((str(r["page_id"]), r["record_type"], r["payload_bytes"]) for r in found) == [
        ("1", "response", 200)] * 2 + [("None", "response", 200)] * 2
