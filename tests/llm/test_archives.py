import base64
import hashlib

import pytest
from pyspark.sql import functions as F
from shopwindow.llm.archives import parsed_records, read_archives, resolved, write_archives

SCHEMA = "capture_id bigint, target_uri string, payload binary, digest string"


def test_round_trip_keeps_each_payload_once(spark, tmp_path):
    # Captures made up for the test; one payload looks like the end and the start of records.
    trap = b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    rows = [(5, "http://a/5", b"same", ""), (3, "http://a/3", b"same", ""), (9, None, b"same", ""),
            (None, "http://a/\r\nX: 1", b"same", ""), (1, "u", None, "x"), (2, "u", b"", "x"), (4, "u", trap, ""),
            (7, "u", b"\xff\x00\xfe" * 400_000, ""), (8, "u", b"twice", ""), (8, "u", b"twice", ""), (8, "u", b"twice", "")]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    found = resolved(read_archives(spark, path)).collect()
    expected = {i: (u, p or b"") for i, u, p, _ in rows}
    assert len(found) == len(rows)
    for r in found:
        payload = expected[r["capture_id"]][1]
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if r["record_type"] == "response":
            assert bytes(r["payload"]) == payload and r["original_id"] is None
    kept = sorted((r["capture_id"] or 99, r["record_type"], r["original_id"]) for r in found)
    assert kept == [(1, "response", None), (2, "revisit", 1), (3, "response", None), (4, "response", None),
                    (5, "revisit", 3), (7, "response", None), (8, "response", None), (8, "revisit", 8),
                    (8, "revisit", 8), (9, "revisit", 3), (99, "revisit", 3)]


def test_small_payloads_and_empty_table(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", b"ab", ""), (2, "u", b"ab", ""), (3, "u", b"abc", ""), (4, "u", b"abc", "")], SCHEMA)
    write_archives(table, str(tmp_path / "a"), least_bytes=3)
    types = {r["capture_id"]: r["record_type"] for r in read_archives(spark, str(tmp_path / "a")).collect()}
    assert types == {1: "response", 2: "response", 3: "response", 4: "revisit"}
    write_archives(table.where(F.lit(False)), str(tmp_path / "b"))
    assert read_archives(spark, str(tmp_path / "b")).count() == 0


def test_a_broken_archive_is_an_error():
    with pytest.raises(ValueError, match="inside a record"):
        list(parsed_records(iter([b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"])))
