"""WARC archives: round trips, and reading archives that the test damages on purpose."""

import gzip
import hashlib
import logging

import pyarrow as pa
import pytest

from deskpulse.llm import jobs, warc
from deskpulse.llm.warc import file_system, format_record, read_archives, salvage, write_archives

SCHEMA = "page_id long, url string, html string, payload string"


def test_round_trip(spark):
    long, longer = "é" * 600, "x" * 3_000_000
    rows = [(1, "http://a.example/ b\r\n", long), (2, None, long), (3, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
            (7, "u", ""), (8, "u", longer), (9, "u", longer), (None, "u", long), (8, "u", longer), (10, "u", "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n")]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    got = read_archives(write_archives(df)).collect()
    assert len(got) == len(rows) and all(r["problem"] is None for r in got)
    stored = {}
    for r in got:
        if r["record_type"] == "response":
            stored.setdefault(r["record_id"], bytes(r["payload"]))
    texts = {f"<urn:page:{i}>": (t or "").encode() for i, _, t in rows if i}
    for r in got:
        payload = stored[r["refers_to"] or r["record_id"]]
        assert payload == texts.get(r["record_id"], long.encode())
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
    revisits = sorted((r["record_id"], r["refers_to"]) for r in got if r["record_type"] == "revisit" and "page" in r["record_id"])
    assert revisits == [(f"<urn:page:{a}>", f"<urn:page:{b}>") for a, b in ((1, 3), (2, 3), (8, 9), (8, 9))]


def test_empty_table(spark):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA))).count() == 0


def test_damaged_archives():
    plain = [format_record(i, f"http://a.example/{i}", bytes([65 + i]) * 2000, None, "2024-01-01T00:00:00Z") for i in range(8)]
    packed = [gzip.compress(r) for r in plain]
    broken = bytearray(packed[2])
    broken[len(broken) // 2] ^= 255
    wrong = plain[5].replace(b"FFFF", b"FGFF", 1)  # the digest no longer fits
    parts = [packed[0], plain[1], bytes(broken), packed[3], b"noise \x1f\x8b\x08 WARC/1.", plain[4], wrong, packed[6], packed[7][:-9]]
    data = b"".join(parts)
    rows = list(salvage(pa.BufferReader(data)))
    assert [r["url"][-1] for r in rows if "problem" not in r] == ["0", "1", "3", "4", "6"]
    starts = [sum(map(len, parts[:i])) for i in range(len(parts) + 1)]
    assert [(r["offset"], r["length"]) for r in rows if "problem" in r] == [(starts[i], starts[i + 1] - starts[i]) for i in (2, 4, 6, 8)]
    assert sum(r["length"] for r in rows) == len(data)


@pytest.mark.parametrize("scheme", ["s3", "s3a", "s3n"])
def test_spark_names_of_object_stores_are_understood(scheme, monkeypatch):
    asked = []
    monkeypatch.setattr(warc.fs, "FileSystem", type("Stores", (), {"from_uri": staticmethod(asked.append)}))
    file_system(f"{scheme}://bucket/s3a://x")
    assert asked == ["s3://bucket/s3a://x"]


def test_pages_in_damaged_archives_are_reported(spark, tmp_path, monkeypatch, caplog):
    pages = [(i, "u", f"page {i} " * 200, "x") for i in range(4)] + [(9, None, None, "x"), (10, "u", "page 1 " * 200, "x")]
    spark.createDataFrame(pages, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    rows = {r["page_id"]: r for r in jobs.archived_pages(spark, str(tmp_path)).collect()}
    assert not caplog.records and len(rows) == len(pages)
    for number, _, html, _ in pages:
        payload, refers_to = (html or "").encode(), 10 if number == 1 else None
        assert tuple(rows[number]) == (number, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers_to else "response", refers_to)

    def write_and_damage(df):  # damaged on purpose, to see the gap reported
        path = write_archives(df.coalesce(1)).first()["path"].removeprefix("file:")
        with open(path, "r+b") as file:
            file.write(b"damaged")
        return spark.createDataFrame([(path,)], "path string")

    monkeypatch.setattr(warc, "write_archives", write_and_damage)
    with caplog.at_level(logging.WARNING):
        assert jobs.archived_pages(spark, str(tmp_path)).count() == len(pages) - 1
    assert "1 damaged stretches of" in caplog.text
