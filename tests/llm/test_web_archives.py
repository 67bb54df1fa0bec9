"""Legacy archives that the tests write by hand, converted and read back."""

from __future__ import annotations

import gzip
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from paddock.llm.lookups import look_up
from paddock.llm.web_archives import captures_with_originals, convert_archives, http_field, iso_time, read_arc, read_warc

HTTP = b"HTTP/1.0 200 OK\r\nX-Number: %d\r\n\r\n"


def archive(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    body = f"{version} 0 made up\nURL IP-address Archive-date ...\n".encode()
    more = "" if version == 1 else " 200 - - 0 old.arc"
    out = f"filedesc://old.arc 0.0.0.0 20010203 text/plain{more} {len(body)}\n".encode() + body
    for url, date, content in records:
        out += f"\n{url} 10.1.2.3 {date} text/html{more} {len(content)}\n".encode() + content
    return out


@pytest.fixture(scope="module")
def legacy(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("arc")
    page, binary = b"<p>same</p>" * 100, bytes(range(256)) * 5 + b"\r\n\r\nWARC/1.1\r\n\n\n"
    one = archive(1, [("http://a.example/a b", "20010203040506", HTTP % 1 + page), ("dns:a.example", "2001", b"a.example 10.1.2.3"),
                      ("http://a.example/2", "20010203040507", HTTP % 2 + binary), ("http://a.example/3", "20010203040507", HTTP % 3)])
    two = archive(2, [("http://b.example/", "20020203040506", HTTP % 4 + page), ("http://b.example/5", "20010101", HTTP % 5 + binary),
                      ("http://b.example/6", "20020203040507", HTTP % 6 + b"short"), ("http://b.example/7", "20020203040507", HTTP % 7 + b"short")])
    (folder / "one.arc").write_bytes(one)
    # Every record may be compressed on its own; the last one here is cut off.
    (folder / "two.arc.gz").write_bytes(gzip.compress(two[:900]) + gzip.compress(two[900:-2]))
    return str(folder)


def test_records_keep_their_payloads_and_repeats_become_revisits(spark, legacy, tmp_path):
    number = http_field("x-number").cast("int")
    read = {r.n: r for r in read_arc(spark, legacy, payloads=True).withColumn("n", number).collect()}
    assert {n for n, r in read.items() if r.truncated} == {7}
    assert read[1].url == "http://a.example/a b" and read[1].captured == "2001-02-03T04:05:06Z"
    convert_archives(spark, legacy, str(tmp_path / "warc"))
    records = read_warc(spark, str(tmp_path / "warc"))
    assert sorted(r.kind for r in records.collect()) == ["resource"] + 5 * ["response"] + 2 * ["revisit"] + 2 * ["warcinfo"]
    assert records.where("not intact").isEmpty()
    found = {r.n: r for r in captures_with_originals(records, {"n": number}).collect()}
    # Captures 1 and 4 hold one page and 2 and 5 another; the later capture of each stays.
    assert {n: r.original_n for n, r in found.items() if r.kind == "revisit"} == {1: 4, 5: 2}
    for n, row in found.items():
        if n is None:
            continue
        assert row.payload_bytes == len(read[n].payload)
        assert row.payload_digest == sha1(read[n].payload).hexdigest()


def test_the_order_of_captures_can_be_given(spark, legacy, tmp_path):
    convert_archives(spark, legacy, str(tmp_path / "warc"), newest=-http_field("X-Number").cast("int"))
    found = captures_with_originals(read_warc(spark, str(tmp_path / "warc")), {"n": http_field("X-Number")})
    assert {(r.n, r.original_n) for r in found.where("kind = 'revisit'").collect()} == {("4", "1"), ("5", "2")}


def test_dates_of_any_length():
    assert [iso_time(d) for d in ("20081231235958", "200812", "1999", "-")] == [
        "2008-12-31T23:59:58Z", "2008-12-01T00:00:00Z", "1999-01-01T00:00:00Z", "1970-01-01T00:00:00Z"]


def test_files_that_are_no_archive_are_refused(spark, tmp_path):
    (tmp_path / "x.arc").write_bytes(b"just some text\n")
    with pytest.raises(Exception, match="no record header"):
        read_arc(spark, str(tmp_path)).count()


def test_lookup_keeps_every_row_of_frequent_and_null_keys(spark):
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id")).alias("key"))
    found = spark.range(0, 20_000, 7).select(F.col("id").alias("key"), (F.col("id") * 2).alias("double"))
    joined = look_up(rows, found, "key")
    assert joined.count() == 30_000
    assert joined.where("key = 7 and double = 14").count() == 10_001
    assert joined.where("key is null and double is null").count() == 10_000
    assert joined.where("double is not null").count() == 10_001 + sum(k % 3 == 1 and k != 7 for k in range(0, 20_000, 7))
