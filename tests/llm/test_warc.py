"""WARC archives: exact round trips, references to equal payloads, and what a reader skips."""

import gzip
import hashlib
import os

import pytest

from caseflow.llm import warc
from caseflow.llm.page_archive import archive_pages, archived_pages
from caseflow.llm.warc import read_archive, record_bytes, write_archive

LONG = "WARC/1.1\r\n\r\n<p>é</p>" * 20


def made_up_pages():
    """Invented pages: copies, null and empty ones, one with a record header inside, and a very long one."""
    return [(5, "http://a.example/5", LONG), (3, "http://a.example/3", LONG), (9, None, LONG), (1, "http://b.example/\r\nx: y", "short"),
            (2, "", "short"), (4, "http://b.example/4", None), (6, "http://b.example/6", ""), (7, "http://c.example/é", "x" * 300_000),
            (8, "http://c.example/8", "é" * 50), (10, "http://c.example/10", "é" * 50), (11, "http://c.example/11", "a" * 99),
            (12, "http://c.example/12", "a" * 99)]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame([(*p, 1, "k") for p in made_up_pages()], "page_id bigint, url string, html string, first int, k string").repartition(3)


def test_equal_payloads_are_stored_once(spark, pages, tmp_path):
    archive_pages(pages, str(tmp_path))
    want, first = set(), {}
    for key, _, html in sorted(made_up_pages()):
        data = (html or "").encode()
        at = first.setdefault(data, key) if len(data) >= 100 else key
        want.add((key, len(data), hashlib.sha256(data).hexdigest(), "response" if at == key else "revisit", None if at == key else at))
    found = [tuple(r) for r in archived_pages(spark, str(tmp_path)).collect()]
    assert len(found) == len(want) and set(found) == want
    stored = read_archive(spark, str(tmp_path)).select("record_id", "payload", "target_uri").collect()
    by_id = {r["record_id"]: r for r in stored}
    assert bytes(by_id["<urn:page:7>"]["payload"]) == b"x" * 300_000 and by_id["<urn:page:5>"]["payload"] is None
    assert by_id["<urn:page:1>"]["target_uri"] == "http://b.example/  x: y"


def test_odd_keys_and_empty_tables(spark, pages, tmp_path):
    archive_pages(pages.limit(0), str(tmp_path / "none"))
    assert archived_pages(spark, str(tmp_path / "none")).collect() == []
    rows = [(None, "u", LONG), (2, "u", LONG), (2, "u", LONG), (3, "u", LONG)]
    archive_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "odd"))
    found = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in archived_pages(spark, str(tmp_path / "odd")).collect())
    assert found == [(0, "revisit", 2), (2, "response", None), (2, "response", None), (3, "revisit", 2)]


def test_files_of_other_writers_can_be_read(spark, tmp_path):
    rows = [{"record_id": f"<r{i}>", "record_type": "response" if i % 2 else "request", "payload": b"y" * (i * 40_000)} for i in range(5)]
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <i>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(info + b"".join(map(record_bytes, rows)))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(gzip.compress(record_bytes(r)) for r in rows))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(map(record_bytes, rows))))
    found = read_archive(spark, str(tmp_path))
    assert found.count() == 16
    sizes = {(r["record_id"], len(r["payload"])) for r in found.where("record_type = 'response'").collect()}
    assert sizes == {("<r1>", 40_000), ("<r3>", 120_000)}
    slim = read_archive(spark, str(tmp_path), "record_id string, payload_bytes bigint").where("record_id like '<r%'").collect()
    assert sorted(r["payload_bytes"] for r in slim) == sorted([i * 40_000 for i in range(5)] * 3)


def test_unwanted_payloads_are_neither_read_nor_unpacked(spark, tmp_path):
    rows = [(f"<r{i}>", "request" if i % 10 else "response", os.urandom(200_000)) for i in range(40)]
    write_archive(spark.createDataFrame(rows, "record_id string, record_type string, payload binary").coalesce(1), str(tmp_path))
    reader = warc.WarcReader(str(tmp_path), read_archive(spark, str(tmp_path)).schema)
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "response")])) == []
    (archive,) = reader.partitions()

    taken = []
    real = warc._Records.more

    def counted(self):
        before = self.file.tell()
        found = real(self)
        taken.append(self.file.tell() - before)
        return found

    warc._Records.more = counted
    try:
        assert sum(len(b) for b in reader.read(archive)) == 4
    finally:
        warc._Records.more = real
    assert sum(n for n in taken if n > 0) < 0.5 * os.path.getsize(archive.path)
