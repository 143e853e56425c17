"""Web archives: what is written is read back, and each run writes the same bytes."""

import base64
import hashlib
import os

import pytest

from areastat.llm import web_archive


@pytest.fixture(scope="module")
def pages(spark, odd_texts):
    rows = [(100 - i, f"http://x.test/{i}?q=ä b", t) for i, t in enumerate(odd_texts)]
    rows += [(500, None, odd_texts[6]), (None, "http://x.test/", "no id"), (7, "http://x.test/", "\r\n\r\n WARC/1.1 \r\n\r\n")]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)


def files(folder):
    return {name: open(os.path.join(folder, name), "rb").read() for name in os.listdir(folder) if name.endswith(".gz")}


def test_round_trip(pages, tmp_path):
    got = web_archive.read_archives(web_archive.write_archives(
        pages, str(tmp_path / "a"), shard_records=20, file_bytes=10_000)).collect()
    payload = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    first = {}
    for page_id in sorted(p for p in payload if p is not None):
        first.setdefault(payload[page_id], page_id)
    assert sorted(r["page_id"] or -1 for r in got) == sorted(p or -1 for p in payload)
    for r in got:
        own = payload[r["page_id"]]
        assert r["payload_bytes"] == len(own)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(own).digest()).decode()
        if first.get(own, r["page_id"]) == r["page_id"]:
            assert (r["record_type"], r["refers_to"], r["html"].encode()) == ("response", None, own)
        else:
            assert (r["record_type"], r["refers_to"], r["html"]) == ("revisit", first[own], None)


def test_same_files_on_every_run(pages, tmp_path):
    for name, rows in (("a", pages), ("b", pages.repartition(5))):
        web_archive.write_archives(rows, str(tmp_path / name), shard_records=20, file_bytes=10_000)
    found = files(tmp_path / "a")
    assert len(found) > 3 and found == files(tmp_path / "b")


def test_small_payloads_stay_whole(pages, tmp_path):
    got = web_archive.read_archives(web_archive.write_archives(pages, str(tmp_path / "a"), least_shared=10 ** 9))
    assert got.where("record_type = 'revisit'").count() == 0


def test_empty_table(pages, tmp_path):
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0), str(tmp_path / "a"))).count() == 0
