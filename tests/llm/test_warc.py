"""The archive gives back what was written."""

import base64
import datetime as dt
import hashlib
import re

import pytest

from carepulse.llm.warc import IDENTICAL_PAYLOAD, read_archive, warc_bytes, write_archive

PAGES = [(1, "http://a/", "<p>é</p>"), (2, "http://b/ x\r\nWARC-Type: fake", "<p>é</p>"), (3, None, None), (4, "u", ""),
         (5, "u", "\r\n\r\nWARC/1.1\r\n"), (-6, "", "<p>é</p>"), (7, "http://a/", "x" * 300_000), (2**60, "u", "X")]


@pytest.mark.parametrize("least", [0, 1, 100])
def test_round_trip(spark, scratch_dir, least):
    pages = spark.createDataFrame([(*p, "no") for p in PAGES], "page_id long, url string, html string, payload string")
    captured = dt.datetime(2025, 3, 1, 12, 5, tzinfo=dt.timezone(dt.timedelta(hours=1)))
    write_archive(pages, f"{scratch_dir}/a", least_revisit=least, captured=captured)
    got = {r.record_id: r for r in read_archive(spark, f"{scratch_dir}/a").select("*", warc_bytes().alias("record")).collect()}
    assert len(got) == len(PAGES)
    payloads = {i: (html or "").encode() for i, _, html in PAGES}
    for i, data in payloads.items():
        r = got[i]
        head, _, body = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        response = max(k for k, v in payloads.items() if v == data) if len(data) >= least else i
        assert bytes(r.payload) == data
        assert fields["WARC-Type"] == ("response" if response == i else "revisit")
        assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert {"WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length"} <= fields.keys() and head.startswith(b"WARC/1.1\r\n")
        assert fields["WARC-Date"] == "2025-03-01T11:05:00Z"
        assert fields.get("WARC-Profile") == (None if response == i else IDENTICAL_PAYLOAD)
        assert fields.get("WARC-Refers-To") == (None if response == i else f"<urn:record:{response}>")
        assert body == (data if response == i else b"") + b"\r\n\r\n" and int(fields["Content-Length"]) == len(body) - 4
    assert not re.search(r"\s", got[2].header.split("URI: ")[1].split("\r\n")[0])
    assert spark.read.parquet(f"{scratch_dir}/a/payloads").count() == len(set(payloads.values()))


def test_damage_is_noticed(spark, scratch_dir):
    write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), f"{scratch_dir}/a")
    spark.read.parquet(f"{scratch_dir}/a/headers").write.parquet(f"{scratch_dir}/b/headers")
    spark.read.parquet(f"{scratch_dir}/a/payloads").selectExpr("digest", "binary('other') payload").write.parquet(f"{scratch_dir}/b/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, f"{scratch_dir}/b").collect()


def test_empty_table(spark, scratch_dir):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/a")
    assert read_archive(spark, f"{scratch_dir}/a").count() == 0
