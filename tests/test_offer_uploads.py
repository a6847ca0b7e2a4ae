"""Uploads that are retried until they are whole, and the exports joined from them. All offers are made up."""

from __future__ import annotations

import io
import zipfile

import pytest
from tessera.streaming import uploads

HEADER = "offer_id\tseller_id\tproduct\tcategory_id\tprice\tcurrency\tcountry\tupdated_at"


def archive(*lines: str, folder: str = "") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(f"{folder}offers.txt", "\n".join([HEADER, *lines]) + "\n")
        z.writestr("export/old/offers.txt", HEADER)
    return buffer.getvalue()


def land(spark, folder, wave, *rows):
    schema = "upload_id bigint, file_name string, uploaded_at timestamp_ntz, content binary"
    spark.createDataFrame([(i, name, None, content) for i, name, content in rows], schema).coalesce(1).write.parquet(f"{folder}/{wave}")


def log(spark, out):
    return {r.upload_id: r for r in uploads.read_load_log(spark, out).collect()}


FIRST = archive("1\tS\tDesk\t5\t2.5\tEUR\tDE\t2026-03-01 10:00:00.25", "2\tS")
SECOND = archive("3\tS\tLamp\t5\t\tEUR\tDE\t2026-03-01 10:00:00")


def test_the_first_complete_upload_is_loaded_once_over_a_restart(spark, scratch):
    land(spark, f"{scratch}/in", "a", (1, "x.zip", FIRST[:90]), (2, "y.zip", None))
    uploads.stream_offer_uploads(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk")
    assert {i: (r.outcome, r.rows, r.started_at) for i, r in log(spark, f"{scratch}/out").items()} == {1: ("incomplete", 0, None), 2: ("incomplete", 0, None)}
    land(spark, f"{scratch}/in", "b", (3, "x.zip", FIRST), (4, "x.zip", SECOND), (5, "z.zip", archive()))
    uploads.stream_offer_uploads(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk")
    before = log(spark, f"{scratch}/out")
    land(spark, f"{scratch}/in", "c", (6, "x.zip", SECOND), (7, "x.zip", b"cut"), (8, "y.zip", SECOND))
    uploads.stream_offer_uploads(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk")
    after = log(spark, f"{scratch}/out")
    assert {i: after[i] for i in before} == before
    assert {i: (r.outcome, r.rows) for i, r in after.items() if i > 2} == {
        3: ("loaded", 2), 4: ("skipped", 0), 5: ("loaded", 0), 6: ("skipped", 0), 7: ("incomplete", 0), 8: ("loaded", 1)
    }
    assert all((r.started_at <= r.ended_at) if r.outcome == "loaded" else (r.started_at is r.ended_at is None) for r in after.values())
    offers = uploads.read_offers(spark, f"{scratch}/out").orderBy("upload_id", "line_no").collect()
    assert [(r.upload_id, r.member_path, r.line_no, r.offer_id, r["product"], r.price) for r in offers] == [
        (3, "offers.txt", 1, 1, "Desk", 2.5), (3, "offers.txt", 2, 2, None, None), (8, "offers.txt", 1, 3, "Lamp", None)
    ]
    assert offers[0].updated_at.microsecond == 250_000


def test_a_crash_before_the_log_leaves_one_row_with_the_first_times(spark, scratch, monkeypatch):
    land(spark, f"{scratch}/in", "a", (1, "x.zip", FIRST))
    written = uploads._write_log
    monkeypatch.setattr(uploads, "_write_log", lambda *_: 1 / 0)
    with pytest.raises(Exception, match="division by zero"):
        uploads.stream_offer_uploads(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk")
    assert log(spark, f"{scratch}/out") == {}
    started = spark.read.parquet(f"{scratch}/out/intents").first().started_at
    monkeypatch.setattr(uploads, "_write_log", written)
    uploads.stream_offer_uploads(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk")
    assert [(r.outcome, r.rows, r.started_at) for r in log(spark, f"{scratch}/out").values()] == [("loaded", 2, started)]
    assert uploads.read_offers(spark, f"{scratch}/out").count() == 2
