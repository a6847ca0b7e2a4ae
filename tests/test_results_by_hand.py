"""Small made-up inputs with expected rows written out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import category_label, file_stem
from tessera.operators import collectors
from tessera.operators import keywords as kw
from tessera.operators.transforms import apply_steps, normalise_fact_labels
from tessera.plans.keyword_jobs import enrich
from tessera.sinks import relational
from tessera.sinks.files import write_csv_per_file, write_jsonl


def _facts(spark, rows):
    """Fact rows of (file_name, line_no, c9, c15); other fields hold their own name."""
    named = [(f, n, *[{9: country, 15: keyword}.get(i, f"c{i}") for i in range(1, 20)]) for f, n, country, keyword in rows]
    return spark.createDataFrame(named, "file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in kw.FACT_COLUMNS))


def test_json_lines_have_iso_times(spark, scratch):
    rows = spark.createDataFrame([(1, datetime(2026, 3, 1, 9, 5), None)], "id int, at timestamp_ntz, note string")
    write_jsonl(rows, f"{scratch}/short")
    write_jsonl(rows, f"{scratch}/full", ignore_null_fields=False)
    assert [r[0] for r in spark.read.text(f"{scratch}/short").collect()] == ['{"id":1,"at":"2026-03-01T09:05:00Z"}']
    assert [r[0] for r in spark.read.text(f"{scratch}/full").collect()] == ['{"id":1,"at":"2026-03-01T09:05:00Z","note":null}']


def test_outputs_are_named_after_their_files(spark, scratch):
    rows = spark.createDataFrame([("in/kw.1.csv", "a, b", ""), ("kw_2", ' "x"', None)], "file_name string, keyword string, note string")
    assert [r[0] for r in rows.select(file_stem("file_name")).collect()] == ["kw.1", "kw_2"]
    write_csv_per_file(rows, scratch)
    assert [r[0] for r in spark.read.text(f"{scratch}/file=kw.1").collect()] == ['"a, b",""']
    assert [r[0] for r in spark.read.text(f"{scratch}/file=kw_2").collect()] == ['" ""x""",']


def test_category_labels(spark):
    row = spark.createDataFrame([("Home/Lamps", "17", None)], "name string, id string, none string")
    labels = [category_label("name", "id"), category_label("name", "id", "parens"), category_label("none", "id")]
    assert tuple(row.select(*labels).first()) == ("Home/Lamps[17]", "Home/Lamps(17)", None)


@pytest.mark.parametrize("limit", [None, 0])
def test_facts_keep_every_row_of_their_country(spark, limit):
    facts = _facts(spark, [("f", 1, "DE", "la\0mp"), ("f", 2, "DE", "rug"), ("f", 2, "DE", "rug"), ("f", 3, "AT", "lamp"), ("f", 4, "DEU", None)])
    matches = spark.createDataFrame([("lamp", "Lamps[1]"), ("lion", "Zoo[2]")], "keyword string, category1 string")
    if limit is not None:
        spark.conf.set("spark.tessera.broadcastMatchRows", limit)
    try:
        got = enrich(facts, matches, "DE").select("line_no", "c15", "keyword", "category1").collect()
    finally:
        spark.conf.unset("spark.tessera.broadcastMatchRows")
    expected = [(1, "lamp", "lamp", "Lamps[1]"), (2, "rug", "rug", None), (2, "rug", "rug", None), (4, None, None, None)]
    assert sorted(map(tuple, got), key=lambda r: r[0]) == expected


@pytest.mark.parametrize("n", [0, 7, 100])
def test_samples_depend_on_the_seed_alone(spark, n):
    words = spark.createDataFrame([(f"word {i % 50}",) for i in range(80)] + [(None,)], "keyword string")
    hashed = words.where("keyword is not null").distinct().select(F.xxhash64(F.lit(3), "keyword"), "keyword").collect()
    expected = {w for _, w in sorted((h % 2**64, w) for h, w in hashed)[:n]}
    for tasks in (1, 5):
        got = [r[0] for r in kw.sample_keywords(words.repartition(tasks), n, 3).collect()]
        assert len(got) == min(n, 50) and set(got) == expected


def test_rows_are_appended_by_position(spark, scratch):
    at = datetime(2026, 3, 1)
    row = (1.5, 0.0, 2.0, 3.0, 4.0, 5.0, 6.0, "North", 7, 8, at, at)
    rows = spark.createDataFrame([row], ", ".join(f"x{i} float" for i in range(7)) + ", a string, b bigint, c bigint, d timestamp_ntz, e timestamp_ntz")
    relational.create_forecast_table(spark, "forecast_by_hand", scratch)
    try:
        assert relational.append_by_position(spark, rows, "forecast_by_hand") == (0, 1)
        assert relational.append_by_position(spark, rows.union(rows), "forecast_by_hand") == (1, 3)
        assert {tuple(r) for r in spark.table("forecast_by_hand").select("2t", "rh", "region", "strRegion").collect()} == {(1.5, 6.0, "North", 7)}
    finally:
        spark.sql("DROP TABLE forecast_by_hand")


def test_steps_run_in_turn(spark):
    facts = _facts(spark, [("f", 1, " de ", "Lamp")]).withColumns({"c5": F.lit("EXACT "), "c16": F.lit("eur")})
    got = apply_steps(facts, [normalise_fact_labels, "SELECT *, c9 || c16 AS joined FROM {t}", lambda t: t.where("line_no = 1")])
    assert tuple(got.select("c5", "c9", "c15", "c16", "joined").first()) == ("exact", "DE", "Lamp", "EUR", "DEEUR")


class _Service(collectors.Collector):
    """Notes every request it is asked, and fails at one while a file is there."""

    def __init__(self, folder):
        self.folder = folder

    def exec_query(self, connection, request):
        number = request["request_id"]
        if number == 5 and (self.folder / "down").exists():
            raise RuntimeError("made-up outage")
        with open(self.folder / "asked", "a") as f:
            f.write(f"{number}\n")
        return [f"{number} page {i}" for i in range(number % 3)]


def test_a_stopped_collection_goes_on_where_it_stopped(spark, scratch, tmp_path):
    requests = spark.range(12).withColumnRenamed("id", "request_id")
    (tmp_path / "down").touch()
    with pytest.raises(Exception, match="made-up outage"):
        collectors.collect_in_steps(requests, _Service(tmp_path), scratch, step_requests=2, partitions=1)
    stored = {r[0] for r in spark.read.parquet(f"{scratch}/ledger").select("request_id").collect()}
    assert stored and 5 not in stored
    (tmp_path / "down").unlink()
    (tmp_path / "asked").write_text("")
    got = collectors.collect_in_steps(requests, _Service(tmp_path), scratch, step_requests=2, partitions=1)
    assert sorted(map(tuple, got.collect())) == [(n, i + 1, f"{n} page {i}") for n in range(12) for i in range(n % 3)]
    asked = [int(n) for n in (tmp_path / "asked").read_text().split()]
    assert sorted(asked) == sorted(set(range(12)) - stored)
