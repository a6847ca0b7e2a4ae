"""Steps that keep whole fact rows out of shuffles and sorts."""

from __future__ import annotations

from tessera.context import write_and_reload
from tessera.operators import keywords as kw

SCHEMA = "file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in kw.FACT_COLUMNS)


def _row(name, line, text):
    return (name, line, text, *[None] * 18)


def test_only_repeated_lines_are_grouped(spark, scratch):
    rows = [_row("a", 1, "x"), _row("a", 1, "w"), _row("a", 2, "y"), _row("b", 1, "z"), _row("b", None, "q"), _row("b", None, "p")]
    facts = write_and_reload(spark.createDataFrame(rows, SCHEMA), f"{scratch}/facts")
    repeated = write_and_reload(kw.repeated_lines(facts), f"{scratch}/repeated")
    assert repeated.count() == 2
    once = kw.one_row_per_line(facts, repeated)
    expected = {("a", 1, "w"), ("a", 2, "y"), ("b", 1, "z"), ("b", None, "p")}
    assert {tuple(r)[:3] for r in once.collect()} == expected and once.count() == 4
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    spark.conf.set("spark.tessera.broadcastRepeats", "1")
    try:
        assert {tuple(r)[:3] for r in kw.one_row_per_line(facts, repeated).collect()} == expected
    finally:
        spark.conf.unset("spark.tessera.broadcastRepeats")


def test_folders_are_written_without_a_sort(spark, scratch):
    rows = spark.range(1000).selectExpr("id", "id % 5 AS part")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    back = write_and_reload(rows, f"{scratch}/parts", partition_by=["part"])
    assert sorted(map(tuple, back.collect())) == [(i, i % 5) for i in range(1000)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
