"""Delimited readers round-trip the tables they will meet as files; the key map shapes outputs."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.context import read_table
from tessera.operators.keymap import apply_key_map, parse_key_map, union_outputs
from tessera.operators.keywords import FACT_COLUMNS
from tessera.plans import forecast_jobs
from tessera.sinks.files import write_csv
from tessera.sources.delimited import (
    read_column,
    read_fact_files,
    read_regions_csv,
    read_table_csv,
    read_word_vectors_text,
    short_row_counts,
)


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _write_text(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf8") as f:
        f.write(text)
    return path


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_fact_files_round_trip(spark, data_root, scratch, folder):
    facts = read_table(spark, os.path.join(data_root, folder), "keyword_rows").select(*FACT_COLUMNS)
    write_csv(facts, f"{scratch}/facts", header=False)
    back = read_fact_files(spark, f"{scratch}/facts")
    assert back.columns == ["file_name", *FACT_COLUMNS]
    assert _bag(back, FACT_COLUMNS) == _bag(facts, FACT_COLUMNS)


def test_fact_files_short_rows_and_quoting(spark, tmp_path):
    # Made-up fact lines: a full row with quoted comma and quote, a row ending after c15, and a
    # row with a quoted empty keyword.
    full = ",".join(f"v{i}" for i in range(1, 15)) + ',"shoes, ""red""",EUR,1,0,https://x.example/p'
    short = ",".join(f"s{i}" for i in range(1, 15)) + ",boots"
    empty = ",".join(f"e{i}" for i in range(1, 15)) + ',"",EUR,1,0,u'
    _write_text(f"{tmp_path}/in", "kw_a.csv", "\n".join([full, short, empty]) + "\n")
    rows = {r["c1"]: r for r in read_fact_files(spark, f"{tmp_path}/in").collect()}
    assert rows["v1"]["c15"] == 'shoes, "red"'
    assert rows["s1"]["c15"] == "boots" and rows["s1"]["c16"] is None and rows["s1"]["c19"] is None
    assert rows["e1"]["c15"] == ""
    assert {r["file_name"] for r in rows.values()} == {"kw_a.csv"}


def test_read_column_skip_and_raise(spark, tmp_path):
    # Made-up headed file: one full row, one with an empty keyword, one that stops before it.
    text = "id,country,keyword,extra\n1,DE,red shoes,x\n2,DE,,y\n3,DE\n4,AT,\"a, b\",z\n"
    _write_text(f"{tmp_path}/headed", "f.csv", text)
    got = [r["keyword"] for r in read_column(spark, f"{tmp_path}/headed", "keyword", errors="skip").collect()]
    assert sorted(got) == sorted(["red shoes", "", "a, b"])
    counts = short_row_counts(spark, f"{tmp_path}/headed", "keyword").collect()
    assert [(r["rows"], r["skipped_rows"]) for r in counts] == [(4, 1)]
    with pytest.raises(Exception, match="too short"):
        read_column(spark, f"{tmp_path}/headed", "keyword", errors="raise").collect()
    with pytest.raises(ValueError):
        read_column(spark, f"{tmp_path}/headed", "missing")


def test_table_csv_infers_types(spark, tmp_path):
    # Made-up category table with a header.
    _write_text(f"{tmp_path}/cats", "c.csv", "category_id;category\n17;Home/Garden\n18;Toys & Games\n")
    df = read_table_csv(spark, f"{tmp_path}/cats", sep=";")
    assert dict(df.dtypes)["category_id"] in ("int", "bigint")
    assert sorted(r["category"] for r in df.collect()) == ["Home/Garden", "Toys & Games"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_regions_round_trip(spark, data_root, scratch, folder):
    regions = read_table(spark, os.path.join(data_root, folder), "regions")
    write_csv(regions, f"{scratch}/regions", header=False)
    back = read_regions_csv(spark, f"{scratch}/regions")
    assert back.columns == regions.columns
    assert _bag(back, regions.columns) == _bag(regions, regions.columns)


def test_word_vectors_text(spark, data_root, scratch):
    vectors = read_table(spark, os.path.join(data_root, "sf0.001"), "word_vectors")
    text = vectors.select(F.concat_ws(" ", "word", F.array_join(F.col("vector").cast("array<string>"), " ")).alias("v"))
    count, dim = vectors.count(), len(vectors.first()["vector"])
    text.write.text(f"{scratch}/body")
    spark.createDataFrame([(f"{count} {dim}",)], "value string").write.text(f"{scratch}/head")
    back = read_word_vectors_text(spark, [f"{scratch}/head", f"{scratch}/body"])
    assert back.count() == count
    joined = back.join(vectors.withColumnRenamed("vector", "want"), "word")
    assert joined.filter(F.col("vector") != F.col("want")).count() == 0
    assert joined.count() == count


def test_word_vectors_trailing_space(spark, tmp_path):
    # Made-up vectors, one line ending in a space.
    _write_text(f"{tmp_path}/v", "v.txt", "2 3\nred 0.5 -1 2 \nshoe 1 2 3\n")
    got = {r["word"]: r["vector"] for r in read_word_vectors_text(spark, f"{tmp_path}/v").collect()}
    assert got == {"red": [0.5, -1.0, 2.0], "shoe": [1.0, 2.0, 3.0]}


def test_key_map_order_position_and_swaps(spark):
    df = spark.createDataFrame(
        [("Ljubljana", 20229, [46.25, 14.25], 1.5, 2.5)],
        "region string, strRegion long, position array<double>, `2t` double, ws double",
    )
    key_map = parse_key_map("ws,position,2t,missing,region", "2t,loc,ws,,")
    out = apply_key_map(df, key_map)
    assert out.columns == ["2t", "Latitude", "Longitude", "ws", "region"]
    assert tuple(out.first()) == (2.5, 46.25, 14.25, 1.5, "Ljubljana")
    with pytest.raises(ValueError):
        parse_key_map("a,b", "a")


def test_key_map_uses_separate_coordinates(spark):
    df = spark.createDataFrame([(1.0, 2.0, "x")], "Latitude double, Longitude double, region string")
    assert apply_key_map(df, [("region", ""), ("position", "")]).columns == ["region", "Latitude", "Longitude"]


def test_union_outputs_fills_missing(spark):
    a = spark.createDataFrame([("a", 1.0)], "region string, ws double")
    b = spark.createDataFrame([("b", 2.0)], "region string, `2t` double")
    got = sorted(tuple(r) for r in union_outputs([a, b]).collect())
    assert got == [("a", 1.0, None), ("b", None, 2.0)]


def test_regional_forecast_keyed(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    keyed = forecast_jobs.regional_forecast_keyed(spark, folder)
    assert keyed.columns == [
        "2d", "2t", "10u", "10v", "ptype", "sd", "sf", "sund", "ssr", "sp", "tcc", "tp", "vis", "ws", "rh",
        "region", "strRegion", "geonameId", "Latitude", "Longitude", "validTime", "validityDateTime",
    ]
    wide = forecast_jobs.regional_forecast_table(
        read_table(spark, folder, "forecast_messages"), read_table(spark, folder, "regions")
    )
    assert _bag(keyed, keyed.columns) == _bag(wide, keyed.columns)


def test_date_helpers(spark):
    import datetime as dt

    from tessera.functions.dates import day_literal, days_after, parse_day, shift_days

    df = spark.createDataFrame(
        [(" 2026-03-02 ",), ("2026-02-31",), ("2026-00-00",), ("",), (None,)], "t string"
    )
    got = [r["d"] for r in df.select(parse_day("t").alias("d")).collect()]
    assert got == [dt.date(2026, 3, 2), None, None, None, None]
    row = spark.range(1).select(
        shift_days(day_literal("2026-03-30"), 3).alias("later"),
        shift_days(day_literal(" ", today=dt.date(2026, 1, 1)), -1).alias("before_today"),
        days_after(F.lit("2026-03-05 18:00:00").cast("timestamp"), F.lit("2026-03-02 23:00:00").cast("timestamp")).alias("n"),
    ).first()
    assert row["later"] == dt.date(2026, 4, 2)
    assert row["before_today"] == dt.date(2025, 12, 31)
    assert row["n"] == 3
    with pytest.raises(ValueError):
        day_literal("")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_segment_dictionary_same_without_broadcast(spark, data_root, folder):
    from tessera.plans import taxonomy_jobs

    tables = os.path.join(data_root, folder)
    cols = ["segment", "lang", "translation", "batch"]
    broadcast = taxonomy_jobs.build_segment_dictionary(spark, tables)
    joined = taxonomy_jobs.build_segment_dictionary(spark, tables, memory_rows_limit=0)
    assert _bag(joined, cols) == _bag(broadcast, cols)
    assert broadcast.count() > 0


def test_read_column_long_quoted_field(spark, tmp_path):
    # Made-up row whose keyword is a very long quoted text with commas and doubled quotes.
    long_text = ('word, "x" ' * 20000).strip()
    quoted = '"' + long_text.replace('"', '""') + '"'
    _write_text(f"{tmp_path}/long", "f.csv", f"id,keyword,extra\n1,{quoted},z\n2,short\n3\n")
    got = [r["keyword"] for r in read_column(spark, f"{tmp_path}/long", "keyword", errors="skip").collect()]
    assert sorted(got) == sorted([long_text, "short"])
