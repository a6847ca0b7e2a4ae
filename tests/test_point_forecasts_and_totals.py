"""Forecasts at points, daily totals and headed CSV columns, against expected rows written out."""

from __future__ import annotations

import datetime as dt

from tessera.operators.forecast import forecast_at_points
from tessera.operators.keywords import FACT_COLUMNS, daily_totals
from tessera.plans.keyword_jobs import top_level_labels
from tessera.sinks.files import write_csv
from tessera.sources.delimited import read_column

DAY, NEXT = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)


def test_every_city_row_has_every_time_pair(spark, scratch):
    # Made-up messages: the second pair lacks the cell that is nearest to all the cities.
    messages = spark.createDataFrame(
        [(1, "2t", DAY, DAY, [40.0, 41.0], [5.0, 6.0], [280.0, 281.0]), (2, "2t", DAY, NEXT, [41.0], [6.0], [282.0])],
        "msg_id long, shortName string, validDateTime timestamp_ntz, validityDateTime timestamp_ntz, "
        "lats array<double>, lons array<double>, values array<double>",
    )
    cities = spark.createDataFrame(
        [("Near", 40.1, 5.1), ("Near", 40.1, 5.1), ("Far", -60.0, -170.0), ("Nowhere", None, 5.0)],
        "cityName string, lat double, lon double",
    )
    rows = forecast_at_points(messages, cities, scratch).collect()
    got = sorted((r.cityName, r.cell_lat or 0, r.validityDateTime, r["2t"] or 0, r["2tmasked"]) for r in rows)
    want = [(n, c, t, v if t == DAY else 0, False)
            for n, c, v in (("Near", 40.0, 280.0), ("Near", 40.0, 280.0), ("Far", 40.0, 280.0), ("Nowhere", 0, 0))
            for t in (DAY, NEXT)]
    assert got == sorted(want)


def test_daily_totals_keep_every_fact(spark):
    def fact(**fields):
        return [fields.get(c) for c in FACT_COLUMNS] + [fields.get("category")]

    facts = spark.createDataFrame(
        [
            fact(c1="2026-03-01", c11="10", c12="1", c13="0.5", c16=" eur", category="Shoes[1]"),
            fact(c1="2026-03-01", c11="+5", c12="n/a", c13="1e3", c16="EUR", c18="2", category="Shoes[1]"),
            fact(c1="2026-02-31", c11="", c16=" "),
        ],
        ", ".join(f"{c} string" for c in [*FACT_COLUMNS, "category"]),
    )
    got = {tuple(r) for r in daily_totals(facts, "category").collect()}
    assert got == {(dt.date(2026, 3, 1), "Shoes[1]", "EUR", 2, 15.0, 1.0, 0.5, 2.0), (None, None, None, 1, 0.0, 0.0, 0.0, 0.0)}


def test_top_level_labels_keep_nulls_and_distances(spark):
    matches = spark.sql(
        "select 'k' as keyword, ' Home & Garden / Lamps[7]' as category1, 0.1D as category1_distance, "
        "'Toys [old][8]' as category2, string(null) as category3"
    )
    assert tuple(top_level_labels(matches).first()) == ("k", "Home & Garden", 0.1, "Toys [old]", None)


def test_a_column_read_by_name_keeps_every_text(spark, scratch):
    texts = ["keyword", "", "NA", " a ", 'say "hi", you', "two\nlines", "keyword", "back\\slash", "#hash"]
    write_csv(spark.createDataFrame([(t,) for t in texts], "keyword string"), scratch, header=True)
    assert sorted(r.keyword for r in read_column(spark, scratch, "keyword", multi_line=True).collect()) == sorted(texts)
