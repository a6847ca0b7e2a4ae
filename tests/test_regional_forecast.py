"""Regional values from a few messages, with expected rows worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from tessera.operators import forecast as fc

ISSUE, TARGET = datetime(2026, 3, 1), datetime(2026, 3, 2)
NAN = float("nan")
GRID = ([40.0, 40.5, 41.0, 50.0], [10.0, 10.5, 11.0, 20.0])
#: Made-up messages: (msg_id, shortName, lats, lons, values).
MESSAGES = [
    (1, "2t", *GRID, [1.0, 1.0, 1.0, 1.0]),  # replaced by message 2
    (2, "2t", *GRID, [4.0, NAN, 8.0, 99.0]),
    (3, "tp", *GRID, [NAN, NAN, NAN, 1.0]),
    (4, "ws", *GRID, [5.0]),  # the shortest array counts
    (5, "rh", [41.0, 40.0], [11.0, 10.0], [None, 30.0]),  # another grid
    (6, "sd", None, None, [1.0]),
]


@pytest.fixture(scope="module")
def sums(spark):
    messages = spark.createDataFrame(
        [(i, name, ISSUE, TARGET, lats, lons, values) for i, name, lats, lons, values in MESSAGES],
        "msg_id bigint, shortName string, validDateTime timestamp_ntz, validityDateTime timestamp_ntz, "
        "lats array<double>, lons array<double>, values array<double>",
    )
    regions = spark.createDataFrame(
        [("r1", "All", 1, 40.0, 41.0, 10.0, 11.0), ("r2", "Edge", 2, 41.0, 42.0, 12.0, 11.0), ("r3", "None", 3, 0.0, 1.0, 0.0, 1.0)],
        "strRegion string, region string, geonameId bigint, lat_a double, lat_b double, lon_a double, lon_b double",
    )
    return fc.region_sums(messages, regions)


def test_long_table(sums):
    got = {(r["strRegion"], r["valueName"]): (r["value"], r["masked"], r["cells"]) for r in fc.region_long(sums).collect()}
    assert got == {
        ("r1", "2t"): (6.0, False, 3), ("r1", "tp"): (None, True, 3), ("r1", "ws"): (5.0, False, 1), ("r1", "rh"): (30.0, False, 2),
        ("r2", "2t"): (8.0, False, 1), ("r2", "tp"): (None, True, 1), ("r2", "rh"): (None, False, 1),
    }


def test_wide_table(sums):
    got = {r["strRegion"]: r for r in fc.region_wide(sums, ["2t", "tp", "vis"]).collect()}
    assert set(got) == {"r1", "r2"}
    assert got["r1"].asDict() == {
        "region": "All", "strRegion": "r1", "geonameId": 1, "Latitude": 40.5, "Longitude": 10.5, "validTime": ISSUE,
        "validityDateTime": TARGET, "2t": 6.0, "tp": None, "vis": None, "2tmasked": False, "tpmasked": True, "vismasked": False,
    }


def test_cells_of_messages_do_not_become_rows(sums):
    plan = sums._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan
