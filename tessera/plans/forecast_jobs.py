"""Weather jobs: gridded messages to per-region and per-city tables, point forecasts, loading.

Each job reads ``forecast_messages``, ``regions``, ``cities`` or ``owm_files`` from the folder it
is given and returns a DataFrame. For the regional tables, each message is reduced to one row per
region inside its arrays, then merged by one grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import read_table, run_folder, write_and_reload
from tessera.operators import forecast as fc
from tessera.operators.keymap import apply_key_map, parse_key_map
from tessera.sinks.files import ISO_Z, write_csv, write_jsonl
from tessera.sources.forecasts import POINT_PARAMETERS, parse_point_forecasts

WIDE_COLUMNS = (
    ["region", "strRegion", "geonameId", "Latitude", "Longitude", "validTime", "validityDateTime"]
    + fc.PARAMETERS + [f"{p}masked" for p in fc.PARAMETERS]
)
CITY_COLUMNS = (
    ["cityName", "lat", "lon", "validTime", "validityDateTime"]
    + fc.PARAMETERS + [f"{p}masked" for p in fc.PARAMETERS]
)
SQL_TABLE_COLUMNS = ["2t", "sf", "sp", "tcc", "tp", "ws", "rh", "region", "strRegion", "geonameId",
                     "validTime", "validityDateTime"]
SQL_FLOAT_COLUMNS = ["2t", "sf", "sp", "tcc", "tp", "ws", "rh"]

# The published field order of a forecast export when none is given, and its new names (all
# empty: no field is renamed).
DEFAULT_KEY_SEQUENCE = (
    "2d,2t,10u,10v,ptype,sd,sf,sund,ssr,sp,tcc,tp,vis,ws,rh,"
    "cityName,region,strRegion,geonameId,position,validTime,validityDateTime"
)
DEFAULT_NEW_KEY_SEQUENCE = ",,,,,,,,,,,,,,,,,,,,,"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_messages")


def regional_forecast_table(messages: DataFrame, regions: DataFrame,
                            horizon_days: int = fc.DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Wide per-region forecast: box means per parameter and time pair, with masked flags."""
    return fc.region_wide(fc.region_sums(messages, regions, horizon_days)).select(*WIDE_COLUMNS)


def regional_forecast_long_table(messages: DataFrame, regions: DataFrame,
                                 horizon_days: int = fc.DEFAULT_HORIZON_DAYS) -> DataFrame:
    return fc.region_long(fc.region_sums(messages, regions, horizon_days)).select(*fc.REGION_KEY, "valueName", "value", "masked")


def regional_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide regional forecast for all issue dates, published as JSON lines with ISO times."""
    work = run_folder(spark, "regional-forecast")
    wide = regional_forecast_table(_messages(spark, data_dir), read_table(spark, data_dir, "regions"))
    table = write_and_reload(wide, f"{work}/table")
    write_jsonl(table, f"{work}/jsonl", ignore_null_fields=False)
    return table


def regional_forecast_keyed(spark: SparkSession, data_dir: str,
                            key_sequence: str = DEFAULT_KEY_SEQUENCE,
                            new_key_sequence: str = DEFAULT_NEW_KEY_SEQUENCE) -> DataFrame:
    """The wide regional forecast published under a key map, as CSV with one header line.

    The key map picks and orders the fields, splits the position into ``Latitude`` and
    ``Longitude`` and renames fields whose new name is given. Times are written as ISO text
    ending in Z. The table for all regions is computed at once, so the per-region outputs of a
    region-by-region run are already one table.
    """
    key_map = parse_key_map(key_sequence, new_key_sequence)
    work = run_folder(spark, "regional-forecast-keyed")
    wide = regional_forecast_table(_messages(spark, data_dir), read_table(spark, data_dir, "regions"))
    keyed = write_and_reload(apply_key_map(wide, key_map), f"{work}/table")
    write_csv(keyed, f"{work}/csv", header=True, timestamp_format=ISO_Z)
    return keyed


def regional_forecast_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional forecast with one row per region, time pair and parameter."""
    return regional_forecast_long_table(_messages(spark, data_dir), read_table(spark, data_dir, "regions"))


def region_means_at_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's cells reduced to one value per parameter and time pair at the box centre."""
    sums = fc.region_sums(_messages(spark, data_dir), read_table(spark, data_dir, "regions"), horizon_days=None)
    return fc.region_means_at_centre(sums)


def forecast_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional long forecast bucketed by target hour, without filling gaps."""
    long = regional_forecast_long_table(_messages(spark, data_dir), read_table(spark, data_dir, "regions"))
    return fc.hourly(long)


def join_cells_to_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region paired with each distinct current cell inside its box."""
    return fc.cells_in_regions(_messages(spark, data_dir), read_table(spark, data_dir, "regions"))


def explode_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message row as one row per grid cell, masked values flagged."""
    return fc.explode_cells(_messages(spark, data_dir))


def masked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NaN values and cell positions per parameter."""
    return fc.masked_counts(_messages(spark, data_dir))


def forecast_horizon(spark: SparkSession, data_dir: str, start: str = "2026-03-02",
                     end: str = "2026-03-08", days: int = 5) -> DataFrame:
    """Ids of messages issued in a date range whose target is 0 to N days after issue."""
    msgs = fc.within_horizon(fc.issue_dates_between(_messages(spark, data_dir), start, end), days)
    return msgs.select("msg_id")


def crop_area(spark: SparkSession, data_dir: str, north: float = 38.0, west: float = -7.5,
              south: float = 36.5, east: float = -5.0, start: str = "2026-03-02",
              end: str = "2026-03-10") -> DataFrame:
    """Cells inside a named rectangle whose target date lies in a range.

    The date test is applied to whole messages before cells are exploded.
    """
    msgs = fc.target_dates_between(_messages(spark, data_dir), start, end)
    return fc.crop_area(fc.explode_cells(msgs), north, west, south, east)


def place_date_grid(spark: SparkSession, data_dir: str, start: str = "2026-03-02",
                    end: str = "2026-03-15") -> DataFrame:
    """Every region paired with every issue date of a range, both ends included."""
    regions = read_table(spark, data_dir, "regions").select("strRegion", "region", "geonameId")
    return fc.place_date_grid(regions, start, end)


def city_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast at each city's point, taken from the nearest grid cell."""
    cities = read_table(spark, data_dir, "cities").select("cityName", "lat", "lon")
    return fc.forecast_at_points(_messages(spark, data_dir), cities, run_folder(spark, "city-forecast")).select(*CITY_COLUMNS)


def city_forecast_nearest_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast at cities midway between grid cells, with the cell that each is given."""
    cities = read_table(spark, data_dir, "midway_cities").select("city_id", "cityName", "lat", "lon")
    return fc.forecast_at_points(_messages(spark, data_dir), cities, run_folder(spark, "midway-cities"))


def daily_region_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature range and day amounts of rain, snow, sunshine and radiation per region."""
    return fc.daily_weather(regional_forecast_table(_messages(spark, data_dir), read_table(spark, data_dir, "regions")))


def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far regional forecasts stray from the later analysis, per parameter and lead time."""
    long = regional_forecast_long_table(_messages(spark, data_dir), read_table(spark, data_dir, "regions"))
    # Both sides of the comparison read the regional values; they are computed once.
    return fc.accuracy_by_lead(write_and_reload(long, f"{run_folder(spark, 'accuracy')}/values"))


POINT_COLUMNS = ["region", "strRegion", "geonameId", "Latitude", "Longitude", "validTime",
                 "validityDateTime", "2t", "sp", "tcc", "ws", "rh", "tp", "sf"]


def point_forecast_rows(files: DataFrame, regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) from point-forecast JSON files; a repeated file name counts once."""
    parsed, bad = parse_point_forecasts(files)
    boxes = fc.region_boxes(regions).select("strRegion", F.col("geonameId"), "Latitude", "Longitude")
    rows = parsed.join(boxes, "strRegion", "left").select(*POINT_COLUMNS)
    return rows, bad


def point_forecast_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point forecast files loaded into the wide table; unparsable files are quarantined."""
    work = run_folder(spark, "point-forecasts")
    rows, bad = point_forecast_rows(read_table(spark, data_dir, "owm_files"), read_table(spark, data_dir, "regions"))
    bad.write.parquet(f"{work}/quarantine")
    return write_and_reload(rows, f"{work}/table")


def to_sql_rows(wide: DataFrame) -> DataFrame:
    """Regional rows cast to the relational table's columns, in its column order."""
    cols = [F.col(c).cast("float").alias(c) if c in SQL_FLOAT_COLUMNS else F.col(c) for c in SQL_TABLE_COLUMNS]
    return wide.select(*cols)


def forecast_sql_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the regional forecast to a fixed-column table and count rows before and after.

    The target here is a Parquet table in the session catalog, appended by column position with
    ``insertInto``; :func:`tessera.sinks.relational.jdbc_append` does the same against a JDBC
    database. The counts are written beside the table as a load report.
    """
    from tessera.sinks.relational import append_by_position, create_forecast_table

    work = run_folder(spark, "sql-load")
    table = f"forecast_{work.rsplit('-', 1)[-1]}"
    create_forecast_table(spark, table, f"{work}/target")
    rows = to_sql_rows(regional_forecast_table(_messages(spark, data_dir), read_table(spark, data_dir, "regions")))
    before, after = append_by_position(spark, rows, table)
    spark.createDataFrame([(table, before, after)], "target string, rows_before long, rows_after long").write.parquet(
        f"{work}/load_report"
    )
    return spark.table(table)


# --- reference SQL (DuckDB dialect) over the tables registered as views under their names -----

_CELLS = """
    SELECT msg_id, shortName, validDateTime AS validTime, validityDateTime, i,
           lats[i] AS lat, lons[i] AS lon,
           CASE WHEN isnan("values"[i]) THEN NULL ELSE "values"[i] END AS value,
           coalesce(isnan("values"[i]), false) AS masked
    FROM (
        SELECT *, unnest(generate_series(1, n)) AS i
        FROM (SELECT *, least(len(lats), len(lons), len("values")) AS n FROM {source}) AS sized
        WHERE n > 0
    ) AS positions
"""

_WINNERS = """
    SELECT f.* FROM forecast_messages f
    JOIN (SELECT max(msg_id) AS msg_id FROM forecast_messages
          GROUP BY shortName, validDateTime, validityDateTime) w USING (msg_id)
"""

_BOXES = """
    SELECT strRegion, region, geonameId,
           round(least(lat_a, lat_b), 6) AS lat_lo, round(greatest(lat_a, lat_b), 6) AS lat_hi,
           round(least(lon_a, lon_b), 6) AS lon_lo, round(greatest(lon_a, lon_b), 6) AS lon_hi,
           (lat_a + lat_b) / 2 AS Latitude, (lon_a + lon_b) / 2 AS Longitude
    FROM regions
"""

EXPLODE_GRID_SQL = f"""
SELECT msg_id, (i - 1)::INTEGER AS pos, shortName, validTime, validityDateTime, lat, lon, value, masked
FROM ({_CELLS.format(source="forecast_messages")}) AS cells
"""

MASKED_COUNTS_SQL = """
SELECT shortName,
       sum(len(list_filter(v, lambda x: isnan(x))))::BIGINT AS masked,
       sum(len(v))::BIGINT AS cells
FROM (SELECT shortName, "values"[1:least(len(lats), len(lons), len("values"))] AS v FROM forecast_messages) AS m
GROUP BY shortName
"""

FORECAST_HORIZON_SQL = """
SELECT msg_id FROM forecast_messages
WHERE CAST(validDateTime AS DATE) BETWEEN DATE '2026-03-02' AND DATE '2026-03-08'
  AND validityDateTime >= validDateTime
  AND validityDateTime <= validDateTime + INTERVAL 5 DAY
"""

CROP_AREA_SQL = f"""
SELECT msg_id, (i - 1)::INTEGER AS pos, shortName, validTime, validityDateTime, lat, lon, value, masked
FROM ({_CELLS.format(source="forecast_messages")}) AS cells
WHERE lat BETWEEN 36.5 AND 38.0 AND lon BETWEEN -7.5 AND -5.0
  AND CAST(validityDateTime AS DATE) BETWEEN DATE '2026-03-02' AND DATE '2026-03-10'
"""

PLACE_DATE_GRID_SQL = """
SELECT strRegion, region, geonameId, CAST(d AS DATE) AS issue_date
FROM regions CROSS JOIN range(DATE '2026-03-02', DATE '2026-03-16', INTERVAL 1 DAY) AS t(d)
"""

JOIN_CELLS_TO_REGIONS_SQL = f"""
WITH cells AS (
    SELECT DISTINCT round(lat, 6) AS lat6, round(lon, 6) AS lon6
    FROM ({_CELLS.format(source="(" + _WINNERS + ")")}) AS c
)
SELECT DISTINCT b.strRegion, b.region, b.geonameId, lat6 AS lat, lon6 AS lon
FROM cells JOIN ({_BOXES}) b
  ON lat6 BETWEEN b.lat_lo AND b.lat_hi AND lon6 BETWEEN b.lon_lo AND b.lon_hi
"""

_REGION_CELLS = f"""
    SELECT b.*, c.shortName, c.validTime, c.validityDateTime, c.value, c.masked
    FROM ({_CELLS.format(source="(" + _WINNERS + ")")}) c
    JOIN ({_BOXES}) b
      ON round(c.lat, 6) BETWEEN b.lat_lo AND b.lat_hi AND round(c.lon, 6) BETWEEN b.lon_lo AND b.lon_hi
"""

REGIONAL_FORECAST_LONG_SQL = f"""
SELECT region, strRegion, geonameId, Latitude, Longitude, validTime, validityDateTime,
       shortName AS valueName, avg(value) AS value, bool_and(masked) AS masked
FROM ({_REGION_CELLS}) rc
WHERE validityDateTime >= validTime AND validityDateTime <= validTime + INTERVAL 16 DAY
GROUP BY region, strRegion, geonameId, Latitude, Longitude, validTime, validityDateTime, shortName
"""

REGIONAL_FORECAST_SQL = f"""
SELECT region, strRegion, geonameId, Latitude, Longitude, validTime, validityDateTime,
       {", ".join(f"avg(value) FILTER (WHERE shortName = '{p}') AS \"{p}\"" for p in fc.PARAMETERS)},
       {", ".join(f"coalesce(bool_and(masked) FILTER (WHERE shortName = '{p}'), false) AS \"{p}masked\""
                  for p in fc.PARAMETERS)}
FROM ({_REGION_CELLS}) rc
WHERE validityDateTime >= validTime AND validityDateTime <= validTime + INTERVAL 16 DAY
GROUP BY region, strRegion, geonameId, Latitude, Longitude, validTime, validityDateTime
"""

_AT_POINTS = f"""
WITH grid AS (
    SELECT DISTINCT lat, lon FROM ({_CELLS.format(source="forecast_messages")}) AS c
), points AS (
    SELECT row_number() OVER () AS row_id, * FROM {{points}}
), ranked AS (
    SELECT p.*, g.lat AS cell_lat, g.lon AS cell_lon,
           row_number() OVER (PARTITION BY row_id
                              ORDER BY sqrt(pow(g.lat - p.lat, 2) + pow(g.lon - p.lon, 2)), g.lat, g.lon) AS r
    FROM points p CROSS JOIN grid g
), pairs AS (
    SELECT DISTINCT validDateTime AS validTime, validityDateTime FROM forecast_messages
), current_cells AS (
    SELECT * FROM ({_CELLS.format(source="(" + _WINNERS + ")")}) AS c
)
SELECT {{columns}}, t.validTime, t.validityDateTime,
       {", ".join(f"max(c.value) FILTER (WHERE c.shortName = '{p}') AS \"{p}\"" for p in fc.PARAMETERS)},
       {", ".join(f"coalesce(bool_or(c.masked) FILTER (WHERE c.shortName = '{p}'), false) AS \"{p}masked\""
                  for p in fc.PARAMETERS)}
FROM ranked n CROSS JOIN pairs t LEFT JOIN current_cells c
  ON c.lat = n.cell_lat AND c.lon = n.cell_lon AND c.validTime = t.validTime AND c.validityDateTime = t.validityDateTime
WHERE n.r = 1
GROUP BY row_id, {{columns}}, t.validTime, t.validityDateTime
"""
CITY_FORECAST_SQL = _AT_POINTS.format(points="cities", columns="n.cityName, n.lat, n.lon")
CITY_FORECAST_NEAREST_TIES_SQL = _AT_POINTS.format(
    points="midway_cities", columns="n.city_id, n.cityName, n.lat, n.lon, n.cell_lat, n.cell_lon"
)

DAILY_REGION_WEATHER_SQL = f"""
WITH rows AS (SELECT *, CAST(validityDateTime AS DATE) AS day FROM ({REGIONAL_FORECAST_SQL}) AS wide)
SELECT r.strRegion, r.validTime, r.day, count(*) AS steps,
       min(r."2t") AS t_min, avg(r."2t") AS t_mean, max(r."2t") AS t_max,
       {", ".join(f"any_value(b.{p} - a.{p}) AS {p}_day" for p in ("tp", "sf", "sund", "ssr"))}
FROM rows r
LEFT JOIN rows a ON a.strRegion = r.strRegion AND a.validTime = r.validTime AND a.validityDateTime = r.day
LEFT JOIN rows b ON b.strRegion = r.strRegion AND b.validTime = r.validTime AND b.validityDateTime = r.day + 1
GROUP BY r.strRegion, r.validTime, r.day
"""

FORECAST_ACCURACY_BY_LEAD_SQL = f"""
WITH long AS ({REGIONAL_FORECAST_LONG_SQL})
SELECT f.valueName AS shortName, CAST(date_diff('hour', f.validTime, f.validityDateTime) AS INTEGER) AS lead_hours,
       count(*) AS pairs, avg(f.value - a.value) AS bias, avg(abs(f.value - a.value)) AS mae
FROM long f JOIN long a
  ON a.strRegion = f.strRegion AND a.valueName = f.valueName AND a.validTime = f.validityDateTime
 AND a.validityDateTime = a.validTime
WHERE f.validityDateTime > f.validTime AND f.value IS NOT NULL AND a.value IS NOT NULL
  AND f.valueName NOT IN ('ptype', 'tp', 'sf', 'sund', 'ssr')
GROUP BY ALL
"""

REGION_MEANS_AT_CENTRE_SQL = f"""
SELECT strRegion, shortName, validTime, validityDateTime, Latitude AS centre_lat, Longitude AS centre_lon,
       avg(value) AS value, count(*) AS cells
FROM ({_REGION_CELLS}) rc
GROUP BY strRegion, shortName, validTime, validityDateTime, Latitude, Longitude
"""


FORECAST_HOURLY_SQL = f"""
SELECT strRegion, validTime, date_trunc('hour', validityDateTime) AS hour, valueName, avg(value) AS value
FROM ({REGIONAL_FORECAST_LONG_SQL}) AS long
GROUP BY strRegion, validTime, date_trunc('hour', validityDateTime), valueName
"""


POINT_FORECAST_LOAD_SQL = f"""
WITH once AS (
    SELECT file_name, min(body) AS body FROM owm_files GROUP BY file_name
), parsed AS (
    SELECT file_name, body FROM once
    WHERE json_valid(body) AND json_type(json_extract(body, '$.forecast')) = 'ARRAY'
), records AS (
    SELECT json_extract_string(body, '$.region') AS region,
           CAST(json_extract(body, '$.strRegion') AS BIGINT) AS strRegion,
           CAST(regexp_replace(json_extract_string(body, '$.issued'), 'Z$', '') AS TIMESTAMP) AS validTime,
           unnest(CAST(json_extract(body, '$.forecast') AS JSON[])) AS f
    FROM parsed
)
SELECT r.region, r.strRegion, g.geonameId, (g.lat_a + g.lat_b) / 2 AS Latitude, (g.lon_a + g.lon_b) / 2 AS Longitude,
       r.validTime,
       CAST(regexp_replace(json_extract_string(r.f, '$.validityDateTime'), 'Z$', '') AS TIMESTAMP) AS validityDateTime,
       {", ".join(f"CAST(json_extract(r.f, '$.\"{p}\"') AS DOUBLE) AS \"{p}\"" for p in POINT_PARAMETERS)}
FROM records r LEFT JOIN regions g ON g.strRegion = r.strRegion
"""
