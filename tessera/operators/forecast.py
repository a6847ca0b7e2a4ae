"""Gridded forecast messages: cells, current messages, region boxes, wide and long tables.

A message is one parameter (``shortName``) issued at ``validDateTime`` for ``validityDateTime``,
with parallel ``lats``, ``lons`` and ``values`` arrays over grid cells. A NaN value is masked.

For regional values, current messages are chosen by a semi join on their ids. The cells of each
distinct grid are assigned to regions once, through a tile-keyed equi-join (boxes may overlap, so
a cell may go to several regions). Each message is then reduced to one row per region inside its
arrays, and a grouped aggregate merges these rows. Only its partial results are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.context import run_folder, size_limit, write_and_reload
from tessera.functions.dates import parse_day

PARAMETERS = ["2d", "2t", "10u", "10v", "ptype", "sd", "sf", "sund", "ssr", "sp", "tcc", "tp", "vis", "ws", "rh"]
MESSAGE_KEY = ["shortName", "validDateTime", "validityDateTime"]
COORD_DECIMALS = 6
DEFAULT_HORIZON_DAYS = 16

# Current-message ids are broadcast to the message scan up to this many messages.
BROADCAST_MESSAGE_IDS = 5_000_000
# The cells of each region are broadcast to the messages up to this many (grid, region, cell) triples.
BROADCAST_ASSIGNMENTS = 5_000_000


def _cell_count() -> Column:
    """Cells of a message: the three arrays are used up to the shortest."""
    return F.least(F.size("lats"), F.size("lons"), F.size("values"))


def explode_cells(messages: DataFrame) -> DataFrame:
    """One row per message and cell position, up to the shortest of the three arrays.

    Columns: msg_id, pos, shortName, validTime, validityDateTime, lat, lon, value, masked.
    A NaN value becomes null with ``masked`` true.
    """
    n = _cell_count()
    lat, lon, val = F.slice("lats", 1, n).alias("lat"), F.slice("lons", 1, n).alias("lon"), F.slice("values", 1, n).alias("value")
    cells = messages.select(
        "msg_id", "shortName", F.col("validDateTime").alias("validTime"), "validityDateTime",
        F.posexplode(F.when(n > 0, F.arrays_zip(lat, lon, val))).alias("pos", "cell"),
    )
    value = F.col("cell.value")
    return cells.select(
        "msg_id", "pos", "shortName", "validTime", "validityDateTime",
        F.col("cell.lat").alias("lat"), F.col("cell.lon").alias("lon"),
        F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value).alias("value"),
        F.coalesce(F.isnan(value), F.lit(False)).alias("masked"),
    )


def current_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not superseded: for each message key the largest ``msg_id`` wins.

    The winning ids come from a narrow aggregate over the key columns only; the messages
    themselves are then kept by a semi join, so the grid arrays are never shuffled while the
    id list is small enough to broadcast.
    """
    winners = messages.groupBy(*MESSAGE_KEY).agg(F.max("msg_id").alias("msg_id")).select("msg_id")
    if winners.count() <= size_limit(messages.sparkSession, "broadcastMessageIds", BROADCAST_MESSAGE_IDS):
        winners = F.broadcast(winners)
    return messages.join(winners, "msg_id", "left_semi")


def within_horizon(messages: DataFrame, days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Messages whose target lies 0 to ``days`` days after issue."""
    issue, target = F.col("validDateTime"), F.col("validityDateTime")
    return messages.filter((target >= issue) & (target <= issue + F.make_dt_interval(F.lit(days))))


def issue_dates_between(messages: DataFrame, start: str, end: str) -> DataFrame:
    """Messages issued on a date from ``start`` to ``end`` (inclusive, ``YYYY-MM-DD``)."""
    d = F.to_date("validDateTime")
    return messages.filter(d.between(parse_day(F.lit(start)), parse_day(F.lit(end))))


def region_boxes(regions: DataFrame) -> DataFrame:
    """Regions with ordered box bounds at six decimals and the box centre."""
    def r6(c: Column) -> Column:
        return F.round(c, COORD_DECIMALS)

    return regions.select(
        "strRegion", "region", "geonameId",
        r6(F.least("lat_a", "lat_b")).alias("lat_lo"), r6(F.greatest("lat_a", "lat_b")).alias("lat_hi"),
        r6(F.least("lon_a", "lon_b")).alias("lon_lo"), r6(F.greatest("lon_a", "lon_b")).alias("lon_hi"),
        ((F.col("lat_a") + F.col("lat_b")) / 2).alias("Latitude"),
        ((F.col("lon_a") + F.col("lon_b")) / 2).alias("Longitude"),
    )


def _tile(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(size)).cast("long")


def assign_cells(cells: DataFrame, boxes: DataFrame, tile: float = 1.0) -> DataFrame:
    """Pairs (region, cell) for every box that holds the cell, edges included.

    ``cells`` has ``lat6``, ``lon6`` and any other columns. A range join would be a nested loop; instead each
    box is exploded to the grid tiles it touches and cells join on their tile, with the exact
    bounds as a residual filter.
    """
    tiled_boxes = boxes.select(
        "*",
        F.explode(F.sequence(_tile(F.col("lat_lo"), tile), _tile(F.col("lat_hi"), tile))).alias("t_lat"),
    ).select(
        "*",
        F.explode(F.sequence(_tile(F.col("lon_lo"), tile), _tile(F.col("lon_hi"), tile))).alias("t_lon"),
    )
    tiled_cells = cells.select("*", _tile(F.col("lat6"), tile).alias("t_lat"),
                               _tile(F.col("lon6"), tile).alias("t_lon"))
    joined = tiled_cells.join(tiled_boxes, ["t_lat", "t_lon"])
    inside = (
        F.col("lat6").between(F.col("lat_lo"), F.col("lat_hi"))
        & F.col("lon6").between(F.col("lon_lo"), F.col("lon_hi"))
    )
    return joined.filter(inside).drop("t_lat", "t_lon")


def with_rounded_coords(cells: DataFrame) -> DataFrame:
    return cells.withColumn("lat6", F.round("lat", COORD_DECIMALS)).withColumn(
        "lon6", F.round("lon", COORD_DECIMALS)
    )


def _grid() -> Column:
    """What tells a message's grid from others: its cell count and two hashes of its coordinates."""
    return F.struct(
        _cell_count().alias("cells"), F.size("lats").alias("lats"),
        F.xxhash64("lats", "lons").alias("h1"), F.hash("lats", "lons").alias("h2"),
    )


def grid_cells(messages: DataFrame) -> DataFrame:
    """(grid, pos, lat6, lon6): the cells of each distinct grid.

    Messages share few grids. Only one message of each gives its coordinates, so the number of
    rows doesn't grow with the messages.
    """
    first = messages.groupBy(_grid().alias("grid")).agg(F.min("msg_id").alias("msg_id")).select("msg_id")
    # Written first, so that the join knows how few they are and leaves the messages in place.
    first = write_and_reload(first, f"{run_folder(messages.sparkSession, 'grids')}/first")
    n = _cell_count()
    zipped = F.arrays_zip(F.slice("lats", 1, n).alias("lat"), F.slice("lons", 1, n).alias("lon"))
    grids = messages.join(first, "msg_id", "left_semi").select(_grid().alias("grid"), F.when(n > 0, zipped).alias("cells"))
    cells = grids.dropDuplicates(["grid"]).select("grid", F.posexplode("cells").alias("pos", "cell"))
    return with_rounded_coords(cells.select("grid", "pos", "cell.lat", "cell.lon")).drop("lat", "lon")


REGION_FIELDS = ["region", "strRegion", "geonameId", "Latitude", "Longitude"]
REGION_KEY = [*REGION_FIELDS, "validTime", "validityDateTime"]


def message_region_sums(messages: DataFrame, boxes: DataFrame, tile: float = 1.0) -> DataFrame:
    """One row per message and region with a cell in it: the sum (total) and number (present) of
    the values there, how many cells are masked, and how many there are (cells).

    The positions of each region's cells are found once for each distinct grid. Messages are then
    reduced inside their arrays: none of their cells becomes a row.
    """
    spark = messages.sparkSession
    placed = assign_cells(grid_cells(messages), boxes, tile)
    # Sorted, so that values are always added in the same order.
    positions = placed.groupBy("grid", *REGION_FIELDS).agg(F.sort_array(F.collect_list("pos")).alias("positions"))
    positions = write_and_reload(positions, f"{run_folder(spark, 'region-cells')}/positions")
    size = positions.agg(F.sum(F.size("positions"))).first()[0] or 0
    if size <= size_limit(spark, "broadcastAssignments", BROADCAST_ASSIGNMENTS):
        positions = F.broadcast(positions)
    rows = messages.select("msg_id", "shortName", F.col("validDateTime").alias("validTime"), "validityDateTime", "values", _grid().alias("grid"))
    kept = ["msg_id", "shortName", *REGION_KEY]
    picked = rows.join(positions, "grid").select(*kept, F.transform("positions", lambda p: F.get("values", p)).alias("picked"))
    known = F.filter("picked", lambda v: v.isNotNull() & ~F.isnan(v))
    return picked.select(
        *kept,
        F.aggregate(known, F.lit(0.0), lambda total, v: total + v).alias("total"),
        F.size(known).alias("present"),
        F.size(F.filter("picked", F.isnan)).alias("masked"),
        F.size("picked").alias("cells"),
    )


def region_sums(messages: DataFrame, regions: DataFrame, horizon_days: int | None = DEFAULT_HORIZON_DAYS,
                tile: float = 1.0) -> DataFrame:
    """:func:`message_region_sums` of the current messages within the horizon."""
    msgs = current_messages(messages)
    if horizon_days is not None:
        msgs = within_horizon(msgs, horizon_days)
    return message_region_sums(msgs, region_boxes(regions), tile)


def cells_in_regions(messages: DataFrame, regions: DataFrame) -> DataFrame:
    """(strRegion, region, geonameId, lat, lon): distinct current cells inside each box."""
    cells = grid_cells(current_messages(messages)).select("lat6", "lon6").distinct()
    pairs = assign_cells(cells, region_boxes(regions))
    return pairs.select("strRegion", "region", "geonameId", F.col("lat6").alias("lat"), F.col("lon6").alias("lon"))


def mean_value(where: Column | None = None) -> Column:
    """Aggregate of region sums: the mean of the unmasked cells, null if there are none."""
    total, present = F.col("total"), F.col("present")
    if where is not None:
        total, present = F.when(where, total), F.when(where, present)
    return F.try_divide(F.sum(total), F.sum(present))


def all_masked(where: Column | None = None) -> Column:
    """Aggregate of region sums: whether every cell is masked; null if no row counts."""
    masked = F.col("masked") == F.col("cells")
    return F.bool_and(masked if where is None else F.when(where, masked))


def region_long(sums: DataFrame) -> DataFrame:
    """Long regional table: one row per region, time pair and parameter with a cell.

    ``value`` is the mean of unmasked cells (null if all are masked); ``masked`` is true iff
    every cell is masked; ``cells`` counts the cells.
    """
    return sums.groupBy(*REGION_KEY, F.col("shortName").alias("valueName")).agg(
        mean_value().alias("value"), all_masked().alias("masked"), F.sum("cells").alias("cells"),
    )


def region_wide(sums: DataFrame, parameters: list[str] = PARAMETERS) -> DataFrame:
    """Wide regional table: one row per region and time pair, a mean and a flag per parameter.

    The pivot is a single aggregate with one conditional mean and one conditional flag per
    parameter, so it costs one shuffle. An absent parameter is null and not masked.
    """
    means = [mean_value(F.col("shortName") == p).alias(p) for p in parameters]
    flags = [F.coalesce(all_masked(F.col("shortName") == p), F.lit(False)).alias(f"{p}masked") for p in parameters]
    return sums.groupBy(*REGION_KEY).agg(*means, *flags)


def wide_from_long(long: DataFrame, parameters: list[str] = PARAMETERS) -> DataFrame:
    """Pivot a long table (valueName, value, masked) to the wide layout."""
    key = [c for c in REGION_KEY if c in long.columns]
    means = [F.max(F.when(F.col("valueName") == p, F.col("value"))).alias(p) for p in parameters]
    flags = [
        F.coalesce(F.max(F.when(F.col("valueName") == p, F.col("masked"))), F.lit(False)).alias(f"{p}masked")
        for p in parameters
    ]
    return long.groupBy(*key).agg(*means, *flags)


def region_means_at_centre(sums: DataFrame) -> DataFrame:
    """Per region, parameter and time pair: box centre, mean of unmasked cells, cell count."""
    return sums.groupBy(
        "strRegion", "shortName", "validTime", "validityDateTime",
        F.col("Latitude").alias("centre_lat"), F.col("Longitude").alias("centre_lon"),
    ).agg(mean_value().alias("value"), F.sum("cells").alias("cells"))


def hourly(long: DataFrame) -> DataFrame:
    """Target times truncated to the hour; mean of non-null values per region, issue, hour and
    parameter. Gaps are not filled."""
    return long.groupBy(
        "strRegion", "validTime", F.date_trunc("hour", "validityDateTime").cast("timestamp_ntz").alias("hour"),
        "valueName",
    ).agg(F.avg("value").alias("value"))


def masked_counts(messages: DataFrame) -> DataFrame:
    """Per parameter: NaN values and cell positions over every message row.

    Counted on the arrays themselves, without exploding cells.
    """
    n = F.least(F.size("lats"), F.size("lons"), F.size("values"))
    vals = F.slice("values", 1, n)
    nan = F.size(F.filter(vals, lambda x: F.isnan(x)))
    return messages.groupBy("shortName").agg(
        F.sum(F.when(n > 0, nan).otherwise(0)).cast("long").alias("masked"),
        F.sum(F.greatest(n, F.lit(0))).cast("long").alias("cells"),
    )


def crop_area(cells: DataFrame, north: float, west: float, south: float, east: float) -> DataFrame:
    """Cells inside a rectangle given as north, west, south, east bounds (edges included)."""
    return cells.filter(F.col("lat").between(south, north) & F.col("lon").between(west, east))


def target_dates_between(messages: DataFrame, start: str, end: str) -> DataFrame:
    """Messages whose target date lies from ``start`` to ``end`` (inclusive, ``YYYY-MM-DD``)."""
    d = F.to_date("validityDateTime")
    return messages.filter(d.between(parse_day(F.lit(start)), parse_day(F.lit(end))))


def place_date_grid(places: DataFrame, start: str, end: str, name: str = "issue_date") -> DataFrame:
    """Every place paired with every date from ``start`` to ``end``, both included.

    The dates are generated on each row (``explode(sequence)``), so no join is needed; a
    reversed range yields no dates.
    """
    s, e = parse_day(F.lit(start)), parse_day(F.lit(end))
    dates = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY")))
    return places.select("*", F.explode(dates).alias(name))


#: Degrees that no coordinate exceeds, whichever way longitudes are counted.
MAX_DEGREES = 360


def _coordinates(rows: DataFrame) -> DataFrame:
    """Rows whose lat and lon are numbers on the globe."""
    return rows.filter(F.abs("lat").between(0, MAX_DEGREES) & F.abs("lon").between(0, MAX_DEGREES))


def nearest_cells(points: DataFrame, cells: DataFrame, folder: str, tile: float = 1.0) -> DataFrame:
    """For each distinct point (lat, lon), the nearest cell (cell_lat, cell_lon).

    Euclidean distance in degrees; ties go to the smaller latitude, then longitude. Cells are
    found through tiles: a ring of ``r`` tiles around the point's tile is searched, and a
    candidate is final when it is nearer than ``r`` tiles, since no cell outside the ring is
    nearer than that. Points without one retry with a doubled ring until all are done; tiles
    beyond the grid's own extent are never probed, so a far point costs little. Each ring's
    result is written to ``folder``. A point that is not on the globe has no cell.
    """
    spark = points.sparkSession
    tc = _coordinates(cells).select(
        F.col("lat").alias("cell_lat"), F.col("lon").alias("cell_lon"),
        _tile(F.col("lat"), tile).alias("t_lat"), _tile(F.col("lon"), tile).alias("t_lon"),
    )
    extent = tc.agg(F.min("t_lat"), F.max("t_lat"), F.min("t_lon"), F.max("t_lon")).first()
    pending = _coordinates(points.select("lat", "lon")).distinct()
    schema = "lat double, lon double, cell_lat double, cell_lon double"
    found = spark.createDataFrame([], schema)
    if extent[0] is None:
        return found

    def probed(c: str, r: int, first: int, last: int) -> Column:
        low = F.greatest(_tile(F.col(c), tile) - r, F.lit(first))
        high = F.least(_tile(F.col(c), tile) + r, F.lit(last))
        return F.explode(F.when(low <= high, F.sequence(low, high)))

    r = 1
    while not pending.isEmpty():
        probes = pending.select("*", probed("lat", r, *extent[:2]).alias("t_lat"))
        probes = probes.select("*", probed("lon", r, *extent[2:]).alias("t_lon"))
        distance = F.sqrt((F.col("cell_lat") - F.col("lat")) ** 2 + (F.col("cell_lon") - F.col("lon")) ** 2)
        best = probes.join(tc, ["t_lat", "t_lon"]).groupBy("lat", "lon").agg(
            F.min(F.struct(distance.alias("d"), "cell_lat", "cell_lon")).alias("b")
        )
        near = best.filter(F.col("b.d") < r * tile).select("lat", "lon", "b.cell_lat", "b.cell_lon")
        near = write_and_reload(near, f"{folder}/ring-{r}")
        found = found.union(near)
        pending = write_and_reload(pending.join(near, ["lat", "lon"], "left_anti"), f"{folder}/beyond-{r}")
        r *= 2
    return found


def forecast_at_points(messages: DataFrame, points: DataFrame, folder: str) -> DataFrame:
    """One row per row of ``points`` and (issue, target) pair of the messages.

    Columns: those of ``points``, cell_lat, cell_lon, validTime, validityDateTime, then a value
    and a masked flag per parameter, from the current messages at the point's nearest cell. The
    cell is chosen among the cells of all messages, so it is the same for all times and
    parameters. Where a pair has no value for it, values are null and flags false.
    """
    grid = write_and_reload(explode_cells(messages).select("lat", "lon").distinct(), f"{folder}/grid")
    nearest = nearest_cells(points, grid, f"{folder}/nearest")
    wanted = nearest.select(F.col("cell_lat").alias("lat"), F.col("cell_lon").alias("lon")).distinct()
    means = [F.max(F.when(F.col("shortName") == p, F.col("value"))).alias(p) for p in PARAMETERS]
    flags = [F.max(F.when(F.col("shortName") == p, F.col("masked"))).alias(f"{p}masked") for p in PARAMETERS]
    values = (
        explode_cells(current_messages(messages)).join(wanted, ["lat", "lon"], "left_semi")
        .groupBy(F.col("lat").alias("cell_lat"), F.col("lon").alias("cell_lon"), "validTime", "validityDateTime")
        .agg(*means, *flags)
    )
    pairs = messages.select(F.col("validDateTime").alias("validTime"), "validityDateTime").distinct()
    rows = points.join(nearest, ["lat", "lon"], "left").crossJoin(pairs)
    rows = rows.join(values, ["cell_lat", "cell_lon", "validTime", "validityDateTime"], "left")
    return rows.select(
        *points.columns, "cell_lat", "cell_lon", "validTime", "validityDateTime", *PARAMETERS,
        *[F.coalesce(f"{p}masked", F.lit(False)).alias(f"{p}masked") for p in PARAMETERS],
    )


def daily_weather(wide: DataFrame) -> DataFrame:
    """The wide regional table by day of the target time, per region and issue.

    Temperatures are the least, mean and greatest of the day's steps. Running totals become day
    amounts: the value at the next midnight minus that at the day's own, null if either is
    missing.
    """
    totals = ["tp", "sf", "sund", "ssr"]
    day = F.to_date("validityDateTime")
    midnight = F.col("validityDateTime") == day.cast("timestamp_ntz")
    days = wide.groupBy("strRegion", "validTime", day.alias("day")).agg(
        F.count(F.lit(1)).alias("steps"),
        F.min("2t").alias("t_min"), F.avg("2t").alias("t_mean"), F.max("2t").alias("t_max"),
        *[F.max(F.when(midnight, F.col(p))).alias(p) for p in totals],
    )
    later = Window.partitionBy("strRegion", "validTime").orderBy("day")
    follows = F.lead("day").over(later) == F.date_add("day", 1)
    amounts = [F.when(follows, F.lead(p).over(later) - F.col(p)).alias(f"{p}_day") for p in totals]
    return days.select("strRegion", "validTime", "day", "steps", "t_min", "t_mean", "t_max", *amounts)


#: Parameters whose forecasts can be held against a later analysis: no running totals, no codes.
COMPARABLE = ["2d", "2t", "10u", "10v", "sd", "sp", "tcc", "vis", "ws", "rh"]


def accuracy_by_lead(long: DataFrame) -> DataFrame:
    """Mean error and mean absolute error per parameter and hours of lead, over all regions.

    The value issued at the target time itself (lead zero) stands for what happened. Forecasts
    without one, and null values, make no pair.
    """
    values = long.filter(F.col("valueName").isin(COMPARABLE) & F.col("value").isNotNull())
    happened = values.filter("validityDateTime = validTime").select(
        "strRegion", "valueName", "validityDateTime", F.col("value").alias("actual")
    )
    pairs = values.filter("validityDateTime > validTime").join(happened, ["strRegion", "valueName", "validityDateTime"])
    lead = F.timestamp_diff("HOUR", "validTime", "validityDateTime").cast("int")
    error = F.col("value") - F.col("actual")
    return pairs.groupBy(F.col("valueName").alias("shortName"), lead.alias("lead_hours")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae")
    )
