"""Near-repeat analysis: incidents that closely follow others of the same category in space and time.

An *interval* is a time range ``(since, until]`` in which an address contributes a fixed ``count`` of predecessors
to nearby records. Records are joined to intervals on space-time tiles and aggregated in the same stage, so the
joined pairs are never shuffled or stored. Each report has its own interval, except at hot (high-volume) addresses.
There, running counts merge reports into non-overlapping intervals, so a record matches few regardless of skew.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.evaluation import named
from blotter.functions.times import DAY_MS
from blotter.operators.incidents import HAS_POSITION, filter_dated
from blotter.operators.joins import join_lookup
from blotter.operators.running import RangeBlocks, running
from blotter.storage import cut_lineage

EARTH_RADIUS_METRES = 6_371_000

# An address is a hot key in any lookback-length time bucket where it has more reports than this.
BUSY_REPORTS = 32

# Grid cell edge length, in search radii. Larger cells mean less interval replication but more comparisons.
CELL_SIZE_IN_RADII = 4

# Ratio between successive time slot widths. Each interval uses the smallest width that is at least its length.
SLOT_RATIO = 32

ADDRESS_KEYS = ("category", "latitude", "longitude")
REPORT_STRUCT = "struct(serial, time, record_no, incident)"

# Use 3D Cartesian coordinates so the grid needs no special handling at the poles or the date line.
AXES = {
    "x": "cos(radians(latitude)) * cos(radians(longitude))",
    "y": "cos(radians(latitude)) * sin(radians(longitude))",
    "z": "sin(radians(latitude))",
}
HAVERSINE_SQL = f"""2 * {EARTH_RADIUS_METRES} * asin(sqrt(pow(sin(radians(latitude - own_latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(own_latitude)) * pow(sin(radians(longitude - own_longitude) / 2), 2)))"""


def near_repeats(
    records: DataFrame, radius_metres: float = 200, days: int = 14
) -> DataFrame:
    """Count each dated, located record's predecessors (``forerunners``, ``same_address``) and find the latest one.

    A predecessor has the same category, is earlier by at most ``days`` and lies within ``radius_metres``. Versions
    of the same incident id are excluded. Ties for the latest predecessor go to the highest record number.
    """
    lookback_micros = round(days * DAY_MS * 1000)
    incident_key = "if(incident_id <> '', concat('id ', incident_id), string(record_no)) AS incident"
    columns = (
        "record_no",
        *ADDRESS_KEYS,
        incident_key,
        "unix_micros(event_ts) AS time",
    )
    located = filter_dated(records).filter(HAS_POSITION).selectExpr(*columns).distinct()
    # A single ordering key lets the latest predecessor be found without sorting the joined pairs.
    reports = cut_lineage(
        located.orderBy("time", "record_no").withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )

    is_same_incident = "latest.incident = incident"
    predecessor_count = f"if(single AND {is_same_incident}, 0, coalesce(count, 0))"
    joined = _join_intervals(reports, radius_metres, lookback_micros).withColumn(
        "other", F.expr(f"if({is_same_incident}, runner_up, latest)")
    )
    aggs = named(
        forerunners=f"sum({predecessor_count})",
        same_address=f"sum(if(latitude = own_latitude AND longitude = own_longitude, {predecessor_count}, 0))",
        latest_forerunner=f"max_by(other.record_no, if(other.time >= time - {lookback_micros}, other.serial, NULL))",
    )
    return (
        joined.groupBy("serial", "record_no", F.col("own_category").alias("category"))
        .agg(*aggs)
        .drop("serial")
    )


def _join_intervals(
    reports: DataFrame, radius_metres: float, lookback_micros: int
) -> DataFrame:
    """Left join each report to the nearby intervals that contain its timestamp.

    Intervals are grouped into layers by slot ``width`` and by whether they are ``private`` to an ``owner``
    incident. Each report probes the single-report layer and every other layer present in its cell.
    """
    default_layer = (
        f"array(named_struct('width', {lookback_micros}L, 'private', false))"
    )
    probes = _assign_cells(reports, radius_metres)
    keyed = reports.withColumn(
        "site", F.xxhash64(*ADDRESS_KEYS, F.expr(f"time DIV {lookback_micros}"))
    )
    hot_keys = cut_lineage(
        keyed.groupBy("site").count().filter(f"count > {BUSY_REPORTS}").select("site")
    )
    if hot_keys.isEmpty():
        intervals = _assign_layers(
            _report_intervals(reports, lookback_micros), radius_metres, lookback_micros
        )
        probes = probes.selectExpr("*", f"inline({default_layer})")
    else:
        unmerged = _report_intervals(
            join_lookup(keyed, hot_keys, ["site"], "anti"), lookback_micros
        )
        merged = _assign_layers(
            _merged_intervals(
                cut_lineage(join_lookup(keyed, hot_keys, ["site"])), lookback_micros
            ),
            radius_metres,
            lookback_micros,
        )
        intervals = _assign_layers(
            unmerged, radius_metres, lookback_micros
        ).unionByName(merged)
        layers = cut_lineage(
            merged.groupBy("cell").agg(
                *named(layers="collect_set(struct(width, private))")
            )
        )
        probes = join_lookup(probes, layers, ["cell"], "left").selectExpr(
            *probes.columns,
            f"inline(array_union({default_layer}, coalesce(layers, array())))",
        )

    tile_sql = "xxhash64(cell, width, time DIV width, if(private, incident, NULL))"
    join_keys = ("tile", "category", "width", "private")
    probes = probes.withColumn("tile", F.expr(tile_sql)).drop("cell")
    probes = probes.withColumnsRenamed(
        {column: f"own_{column}" for column in (*join_keys, *ADDRESS_KEYS)}
    )
    interval_slots = intervals.selectExpr(
        "*", "explode(sequence((since + 1) DIV width, until DIV width)) AS slot"
    )
    interval_tiles = interval_slots.withColumn(
        "tile", F.xxhash64("cell", "width", "slot", "owner")
    ).drop("cell", "slot")
    conditions = (
        *(f"own_{key} = {key}" for key in join_keys),
        "time > since AND time <= until AND (NOT private OR owner = incident)",
        # Prefilter on latitude to rule out most pairs before computing the haversine distance.
        f"abs(latitude - own_latitude) <= {math.degrees(1.001 * radius_metres / EARTH_RADIUS_METRES)} AND {HAVERSINE_SQL} <= {radius_metres}",
    )
    return probes.join(
        interval_tiles.hint("merge"), F.expr(" AND ".join(conditions)), "left"
    )


def _assign_cells(
    rows: DataFrame, radius_metres: float, reach: bool = False
) -> DataFrame:
    """Add the ``cell`` for each row's category and position. With ``reach``, emit a row per cell within the radius."""
    scale = EARTH_RADIUS_METRES / (CELL_SIZE_IN_RADII * radius_metres)
    points = rows.withColumns(
        {axis: F.expr(coordinate) * scale for axis, coordinate in AXES.items()}
    )
    offsets = (-1 / CELL_SIZE_IN_RADII, 1 / CELL_SIZE_IN_RADII) if reach else (0,)
    corners = product(
        *([f"floor({axis} + {offset})" for offset in offsets] for axis in AXES)
    )
    cell_ids = ", ".join(
        f"xxhash64(category, {', '.join(corner)})" for corner in corners
    )
    return points.selectExpr(
        *rows.columns, f"explode(array_distinct(array({cell_ids}))) AS cell"
    )


def _assign_layers(
    intervals: DataFrame, radius_metres: float, lookback_micros: int
) -> DataFrame:
    """Assign each interval to a layer and replicate it to every cell within the search radius."""
    slot_width = f"ceil({lookback_micros} / pow({SLOT_RATIO}, floor(log({SLOT_RATIO}, {lookback_micros} / (until - since)))))"
    return _assign_cells(
        intervals.select("*", *named(width=slot_width, private="owner IS NOT NULL")),
        radius_metres,
        reach=True,
    )


def _report_intervals(reports: DataFrame, lookback_micros: int) -> DataFrame:
    """Return the interval during which each report counts as a predecessor."""
    interval_cols = named(
        since="time",
        until=f"time + {lookback_micros}",
        count="1L",
        single="true",
        owner="string(NULL)",
    )
    return reports.select(
        *ADDRESS_KEYS, *interval_cols, *named(latest=REPORT_STRUCT, runner_up="NULL")
    )


def _merged_intervals(reports: DataFrame, lookback_micros: int) -> DataFrame:
    """Build intervals counting all reports per address, plus corrections that subtract each incident's own reports."""
    endpoints_sql = f"stack(2, time, 1L, {REPORT_STRUCT}, time + {lookback_micros}, -1L, NULL) AS (until, count, report)"
    endpoints = reports.selectExpr(*ADDRESS_KEYS, "incident AS owner", endpoints_sql)
    blocks = RangeBlocks.of(endpoints, "until")

    keys = [*ADDRESS_KEYS, "owner"]
    corrections = endpoints.filter("owner IS NOT NULL").groupBy(*keys, "until")
    corrections = blocks.prepare(
        corrections.agg(*named(count="-sum(count)", since="until"))
    )
    corrections = running(
        corrections, keys, {"count": "sum", "since": "max"}, blocks, include_own=False
    )
    intervals = _running_address_state(endpoints, blocks).unionByName(
        corrections, allowMissingColumns=True
    )
    return cut_lineage(
        intervals.filter("count <> 0").withColumn("single", F.lit(False))
    )


def _running_address_state(endpoints: DataFrame, blocks: RangeBlocks) -> DataFrame:
    """Compute an address's ``count``, ``latest`` report and last report of another incident before each endpoint."""
    keys = [*ADDRESS_KEYS, "until"]
    latest_reports = cut_lineage(endpoints.groupBy(keys).agg(*named(top="max(report)")))
    latest_other_report = "max(if(report.incident <> top.incident, report, NULL))"
    by_endpoint = join_lookup(endpoints, latest_reports, keys).groupBy(*keys, "top")
    deltas = by_endpoint.agg(
        *named(
            count="sum(count)", second=latest_other_report, latest="top", since="until"
        )
    )
    running_state = running(
        deltas,
        ADDRESS_KEYS,
        {"count": "sum", "latest": "max", "since": "max"},
        blocks,
        include_own=False,
    )
    runner_up = F.expr(
        "coalesce(second, if(latest.incident <> top.incident, latest, NULL))"
    )
    with_runner_up = running_state.withColumn("runner_up", runner_up).drop(
        "top", "second"
    )
    return running(
        blocks.prepare(with_runner_up),
        ADDRESS_KEYS,
        {"runner_up": "max"},
        blocks,
        include_own=False,
    )
