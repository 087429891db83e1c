"""Places where points crowd together, whatever their shape.

A point is *busy* if enough points lie within a radius of it, and busy points
within the radius of each other belong together (density clustering without
border points).  Comparing all points with their neighbours would take time in
the square of the crowd, so whole cells of a grid are compared first:

* the grid's cells are so small that points of one cell are always neighbours;
* two cells that lie inside the radius as a whole, or outside it, need no
  look at their points;
* only where that leaves a cell open are the cells in question cut into 4 by 4
  smaller ones, and so on; single points are compared last, between cells that
  hold few, and a point goes only to cells that reach into its radius.

So the crowded middle of a city costs no more than its number of cells, and
the answer is that of comparing every point with every other.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, cos, degrees, radians, sqrt, tan

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.geo import EARTH_RADIUS_M, haversine_m
from tidewater.operators.components import components
from tidewater.operators.lineage import WrittenTables

#: How often cells can be cut into 4 by 4: from 70 m down to about a millimetre.
LEVELS = 8
#: Points of two cells are compared one by one once no two cells in question make more pairs than this.
POINT_PAIRS = 10_000
#: Cells closer to the radius than this share of it count as undecided, against rounding.
MARGIN = 1e-5

A, B = ["ax", "ay"], ["bx", "by"]


@dataclass(frozen=True)
class Grid:
    """Cells over a region (west, south, east, north) in degrees that crosses neither the equator nor the date line."""

    region: tuple[float, float, float, float]
    radius_m: float

    @property
    def height(self) -> float:
        """Degrees of latitude of a whole cell, whose diagonal is just below the radius."""
        return degrees(0.999 * self.radius_m / sqrt(2) / EARTH_RADIUS_M)

    @property
    def width(self) -> float:
        """Degrees of longitude of a whole cell, measured where the region is widest."""
        return self.height / max(cos(radians(lat)) for lat in self.region[1::2])

    def place(self, points: DataFrame) -> DataFrame:
        """``points`` with the numbers (x, y) of their smallest cells."""
        number = lambda value, start, size: F.floor((F.col(value) - start) / size * 4**LEVELS).cast("long")
        return points.withColumns({"x": number("lon", self.region[0], self.width), "y": number("lat", self.region[1], self.height)})

    def neighbours(self, a_cells: DataFrame, b_cells: DataFrame) -> DataFrame:
        """Pairs of whole cells that may hold points within the radius, each cell with itself included."""
        narrowing = min(cos(radians(lat)) for lat in self.region[1::2]) / max(cos(radians(lat)) for lat in self.region[1::2])
        across, up = ceil(1.5 / narrowing), 2
        reach = F.explode(F.sequence(F.col("ax") - across, F.col("ax") + across))
        near = a_cells.withColumn("bx", reach).withColumn("by", F.explode(F.sequence(F.col("ay") - up, F.col("ay") + up)))
        return near.join(b_cells, B)

    def compare(self, pairs: DataFrame, level: int) -> DataFrame:
        """The pairs that are not apart, with ``inside`` where all their points are within the radius."""
        wide, high = radians(self.width) / 4**level, radians(self.height) / 4**level
        south = radians(self.region[1])
        shrink = [F.cos(F.lit(south) + (F.col(y) + edge) * high) for y in ("ay", "by") for edge in (0, 1)]
        dx, dy = F.abs(F.col("ax") - F.col("bx")), F.abs(F.col("ay") - F.col("by"))

        def metres(dx: Column, dy: Column, shrink: Column) -> Column:
            return EARTH_RADIUS_M * F.sqrt(F.pow(dy * high, 2) + F.pow(dx * wide * shrink, 2))

        nearest = metres(F.greatest(dx - 1, F.lit(0)), F.greatest(dy - 1, F.lit(0)), F.least(*shrink))
        farthest = metres(dx + 1, dy + 1, F.greatest(*shrink))
        return pairs.filter(nearest <= self.radius_m * (1 + MARGIN)).withColumn("inside", farthest <= self.radius_m * (1 - MARGIN))

    @property
    def reach(self) -> float:
        """The radius in degrees of latitude."""
        return degrees(self.radius_m / EARTH_RADIUS_M)

    @property
    def slack(self) -> float:
        """By what share a square of a flat distance may be off, if it takes the width of a degree from one of both points."""
        return MARGIN + radians(self.reach) * max(abs(tan(radians(lat))) for lat in self.region[1::2])

    def touched(self, level: int) -> Column:
        """Whether a cell a reaches into the radius of a point b."""

        def gap(cell: str, value: str, start: float, size: float) -> Column:
            before = F.lit(start) + F.col(cell) * (size / 4**level) - F.col(value)
            return F.greatest(before, -before - size / 4**level, F.lit(0.0))

        across = gap("ax", "blon", self.region[0], self.width) * F.col("bshrink")
        up = gap("ay", "blat", self.region[1], self.height)
        return across * across + up * up <= self.reach**2 * (1 + self.slack)

    def close(self) -> Column:
        """Whether points a and b are within the radius; only pairs right at it need the great-circle formula."""
        across, up = (F.col("alon") - F.col("blon")) * F.col("ashrink"), F.col("alat") - F.col("blat")
        apart = across * across + up * up
        return (apart < self.reach**2 * (1 - self.slack)) | (
            (apart <= self.reach**2 * (1 + self.slack)) & (haversine_m("alon", "alat", "blon", "blat") <= self.radius_m)
        )


def _named(cells: DataFrame, side: str) -> DataFrame:
    return cells.select(*(F.col(c).alias(side + c) for c in cells.columns))


def _at(level: int) -> list[Column]:
    return [F.shiftright(c, 2 * (LEVELS - level)).alias(c) for c in ("x", "y")]


def _cells(placed: DataFrame, level: int) -> DataFrame:
    """(x, y, n, points): the cells of a level with the weight and the number of their points."""
    return placed.groupBy(*_at(level)).agg(F.sum("n").alias("n"), F.count("*").alias("points"))


def _cut(pairs: DataFrame, a_cells: DataFrame, b_cells: DataFrame) -> DataFrame:
    """Pairs of the smaller cells inside each pair of cells."""
    for side, cells in ((A, a_cells), (B, b_cells)):
        large = {c: f"_{c}" for c in side}
        inside = cells.select("*", *(F.shiftright(c, 2).alias(name) for c, name in large.items()))
        pairs = pairs.withColumnsRenamed(large).join(inside, [*large.values()]).drop(*large.values())
    return pairs


def _few_points(pairs: DataFrame, level: int, point_pairs: int) -> bool:
    most = pairs.agg(F.max(F.col("apoints") * F.col("bpoints"))).first()[0]
    return level == LEVELS or (most or 0) <= point_pairs


def _points(placed: DataFrame, level: int) -> DataFrame:
    """The points under their cells of a level, with the width of a degree of longitude in degrees of latitude."""
    return placed.select(*_at(level), "lon", "lat", "n", F.cos(F.radians("lat")).alias("shrink"))


def _close_points(pairs: DataFrame, a_points: DataFrame, b_points: DataFrame, grid: Grid, level: int) -> DataFrame:
    """The pairs of points within the radius, of the cells in ``pairs``; the points b come to the cells a."""
    return pairs.join(b_points, B).filter(grid.touched(level)).join(a_points, A).filter(grid.close())


def busy_points(placed: DataFrame, grid: Grid, least: float, tables: WrittenTables, point_pairs: int = POINT_PAIRS) -> DataFrame:
    """The rows of ``placed`` with points of a total weight of at least ``least`` within the radius, their own included."""
    found = []
    in_question = None
    for level in range(LEVELS + 1):
        cells = tables.keep(_cells(placed, level))
        a_cells, b_cells = _named(cells.drop("n"), "a"), _named(cells, "b")
        if in_question is None:
            pairs = grid.neighbours(a_cells, b_cells).withColumn("sure", F.lit(0).cast("long"))
        else:
            pairs = _cut(in_question.select(*A, *B, "sure"), a_cells, b_cells)
        # Sums by cell are small; only cells that they leave open need their pairs, which are then made again.
        inside = F.coalesce(F.sum(F.when(F.col("inside"), F.col("bn"))), F.lit(0))
        sums = grid.compare(pairs, level).groupBy(*A, "apoints", "sure").agg(inside.alias("inside"), F.sum("bn").alias("all"))
        judged = tables.keep(
            sums.filter(F.col("sure") + F.col("all") >= least).select(*A, "apoints", (F.col("sure") + F.col("inside")).alias("sure"))
        )
        busy = judged.filter(F.col("sure") >= least).select(F.col("ax").alias("_x"), F.col("ay").alias("_y"))
        x, y = _at(level)
        found.append(placed.join(busy, (x == F.col("_x")) & (y == F.col("_y")), "left_semi"))
        still_open = judged.filter(F.col("sure") < least)
        if in_question is None:
            pairs = grid.neighbours(still_open, b_cells)
        else:
            pairs = _cut(in_question.select(*A, *B), still_open, b_cells)
        in_question = tables.keep(grid.compare(pairs, level).filter("not inside").select(*A, *B, "apoints", "bpoints", "sure"))
        if _few_points(in_question, level, point_pairs):
            break
    points = _points(placed, level)
    a_points = _named(points, "a").join(still_open.select(*A, "sure"), A)
    close = _close_points(in_question.select(*A, *B), a_points, _named(points, "b"), grid, level)
    counted = close.groupBy(*A, "alon", "alat").agg((F.sum("bn") + F.first("sure")).alias("near"), F.first("an").alias("n"))
    enough = counted.filter(F.col("near") >= least)
    found.append(grid.place(enough.select(F.col("alon").alias("lon"), F.col("alat").alias("lat"), "n")))
    busy_rows = found[0]
    for more in found[1:]:
        busy_rows = busy_rows.unionByName(more)
    return busy_rows


def _cell_links(busy: DataFrame, grid: Grid, tables: WrittenTables, point_pairs: int) -> DataFrame:
    """Pairs (a, b) of whole cells that hold busy points within the radius of each other."""
    number = lambda side: _cell_number(*(F.col(c) for c in side))
    sides = lambda level: [_named(_cells(busy, level).drop("n"), side) for side in "ab"]
    pairs = grid.neighbours(*sides(0)).withColumns({"a": number(A), "b": number(B)}).filter("a < b")
    links = []
    for level in range(LEVELS + 1):
        linked = F.max("inside").over(Window.partitionBy("a", "b"))
        compared = grid.compare(pairs, level).withColumn("linked", linked)
        state = tables.keep(compared.select("a", "b", *A, *B, "apoints", "bpoints", "linked"))
        links.append(state.filter("linked").select("a", "b"))
        in_question = state.filter("not linked")
        if _few_points(in_question, level, point_pairs):
            break
        pairs = _cut(in_question.select("a", "b", *A, *B), *sides(level + 1))
    points = _points(busy, level)
    found = _close_points(in_question.select("a", "b", *A, *B), _named(points, "a"), _named(points, "b"), grid, level).select("a", "b")
    for more in links:
        found = found.union(more)
    return found.distinct()


def _cell_number(x: Column, y: Column) -> Column:
    return F.shiftleft(x, 32) + y


def dense_groups(
    points: DataFrame, region: tuple[float, float, float, float], radius_m: float, least: float,
    tables: WrittenTables, point_pairs: int = POINT_PAIRS,
) -> DataFrame:
    """(lon, lat, n, place) for every busy point; points of one place are linked by steps of at most ``radius_m``.

    ``points`` has one row (lon, lat, n) per position inside ``region``, with
    ``n`` points there.  The result reads from ``tables``.
    """
    grid = Grid(region, radius_m)
    placed = tables.keep(grid.place(points))
    busy = tables.keep(busy_points(placed, grid, least, tables, point_pairs))
    joined = components(_cell_links(busy, grid, tables, point_pairs), tables)
    cell = _cell_number(*_at(0))
    return busy.withColumn("node", cell).join(joined, "node", "left").select(
        "lon", "lat", "n", F.coalesce("component", "node").alias("place")
    )
