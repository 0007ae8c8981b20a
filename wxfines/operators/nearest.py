"""The nearest of many points, exactly, without comparing every pair.

The points are covered by a grid of cells that is refined level by level. For each place, a cell that holds a point
limits how far the nearest one can be: no farther than the cell's far corner. Cells that begin beyond the lowest such limit are
dropped, and the others are replaced by the smaller cells inside them. Only the points in the last cells are measured.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxfines.operators.joins import join_dimension
from wxfines.session import materialize

# Each level has cells of half the width four times over: 16 inside each one above.
_BITS = 2
# Stop refining when a cell holds about so many points.
_POINTS_PER_CELL = 4


def _cell(name: str, level: int) -> Column:
    return F.shiftright(F.floor(F.col(name)).cast("long"), level)


def _gaps(place: str, cell: str, size: int) -> tuple[Column, Column]:
    """The least and the greatest difference between a place and a cell in one direction."""
    at, low = F.col(place).cast("double"), F.col(cell).cast("double") * size
    high = low + size
    return F.greatest(low - at, at - high, F.lit(0.0)), F.greatest(F.abs(at - low), F.abs(high - at))


def nearest_points(
    places: DataFrame,
    points: DataFrame,
    measure: Callable[[Column, Column, Column, Column], Column],
    by: Sequence[str] = (),
    slack: float = 0.0,
) -> DataFrame:
    """For each different place (``by``, ``x``, ``y``), its nearest point's ``distance`` and ``name``.

    ``points`` has the same columns and ``name``; a place only sees points with the same values in ``by``. ``measure(x, y, px, py)`` is
    the distance to go by, and may be off the straight line by up to ``slack`` (from rounding, say). Of
    points at the same distance, the smallest name wins. Places without any point are left out.
    """
    group = ["_all", *by]
    points = materialize(points.select(F.lit(0).alias("_all"), *by, "x", "y", "name").distinct())
    span = points.agg(F.count(F.lit(1)), F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y")).cast("long")).first()
    level = max(0, int(span[1] or 0).bit_length() - _BITS)

    def occupied(level: int) -> DataFrame:
        return points.select(*group, _cell("x", level).alias("cx"), _cell("y", level).alias("cy")).distinct()

    # The whole map is a few cells wide, so a group's first cells are few.
    top = occupied(level).groupBy(*group).agg(F.collect_list(F.struct("cx", "cy")).alias("cells"))
    place = [*group, "x", "y"]
    open_cells = join_dimension(places.select(F.lit(0).alias("_all"), *by, "x", "y").distinct(), top, group, "inner")
    while level > 0:
        finer = max(0, level - _BITS)
        inner = materialize(
            occupied(finer).withColumn("ux", F.shiftright("cx", level - finer)).withColumn("uy", F.shiftright("cy", level - finer))
        )
        n_cells = inner.count()
        outer = open_cells.select(*place, F.explode("cells").alias("cell")).select(
            *place, F.col("cell.cx").alias("ux"), F.col("cell.cy").alias("uy")
        )
        pairs = join_dimension(outer, inner, [*group, "ux", "uy"], "inner", dim_rows=n_cells)
        (near_x, far_x), (near_y, far_y) = _gaps("x", "cx", 1 << finer), _gaps("y", "cy", 1 << finer)
        found = pairs.select(*place, F.struct("cx", "cy", F.hypot(near_x, near_y).alias("near")).alias("cell"), F.hypot(far_x, far_y).alias("far"))
        reach = F.col("reach") * (1 + 1e-9) + slack + 1e-6
        open_cells = (
            found.groupBy(*place)
            .agg(F.collect_list("cell").alias("cells"), F.min("far").alias("reach"))
            .select(*place, F.filter("cells", lambda c: c["near"] <= reach).alias("cells"))
        )
        level = finer
        if n_cells * _POINTS_PER_CELL >= span[0]:
            break
    last = open_cells.select(*place, F.explode("cells").alias("cell")).select(
        *group, F.col("x").alias("_x"), F.col("y").alias("_y"), F.col("cell.cx").alias("cx"), F.col("cell.cy").alias("cy")
    )
    named = points.withColumn("cx", _cell("x", level)).withColumn("cy", _cell("y", level))
    distance = measure(F.col("_x"), F.col("_y"), F.col("x"), F.col("y"))
    return (
        join_dimension(last, named, [*group, "cx", "cy"], "inner", dim_rows=span[0])
        .groupBy(*by, "_x", "_y")
        .agg(F.min(F.struct(distance.alias("distance"), "name")).alias("best"))
        .select(*by, F.col("_x").alias("x"), F.col("_y").alias("y"), "best.distance", "best.name")
    )
