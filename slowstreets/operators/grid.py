"""Box-overlap join by uniform grid cells (partition based spatial-merge join).

A theta join on overlapping boxes would be a nested loop. Instead every row is copied to
each grid cell its box touches and the two sides are equi-joined on the cell, so Spark
plans an ordinary hash or sort-merge join. A pair meeting in several cells is kept only in
the cell that holds the lower-left corner of the boxes' intersection, so each pair appears
once without a distinct. Dense cells are split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: xmin, ymin, xmax, ymax, as column names or as expressions. Expressions are evaluated on both
#: ends of a shuffle, so that only the columns they are made of travel.
Box = tuple[str | Column, str | Column, str | Column, str | Column]


def segment_box(x0: str, y0: str, x1: str, y1: str, pad: float | str | Column = 0.0) -> Box:
    """The box of the segment between two points, grown by ``pad`` (a number or a column)."""
    p = F.col(pad) if isinstance(pad, str) else pad if isinstance(pad, Column) else F.lit(float(pad))
    return F.least(x0, x1) - p, F.least(y0, y1) - p, F.greatest(x0, x1) + p, F.greatest(y0, y1) + p


def _columns(box: Box) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in box]


def _cell(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(float(cell)))


def with_cells(df: DataFrame, box: Box, cell: float) -> DataFrame:
    """Copy each row to every cell (cx, cy) its box touches."""
    xmin, ymin, xmax, ymax = _columns(box)
    return df.withColumn("cx", F.explode(F.sequence(_cell(xmin, cell), _cell(xmax, cell)))).withColumn(
        "cy", F.explode(F.sequence(_cell(ymin, cell), _cell(ymax, cell))))


def box_join(left: DataFrame, right: DataFrame, lbox: Box, rbox: Box,
             cell: float, extra: Column | None = None, on: list[tuple[str, str]] | None = None) -> DataFrame:
    """All (left, right) row pairs whose boxes overlap, touching included, each pair once.

    ``on`` adds equality keys (left column, right column) to the cell key, which keeps a
    join restricted to, say, equal names selective. The names of the columns that boxes
    are made of must differ between the sides; the cell columns are dropped."""
    l = with_cells(left, lbox, cell)
    r = with_cells(right, rbox, cell).withColumnRenamed("cx", "_rcx").withColumnRenamed("cy", "_rcy")
    lx0, ly0, lx1, ly1 = _columns(lbox)
    rx0, ry0, rx1, ry1 = _columns(rbox)
    overlap = (lx0 <= rx1) & (rx0 <= lx1) & (ly0 <= ry1) & (ry0 <= ly1)
    ref = (_cell(F.greatest(lx0, rx0), cell) == F.col("cx")) & (_cell(F.greatest(ly0, ry0), cell) == F.col("cy"))
    cond = (F.col("cx") == F.col("_rcx")) & (F.col("cy") == F.col("_rcy")) & overlap & ref
    for lc, rc in on or []:
        cond = cond & (F.col(lc) == F.col(rc))
    if extra is not None:
        cond = cond & extra
    return l.join(r, cond, "inner").drop("cx", "cy", "_rcx", "_rcy")
