"""Geometry as plain Spark columns.

A shape is held as ``polygons ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>``: a list of
polygons, each a list of rings (outer ring first, then holes), each a list of
``[x, y]`` points, lon/lat for the survey layers. Every function here is a
native column expression, so parsing and formatting stay in the JVM.

Coordinates are treated as planar x/y. Shapes crossing the antimeridian must be
split before they are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGONS_TYPE = "array<array<array<array<double>>>>"
POLYGON_TYPE = "array<array<array<double>>>"

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"

# Web Mercator sphere radius in metres (EPSG:3857).
MERCATOR_RADIUS = 6378137.0


def wkt_to_polygons(wkt: Column) -> Column:
    """Parse POLYGON / MULTIPOLYGON WKT text into the polygons array.

    The text is rewritten to JSON with regular expressions and read by
    ``from_json``; the decimal values are kept as written. NULL or unparsable
    text gives NULL.
    """
    s = F.upper(F.regexp_replace(wkt, r"^\s+|\s+$", ""))
    is_multi = s.startswith("MULTIPOLYGON")
    is_poly = s.startswith("POLYGON")
    body = F.regexp_replace(s, r"^(MULTIPOLYGON|POLYGON)\s*", "")
    body = F.regexp_replace(body, rf"({_NUM})\s+({_NUM})", "[$1,$2]")
    body = F.translate(body, "()", "[]")
    multi = F.from_json(body, POLYGONS_TYPE)
    single = F.from_json(F.concat(F.lit("["), body, F.lit("]")), POLYGONS_TYPE)
    return F.when(is_multi, multi).when(is_poly, single)


def _points(polys: Column) -> Column:
    return F.flatten(F.flatten(polys))


def bbox(polys: Column) -> tuple[Column, Column, Column, Column]:
    """(xmin, ymin, xmax, ymax) over every point of the shape."""
    pts = _points(polys)
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


def with_bbox(df, polys_col: str = "polygons"):
    """Add xmin, ymin, xmax, ymax columns computed from a polygons column."""
    xmin, ymin, xmax, ymax = bbox(F.col(polys_col))
    return df.withColumn("_pts", _points(F.col(polys_col))).select(
        "*",
        F.array_min(F.transform("_pts", lambda p: p[0])).alias("xmin"),
        F.array_min(F.transform("_pts", lambda p: p[1])).alias("ymin"),
        F.array_max(F.transform("_pts", lambda p: p[0])).alias("xmax"),
        F.array_max(F.transform("_pts", lambda p: p[1])).alias("ymax"),
    ).drop("_pts")


def geom_type(polys: Column) -> Column:
    return F.when(polys.isNull(), None).when(F.size(polys) == 1, "Polygon").otherwise("MultiPolygon")


def _num_text(c: Column) -> Column:
    # Spark's double-to-text cast gives the shortest text that reads back to
    # the same double, so no precision is lost.
    return c.cast("string")


def _ring_text(ring: Column) -> Column:
    pts = F.transform(ring, lambda p: F.concat(_num_text(p[0]), F.lit(" "), _num_text(p[1])))
    return F.concat(F.lit("("), F.array_join(pts, ", "), F.lit(")"))


def _polygon_text(poly: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(poly, _ring_text), ", "), F.lit(")"))


def polygons_to_wkt(polys: Column) -> Column:
    """WKT text: 'POLYGON ((x y, ...), (...))' or 'MULTIPOLYGON (((...)), ((...)))'."""
    single = F.concat(F.lit("POLYGON "), _polygon_text(polys[0]))
    multi = F.concat(
        F.lit("MULTIPOLYGON ("), F.array_join(F.transform(polys, _polygon_text), ", "), F.lit(")")
    )
    return F.when(polys.isNull(), None).when(F.size(polys) == 1, single).otherwise(multi)


def polygons_to_geojson(polys: Column) -> Column:
    """GeoJSON geometry object text (Polygon for one polygon, else MultiPolygon)."""
    single = F.to_json(F.struct(F.lit("Polygon").alias("type"), polys[0].alias("coordinates")))
    multi = F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), polys.alias("coordinates")))
    return F.when(polys.isNull(), None).when(F.size(polys) == 1, single).otherwise(multi)


def mercator_to_lonlat(polys: Column) -> Column:
    """Project every point from Web Mercator metres to lon/lat degrees."""
    r = F.lit(MERCATOR_RADIUS)

    def pt(p):
        lon = F.degrees(p[0] / r)
        lat = F.degrees(F.lit(2.0) * F.atan(F.exp(p[1] / r)) - F.lit(3.141592653589793 / 2))
        return F.array(lon, lat)

    return F.transform(polys, lambda poly: F.transform(poly, lambda ring: F.transform(ring, pt)))


def lonlat_to_mercator(polys: Column) -> Column:
    """Project every point from lon/lat degrees to Web Mercator metres; latitudes lie between -90 and 90."""
    r = F.lit(MERCATOR_RADIUS)

    def pt(p):
        return F.array(r * F.radians(p[0]), r * F.log(F.tan(F.lit(math.pi / 4) + F.radians(p[1]) / 2)))

    return F.transform(polys, lambda poly: F.transform(poly, lambda ring: F.transform(ring, pt)))


# Signed shoelace sums of one ring, computed relative to its first point so that
# large coordinates keep their precision: (2 * signed area, 6 * area * cx', 6 * area * cy').
_RING_SUMS = """
aggregate(
  sequence(0, size({r}) - 1),
  named_struct('a', 0D, 'sx', 0D, 'sy', 0D),
  (acc, i) -> named_struct(
    'a',  acc.a  + ({r}[i][0] - {r}[0][0]) * ({r}[(i + 1) % size({r})][1] - {r}[0][1])
                 - ({r}[(i + 1) % size({r})][0] - {r}[0][0]) * ({r}[i][1] - {r}[0][1]),
    'sx', acc.sx + (({r}[i][0] - {r}[0][0]) + ({r}[(i + 1) % size({r})][0] - {r}[0][0]))
                 * (({r}[i][0] - {r}[0][0]) * ({r}[(i + 1) % size({r})][1] - {r}[0][1])
                    - ({r}[(i + 1) % size({r})][0] - {r}[0][0]) * ({r}[i][1] - {r}[0][1])),
    'sy', acc.sy + (({r}[i][1] - {r}[0][1]) + ({r}[(i + 1) % size({r})][1] - {r}[0][1]))
                 * (({r}[i][0] - {r}[0][0]) * ({r}[(i + 1) % size({r})][1] - {r}[0][1])
                    - ({r}[(i + 1) % size({r})][0] - {r}[0][0]) * ({r}[i][1] - {r}[0][1]))))
"""


def area_centroid(polys_col: str) -> tuple[Column, Column, Column]:
    """Planar area and area-weighted centroid (area, cx, cy) of a polygons column.

    Each polygon counts its outer ring's absolute area minus its holes' absolute
    areas, whatever their winding; each ring's centroid is weighted by that signed
    contribution. cx and cy are NULL when the area is 0.
    """
    sums = _RING_SUMS.format(r="e.ring")
    rings = f"""
    flatten(transform({polys_col}, poly -> transform(sequence(0, size(poly) - 1), k -> struct(
        k AS k, poly[k] AS ring))))
    """
    per_ring = f"""
    transform({rings}, e -> named_struct(
        'k', e.k, 's', {sums}, 'x0', e.ring[0][0], 'y0', e.ring[0][1]))
    """
    totals = f"""
    aggregate({per_ring}, named_struct('w', 0D, 'wx', 0D, 'wy', 0D),
      (acc, r) -> named_struct(
        'w', acc.w + CASE WHEN r.k = 0 THEN 1D ELSE -1D END * abs(r.s.a) / 2,
        'wx', acc.wx + CASE WHEN r.s.a = 0 THEN 0D
                            ELSE CASE WHEN r.k = 0 THEN 1D ELSE -1D END * abs(r.s.a) / 2
                                 * (r.x0 + r.s.sx / (3 * r.s.a)) END,
        'wy', acc.wy + CASE WHEN r.s.a = 0 THEN 0D
                            ELSE CASE WHEN r.k = 0 THEN 1D ELSE -1D END * abs(r.s.a) / 2
                                 * (r.y0 + r.s.sy / (3 * r.s.a)) END))
    """
    t = F.expr(totals)
    area = t["w"]
    cx = F.when(area != 0, t["wx"] / area)
    cy = F.when(area != 0, t["wy"] / area)
    return area, cx, cy


def computed_once(df, columns: list[str]):
    """Select ``columns`` behind a Generate node so they are computed once per row.

    Filters on these columns stay above the Generate: Catalyst cannot push them
    below it and copy the (expensive) parsing expressions into the filter
    condition, where they would be evaluated once per reference.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))
