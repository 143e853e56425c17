"""Reading uploaded GeoJSON boundary documents into shapes, natively in Spark.

A boundary document is a FeatureCollection (its first feature gives the shape),
a bare Feature, or a bare Polygon / MultiPolygon geometry. Documents are parsed
into a variant, so a document of any nesting depth is read, and an unreadable
document gets an ``error`` instead of failing the job.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.jsontext import with_json
from .tables import spread

BOUNDARY_ERRORS = ("empty", "invalid_json", "no_features", "no_geometry", "unsupported_type")


def _stripped(doc: Column) -> Column:
    # a leading byte-order mark and surrounding white space are ignored
    return F.regexp_replace(doc, "^[\\s\\uFEFF]+|\\s+$", "")


def _vget(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def _with_shape(df: DataFrame, geometry: str) -> DataFrame:
    """``df`` with ``_type``, ``polygons`` (points of two numbers) and ``_points``, their number, of a GeoJSON geometry."""
    g = F.col(geometry)
    kind = _vget(g, "$.type", "string")
    polys = (
        F.when(kind == "Polygon", F.array(_vget(g, "$.coordinates", G.POLYGON_TYPE)))
        .when(kind == "MultiPolygon", _vget(g, "$.coordinates", G.POLYGONS_TYPE))
    )
    d = df.withColumns({"_type": kind, "polygons": polys})
    points = F.flatten(F.flatten("polygons"))
    flat = F.transform("polygons", lambda p: F.transform(p, lambda r: F.transform(r, lambda xy: F.slice(xy, 1, 2))))
    has_height = F.exists(points, lambda xy: F.size(xy) > 2)
    return d.withColumns({"_points": F.coalesce(F.size(points), F.lit(0)),
                          "polygons": F.when(has_height, flat).otherwise(F.col("polygons"))})


def parse_documents(df: DataFrame, doc_col: str = "geojson") -> DataFrame:
    """Add the parsed shape columns of read_boundaries to a table of documents.

    Adds: geom_type, feature_count, crs, polygons, xmin, ymin, xmax, ymax, error,
    plus ``_doc`` (the stripped text) and ``_v`` (the variant) for later steps.
    """
    d = with_json(spread(df).withColumn("_doc", _stripped(F.col(doc_col))), "_doc", "_v")
    v = F.col("_v")
    top = _vget(v, "$.type", "string")
    n_feats = F.coalesce(F.size(_vget(v, "$.features", "array<variant>")), F.lit(0))
    geom = (
        F.when(top == "FeatureCollection", _vget(v, "$.features[0].geometry", "variant"))
        .when(top == "Feature", _vget(v, "$.geometry", "variant"))
        .when(top.isin("Polygon", "MultiPolygon"), v)
    )
    d = _with_shape(d.withColumn("_g", geom), "_g")
    error = (
        F.when(F.col("_doc").isNull() | (F.col("_doc") == ""), "empty")
        .when(v.isNull(), "invalid_json")
        .when(~F.coalesce(top.isin("FeatureCollection", "Feature", "Polygon", "MultiPolygon"), F.lit(False)),
              "unsupported_type")
        .when((top == "FeatureCollection") & (n_feats == 0), "no_features")
        .when(F.col("_g").isNull() | F.expr("is_variant_null(_g)"), "no_geometry")
        .when(~F.coalesce(F.col("_type").isin("Polygon", "MultiPolygon"), F.lit(False)), "unsupported_type")
        .when(F.col("polygons").isNull() | (F.col("_points") <= 0), "no_geometry")
    )
    count = (
        F.when(top == "FeatureCollection", n_feats).otherwise(F.lit(1)).cast("int")
    )
    d = d.withColumn("error", error)
    ok = F.col("error").isNull()
    d = (
        d.withColumn("polygons", F.when(ok, F.col("polygons")))
        .withColumn("geom_type", F.when(ok, F.col("_type")))
        .withColumn("feature_count", F.when(ok, count).when(F.col("error") == "no_features", F.lit(0)))
        .withColumn("crs", _vget(v, "$.crs.properties.name", "string"))
    )
    d = G.with_bbox(d, "polygons").drop("_g", "_type", "_points")
    return G.computed_once(d, d.columns)


def read_features(boundary_files: DataFrame) -> DataFrame:
    """One row per feature of each document: boundary_id, feature_pos (from 1), name, geom_type, polygons and bounding box.

    A bare Feature or geometry is its document's only feature. Documents without features, or that aren't valid JSON,
    give no row. ``name`` is the property of that name if it is text. Features without a polygon
    keep their row, with NULL type and shape.
    """
    d = with_json(spread(boundary_files).withColumn("_doc", _stripped(F.col("geojson"))), "_doc", "_v")
    v = F.col("_v")
    top = _vget(v, "$.type", "string")
    bare = F.struct(v.alias("geometry"), F.lit(None).cast("variant").alias("properties"))

    def parts(feature):
        return F.struct(_vget(feature, "$.geometry", "variant").alias("geometry"),
                        _vget(feature, "$.properties", "variant").alias("properties"))

    features = (
        F.when(top == "FeatureCollection", F.transform(_vget(v, "$.features", "array<variant>"), parts))
        .when(top == "Feature", F.array(parts(v)))
        .when(top.isin("Polygon", "MultiPolygon"), F.array(bare))
    )
    each = d.select("boundary_id", F.posexplode(features).alias("_pos", "_f")).select(
        "boundary_id", (F.col("_pos") + 1).alias("feature_pos"), F.col("_f.geometry").alias("_g"),
        _vget(F.col("_f.properties"), "$.name", "variant").alias("_name"))
    each = _with_shape(each, "_g")
    usable = F.col("_points") > 0
    each = each.select(
        "boundary_id", "feature_pos",
        F.when(F.schema_of_variant("_name") == "STRING", _vget(F.col("_name"), "$", "string")).alias("name"),
        F.when(usable, F.col("_type")).alias("geom_type"), F.when(usable, F.col("polygons")).alias("polygons"))
    each = G.with_bbox(each, "polygons")
    return G.computed_once(each, each.columns)


def read_boundaries(boundary_files: DataFrame) -> DataFrame:
    """One row per boundary document with its first shape, bounding box and error."""
    return parse_documents(boundary_files).select(
        "boundary_id", "path", "geom_type", "feature_count", "crs", "polygons",
        "xmin", "ymin", "xmax", "ymax", "error",
    )


def read_boundary_dir(spark: SparkSession, directory: str) -> DataFrame:
    """Boundary documents from a directory of GeoJSON files, one row per file.

    The path is kept as given; the boundary id is the file path.
    """
    raw = spark.read.option("wholetext", True).text(directory).select(
        F.input_file_name().alias("path"), F.col("value").alias("geojson")
    )
    return raw.select(F.col("path").alias("boundary_id"), "path", "geojson")


# ---------------------------------------------------------------------------
# Property text: the truthy property values of every feature, in written order
# ---------------------------------------------------------------------------

class _Number(str):
    """A number as the document writes it."""


def _json_text(value) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json_text, value)) + "]"
    return value if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)


def _rendered(value) -> str:
    """A property value as text; empty for values that count as nothing."""
    if isinstance(value, _Number):
        return value if float(value) != 0 else ""
    if isinstance(value, str):
        return value
    if not value:
        return ""
    if isinstance(value, list):
        return "[" + ", ".join(str(v) if v is None or isinstance(v, (bool, _Number)) else f"'{v}'" if isinstance(v, str)
                               else _json_text(v) for v in value) + "]"
    return _json_text(value) if isinstance(value, dict) else "True"


def _property_text(document: str | None) -> str | None:
    try:
        top = json.loads(document or "", parse_int=_Number, parse_float=_Number, parse_constant=_Number)
    except (ValueError, RecursionError):
        return None
    kind = top.get("type") if isinstance(top, dict) else None
    features = top.get("features") if kind == "FeatureCollection" else [top] if kind == "Feature" else []
    properties = [f.get("properties") for f in features or [] if isinstance(f, dict)]
    return " ".join(text for p in properties if isinstance(p, dict) for v in p.values() if (text := _rendered(v)))


def property_text_of(document: Column) -> Column:
    """The property text of a GeoJSON document, in its own case."""
    render = F.pandas_udf(lambda documents: pd.Series([_property_text(d) for d in documents], dtype=object), "string")
    return render(document)


def property_text(boundary_files: DataFrame) -> DataFrame:
    """Per boundary, the truthy property values of all features joined by spaces.

    Values keep their written order, and numbers their written form, which Spark's JSON reader changes. ``raw_text`` keeps the
    case; ``text`` is lower-cased. Documents that are not valid JSON give NULL.
    """
    text = property_text_of(_stripped(F.col("geojson")))
    d = spread(boundary_files).select("boundary_id", "path", text.alias("raw_text"))
    return d.withColumn("text", F.lower("raw_text"))
