"""Boundary jobs: parsing uploads, exporting shapes, centroids, reprojection and state tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..operators import tagging
from ..sources import boundaries as B
from ..sources import storage
from ..sources.tables import read_table
from . import extracts


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "boundary_files")


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every uploaded GeoJSON document into its first shape, bounding box and error."""
    return B.read_boundaries(_files(spark, data_dir))


def _shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = B.read_boundaries(_files(spark, data_dir))
    return parsed.where(F.col("error").isNull())


def boundaries_to_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each readable boundary shape as WKT text, with the type that the text names."""
    kind = F.when(F.size("polygons") == 1, "Polygon").otherwise("MultiPolygon")
    return _shapes(spark, data_dir).select(
        "boundary_id", kind.alias("geom_type"), G.polygons_to_wkt(F.col("polygons")).alias("wkt"))


def boundary_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area-weighted centroid and area of every boundary shape."""
    area, cx, cy = G.area_centroid("polygons")
    return _shapes(spark, data_dir).select("boundary_id", cx.alias("cx"), cy.alias("cy"), area.alias("area"))


_MERCATOR = ["epsg:3857", "urn:ogc:def:crs:epsg::3857"]
_LONLAT = ["epsg:4326", "urn:ogc:def:crs:epsg::4326", "urn:ogc:def:crs:ogc:1.3:crs84", "crs84",
           "urn:ogc:def:crs:ogc::crs84"]


def reproject(parsed: DataFrame) -> DataFrame:
    """Shapes named as Web Mercator metres become lon/lat degrees; lon/lat shapes stay.

    Any other named system gives error 'unsupported_crs'. Bounding boxes are
    recomputed from the output points.
    """
    crs = F.lower(F.trim(F.col("crs")))
    merc = crs.isin(*_MERCATOR)
    keep = crs.isNull() | crs.isin(*_LONLAT)
    polys = F.when(merc, G.mercator_to_lonlat(F.col("polygons"))).when(keep, F.col("polygons"))
    d = parsed.select("boundary_id", polys.alias("polygons"),
                      F.when(~merc & ~keep, F.lit("unsupported_crs")).alias("error"))
    d = G.with_bbox(d, "polygons")
    return d.select("boundary_id", "polygons", "xmin", "ymin", "xmax", "ymax", "error")


def reproject_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reproject(_shapes(spark, data_dir))


def to_metres(parsed: DataFrame) -> DataFrame:
    """Shapes in lon/lat degrees become Web Mercator metres; shapes named as such stay.

    Any other named system gives error 'unsupported_crs', and a latitude of 90 degrees or more, which has no
    place on that map, 'out_of_range'. Bounding boxes are recomputed from the output points.
    """
    crs = F.lower(F.trim(F.col("crs")))
    lonlat = crs.isNull() | crs.isin(*_LONLAT)
    beyond = (F.col("ymin") <= -90) | (F.col("ymax") >= 90)
    error = F.when(lonlat & beyond, "out_of_range").when(~lonlat & ~crs.isin(*_MERCATOR), "unsupported_crs")
    d = parsed.select("boundary_id", "polygons", lonlat.alias("_lonlat"), error.alias("error"))
    d = d.withColumn("polygons", F.when(F.col("error").isNull(), F.when(
        F.col("_lonlat"), G.lonlat_to_mercator(F.col("polygons"))).otherwise(F.col("polygons"))))
    return G.with_bbox(d, "polygons").select("boundary_id", "polygons", "xmin", "ymin", "xmax", "ymax", "error")


def boundaries_to_metres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boundary shape in Web Mercator metres, to join it with layers stored so."""
    return to_metres(_shapes(spark, data_dir))


def boundary_problems(boundary_files: DataFrame) -> DataFrame:
    """``boundary_id, ok, problems`` for each uploaded document, by what uploads are asked to be.

    Problems, in this order: the error of :func:`read_boundaries`; 'open_ring', a ring of fewer than four points or one
    that doesn't end where it begins; 'not_lonlat', another coordinate system or points off the globe; 'no_state', no state is named.
    Naming a state is only recommended, so a document with that problem alone is ok. A
    document's first shape is judged.
    """
    rings = F.flatten("polygons")
    crs = F.lower(F.trim(F.col("crs")))
    off = (F.col("xmin") < -180) | (F.col("xmax") > 180) | (F.col("ymin") < -90) | (F.col("ymax") > 90)
    parsed = B.read_boundaries(boundary_files).select(
        "boundary_id", "error",
        F.when(F.exists(rings, lambda r: (F.size(r) < 4) | (F.get(r, F.lit(0)) != F.element_at(r, -1))), "open_ring").alias("_ring"),
        F.when(F.col("polygons").isNotNull() & (F.coalesce(~crs.isin(*_LONLAT), F.lit(False)) | off), "not_lonlat").alias("_place"))
    states = tagging.detect_boundary_state(boundary_files).select("boundary_id", "state")
    problems = F.array_compact(F.array("error", "_ring", "_place", F.when(F.col("state").isNull(), "no_state")))
    d = parsed.join(states, "boundary_id", "left").select("boundary_id", problems.alias("problems"))
    return d.select("boundary_id", (F.size(F.array_remove("problems", "no_state")) == 0).alias("ok"), "problems")


def validate_boundaries(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Check every upload before it is used; documents that are not ok are written to ``quarantine_dir`` with their problems."""
    files = _files(spark, data_dir)
    checked = storage.checkpointed(boundary_problems(files))
    (files.join(checked.where(~F.col("ok")).drop("ok"), "boundary_id")
     .write.parquet(quarantine_dir or storage.new_work_dir(spark, "quarantined_boundaries")))
    return checked


def property_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per boundary, the truthy property values of all features, raw and lower-cased."""
    return B.property_text(_files(spark, data_dir)).select("boundary_id", "raw_text", "text")


def state_from_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.state_from_properties(B.property_text(_files(spark, data_dir)))


def state_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.state_from_filename(_files(spark, data_dir))


def state_from_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.state_from_city(B.property_text(_files(spark, data_dir)))


def detect_boundary_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of every upload from its properties, else its file name, else a named city."""
    return tagging.detect_boundary_state(_files(spark, data_dir))


def detect_boundary_state_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of every upload by plain substring rules, with its centroid as last resort."""
    return tagging.detect_boundary_state_literal(_files(spark, data_dir))


def state_by_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """First rough state box holding each boundary's centroid (NULL without a shape)."""
    parsed = B.read_boundaries(_files(spark, data_dir))
    return tagging.state_by_centroid(parsed)


def states_intersecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each boundary, the lower-cased names of all states whose shape it touches."""
    return extracts.states_touching(spark, data_dir)


def boundary_state_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag boundaries whose state detected from text is not among the states they touch."""
    detected = detect_boundary_state(spark, data_dir).select("boundary_id", F.col("state").alias("detected"))
    touched = states_intersecting(spark, data_dir).select("boundary_id", F.col("states").alias("touched"))
    j = detected.join(touched, "boundary_id", "full")
    agrees = F.when(F.col("detected").isNull() | F.col("touched").isNull(), F.lit(None).cast("boolean")) \
        .otherwise(F.array_contains("touched", F.col("detected")))
    return j.select("boundary_id", "detected", "touched", agrees.alias("agrees"))
