"""Area extracts: measures and shapes of the areas that a boundary or a state selects.

Each public function here is a whole job over a folder of input tables and
returns a DataFrame; the building blocks take DataFrames so they can be reused
on any table of boundaries, layers and measures.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..functions import geometry as G
from ..operators import filters
from ..operators.spatial import DEFAULT_CELL_SIZE, intersecting_pairs
from ..sources import storage
from ..sources.boundaries import read_boundaries, read_features
from ..sources.geographies import (
    layer_shapes, layer_source, read_geographies, read_national_layer, read_partitioned, write_geographies,
)
from ..sources.tables import LAYERS, MEASURE_TABLES, read_layer, read_measures, read_table

TRACT_TABLE = MEASURE_TABLES["tract"][1]
EXTRACT_VARIABLES = ["total_pop", "black_pop"]


def boundary_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundaries with their first shape: boundary_id, polygons and bounding box.

    Unreadable documents keep a row with NULL shape, which matches nothing. They
    are not filtered out here on purpose: a filter on the derived shape would be
    pushed below the parsing and repeat it.
    """
    parsed = read_boundaries(read_table(spark, data_dir, "boundary_files"))
    return parsed.select("boundary_id", "polygons", "xmin", "ymin", "xmax", "ymax")


def areas_touching(boundaries: DataFrame, layer: DataFrame, level: str,
                   keep_wkt: bool = False, cell_size: float = DEFAULT_CELL_SIZE, measures: DataFrame | None = None) -> DataFrame:
    """(boundary_id, geo_id[, wkt][, measures]) for every layer row whose shape intersects a boundary.

    ``boundaries`` has boundary_id, polygons and bounding box; ``layer`` is a raw
    layer table of ``level``, or shapes that already carry ``wkt`` and their box
    (see :func:`layer_source`). Layer rows that are copies each give a row.
    """
    shapes = layer if "xmin" in layer.columns else layer_shapes(layer, level)
    return intersecting_pairs(
        boundaries, shapes, "boundary_id", "geo_id", "polygons", "wkt",
        right_keep=["wkt"] if keep_wkt else [], cell_size=cell_size, details=measures,
    )


def cleaned_tract_measures(spark: SparkSession, data_dir: str, variables: Sequence[str]) -> DataFrame:
    """geo_id plus the cleaned variables of the tract table, typed over the whole table."""
    m = read_measures(spark, data_dir, "tract")
    return C.clean_measures(m, variables, keep=("geo_id",))


def extract_measures(spark: SparkSession, data_dir: str, geographies: str | None = None, keep_wkt: bool = False) -> DataFrame:
    """Cleaned measures, and on request shapes, of every tract intersecting each boundary.

    One row per (boundary, intersecting layer row, measure row of that key);
    repeats on either side multiply.
    """
    return areas_touching(
        boundary_shapes(spark, data_dir), layer_source(spark, data_dir, "tract", geographies), "tract", keep_wkt=keep_wkt,
        measures=cleaned_tract_measures(spark, data_dir, ["black_pop", "total_pop"]))


def boundary_extract(spark: SparkSession, data_dir: str, geographies: str | None = None) -> DataFrame:
    """For every boundary, the cleaned black_pop and total_pop and shape of each tract it touches.

    ``geographies`` optionally names an ingested geography table (see
    read_geographies_job) whose stored boxes replace scanning the layer text.
    """
    rows = extract_measures(spark, data_dir, geographies, keep_wkt=True)
    return rows.select("boundary_id", "geo_id", "black_pop", "total_pop", F.col("wkt").alias("geometry_wkt"))


def filter_boundary(spark: SparkSession, data_dir: str, geographies: str | None = None) -> DataFrame:
    """For every boundary, the counties whose shape shares a point with it.

    County keys are unique in the layer, so each pair appears once without a
    distinct step.
    """
    pairs = areas_touching(boundary_shapes(spark, data_dir), layer_source(spark, data_dir, "county", geographies),
                           "county")
    return pairs.select("boundary_id", "geo_id")


def boundary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per boundary, how many distinct counties, tracts and ZCTAs it touches.

    The three layers go through one spatial join, keyed by level and area key.
    """
    parts = []
    for level in ("county", "tract", "zcta"):
        s = layer_shapes(read_layer(spark, data_dir, level), level)
        parts.append(s.select(F.lit(level).alias("level"), "geo_id", "wkt", "xmin", "ymin", "xmax", "ymax"))
    layers = parts[0].unionByName(parts[1]).unionByName(parts[2])
    layers = layers.withColumn("_key", F.concat_ws("|", "level", "geo_id"))
    pairs = intersecting_pairs(boundary_shapes(spark, data_dir), layers, "boundary_id", "_key", "polygons", "wkt", copies=False)
    counts = pairs.groupBy("boundary_id").agg(
        *[F.count_if(F.col("_key").startswith(f"{lv}|")).alias(name)
          for lv, name in (("county", "counties"), ("tract", "tracts"), ("zcta", "zctas"))]
    )
    parsed = read_boundaries(read_table(spark, data_dir, "boundary_files")).select("boundary_id", "error")
    return parsed.join(counts, "boundary_id", "left").select(
        "boundary_id",
        F.col("error").isNull().alias("readable"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("counties", "tracts", "zctas")],
    )


def states_touching(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each boundary, lower-cased names of every state it touches, ordered by FIPS code."""
    states = read_layer(spark, data_dir, "state").select("state_fips", F.lower("name").alias("state_name"))
    pairs = areas_touching(boundary_shapes(spark, data_dir), read_layer(spark, data_dir, "state"), "state")
    touched = (
        pairs.join(states, pairs["geo_id"] == states["state_fips"])
        .where(F.col("state_name").isNotNull() & (F.col("state_name") != ""))
        .groupBy("boundary_id")
        .agg(F.array_sort(F.collect_set(F.struct("state_fips", "state_name"))).alias("_s"))
        .select("boundary_id", F.array_distinct(F.transform("_s", lambda s: s["state_name"])).alias("states"))
    )
    parsed = read_boundaries(read_table(spark, data_dir, "boundary_files")).select("boundary_id", "error")
    return parsed.join(touched, "boundary_id", "left").select(
        "boundary_id",
        F.when(F.col("error").isNull(), F.coalesce("states", F.array().cast("array<string>"))).alias("states"),
    )


def area_populations(measures: DataFrame, tracts: DataFrame) -> DataFrame:
    """One row per area with what its measure rows add to the totals of a shape that touches it.

    Each measure row counts once for every copy of the area in the layer ``tracts``.
    """
    both = F.col("black_pop").isNotNull() & F.col("total_pop").isNotNull()
    sums = measures.groupBy("geo_id").agg(
        F.sum("total_pop").cast("double").alias("total"), F.sum("black_pop").cast("bigint").alias("black"),
        F.count("black_pop").alias("known"),
        F.sum(F.when(both, F.col("black_pop"))).alias("num"), F.sum(F.when(both, F.col("total_pop"))).alias("den"))
    copies = tracts.groupBy("geo_id").agg(F.count("wkt").alias("_copies"))
    return sums.join(copies, "geo_id").select(
        "geo_id", *[(F.col(c) * F.col("_copies")).alias(c) for c in ("total", "black", "known", "num", "den")])


def population_totals(spark: SparkSession, data_dir: str, shapes: DataFrame, shape_key: str, *keys: str) -> DataFrame:
    """Per ``keys`` of ``shapes``: touched areas, total and black population, its average, and its share where both are known.

    Measures are summed per area before the spatial join. It then finds each shape and area once, so pairs are added up in the
    tasks that find them, and only each task's sums are shuffled.
    """
    tracts = layer_source(spark, data_dir, "tract")
    areas = area_populations(cleaned_tract_measures(spark, data_dir, EXTRACT_VARIABLES), tracts)
    rows = intersecting_pairs(shapes, tracts, shape_key, "geo_id", "polygons", "wkt", left_keep=keys, copies=False, details=areas)
    agg = rows.groupBy(*keys).agg(
        F.count("geo_id").alias("n_areas"),
        F.sum("total").alias("total_pop_sum"),
        F.sum("black").alias("black_pop_sum"),
        F.try_divide(F.sum("black").cast("double"), F.sum("known")).alias("black_pop_avg"),
        F.sum("num").alias("_num"),
        F.sum("den").alias("_den"),
    )
    share = F.when(F.col("_den").isNotNull() & (F.col("_den") != 0), F.lit(100.0) * F.col("_num") / F.col("_den"))
    return agg.select(*keys, "n_areas", "total_pop_sum", "black_pop_sum", "black_pop_avg",
                      share.cast("double").alias("black_share_pct"))


def boundary_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per boundary, totals, averages and the black share of population over touching tracts."""
    return population_totals(spark, data_dir, boundary_shapes(spark, data_dir), "boundary_id", "boundary_id")


def feature_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population of every feature of an uploaded document, such as each district of a city, over the tracts it touches.

    Features are keyed by document and place. One that touches no tract with measures keeps its row, with no areas.
    """
    key = ["boundary_id", "feature_pos"]
    features = storage.saved(read_features(read_table(spark, data_dir, "boundary_files")), "features")
    shapes = features.where("polygons IS NOT NULL").withColumn("_feature", F.concat_ws("|", "feature_pos", "boundary_id"))
    totals = population_totals(spark, data_dir, shapes, "_feature", *key)
    return features.join(totals, key, "left").select(
        *key, "name", "geom_type", F.coalesce("n_areas", F.lit(0)).alias("n_areas"),
        "total_pop_sum", "black_pop_sum", "black_share_pct")


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per boundary request, the extract's feature count (0 when empty), sources and variables."""
    counts = extract_measures(spark, data_dir).groupBy("boundary_id").agg(F.count(F.lit(1)).alias("_n"))
    reqs = read_table(spark, data_dir, "boundary_files").select("boundary_id")
    return reqs.join(counts, "boundary_id", "left").select(
        "boundary_id",
        F.lit("tract").alias("geo_level"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("feature_count"),
        F.array(F.lit(TRACT_TABLE), F.lit("tract_layer")).alias("sources"),
        F.array(*[F.lit(v) for v in EXTRACT_VARIABLES]).alias("variables"),
    )


def write_collections(features: DataFrame, requests: DataFrame, key: str, metadata: Callable[[Column], Column],
                      out_dir: str) -> DataFrame:
    """Write one GeoJSON FeatureCollection per row of ``requests``; returns its rows with ``feature_count`` and ``path``.

    ``features`` has ``key`` and ``feature``, a Feature's text; requests without features get an empty collection.
    ``metadata`` makes the struct of the collection's metadata member from the column that counts its features.

    A collection is the text of the files in the folder ``path``, in the order of their names (see
    :func:`collection_parts`): a header, one Feature a line and a footer. Lines are dealt to tasks by ranges, so a large collection is
    written by several tasks, as that many files, and none is gathered in one place.
    """
    if storage.list_dirs(features.sparkSession, out_dir):
        raise FileExistsError(f"{out_dir} already holds folders; collections go to a new or empty one")
    rows = storage.saved(features.select(key, F.monotonically_increasing_id().alias("_id"), "feature"), "features")
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("feature_count"), F.min("_id").alias("_first"))
    folder = F.concat(F.lit(f"{out_dir.rstrip('/')}/{key}="), F.col(key).cast("string"))
    heads = requests.join(counts.drop("_first"), key, "left").withColumn("feature_count", F.coalesce("feature_count", F.lit(0)))
    heads = storage.saved(heads.withColumn("path", folder), "collections")

    def line(df: DataFrame, part: int, number: Column, text: Column) -> DataFrame:
        return df.select(key, F.lit(part).alias("_part"), number.alias("_id"), text.alias("value"))

    header = F.concat(F.lit('{"type": "FeatureCollection", "metadata": '),
                      F.to_json(metadata(F.col("feature_count")), {"ignoreNullFields": "false"}), F.lit(', "features": ['))
    comma = F.when(F.col("_id") != F.col("_first"), ",").otherwise("")
    lines = (line(heads, 0, F.lit(0).cast("long"), header)
             .unionByName(line(rows.join(counts, key), 1, F.col("_id"), F.concat(comma, "feature")))
             .unionByName(line(heads, 2, F.lit(0).cast("long"), F.lit("]}"))))
    order = [key, "_part", "_id"]
    (lines.repartitionByRange(*order).sortWithinPartitions(*order).select(key, "value")
     .write.mode("append").partitionBy(key).text(out_dir))
    return heads


def collection_parts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``folder, parts``: the files of each collection below ``out_dir``, in reading order, with their sizes."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(out_dir).select("path", "length")
    part = F.struct(F.col("path").alias("file"), F.col("length").alias("bytes"))
    return files.groupBy(F.regexp_replace("path", "/[^/]*$", "").alias("folder")).agg(
        F.sort_array(F.collect_list(part)).alias("parts"))


def feature_text(geometry: Column, properties: Column) -> Column:
    """A GeoJSON Feature from the texts of its geometry (NULL: none) and its properties object."""
    return F.concat(F.lit('{"type": "Feature", "geometry": '), F.coalesce(geometry, F.lit("null")),
                    F.lit(', "properties": '), properties, F.lit("}"))


def write_geojson(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each readable boundary's tract extract as a GeoJSON FeatureCollection."""
    out_dir = out_dir or storage.new_work_dir(spark, "geojson")
    properties = F.to_json(F.struct("geo_id", *EXTRACT_VARIABLES), {"ignoreNullFields": "false"})
    shape = G.polygons_to_geojson(G.wkt_to_polygons(F.col("geometry_wkt")))
    features = boundary_extract(spark, data_dir).select("boundary_id", feature_text(shape, properties).alias("feature"))
    parsed = read_boundaries(read_table(spark, data_dir, "boundary_files"))
    requests = parsed.where(F.col("error").isNull()).select("boundary_id")

    def metadata(count: Column) -> Column:
        return F.struct(count.alias("feature_count"), F.array(F.lit(TRACT_TABLE), F.lit("tract_layer")).alias("sources"),
                        F.array(*map(F.lit, EXTRACT_VARIABLES)).alias("variables"))

    return write_collections(features, requests, "boundary_id", metadata, out_dir)


def attach_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tract measures joined to their shapes on geo_id; unmatched rows drop, repeats multiply."""
    m = read_measures(spark, data_dir, "tract").select("geo_id", "total_pop")
    layer = read_layer(spark, data_dir, "tract").select("geo_id", "tract_name", "tract_geom")
    return m.join(layer, "geo_id").select("geo_id", "total_pop", "tract_name", "tract_geom")


def measures_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tract measure rows whose key is a key of the tract layer (semi join)."""
    m = read_measures(spark, data_dir, "tract").select("geo_id", "total_pop")
    areas = read_layer(spark, data_dir, "tract").select("geo_id")
    return filters.in_areas(m, areas)


def state_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-only requests: California's counties and Georgia's ZCTAs with cleaned measures and shapes."""
    out = None
    for level, state in (("county", "California"), ("zcta", "georgia")):
        m = read_measures(spark, data_dir, level)
        sel = filters.state_areas(m, level, state)
        cleaned = C.clean_measures(sel, ["total_pop", "median_income"], integer={}, keep=("geo_id",))
        _, key, _, geom = LAYERS[level]
        layer = read_layer(spark, data_dir, level).select(F.col(key).alias("geo_id"), F.col(geom).alias("geometry_wkt"))
        part = cleaned.join(layer, "geo_id").select(
            F.lit(level).alias("level"), "geo_id", "total_pop", "median_income", "geometry_wkt")
        out = part if out is None else out.unionByName(part)
    return out


def national_tracts(spark: SparkSession, data_dir: str, state_fips: str = "06", out_dir: str | None = None) -> DataFrame:
    """Write the national tract layer partitioned by state, then read one state by pruning."""
    out_dir = out_dir or storage.new_work_dir(spark, "national_tracts")
    layer = read_layer(spark, data_dir, "tract").select(
        "geo_id", F.substring("geo_id", 1, 2).alias("state_fips"), "tract_geom")
    (layer.repartitionByRange("state_fips", "geo_id")
     .write.partitionBy("state_fips").parquet(out_dir))
    return read_national_layer(spark, out_dir, state_fips).select("geo_id", "state_fips", "tract_geom")


def read_geographies_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the county, tract and ZCTA layers into one geography table written by level and state."""
    out_dir = out_dir or storage.new_work_dir(spark, "geographies")
    write_geographies(read_geographies(spark, data_dir), out_dir)
    return read_partitioned(spark, out_dir).select(
        "level", "geo_id", "state_fips", "wkt", "polygons", "xmin", "ymin", "xmax", "ymax")


# Reference SQL (DuckDB, tables registered as views under their names).
ATTACH_GEOMETRY_SQL = """
SELECT m.geo_id, m.total_pop, l.tract_name, l.tract_geom
FROM tract_measures m JOIN tract_layer l ON m.geo_id = l.geo_id
"""

MEASURES_IN_AREAS_SQL = """
SELECT geo_id, total_pop FROM tract_measures WHERE geo_id IN (SELECT geo_id FROM tract_layer)
"""

