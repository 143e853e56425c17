"""From plain-English questions to data extracts.

A question is answered in stages, each a column or a join on a question table:
its latest recorded model replies are parsed (intent and variable selection),
the intent's geographic level routes it to a measure table, the proposed
variables are checked against the catalog, its state is resolved from its text,
boundary or intent, and the chosen areas' cleaned measures come back as long
rows ``(question_id, table_name, geo_id, variable, value)``. Long rows let every
question choose its own columns while all questions run in one job.

Where no recorded reply exists, :func:`label_intents` and
:func:`choose_variables` stand in for the model with keyword rules.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..functions import geometry as G
from ..functions import text as T
from ..functions.replies import INTENT_FIELDS, default_intent, parse_replies
from ..operators import gazetteer as gz
from ..operators import tagging
from ..operators.spatial import intersecting_pairs
from ..sources import boundaries as B
from ..sources import storage
from ..sources.geographies import layer_shapes
from ..sources.tables import LAYERS, MEASURE_TABLES, read_layer, read_measures, read_table
from . import extracts

# Measure table by intent level; any other level (or none) means the state table.
LEVEL_TABLES = {"county": "county_2020_5yr", "zcta": "zcta_2020_5yr", "tract": "censustract_2020_5yr"}
STATE_TABLE = "state_2021_1yr"
TABLE_LEVELS = {name: lv for lv, (_, name) in MEASURE_TABLES.items()}

TOGETHER = 256      # questions about one boundary that travel with its shape
SPREAD = 16         # pieces of a level's measure rows for questions about all of them

WHITE_ONLY = r"(?U)^\s*$"


# ---------------------------------------------------------------------------
# Questions and replies
# ---------------------------------------------------------------------------

def first_deliveries(questions: DataFrame) -> DataFrame:
    """One row per question_id: its earliest-asked delivery and how often it was delivered.

    Ties on asked_at go to the smallest query, then boundary_id, NULLs first.
    """
    first = F.min(F.struct("asked_at", "query", "boundary_id"))
    return questions.groupBy("question_id").agg(
        first.alias("_f"), F.count(F.lit(1)).alias("deliveries")
    ).select("question_id", F.col("_f.asked_at").alias("first_asked_at"), "deliveries",
             F.col("_f.query").alias("query"), F.col("_f.boundary_id").alias("boundary_id"))


def micros(df: DataFrame, name: str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP or TIMESTAMP_NTZ column, with no
    time-zone conversion (so ordering is exact for wall-clock times too)."""
    from pyspark.sql.types import TimestampNTZType

    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)")
    return F.unix_micros(F.col(name))


def latest_replies(replies: DataFrame) -> DataFrame:
    """One reply per (question_id, stage): highest attempt, then latest replied_at,
    then the smallest reply text."""
    best = F.min(F.struct((-F.col("attempt")).alias("a"), (-micros(replies, "replied_at")).alias("t"),
                          F.col("reply").alias("r"), F.col("attempt").alias("attempt"),
                          F.col("replied_at").alias("replied_at")))
    return replies.groupBy("question_id", "stage").agg(best.alias("_b")).select(
        "question_id", "stage", "_b.attempt", "_b.replied_at", F.col("_b.r").alias("reply"))


def parsed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_replies(latest_replies(read_table(spark, data_dir, "model_replies")))


def table_for_level(level: Column) -> Column:
    out = None
    for lv, name in LEVEL_TABLES.items():
        out = F.when(level == lv, name) if out is None else out.when(level == lv, name)
    return out.otherwise(STATE_TABLE)


def level_of_table(table_name: Column) -> Column:
    out = None
    for name, lv in TABLE_LEVELS.items():
        out = F.when(table_name == name, lv) if out is None else out.when(table_name == name, lv)
    return out


def routes(question_ids: DataFrame, parsed: DataFrame) -> DataFrame:
    """question_id -> level and table_name from the latest intent reply.

    A missing intent, an unparsable reply or a missing geo_level key mean
    'county'; a JSON null or any other value means the state table.
    """
    intent = parsed.where(F.col("stage") == "intent").select("question_id", "parse_status", "geo_level", "geo_level_given")
    j = question_ids.join(intent, "question_id", "left")
    level = F.when(F.col("parse_status").isNull() | (F.col("parse_status") != "ok"), F.lit("county")) \
        .when(~F.col("geo_level_given"), F.lit("county")).otherwise(F.col("geo_level"))
    return j.select("question_id", level.alias("level"), table_for_level(level).alias("table_name"))


def route_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's measure table from the geographic level in its latest intent reply."""
    qids = read_table(spark, data_dir, "questions").select("question_id").distinct()
    return routes(qids, parsed_latest(spark, data_dir)).select("question_id", "table_name")


def table_columns(info: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """table_name -> its columns except geo_id, in ordinal order (one array per table)."""
    d = info.where(F.col("column_name") != "geo_id")
    if tables is not None:
        d = d.where(F.col("table_name").isin(*tables))
    return d.groupBy("table_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ordinal_position", "column_name"))),
                    lambda s: s["column_name"]).alias("columns"))


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def check_variables(selection: DataFrame, routed: DataFrame, columns: DataFrame) -> DataFrame:
    """Validate proposed variables against the routed table's columns, with fallbacks.

    ``selection``: question_id, parse_status, selected_variables.
    ``routed``: question_id, table_name. ``columns``: table_name, columns (a
    handful of routed tables, so it is broadcast).
    """
    j = selection.join(routed, "question_id", "left").join(F.broadcast(columns), "table_name", "left")
    cut = F.transform(F.coalesce("selected_variables", F.array().cast("array<string>")),
                      lambda p: _trim(F.substring_index(p, ":", 1)))
    cols = F.coalesce("columns", F.array().cast("array<string>"))
    j = j.withColumn("_cut", cut).withColumn("_cols", cols)
    matched = F.filter("_cut", lambda x: F.array_contains(F.col("_cols"), x))
    rejected = F.filter("_cut", lambda x: ~F.array_contains(F.col("_cols"), x))
    ok = F.col("parse_status") == "ok"
    fallback = F.when(~ok, "first_10").when(F.size(matched) == 0, "first_5").otherwise("none")
    variables = F.when(~ok, F.slice("_cols", 1, 10)).when(F.size(matched) == 0, F.slice("_cols", 1, 5)) \
        .otherwise(matched)
    return j.select("question_id", "table_name", variables.alias("variables"),
                    F.when(~ok, F.array().cast("array<string>")).otherwise(rejected).alias("rejected"),
                    fallback.alias("fallback"))


def validate_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the variables a selection reply proposes that exist in the routed table."""
    parsed = parsed_latest(spark, data_dir)
    selection = parsed.where(F.col("stage") == "selection").select(
        "question_id", "parse_status", "selected_variables")
    routed = routes(selection.select("question_id"), parsed).select("question_id", "table_name")
    cols = table_columns(read_table(spark, data_dir, "info_columns"), list(TABLE_LEVELS))
    return check_variables(selection, routed, cols)


def validate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per question with its delivery count and a status: 'empty',
    'unknown_boundary', 'unreadable_boundary' or 'ok'."""
    q = first_deliveries(read_table(spark, data_dir, "questions"))
    parsed = B.read_boundaries(read_table(spark, data_dir, "boundary_files")).select(
        "boundary_id", F.lit(True).alias("_known"), F.col("error").alias("_err"))
    j = q.join(parsed, "boundary_id", "left")
    status = (
        F.when(F.col("query").isNull() | F.col("query").rlike(WHITE_ONLY), "empty")
        .when(F.col("boundary_id").isNotNull() & F.col("_known").isNull(), "unknown_boundary")
        .when(F.col("boundary_id").isNotNull() & F.col("_err").isNotNull(), "unreadable_boundary")
        .otherwise("ok")
    )
    return j.select("question_id", "first_asked_at", "deliveries", "query", "boundary_id", status.alias("status"))


def quarantined_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions that are not answered, with the reason."""
    return validate_questions(spark, data_dir).where(F.col("status") != "ok")


# ---------------------------------------------------------------------------
# States
# ---------------------------------------------------------------------------

_STATE_NAMES = [s for s, _ in gz.STATE_FIPS]


def resolve_states(qs: DataFrame, boundary_states: DataFrame, parsed: DataFrame) -> DataFrame:
    """A question's state from its text, else its boundary, else its intent reply; with the method.

    ``qs``: question_id, query, boundary_id. ``boundary_states``: boundary_id,
    state (detect_boundary_state). ``parsed``: parsed latest replies.
    """
    text_state = tagging.state_from_question_text(F.col("query"))
    intent = parsed.where(F.col("stage") == "intent").select(
        "question_id", F.try_element_at(F.col("state"), F.lit(1)).alias("_is"))
    j = qs.withColumn("_ts", text_state) \
        .join(boundary_states.select("boundary_id", F.col("state").alias("_bs")), "boundary_id", "left") \
        .join(intent, "question_id", "left")
    is_known = F.col("_is").isin(*_STATE_NAMES)
    state = F.coalesce(F.col("_ts"), F.col("_bs"), F.when(is_known, F.col("_is")))
    method = (F.when(F.col("_ts").isNotNull(), "text").when(F.col("_bs").isNotNull(), "boundary")
              .when(is_known, "intent"))
    return j.select("question_id", "query", "boundary_id", state.alias("state"), method.alias("method"))


def resolve_question_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (question_id, query, boundary_id) with its resolved state and method."""
    qs = read_table(spark, data_dir, "questions").select("question_id", "query", "boundary_id").distinct()
    bstates = tagging.detect_boundary_state(read_table(spark, data_dir, "boundary_files"))
    return resolve_states(qs, bstates, parsed_latest(spark, data_dir))


# ---------------------------------------------------------------------------
# Answering
# ---------------------------------------------------------------------------

def _cleaned_long_source(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    """geo_id and a map variable -> cleaned DOUBLE value of one measure table."""
    m = read_measures(spark, data_dir, level)
    types = {f.name: f.dataType for f in m.schema.fields}
    names = [c for c in m.columns if c != "geo_id"]
    vals = F.expr("map(" + ", ".join(f"'{c}', {C.clean_sql(c, types[c])}" for c in names) + ")")
    return m.select("geo_id", vals.alias("_vals"))


def _prefix_ranges(ranges: list[tuple[str, str]]) -> list[tuple[str, str, str]]:
    """Cut inclusive text ranges of 5-digit codes into (3-char prefix, lo, hi) pieces,
    so a range filter becomes an equi-join on the prefix plus a ``between``."""
    out = []
    for lo, hi in ranges:
        a, b = int(lo[:3]), int(hi[:3])
        for p in range(a, b + 1):
            ps = f"{p:03d}"
            out.append((ps, max(lo, ps + "00"), min(hi, ps + "99")))
    return out


def _state_keys_table(spark: SparkSession) -> DataFrame:
    """Per gazetteer state: the key prefix filters for each level.

    fips (2 characters) for state, county and tract keys; (prefix3, lo, hi)
    pieces of its ZIP ranges for ZCTA keys. A fixed table of a few hundred rows.
    """
    fips = dict(gz.STATE_FIPS) | {"district of columbia": "11"}      # its key in the layers; the gazetteer lacks it
    zips = dict(gz.STATE_ZIP_RANGES)
    rows = []
    for name in set(fips) | set(zips):
        pieces = _prefix_ranges(gz.zip_entries(zips[name])) if name in zips else []
        rows.append((name, fips.get(name), [{"p": p, "lo": lo, "hi": hi} for p, lo, hi in pieces]))
    return spark.createDataFrame(rows, "state string, fips string, zips array<struct<p:string,lo:string,hi:string>>")


def _all_layer_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every layer's key, WKT and bounding box in one table keyed by ``level|geo_id``."""
    parts = []
    for level in ("state", "county", "tract", "zcta"):
        s = layer_shapes(read_layer(spark, data_dir, level), level)
        parts.append(s.select(F.lit(level).alias("level"), "geo_id", "wkt", "xmin", "ymin", "xmax", "ymax"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("_key", F.concat_ws("|", "level", "geo_id"))


def area_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``level, geo_id, wkt``: the shape of every area, once."""
    return functools.reduce(DataFrame.unionByName, (
        read_layer(spark, data_dir, level).select(F.lit(level).alias("level"), F.col(key).alias("geo_id"), F.col(geom).alias("wkt"))
        .dropDuplicates(["geo_id"]) for level, (_, key, _, geom) in LAYERS.items()))


def _all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [_cleaned_long_source(spark, data_dir, lv).withColumn("level", F.lit(lv))
             for lv in ("state", "county", "tract", "zcta")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def area_sets(plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Questions that choose the same areas, as one: a plan with a row for each set of areas, and ``question_id, _set`` for all.

    A set has the smallest question_id of its questions, and each variable that any of them chose, once. What is computed
    from a set's measures is thus computed once, however many questions ask about it.
    """
    where = F.to_json(F.struct("level", "table_name", "boundary_id", F.when(F.col("boundary_id").isNull(), F.col("state")).alias("state")))
    plan = plan.withColumn("_where", where)
    sets = storage.checkpointed(plan.groupBy("_where", "level", "table_name").agg(
        F.min("question_id").alias("question_id"), F.min("boundary_id").alias("boundary_id"), F.min("state").alias("state"),
        F.array_distinct(F.flatten(F.collect_set("variables"))).alias("variables")))
    members = plan.select("question_id", "_where").join(sets.select("_where", F.col("question_id").alias("_set")), "_where")
    return sets.drop("_where"), members.drop("_where")


def chosen_measures(spark: SparkSession, data_dir: str, plan: DataFrame, mark_first: bool = False,
                    values: bool = True, shapes: bool = False) -> DataFrame:
    """The measure rows that planned questions choose, all levels in one pass: question_id, level, table_name,
    variables, geo_id and ``_vals``, a map from each column of the row to its cleaned value.

    ``plan``: question_id, level, table_name, variables, boundary_id (readable
    boundary or NULL), state (or NULL). Areas: the boundary's intersecting
    layer keys when there is a boundary; else the state's keys (FIPS prefix, or
    ZIP ranges for ZCTAs); else every key of the level. Repeated measure rows
    repeat. With ``mark_first``, ``_first`` is true for one of the measure rows of each area. Without ``values`` there is no ``_vals``.
    With ``shapes``, ``wkt`` is the area's shape, or NULL. It joins the measures before questions do, so it is shuffled once per
    area and not once per answer.

    Many questions share a boundary. They travel with its shape, and measures with their area's, so that the spatial
    join finds a question's rows where they are: these are never shuffled. State filters are
    equi-joins on the key prefix (two characters, or three for ZIP pieces), so
    no filter becomes a nested-loop join.
    """
    plan = plan.where(F.col("level").isNotNull())
    states = _state_keys_table(spark)
    plan = plan.join(F.broadcast(states), "state", "left")
    m = _all_measures(spark, data_dir)
    if mark_first:
        m = m.withColumn("_first", F.row_number().over(Window.partitionBy("level", "geo_id").orderBy("level")) == 1)
    cols = ["question_id", "table_name", "variables"]
    given = ["geo_id", *(["_vals"] if values else []), *(["_first"] if mark_first else [])]
    shape = ["wkt"] if shapes else []

    # 1) boundary questions: each used boundary meets only the layers of the
    #    levels its questions ask for (the level joins together with the grid cell)
    qb = plan.where(F.col("boundary_id").isNotNull()).select(*cols, "level", "boundary_id")
    number = F.row_number().over(Window.partitionBy("boundary_id", "level").orderBy("question_id"))
    asked = qb.withColumn("_part", F.floor(number / TOGETHER)).groupBy("boundary_id", "level", "_part").agg(
        F.collect_list(F.struct(*cols)).alias("_asked"))
    boundaries = B.read_boundaries(read_table(spark, data_dir, "boundary_files")).select(
        "boundary_id", "polygons", "xmin", "ymin", "xmax", "ymax").join(asked, "boundary_id")
    boundaries = boundaries.withColumn("_bkey", F.concat_ws("|", "level", "_part", "boundary_id"))
    by_boundary = intersecting_pairs(
        boundaries, _all_layer_shapes(spark, data_dir), "_bkey", "_key", "polygons", "wkt", left_keep=["level", "_asked"],
        right_keep=shape, match_on="level", copies=False, details=m.select(F.concat_ws("|", "level", "geo_id").alias("_key"), *given))
    by_boundary = by_boundary.select("level", *given, *shape, F.inline("_asked"))
    if shapes:
        m = m.join(area_shapes(spark, data_dir), ["level", "geo_id"], "left")

    # 2) state questions: FIPS prefix for state, county and tract keys; ZIP pieces for ZCTAs
    qs = plan.where(F.col("boundary_id").isNull() & F.col("state").isNotNull())
    qf = qs.where((F.col("level") != "zcta") & F.col("fips").isNotNull()).select(
        *cols, "level", F.col("fips").alias("_p2"))
    by_fips = m.where(F.col("level") != "zcta").withColumn("_p2", F.substring("geo_id", 1, 2)) \
        .join(qf, ["level", "_p2"]).drop("_p2")
    qz = qs.where(F.col("level") == "zcta").select(*cols, F.explode("zips").alias("z")).select(
        *cols, F.col("z.p").alias("_p3"), F.col("z.lo").alias("_lo"), F.col("z.hi").alias("_hi"))
    by_zip = m.where(F.col("level") == "zcta").withColumn("_p3", F.substring("geo_id", 1, 3)) \
        .join(qz, "_p3").where(F.col("geo_id").between(F.col("_lo"), F.col("_hi"))) \
        .drop("_p3", "_lo", "_hi")

    # 3) no boundary and no state: every key of the level. There are four levels, so rows are dealt to SPREAD
    #    pieces, and questions go to each.
    qa = plan.where(F.col("boundary_id").isNull() & F.col("state").isNull()).select(
        *cols, "level", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_piece"))
    every = m.withColumn("_piece", F.pmod(F.hash("geo_id"), F.lit(SPREAD))).join(qa, ["level", "_piece"])

    kept = ["question_id", "level", "table_name", "variables", *given, *shape]
    return (by_boundary.select(*kept).unionByName(by_fips.select(*kept))
            .unionByName(by_zip.select(*kept)).unionByName(every.select(*kept)))


def answer_long(spark: SparkSession, data_dir: str, plan: DataFrame, shapes: bool = False) -> DataFrame:
    """One row per chosen measure row and variable of its question, with the cleaned value as DOUBLE.

    With ``shapes``, ``geometry_wkt`` is the area's shape for map output, NULL where it has none.
    """
    shape = [F.col("wkt").alias("geometry_wkt")] if shapes else []
    answer = F.transform("variables", lambda v: F.struct(v.alias("variable"), F.try_element_at("_vals", v).alias("value")))
    return chosen_measures(spark, data_dir, plan, shapes=shapes).select(
        "question_id", "table_name", "geo_id", F.inline(answer), *shape)


def plan_questions(spark: SparkSession, data_dir: str, q: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per question: level, table, variables, readable boundary and state.

    ``q``: question_id, query, boundary_id (one row per question).
    ``parsed``: parsed latest replies (one per question and stage).
    """
    routed = routes(q.select("question_id"), parsed)
    cols = table_columns(read_table(spark, data_dir, "info_columns"), list(TABLE_LEVELS))
    selection = parsed.where(F.col("stage") == "selection").select("question_id", "parse_status", "selected_variables")
    checked = check_variables(selection, routed.select("question_id", "table_name"), cols)
    files = read_table(spark, data_dir, "boundary_files")
    readable = B.read_boundaries(files).select("boundary_id", F.col("error").isNull().alias("_readable"))
    bstates = tagging.detect_boundary_state(files)
    st = resolve_states(q.select("question_id", "query", "boundary_id"), bstates, parsed)
    plan = (q.select("question_id", "boundary_id").join(routed, "question_id", "left")
            .join(checked.select("question_id", "variables"), "question_id", "left")
            .join(F.broadcast(cols), "table_name", "left")
            .join(readable, "boundary_id", "left")
            .join(st.select("question_id", "state"), "question_id", "left"))
    variables = F.coalesce(F.col("variables"), F.slice(F.coalesce("columns", F.array().cast("array<string>")), 1, 10))
    return plan.select(
        "question_id", level_of_table(F.col("table_name")).alias("level"), "table_name", variables.alias("variables"),
        F.when(F.col("_readable"), F.col("boundary_id")).alias("boundary_id"), "state")


def recorded_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan of every question (earliest delivery) from its latest recorded replies."""
    q = first_deliveries(read_table(spark, data_dir, "questions"))
    return plan_questions(spark, data_dir, q, parsed_latest(spark, data_dir))


def answer_recorded_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every question end to end from its recorded model replies, as long measure rows.

    The per-question plan (one row per question) is read by three branches of
    the answer, so it is checkpointed once instead of being recomputed.
    """
    return answer_long(spark, data_dir, storage.checkpointed(recorded_plan(spark, data_dir)))


def latest_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_latest(spark, data_dir).where(F.col("stage") == "intent").select("question_id", *INTENT_FIELDS)


def answer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's variables, aggregated over its areas as its latest intent asks: 'sum', 'average' or 'percentage'.

    A percentage is the variable's sum over that of total_pop, both from the measure rows that have the two. Questions that
    ask for no aggregation give no rows. Values are summed once per set of areas and before the shuffle, so areas are never gathered.
    """
    asked = latest_intents(spark, data_dir).select("question_id", "aggregation").where(
        F.col("aggregation").isin("sum", "average", "percentage"))
    plan = storage.checkpointed(recorded_plan(spark, data_dir).join(asked, "question_id", "left_semi"))
    sets, members = area_sets(plan)
    rows = chosen_measures(spark, data_dir, sets, mark_first=True).select(
        F.col("question_id").alias("_set"), "_first", F.explode("variables").alias("variable"), "_vals")
    value, total = F.try_element_at("_vals", F.col("variable")), F.try_element_at("_vals", F.lit("total_pop"))
    rows = rows.select("_set", "variable", "_first", value.alias("value"), total.alias("total"))
    both = F.col("value").isNotNull() & F.col("total").isNotNull()
    sums = rows.groupBy("_set", "variable").agg(
        F.count_if("_first").alias("areas"), F.sum("value").alias("sum"), F.avg("value").alias("average"),
        F.sum(F.when(both, F.col("value"))).alias("part"), F.sum(F.when(both, F.col("total"))).alias("whole"))
    result = (F.when(F.col("aggregation") == "sum", F.col("sum")).when(F.col("aggregation") == "average", F.col("average"))
              .when(F.col("whole") != 0, 100 * F.col("part") / F.col("whole")))
    chosen = plan.select("question_id", F.explode(F.array_distinct("variables")).alias("variable")).join(members, "question_id")
    return chosen.join(sums, ["_set", "variable"]).join(asked, "question_id").select(
        "question_id", "variable", "aggregation", "areas", result.alias("value"))


def write_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every question's answer as a GeoJSON FeatureCollection, see :func:`extracts.write_collections`.

    A Feature is a chosen measure row with its area's shape; rows whose area has no layer row are left out. The
    metadata say what was asked and chosen.
    """
    out_dir = out_dir or storage.new_work_dir(spark, "answers")
    plan = storage.checkpointed(recorded_plan(spark, data_dir))
    rows = chosen_measures(spark, data_dir, plan)
    layers = functools.reduce(DataFrame.unionByName, (
        read_layer(spark, data_dir, level).select(F.lit(level).alias("level"), F.col(key).alias("geo_id"), F.col(geom).alias("wkt"))
        for level, (_, key, _, geom) in LAYERS.items()))
    shapes = layers.select("level", "geo_id", G.polygons_to_geojson(G.wkt_to_polygons(F.col("wkt"))).alias("shape"))
    shapes = G.computed_once(shapes, shapes.columns)
    names = F.array_distinct("variables")
    values = F.to_json(F.map_from_arrays(names, F.transform(names, lambda v: F.try_element_at("_vals", v))), {"ignoreNullFields": "false"})
    key = F.to_json(F.struct("geo_id"))     # {"geo_id":"..."}; the variables follow inside the same braces
    properties = F.when(F.size(names) == 0, key).otherwise(
        F.concat(F.substring(key, F.lit(1), F.length(key) - 1), F.lit(","), F.substring(values, F.lit(2), F.length(values))))
    features = rows.join(shapes, ["level", "geo_id"]).select(
        "question_id", extracts.feature_text(F.col("shape"), properties).alias("feature"))
    asked = first_deliveries(read_table(spark, data_dir, "questions")).select(
        "question_id", "query", F.col("boundary_id").alias("custom_boundary"))
    requests = plan.select("question_id", "table_name", "level", F.array_distinct("variables").alias("variables")).join(
        asked, "question_id")

    def metadata(count: Column) -> Column:
        return F.struct(F.lit("US Census Bureau ACS").alias("source"), count.alias("features_count"),
                        F.col("variables").alias("selected_variables"), F.col("level").alias("geo_level"), "query", "custom_boundary")

    return extracts.write_collections(features, requests, "question_id", metadata, out_dir).select(
        "question_id", "table_name", "variables", "feature_count", "path")


def selection_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a model needs to choose a question's variables: the question, its intent, its routed table and all of its columns."""
    asked = first_deliveries(read_table(spark, data_dir, "questions")).select("question_id", "query")
    return requests_for(asked, parsed_latest(spark, data_dir), read_table(spark, data_dir, "info_columns"))


def requests_for(questions: DataFrame, parsed: DataFrame, info: DataFrame) -> DataFrame:
    """``questions`` (question_id, query) with the parsed intents' fields, table_name and that table's ``columns``.

    Questions without an intent reply get the default intent. Only the few tables that questions go to are read from the catalog.
    """
    routed = routes(questions.select("question_id"), parsed).select("question_id", "table_name")
    intents = parsed.where(F.col("stage") == "intent").select("question_id", "parse_status", *INTENT_FIELDS)
    fields = [F.when(F.col("parse_status").isNull(), default).otherwise(F.col(name)).alias(name)
              for name, default in default_intent().items()]
    column = F.struct("ordinal_position", F.col("column_name").alias("name"), "data_type")
    columns = (info.where(F.col("table_name").isin(*TABLE_LEVELS) & (F.col("column_name") != "geo_id")).groupBy("table_name")
               .agg(F.transform(F.array_sort(F.collect_list(column)), lambda c: F.struct(c["name"], c["data_type"])).alias("columns")))
    none = F.array().cast("array<struct<name:string,data_type:string>>")
    return (questions.join(routed, "question_id").join(intents, "question_id", "left").join(columns, "table_name", "left")
            .select("question_id", "query", "table_name", *fields, F.coalesce("columns", none).alias("columns")))


def question_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question, the status of each step: validation, routing, variables and area count."""
    v = validate_questions(spark, data_dir).select("question_id", "status")
    plan = storage.checkpointed(recorded_plan(spark, data_dir))
    sets, members = area_sets(plan)
    counts = chosen_measures(spark, data_dir, sets, values=False).groupBy(F.col("question_id").alias("_set")).agg(F.count(F.lit(1)).alias("_rows"))
    rows = (members.join(counts, "_set").join(plan.select("question_id", F.size("variables").alias("_each")), "question_id")
            .where("_each > 0").select("question_id", (F.col("_rows") * F.col("_each")).alias("answer_rows")))
    j = v.join(plan, "question_id", "left").join(rows, "question_id", "left")
    step = (F.when(F.col("status") != "ok", F.col("status"))
            .when(F.size("variables") == 0, "no_variables")
            .when(F.col("answer_rows").isNull(), "no_areas").otherwise("ok"))
    return j.select("question_id", "table_name", "state", "boundary_id",
                    F.coalesce("answer_rows", F.lit(0)).alias("answer_rows"), step.alias("status"))


# ---------------------------------------------------------------------------
# Keyword stand-ins for the model: intents and variable choice
# ---------------------------------------------------------------------------

# Level words in questions, tried in this order.
LEVEL_WORDS = [
    ("tract", r"\b(census\s+)?tracts?\b|\bneighbou?rhoods?\b"),
    ("zcta", r"\bzip(\s*codes?)?\b|\bzctas?\b|\bpostal\b"),
    ("county", r"\bcount(y|ies)\b"),
    ("state", r"\bstates?\b|\bstatewide\b"),
]

# Topic words in questions: (topic, pattern, catalog rule it maps to).
TOPIC_WORDS = [
    ("race", r"\b(race|racial|ethnic\w*|black|white|asian|hispanic|latino)\b", "race"),
    ("income", r"\b(income|earnings|wages?|salar\w*|poverty|poor)\b", "income"),
    ("housing", r"\b(hous\w*|homes?|rent\w*|owner\w*|vacan\w*|occupied|units?)\b", "housing"),
    ("education", r"\b(educat\w*|school\w*|degree|bachelor\w*|college)\b", "education"),
    ("commuting", r"\b(commut\w*|transit|transport\w*|walk\w*|bus|car|drive|travel)\b", "commuting"),
    ("age", r"\b(age|ages|aged|old|young|children|elderly|seniors?)\b", "age"),
    ("sex", r"\b(male|female|men|women|gender|sex)\b", "sex"),
    ("service", r"\b(veterans?|military|disabilit\w*)\b", "service"),
    ("population", r"\b(population|people|residents|density|pop)\b", "population"),
]

# Catalog rules for a question without a topic word.
GENERAL_TOPIC = "demographics"
GENERAL_RULES = ["population", "race", "age", "sex"]

AGGREGATION_WORDS = [
    ("percentage", r"\b(percent\w*|share|proportion|rate)\b"),
    ("average", r"\b(average|mean|typical)\b"),
    ("sum", r"\b(total|sum|how many|count)\b"),
]


def label_intent_columns(query: Column) -> dict[str, Column]:
    """The seven intent fields from keyword rules over the question text."""
    low = F.lower(F.regexp_replace(query, r"(?U)\s+", " "))
    level = None
    for lv, pat in LEVEL_WORDS:
        level = F.when(low.rlike(pat), lv) if level is None else level.when(low.rlike(pat), lv)
    level = level.otherwise("county")
    topics = F.filter(F.array(*[F.when(low.rlike(p), F.lit(t)) for t, p, _ in TOPIC_WORDS]),
                      lambda x: x.isNotNull())
    aggregation = None
    for a, pat in AGGREGATION_WORDS:
        aggregation = F.when(low.rlike(pat), a) if aggregation is None else aggregation.when(low.rlike(pat), a)
    aggregation = aggregation.otherwise("none")
    year = F.regexp_substr(low, F.lit(r"\b(19|20)[0-9]{2}\b"))
    state = tagging.state_from_question_text(query)
    city = tagging.longest_match(low, gz.city_entries())
    city_name = F.regexp_substr(low, F.lit(tagging._pattern([c for c, _, _ in gz.city_entries()])))
    measure_words = F.regexp_extract_all(
        low, F.lit(r"\b(" + "|".join(sorted({w for _, ws, _ in T.TOPIC_RULES for w in ws}, key=len, reverse=True))
                   + r")\w*"), 0)
    return {
        "geo_level": level,
        "point_of_interest": F.coalesce(city_name, state),
        "topics": F.when(F.size(topics) > 0, topics).otherwise(F.array(F.lit(GENERAL_TOPIC))),
        "specific_variables": F.array_distinct(measure_words),
        "year_preference": F.coalesce(year, F.lit("latest")),
        "aggregation": aggregation,
        "state": F.when(F.coalesce(state, city).isNotNull(), F.array(F.coalesce(state, city)))
                  .otherwise(F.array().cast("array<string>")),
    }


def label_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every question (earliest delivery) annotated with the seven intent fields by keyword rules."""
    q = first_deliveries(read_table(spark, data_dir, "questions"))
    cols = label_intent_columns(F.col("query"))
    return q.select("question_id", "query", *[c.alias(n) for n, c in cols.items()])


def choose_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's columns from its routed table: every column on its topics, plus total_pop.

    Columns are matched to topics through the catalog's description rules; the
    routed tables' columns are a small table (four tables), joined by broadcast.
    """
    intents = label_intents(spark, data_dir).select(
        "question_id", "topics", table_for_level(F.col("geo_level")).alias("table_name"))
    info = read_table(spark, data_dir, "info_columns").where(F.col("table_name").isin(*TABLE_LEVELS))
    info = info.where(~F.col("column_name").isin(*T.KEY_COLUMNS, "do_date"))
    flags = T.rule_flags(F.col("column_name"))
    rule_names = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in flags]), lambda x: x.isNotNull())
    catalog = info.select("table_name", "ordinal_position", "column_name", rule_names.alias("_rules"))
    topic_rules = {t: [r] for t, _, r in TOPIC_WORDS} | {GENERAL_TOPIC: GENERAL_RULES}
    rules_of = F.create_map(*[x for t, rules in topic_rules.items() for x in (F.lit(t), F.array(*map(F.lit, rules)))])
    mapped = F.flatten(F.transform("topics", lambda t: rules_of[t]))
    per_table = catalog.groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.struct("ordinal_position", "column_name", "_rules"))).alias("_cols"))
    j = intents.withColumn("_want", F.array_union(mapped, F.when(
        F.array_contains(mapped, "population"), F.array(F.lit("population_count"))).otherwise(
        F.array().cast("array<string>")))).join(F.broadcast(per_table), "table_name", "left")
    chosen = F.transform(F.filter("_cols", lambda c: F.arrays_overlap(c["_rules"], F.col("_want"))),
                         lambda c: c["column_name"])
    has_total = F.exists("_cols", lambda c: c["column_name"] == "total_pop")
    variables = F.array_distinct(F.concat(
        chosen, F.when(has_total, F.array(F.lit("total_pop"))).otherwise(F.array().cast("array<string>"))))
    return j.select("question_id", "table_name", "topics", variables.alias("variables"))


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole flow without recorded replies: keyword intent, routed table, chosen variables,
    the state or boundary's areas, and long measure rows with each area's shape."""
    q = first_deliveries(read_table(spark, data_dir, "questions"))
    intents = label_intents(spark, data_dir).select("question_id", "geo_level", "state")
    chosen = choose_variables(spark, data_dir).select("question_id", "table_name", "variables")
    files = read_table(spark, data_dir, "boundary_files")
    readable = B.read_boundaries(files).select("boundary_id", F.col("error").isNull().alias("_readable"))
    bstates = tagging.detect_boundary_state(files).select("boundary_id", F.col("state").alias("_bs"))
    plan = (q.join(intents, "question_id").join(chosen, "question_id")
            .join(readable, "boundary_id", "left").join(bstates, "boundary_id", "left"))
    plan = plan.select(
        "question_id", level_of_table(F.col("table_name")).alias("level"), "table_name", "variables",
        F.when(F.col("_readable"), F.col("boundary_id")).alias("boundary_id"),
        F.coalesce(F.try_element_at("state", F.lit(1)), F.col("_bs")).alias("state"))
    return answer_long(spark, data_dir, storage.checkpointed(plan), shapes=True).select(
        "table_name", "geo_id", "question_id", "variable", "value", "geometry_wkt")


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded model reply parsed into typed intent and selection fields."""
    return parse_replies(read_table(spark, data_dir, "model_replies")).drop("geo_level_given")


# ---------------------------------------------------------------------------
# A caller's language model in place of recorded replies
# ---------------------------------------------------------------------------

REPLY_SCHEMA = "question_id long, stage string, attempt int, replied_at timestamp, reply string"


def ask_model(questions: DataFrame, model_factory, stage: str, batch_size: int = 16) -> DataFrame:
    """Replies of a caller's model for each question, as rows shaped like recorded replies.

    ``model_factory()`` is called once per task and must return an object with
    ``reply(stage, texts) -> list[str]``; it gets at most ``batch_size`` question
    texts at a time. The replies then go through the same parsing as recorded
    ones, so a model that answers in prose, fences or broken JSON is handled.
    ``questions`` has question_id and query.
    """
    import datetime

    def run(batches):
        model = model_factory()
        for pdf in batches:
            texts = [t if isinstance(t, str) else "" for t in pdf["query"].tolist()]
            out = []
            for start in range(0, len(texts), batch_size):
                out += list(model.reply(stage, texts[start:start + batch_size]))
            now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
            yield pd_frame(pdf["question_id"].tolist(), stage, out, now)

    return questions.select("question_id", "query").mapInPandas(run, REPLY_SCHEMA)


def pd_frame(ids, stage, replies, when):
    import pandas as pd

    return pd.DataFrame({"question_id": ids, "stage": stage, "attempt": 1, "replied_at": when,
                         "reply": replies})


def answer_with_model(spark: SparkSession, data_dir: str, model_factory) -> DataFrame:
    """Answer every question with a caller's model for the intent and selection steps.

    Same flow as :func:`answer_recorded_questions`, with the model asked on the
    executors instead of reading recorded replies. For 'intent' it gets the question; for 'selection' a JSON text with the question,
    its intent, its table and all columns to choose from (see :func:`selection_requests`). Replies are saved, so each is asked for once.
    """
    q = first_deliveries(read_table(spark, data_dir, "questions"))
    intents = storage.saved(ask_model(q.select("question_id", "query"), model_factory, "intent"), "intents")
    requests = requests_for(q.select("question_id", "query"), parse_replies(intents), read_table(spark, data_dir, "info_columns"))
    texts = requests.select("question_id", F.to_json(F.struct(*[c for c in requests.columns if c != "question_id"])).alias("query"))
    selections = storage.saved(ask_model(texts, model_factory, "selection"), "selections")
    plan = storage.checkpointed(plan_questions(spark, data_dir, q, parse_replies(intents.unionByName(selections))))
    return answer_long(spark, data_dir, plan)
