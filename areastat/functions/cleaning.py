"""Cleaning survey measures: numbers from dirty text, sentinels to NULL, types by name.

Survey tables are published dirty: NULLs, NaN, text such as 'N/A', '250000+' or
'1,234', padded numbers, and four sentinel values that mean "no estimate". A
cleaned value is the parsed number, or NULL. Count-like columns (names holding
pop, units, households or families) become BIGINT when every cleaned value of the
column is whole; everything else is DOUBLE. Values are never rounded.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

# Missing-value sentinels used by the survey tables.
SENTINELS = (-666666666.0, -999999999.0, -888888888.0, -777777777.0)

# Name parts that mark a count column (integer when its values allow it).
COUNT_NAME_PARTS = ("pop", "units", "households", "families")

# A plain decimal number: optional sign, digits, optional fraction and exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Key columns that are never measures.
NON_MEASURES = ("geo_id", "do_date")


def is_count_name(name: str) -> bool:
    low = name.lower()
    return any(part in low for part in COUNT_NAME_PARTS)


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


_SENTINEL_SQL = ", ".join(str(s) for s in SENTINELS)
_TRIM_SQL = "regexp_replace({c}, '^\\\\s+|\\\\s+$', '')"
_NUMBER_SQL = "'" + PLAIN_NUMBER.replace("\\", "\\\\") + "'"


def number_sql(name: str, data_type) -> str:
    """SQL for the parsed DOUBLE of a column before sentinels are removed (NULL if unparsable)."""
    c = f"`{name}`"
    if isinstance(data_type, StringType):
        t = _TRIM_SQL.format(c=c)
        return f"CASE WHEN {t} RLIKE {_NUMBER_SQL} THEN try_cast({t} AS DOUBLE) END"
    if isinstance(data_type, NumericType):
        return f"CAST({c} AS DOUBLE)"
    return "CAST(NULL AS DOUBLE)"


def clean_sql(name: str, data_type) -> str:
    """SQL text of the cleaned DOUBLE value of a column (NULL for missing values)."""
    n = number_sql(name, data_type)
    return f"CASE WHEN NOT isnan({n}) AND {n} NOT IN ({_SENTINEL_SQL}) THEN {n} END"


def clean_value(c: Column, data_type, name: str | None = None) -> Column:
    """Cleaned DOUBLE value of one measure column of the given Spark type.

    With the column's ``name`` the expression is one SQL string (a single call
    to build, and Spark evaluates the repeated parse once); otherwise it is
    composed from Column functions on ``c``.
    """
    if name is not None:
        return F.expr(clean_sql(name, data_type))
    if isinstance(data_type, StringType):
        t = _trimmed(c)
        num = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
    elif isinstance(data_type, NumericType):
        num = c.cast("double")
    else:
        num = F.lit(None).cast("double")
    return F.when(~F.isnan(num) & ~num.isin(*SENTINELS), num)


def measure_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.name not in NON_MEASURES]


def infer_integer_columns(df: DataFrame, columns: Iterable[str]) -> dict[str, bool]:
    """Decide, in one aggregate pass, which count columns hold only whole values.

    Only columns whose name marks a count are candidates. The aggregate is a
    map-side partial ``bool_and`` per column, so it shuffles one tiny row per
    partition whatever the table size.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cands = [c for c in columns if is_count_name(c)]
    if not cands:
        return {c: False for c in columns}
    aggs = []
    for c in cands:
        v = clean_sql(c, types[c])
        aggs.append(F.expr(f"coalesce(bool_and(CASE WHEN ({v}) IS NOT NULL THEN ({v}) = floor({v}) END), true)")
                    .alias(c))
    row = df.agg(*aggs).first()
    return {c: bool(row[c]) if c in cands else False for c in columns}


def cleaned_columns(df: DataFrame, columns: Iterable[str], integer: Mapping[str, bool]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in columns:
        v = clean_sql(c, types[c])
        out.append(F.expr(f"CAST(({v}) AS BIGINT)" if integer.get(c) else v).alias(c))
    return out


def clean_measures(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    integer: Mapping[str, bool] | None = None,
    keep: Iterable[str] = NON_MEASURES,
) -> DataFrame:
    """Clean measure columns of a raw measure table in a single ``select``.

    ``columns`` defaults to every column but the keys. ``integer`` maps a column
    to True when it should be BIGINT; when omitted it is inferred with
    :func:`infer_integer_columns` (one extra aggregate job). Key columns in
    ``keep`` pass through unchanged, and the row count never changes.
    """
    columns = list(columns) if columns is not None else measure_columns(df)
    if integer is None:
        integer = infer_integer_columns(df, columns)
    keep_cols = [c for c in keep if c in df.columns and c not in columns]
    return df.select(*keep_cols, *cleaned_columns(df, columns, integer))


def cell_causes_sql(name: str, data_type) -> str:
    """SQL struct of 0/1 flags per cell: stored_null, nan, sentinel, unparsable, valid, fractional."""
    c = f"`{name}`"
    n = number_sql(name, data_type)
    parsed = f"({n}) IS NOT NULL" if not isinstance(data_type, NumericType) else f"{c} IS NOT NULL"
    ok = f"{c} IS NOT NULL AND {parsed}"
    flags = {
        "stored_null": f"{c} IS NULL",
        "nan": f"{ok} AND isnan({n})",
        "sentinel": f"{ok} AND NOT isnan({n}) AND {n} IN ({_SENTINEL_SQL})",
        "unparsable": f"{c} IS NOT NULL AND NOT ({parsed})",
        "valid": f"{ok} AND NOT isnan({n}) AND {n} NOT IN ({_SENTINEL_SQL})",
        "fractional": f"{ok} AND NOT isnan({n}) AND {n} NOT IN ({_SENTINEL_SQL}) AND {n} != floor({n})",
    }
    return "named_struct(" + ", ".join(f"'{k}', CAST(coalesce({v}, false) AS BIGINT)" for k, v in flags.items()) + ")"


QUALITY_COUNTS = ("stored_null", "nan", "sentinel", "unparsable", "valid", "fractional")


def measure_quality(df: DataFrame, level: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Count missing values by cause per measure column, and the inferred type.

    Each row is turned into one small struct of cause flags per column
    (long form) and summed per column: one pass, a partial aggregate per
    partition, and a result of one row per column.
    """
    columns = list(columns) if columns is not None else measure_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.expr("array(" + ", ".join(
        f"named_struct('column_name', '{c}', 'f', {cell_causes_sql(c, types[c])})" for c in columns) + ")")
    long = df.select(F.inline(cells))
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(f"f.{k}").alias(k) for k in QUALITY_COUNTS])
    count_names = [c for c in columns if is_count_name(c)]
    inferred = (F.when(F.col("column_name").isin(*count_names) & (F.col("fractional") == 0), "BIGINT")
                .otherwise("DOUBLE")) if count_names else F.lit("DOUBLE")
    return agg.select(
        F.lit(level).alias("level"), "column_name", F.col("rows").cast("bigint").alias("rows"),
        *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in QUALITY_COUNTS],
        inferred.alias("inferred_type"),
    )
