"""Gazetteers: state FIPS codes, ZIP ranges, state aliases, cities and rough state boxes.

These are small fixed lists. Their order matters wherever a rule says "ties by
gazetteer order". They are exposed both as Python data and as tiny DataFrames,
so callers can replace them with their own tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# State FIPS codes of the 50 states, in the survey gazetteer's order.
STATE_FIPS = [
    ("alabama", "01"), ("alaska", "02"), ("arizona", "04"), ("arkansas", "05"),
    ("california", "06"), ("colorado", "08"), ("connecticut", "09"),
    ("delaware", "10"), ("florida", "12"), ("georgia", "13"), ("hawaii", "15"),
    ("idaho", "16"), ("illinois", "17"), ("indiana", "18"), ("iowa", "19"),
    ("kansas", "20"), ("kentucky", "21"), ("louisiana", "22"), ("maine", "23"),
    ("maryland", "24"), ("massachusetts", "25"), ("michigan", "26"),
    ("minnesota", "27"), ("mississippi", "28"), ("missouri", "29"),
    ("montana", "30"), ("nebraska", "31"), ("nevada", "32"),
    ("new hampshire", "33"), ("new jersey", "34"), ("new mexico", "35"),
    ("new york", "36"), ("north carolina", "37"), ("north dakota", "38"),
    ("ohio", "39"), ("oklahoma", "40"), ("oregon", "41"), ("pennsylvania", "42"),
    ("rhode island", "44"), ("south carolina", "45"), ("south dakota", "46"),
    ("tennessee", "47"), ("texas", "48"), ("utah", "49"), ("vermont", "50"),
    ("virginia", "51"), ("washington", "53"), ("west virginia", "54"),
    ("wisconsin", "55"), ("wyoming", "56"),
]

# ZIP code entries by state, in listed order: 'lo-hi' is an inclusive range, a
# single code stands alone. The District of Columbia has entries but no FIPS code.
STATE_ZIP_RANGES = [
    ("alabama", ["35004-36925"]),
    ("alaska", ["99501-99950"]),
    ("arizona", ["85001-86556"]),
    ("arkansas", ["71601-72959", "75502"]),
    ("california", ["90001-96162"]),
    ("colorado", ["80001-81658"]),
    ("connecticut", ["06001-06389", "06401-06928"]),
    ("delaware", ["19701-19980"]),
    ("district of columbia", ["20001-20039", "20042-20599", "20799"]),
    ("florida", ["32004-34997"]),
    ("georgia", ["30001-31999", "39901"]),
    ("hawaii", ["96701-96898"]),
    ("idaho", ["83201-83876"]),
    ("illinois", ["60001-62999"]),
    ("indiana", ["46001-47997"]),
    ("iowa", ["50001-52809", "68119-68120"]),
    ("kansas", ["66002-67954"]),
    ("kentucky", ["40003-42788"]),
    ("louisiana", ["70001-71232", "71234-71497"]),
    ("maine", ["03901-04992"]),
    ("maryland", ["20331", "20335-20797", "20812-21930"]),
    ("massachusetts", ["01001-02791", "05501-05544"]),
    ("michigan", ["48001-49971"]),
    ("minnesota", ["55001-56763"]),
    ("mississippi", ["38601-39776", "71233"]),
    ("missouri", ["63001-65899"]),
    ("montana", ["59001-59937"]),
    ("north carolina", ["27006-28909"]),
    ("north dakota", ["58001-58856"]),
    ("nebraska", ["68001-68118", "68122-69367"]),
    ("nevada", ["88901-89883"]),
    ("new hampshire", ["03031-03897"]),
    ("new jersey", ["07001-08989"]),
    ("new mexico", ["87001-88441"]),
    ("new york", ["10001-14975", "06390"]),
    ("ohio", ["43001-45999"]),
    ("oklahoma", ["73001-73199", "73401-74966"]),
    ("oregon", ["97001-97920"]),
    ("pennsylvania", ["15001-19640"]),
    ("rhode island", ["02801-02940"]),
    ("south carolina", ["29001-29948"]),
    ("south dakota", ["57001-57799"]),
    ("tennessee", ["37010-38589"]),
    ("texas", ["73301", "75001", "75503-79999", "88510-88589"]),
    ("utah", ["84001-84784"]),
    ("vermont", ["05001-05495", "05601-05907"]),
    ("virginia", ["20040-20167", "22001-24658"]),
    ("washington", ["98001-99403"]),
    ("west virginia", ["24701-26886"]),
    ("wisconsin", ["53001-54990"]),
    ("wyoming", ["82001-83128"]),
]

# State names and their aliases (full name, postal code, common abbreviations),
# in gazetteer order.
STATE_ALIASES = [
    ("alabama", ["alabama", "al"]),
    ("alaska", ["alaska", "ak"]),
    ("arizona", ["arizona", "az"]),
    ("arkansas", ["arkansas", "ar"]),
    ("california", ["california", "ca", "calif"]),
    ("colorado", ["colorado", "co"]),
    ("connecticut", ["connecticut", "ct", "conn"]),
    ("delaware", ["delaware", "de"]),
    ("florida", ["florida", "fl", "fla"]),
    ("georgia", ["georgia", "ga"]),
    ("hawaii", ["hawaii", "hi"]),
    ("idaho", ["idaho", "id"]),
    ("illinois", ["illinois", "il"]),
    ("indiana", ["indiana", "in"]),
    ("iowa", ["iowa", "ia"]),
    ("kansas", ["kansas", "ks"]),
    ("kentucky", ["kentucky", "ky"]),
    ("louisiana", ["louisiana", "la"]),
    ("maine", ["maine", "me"]),
    ("maryland", ["maryland", "md"]),
    ("massachusetts", ["massachusetts", "ma", "mass"]),
    ("michigan", ["michigan", "mi", "mich"]),
    ("minnesota", ["minnesota", "mn", "minn"]),
    ("mississippi", ["mississippi", "ms", "miss"]),
    ("missouri", ["missouri", "mo"]),
    ("montana", ["montana", "mt"]),
    ("nebraska", ["nebraska", "ne", "neb"]),
    ("nevada", ["nevada", "nv"]),
    ("new hampshire", ["new hampshire", "nh"]),
    ("new jersey", ["new jersey", "nj"]),
    ("new mexico", ["new mexico", "nm"]),
    ("new york", ["new york", "ny"]),
    ("north carolina", ["north carolina", "nc"]),
    ("north dakota", ["north dakota", "nd"]),
    ("ohio", ["ohio", "oh"]),
    ("oklahoma", ["oklahoma", "ok", "okla"]),
    ("oregon", ["oregon", "or", "ore"]),
    ("pennsylvania", ["pennsylvania", "pa", "penn"]),
    ("rhode island", ["rhode island", "ri"]),
    ("south carolina", ["south carolina", "sc"]),
    ("south dakota", ["south dakota", "sd"]),
    ("tennessee", ["tennessee", "tn", "tenn"]),
    ("texas", ["texas", "tx", "tex"]),
    ("utah", ["utah", "ut"]),
    ("vermont", ["vermont", "vt"]),
    ("virginia", ["virginia", "va"]),
    ("washington", ["washington", "wa", "wash"]),
    ("west virginia", ["west virginia", "wv"]),
    ("wisconsin", ["wisconsin", "wi", "wis"]),
    ("wyoming", ["wyoming", "wy"]),
]

# Known cities and the state each lies in, in gazetteer order.
CITY_STATES = [
    ("manhattan", "new york"), ("brooklyn", "new york"), ("queens", "new york"),
    ("bronx", "new york"), ("staten island", "new york"),
    ("los angeles", "california"), ("san francisco", "california"),
    ("chicago", "illinois"), ("houston", "texas"), ("philadelphia", "pennsylvania"),
    ("phoenix", "arizona"), ("san antonio", "texas"), ("san diego", "california"),
    ("dallas", "texas"), ("austin", "texas"), ("boston", "massachusetts"),
    ("seattle", "washington"), ("denver", "colorado"), ("miami", "florida"),
    ("atlanta", "georgia"), ("detroit", "michigan"), ("portland", "oregon"),
    ("las vegas", "nevada"), ("baltimore", "maryland"), ("milwaukee", "wisconsin"),
    ("albuquerque", "new mexico"), ("tucson", "arizona"), ("nashville", "tennessee"),
    ("memphis", "tennessee"), ("louisville", "kentucky"), ("new orleans", "louisiana"),
    ("cleveland", "ohio"), ("cincinnati", "ohio"), ("pittsburgh", "pennsylvania"),
    ("st louis", "missouri"), ("saint louis", "missouri"), ("kansas city", "missouri"),
    ("charlotte", "north carolina"), ("raleigh", "north carolina"),
    ("indianapolis", "indiana"), ("columbus", "ohio"), ("jacksonville", "florida"),
    ("tampa", "florida"), ("orlando", "florida"),
]

# Rough state boxes (min_lon, max_lon, min_lat, max_lat), inclusive, in the order
# they are tried.
STATE_BOXES = [
    ("new york", -80.0, -71.0, 40.0, 45.5),
    ("california", -125.0, -114.0, 32.0, 42.0),
    ("texas", -107.0, -93.0, 25.5, 36.5),
    ("florida", -88.0, -79.5, 24.0, 31.0),
    ("illinois", -91.5, -87.0, 36.5, 42.5),
]

# Phrases in a question that mean the District of Columbia.
DC_ALIASES = ["washington dc", "washington d.c.", "dc", "district of columbia", "d.c."]


def zip_entries(entries: list[str]) -> list[tuple[str, str]]:
    """'30001-31999' -> ('30001', '31999'); a single code gives lo = hi; padded to 5."""
    out = []
    for e in entries:
        lo, _, hi = e.partition("-")
        hi = hi or lo
        out.append((lo.zfill(5), hi.zfill(5)))
    return out


def state_codes_df(spark: SparkSession) -> DataFrame:
    """One row per gazetteer state: state_name, fips (NULL for DC), zip_ranges."""
    fips = dict(STATE_FIPS)
    names = [s for s, _ in STATE_FIPS] + [s for s, _ in STATE_ZIP_RANGES if s not in dict(STATE_FIPS)]
    zips = dict(STATE_ZIP_RANGES)
    rows = [
        (name, fips.get(name), [{"lo": lo, "hi": hi} for lo, hi in zip_entries(zips[name])] if name in zips else None)
        for name in names
    ]
    return spark.createDataFrame(
        rows, "state_name string, fips string, zip_ranges array<struct<lo:string,hi:string>>"
    )


def fips_of(state_name: str) -> str | None:
    return dict(STATE_FIPS).get(state_name.strip().lower()) if state_name else None


def zip_ranges_of(state_name: str) -> list[tuple[str, str]] | None:
    z = dict(STATE_ZIP_RANGES).get(state_name.strip().lower()) if state_name else None
    return zip_entries(z) if z is not None else None


def alias_entries() -> list[tuple[str, str, int]]:
    """(alias, state, priority) in gazetteer order."""
    out, k = [], 0
    for state, aliases in STATE_ALIASES:
        for a in aliases:
            out.append((a, state, k))
            k += 1
    return out


def city_entries() -> list[tuple[str, str, int]]:
    return [(c, s, k) for k, (c, s) in enumerate(CITY_STATES)]


def question_state_entries() -> list[tuple[str, str, int]]:
    """Names that give a question's state: the 50 FIPS states, then DC phrases."""
    out = [(s, s, k) for k, (s, _) in enumerate(STATE_FIPS)]
    out += [(a, "district of columbia", len(out) + k) for k, a in enumerate(DC_ALIASES)]
    return out


def sql_string(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_map_literal(entries: list[tuple[str, str, int]]):
    """Column map alias -> struct(state, priority) for picking among matches.

    Built as one SQL expression, so the whole literal costs a single call.
    """
    kv = ", ".join(f"{sql_string(a)}, named_struct('state', {sql_string(st)}, 'priority', {p})"
                   for a, st, p in entries)
    return F.expr(f"map({kv})")
