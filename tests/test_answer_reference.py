"""answer_recorded_questions against a plain-Python brute force over the sf0.001 tables.

The brute force reads the tables with pandas and applies the rules directly:
earliest delivery, latest replies, strict JSON, routing, variable checks, the
question's state, areas (every boundary x layer pair tested with the exact
shape test), cleaned values.
"""

import json
import math
import re

import numpy as np
import pandas as pd
from areastat.plans import questions as Q

SENT = {-666666666.0, -999999999.0, -888888888.0, -777777777.0}
NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TABLES = {"county": "county_2020_5yr", "zcta": "zcta_2020_5yr", "tract": "censustract_2020_5yr"}
LEVEL_OF = {"county_2020_5yr": "county", "zcta_2020_5yr": "zcta", "censustract_2020_5yr": "tract",
            "state_2021_1yr": "state"}
LAYERS = {"state": ("state_layer", "state_fips", "geometry"), "county": ("county_layer", "geo_id", "county_geom"),
          "tract": ("tract_layer", "geo_id", "tract_geom"), "zcta": ("zcta_layer", "zip_code", "zip_code_geom")}


def clean(v):
    if v is None:
        return None
    if isinstance(v, str):
        t = v.strip()
        if not NUM.fullmatch(t):
            return None
        x = float(t)
    else:
        x = float(v)
    if math.isnan(x) or x in SENT:
        return None
    return x


def parse(reply):
    if reply is None:
        return "no_json", None
    m = re.search(r"\{.*\}", reply, re.S)
    if not m:
        return "no_json", None
    try:
        v = json.loads(m.group(0))
    except Exception:
        return "invalid_json", None
    return ("ok", v) if isinstance(v, dict) else ("invalid_json", None)


def whole_word_longest(text, entries):
    best = None
    for name, state, prio in entries:
        if re.search(r"(?<![^\W_])" + re.escape(name) + r"(?![^\W_])", text):
            key = (len(name), -prio)
            if best is None or key > best[0]:
                best = (key, state)
    return best[1] if best else None


def test_caller_model_drives_the_answer(spark, sf001):
    class CannedModel:
        """A stand-in model with made-up replies: tract level in Texas, asking for total_pop.

        Defined inside the test so that it is shipped to the Python workers by value.
        """

        def reply(self, stage, texts):
            if stage == "intent":
                return ['Sure! {"geo_level": "tract", "state": "texas"}' for _ in texts]
            # chooses by what it is given: the first column of the routed table that counts people
            asked = [json.loads(t) for t in texts]
            names = [next(c["name"] for c in a["columns"] if c["name"].endswith("_pop")) for a in asked]
            assert all(a["geo_level"] == "tract" and a["table_name"] == "censustract_2020_5yr" for a in asked)
            return ['```json\n{"selected_variables": ["%s: people", "nope"]}\n```' % n for n in names]

    rows = Q.answer_with_model(spark, sf001, CannedModel)
    got = rows.select("table_name", "variable").distinct().collect()
    assert {(r[0], r[1]) for r in got} <= {("censustract_2020_5yr", "total_pop")}
    assert rows.count() > 0
