"""Small queries against plain Python over the same tables."""

import re

import pytest

from areastat.operators import gazetteer as gz
from areastat.plans import boundaries, questions

SENTINELS = {-666666666.0, -999999999.0, -888888888.0, -777777777.0}


def cleaned(value):
    """A measure's number, or None for text that is no plain number and for missing-value sentinels."""
    if value is None or not re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", str(value)):
        return None
    return None if float(value) in SENTINELS else float(value)


def test_state_by_centroid(spark, sf001):
    centres = {r["boundary_id"]: (r["cx"], r["cy"]) for r in boundaries.boundary_centroids(spark, sf001).collect()}

    def box(centre):
        return next((s for s, x0, x1, y0, y1 in gz.STATE_BOXES if centre and centre[0] is not None
                     and x0 <= centre[0] <= x1 and y0 <= centre[1] <= y1), None)
    for r in boundaries.state_by_centroid(spark, sf001).collect():
        assert r["state"] == box(centres.get(r["boundary_id"]))


def test_keyword_intents(spark):
    """Questions made up for the test."""
    asked = spark.createDataFrame([("What share of people in Texas counties walk to work?",), ("Average income by census tract in 2019",),
                                   ("",)], "query string")
    cols = questions.label_intent_columns(asked["query"])
    rows = asked.select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert [(r["geo_level"], r["aggregation"], r["state"], r["year_preference"]) for r in rows] == [
        ("county", "percentage", ["texas"], "latest"), ("tract", "average", [], "2019"), ("county", "none", [], "latest")]
    assert [r["topics"] for r in rows] == [["commuting", "population"], ["income"], ["demographics"]]


def test_answers_come_from_chosen_columns(spark, sf001):
    chosen = {r["question_id"]: r for r in questions.choose_variables(spark, sf001).collect()}
    rows = questions.answer_questions(spark, sf001).select("question_id", "table_name", "variable").distinct().collect()
    assert rows
    for r in rows:
        own = chosen[r["question_id"]]
        assert r["table_name"] == own["table_name"] and r["variable"] in own["variables"]
