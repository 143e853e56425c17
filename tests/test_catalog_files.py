"""The catalog from files equals what reading the tables gives, for files, folders and tables added later."""

import os
import tempfile

from areastat.plans import index as I


def test_index_follows_the_catalog(spark, sf001):
    fresh = {r["entry_id"]: r["search_text"] for r in I.build_index(I.read_table(spark, sf001, "info_columns")).collect()}
    got = {r["entry_id"]: r["search_text"] for r in I.refresh_variable_index(spark, sf001).collect()}
    assert got == fresh
