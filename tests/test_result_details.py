"""Made-up cases for details of the results: text that looks like numbers, repeats, and defaults."""

from pyspark.sql import functions as F

from areastat.plans import boundaries, extracts, index, questions
from areastat.sources.tables import read_table


def test_state_codes_stay_text(spark, sf001, tmp_path):
    tracts = extracts.national_tracts(spark, sf001)
    assert dict(tracts.dtypes)["state_fips"] == "string"
    assert {r[0] for r in tracts.select("state_fips").distinct().collect()} == {"06"}
    assert "PartitionFilters: [isnotnull(state_fips" in tracts._jdf.queryExecution().toString()
    layer = read_table(spark, sf001, "tract_layer")
    assert tracts.count() == layer.where("geo_id LIKE '06%'").count()
    places = extracts.read_geographies_job(spark, sf001)
    assert dict(places.dtypes)["state_fips"] == "string"
    codes = places.where("state_fips IS NOT NULL").select(F.length("state_fips")).distinct().collect()
    assert [r[0] for r in codes] == [2]


def test_each_data_folder_has_its_index(spark, sf001, sf01):
    for data_dir in (sf001, sf01, sf001):
        got = index.index_store(spark, data_dir)
        want = index.build_variable_index(spark, data_dir)
        assert sorted(r[0] for r in got.select("entry_id").collect()) == sorted(r[0] for r in want.select("entry_id").collect())


def _documents(spark, *texts):
    return spark.createDataFrame([(str(i), f"{i}.geojson", t) for i, t in enumerate(texts)],
                                 "boundary_id string, path string, geojson string")


def test_type_follows_the_text(spark, tmp_path):
    square = "[[[0, 0], [1, 0], [1, 1], [0, 0]]]"
    other = square.replace("0", "5")
    docs = _documents(spark, f'{{"type": "MultiPolygon", "coordinates": [{square}]}}',
                      f'{{"type": "MultiPolygon", "coordinates": [{square}, {other}]}}',
                      f'{{"type": "Polygon", "coordinates": {square}}}')
    docs.write.parquet(str(tmp_path / "boundary_files.parquet"))
    got = {r["boundary_id"]: r for r in boundaries.boundaries_to_wkt(spark, str(tmp_path)).collect()}
    assert [got[i]["geom_type"] for i in "012"] == ["Polygon", "MultiPolygon", "Polygon"]
    assert all(got[i]["wkt"].split("(")[0].strip() == got[i]["geom_type"].upper() for i in "012")


def test_general_questions_get_general_columns(spark, sf01):
    chosen = questions.choose_variables(spark, sf01).where(F.array_contains("topics", questions.GENERAL_TOPIC)).collect()
    assert chosen
    for r in chosen:
        names = " ".join(r["variables"])
        assert "total_pop" in r["variables"] and all(word in names for word in ("white", "male", "age"))
