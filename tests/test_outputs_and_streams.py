"""GeoJSON output read back, and streams that stop and restart."""

import glob
import json
import os
import tempfile

import pyarrow.parquet as pq
from areastat.plans import extracts as X


def test_geojson_files_read_back_equal_extract(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = {r["boundary_id"]: r for r in X.write_geojson(spark, sf001, out).collect()}
    extract = X.boundary_extract(spark, sf001).collect()
    want = sorted((r["boundary_id"], r["geo_id"], r["total_pop"], r["black_pop"]) for r in extract)
    got = []
    for bid, row in written.items():
        text = "".join(open(f).read() for f in sorted(glob.glob(os.path.join(row["path"], "part-*"))))
        doc = json.loads(text)
        assert doc["metadata"]["feature_count"] == row["feature_count"] == len(doc["features"])
        assert doc["metadata"]["variables"] == ["total_pop", "black_pop"]
        for f in doc["features"]:
            assert f["geometry"]["type"] in ("Polygon", "MultiPolygon")
            p = f["properties"]
            got.append((bid, p["geo_id"], p["total_pop"], p["black_pop"]))
    assert sorted(got) == want


def _split(src, parts, folder):
    """Copy a table into several files (a stand-in for rows arriving over time)."""
    t = pq.read_table(src)
    os.makedirs(folder)
    step = max(1, -(-t.num_rows // parts))
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder
