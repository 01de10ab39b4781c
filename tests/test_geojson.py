"""GeoJSON files read feature by feature."""

from __future__ import annotations

import json

from immogrid.sources.geojson import read_geojson_features


def test_mixed_features(spark, tmp_path):
    ring = [[0.1, 1], [2, 1], [2, 3], [0.1, 1]]
    shapes = [("01", {"type": "Polygon", "coordinates": [ring]}), ("2A", {"coordinates": [[ring], [ring, ring]], "type": "MultiPolygon"}),
              ("03", None), ("04", {"type": "Point", "coordinates": [1, 2]}), ("05", {"type": "MultiPolygon", "coordinates": []}),
              ("01", {"type": "Polygon", "coordinates": [ring]})]
    features = [{"type": "Feature", "geometry": g, "properties": {"code": code, "n": 5}} for code, g in shapes]
    path = tmp_path / "areas.json"
    path.write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=1))
    got = read_geojson_features(spark, str(path), "code:string,nom:string").collect()
    found = sorted((r["code"], r["nom"], r["kind"], [[len(ring) for ring in part] for part in r["geom"]]) for r in got)
    assert found == [("01", None, "Polygon", [[4]]), ("01", None, "Polygon", [[4]]), ("05", None, "MultiPolygon", []), ("2A", None, "MultiPolygon", [[4], [4, 4]])]
    assert tuple(next(r for r in got if r["code"] == "2A")["geom"][1][0][0]) == (0.1, 1.0)
