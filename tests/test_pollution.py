import math

import pytest

from rowsift.operators.nearest import nearest_on_globe
from rowsift.sources.ingest_sql import POLLUTION_RECORDS


def _brute_groups(points, d):
    parent = {p: p for p in points}

    def find(p):
        while parent[p] != p:
            parent[p] = parent[parent[p]]
            p = parent[p]
        return p

    for i, a in enumerate(points):
        for b in points[i + 1:]:
            if abs(a[0] - b[0]) <= d and abs(a[1] - b[1]) <= d:
                parent[find(a)] = find(b)
    comps = {}
    for p in points:
        comps.setdefault(find(p), []).append(p)
    out = {}
    for members in comps.values():
        m = min(members)
        for p in members:
            out[p] = (m[0], m[1], len(members))
    return out


def test_a_long_chain_is_one_component(spark):
    from rowsift.operators.graph import component_labels

    links = spark.range(3000).selectExpr("id a", "id + 1 b").unionByName(spark.sql("select 9000L a, 9000L b"))
    nodes = component_labels(links).collect()
    assert len(nodes) == 3002 and {(r.label, r.node == 9000) for r in nodes} == {(0, False), (9000, True)}


def test_nearest_stations_on_the_globe(spark):
    # Across the date line and over the pole, in a crowd, alone, and with equal distances.
    places = [(0.0, 179.9), (0.0, -179.8), (0.0, 178.0), (89.9, 0.0), (89.9, 180.0), (10.0, 10.0), (10.0, 11.0), (10.0, 9.0)]
    places += [(50 + i / 1e5, 50.0) for i in range(40)]

    def angle(a, b):
        (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
        return round(2 * math.asin(math.sqrt(math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2)), 9)

    expected = {(*a, *b) for a in places for b in sorted((b for b in places if b != a), key=lambda b: (angle(a, b), b))[:2]}
    points = spark.createDataFrame(places + places[:3], "latitude double, longitude double")
    assert {tuple(r) for r in nearest_on_globe(points, 2).collect()} == expected
    assert nearest_on_globe(points.limit(0), 2).count() == 0
    few = spark.createDataFrame(places[:3], "latitude double, longitude double")
    assert nearest_on_globe(few, 5).count() == 6
