"""Graph, tag and shape jobs against reference SQL, known answers and hull properties."""

import pytest

from quarry.operators import geometry, graph, tags
from quarry.plans import graph_tags_shapes as jobs

NAMES = ["canonical_edges", "node_degrees", "max_degree_node", "normalize_tags", "tag_frequencies",
         "top_interests", "node_top_tags", "bloom_signatures", "bloom_lookup_audit",
         "profile_upsert", "split_by_chord"]
ORDERED = {"top_interests"}


def test_degrees_known_answer(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 3)], "src long, dst long")
    got = {r.node_id: r.degree for r in graph.node_degrees(edges).collect()}
    assert got == {1: 1, 2: 2, 3: 3}
    assert graph.max_degree_node(edges).collect()[0].node_id == 3


def test_xor_signature_misses_a_key(spark):
    prof = spark.createDataFrame([(1, "computers|company", "h")], "node_id long, interests string, handle string")
    prof = prof.selectExpr("*", "TIMESTAMP_NTZ'2020-01-01 00:00:00' AS updated_at")
    xor = {r.key: r for r in tags.bloom_lookup_audit(prof, ["computers"], combine="xor").collect()}
    assert tags.bloom_signatures(prof, "xor").collect()[0].signature == 0
    assert xor["computers"].false_neg == 1
    orr = {r.key: r for r in tags.bloom_lookup_audit(prof, ["computers"]).collect()}
    assert orr["computers"].true_pos == 1 and orr["computers"].false_neg == 0


def test_hull_known_answer(spark):
    pts = spark.createDataFrame([("s", float(x), float(y)) for x, y in [(0, 0), (0, 2), (2, 0), (2, 2), (1, 1), (1, 0)]],
                                "shape_name string, x double, y double")
    ring = [(r.x, r.y) for r in geometry.convex_hulls(pts).orderBy("vertex_no").collect()]
    assert ring == [(2, 2), (0, 2), (0, 0), (2, 0), (2, 2)]


def test_hull_degenerate_shapes(spark):
    rows = [("one", 1.0, 1.0), ("one", 1.0, 1.0), ("line", 0.0, 0.0), ("line", 1.0, 1.0), ("line", 3.0, 3.0)]
    pts = spark.createDataFrame(rows, "shape_name string, x double, y double")
    got = {}
    for r in geometry.convex_hulls(pts).orderBy("shape_name", "vertex_no").collect():
        got.setdefault(r.shape_name, []).append((r.x, r.y))
    assert got == {"one": [(1.0, 1.0)], "line": [(3.0, 3.0), (0.0, 0.0), (3.0, 3.0)]}


def _cross(o, a, b):
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hulls_contain_all_points_with_strict_vertices(spark, which, request):
    root = request.getfixturevalue(which)
    hulls = {}
    for r in jobs.convex_hulls(spark, root).orderBy("shape_name", "vertex_no").collect():
        hulls.setdefault(r.shape_name, []).append((r.x, r.y))
    points = {}
    for r in spark.read.parquet(f"{root}/shapes.parquet").select("shape_name", "x", "y").collect():
        points.setdefault(r.shape_name, set()).add((r.x, r.y))
    assert set(hulls) == set(points)
    # Splitting every shape into many salt buckets must give the same rings.
    salted = {}
    pts = spark.read.parquet(f"{root}/shapes.parquet")
    for r in geometry.convex_hulls(pts, points_per_bucket=7).orderBy("shape_name", "vertex_no").collect():
        salted.setdefault(r.shape_name, []).append((r.x, r.y))
    assert salted == hulls
    for name, ring in hulls.items():
        pset = points[name]
        assert ring[0] == max(pset)
        if len(pset) == 1:
            assert ring == [next(iter(pset))]
            continue
        assert ring[0] == ring[-1] and len(ring) >= 3
        verts = ring[:-1]
        assert set(verts) <= pset
        n = len(verts)
        if n > 2:
            for i in range(n):
                assert _cross(verts[i - 1], verts[i], verts[(i + 1) % n]) > 0
        for p in pset:
            for i in range(n):
                assert _cross(verts[i], verts[(i + 1) % n], p) >= 0 or n == 2
