"""Connected components against a plain search."""

import random

from forgepulse.operators.graph import connected_components


def components(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            v = todo.pop()
            if v not in found:
                found[v] = start
                todo += near[v]
    return found


def test_components_match_a_plain_search(spark):
    draw = random.Random(3)
    path = [(i, i + 1) for i in range(1000, 1040)]
    star = [(2000, i) for i in range(2001, 2100)]
    loose = [(draw.randrange(100), draw.randrange(100)) for _ in range(60)]
    edges = path + star + loose + [(7, 7), (500, 500), (2000, 2001)]
    got = connected_components(spark, spark.createDataFrame(edges, "src long, dst long"))
    assert {r["id"]: r["group_id"] for r in got.collect()} == components(edges)


def test_components_of_text_ids_and_of_no_edges(spark):
    edges = [("b", "c"), ("c", "a"), ("x", "y")]
    got = connected_components(spark, spark.createDataFrame(edges, "src string, dst string"))
    assert {r["id"]: r["group_id"] for r in got.collect()} == components(edges)
    assert connected_components(spark, spark.createDataFrame([], "src long, dst long")).isEmpty()
