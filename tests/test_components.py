"""Connected components against a walk over the same edges."""

import random

from rosterlens.operators.components import connected_components


def walked(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for node in sorted(near):
        if node not in out:
            todo = [node]
            while todo:
                x = todo.pop()
                if x not in out:
                    out[x] = node
                    todo += near[x]
    return out


def found(spark, edges, kind="long"):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(edges, f"a {kind}, b {kind}")).collect()}


def test_random_graph_with_loops_and_repeats(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(500, 500), (3, 7), (7, 3)]
    assert found(spark, edges) == walked(edges)


def test_no_edges_and_null_ends(spark):
    assert found(spark, [(None, 1), (2, None)]) == {}


def test_chain_in_the_worst_order(spark):
    # the least node at one end, the others falling away from it
    nodes = [0, *range(2000, 0, -1)]
    edges = list(zip(nodes, nodes[1:]))
    assert set(found(spark, edges).values()) == {0}
