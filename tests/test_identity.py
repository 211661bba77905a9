"""Identity clusters against a brute-force union-find over the same pairs."""

import os

from rosterlens.operators.identity import connected_identities, identity_edges
from rosterlens.plans import quality


def brute_force(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, e in pairs:
        parent[find(("p", p))] = find(("e", e))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        ids = sorted(v for k, v in members if k == "p")
        emails = [v for k, v in members if k == "e"]
        for i in ids:
            out[i] = (ids[0], len(ids), len(emails))
    return out


def test_small_chain(spark):
    # Made-up ids and addresses: a chain P3-e1-P2-e2-P1 and a separate pair.
    pairs = [("P3", "e1"), ("P2", "e1"), ("P2", "e2"), ("P1", "e2"), ("P9", "e9"), ("P9", "e9")]
    edges = spark.createDataFrame(pairs, "person_id string, email string").distinct()
    got = {r.person_id: (r.identity, r.n_ids, r.n_emails) for r in connected_identities(edges).collect()}
    assert got == brute_force(set(pairs))


def test_roster_matches_brute_force(spark, sf001):
    got = {r.person_id: (r.identity, r.n_ids, r.n_emails) for r in quality.identity_clusters(spark, sf001).collect()}
    roster = spark.read.parquet(os.path.join(sf001, "roster.parquet"))
    pairs = {(r.person_id, r.email) for r in identity_edges(roster).collect()}
    want = brute_force(pairs)
    lonely = {r.person_id for r in roster.where("person_id is not null").select("person_id").distinct().collect()} - set(want)
    for p in lonely:
        want[p] = (p, 1, 0)
    assert got == want


def test_long_chain_settles(spark):
    # Made-up chain P000-e000-P001-e001-...-P299 with shuffled id order.
    n = 300
    ids = [f"P{(i * 7919) % 1000:04d}" for i in range(n)]
    pairs = [(ids[i], f"e{i}") for i in range(n - 1)] + [(ids[i + 1], f"e{i}") for i in range(n - 1)]
    edges = spark.createDataFrame(pairs, "person_id string, email string").distinct()
    got = {r.person_id: (r.identity, r.n_ids, r.n_emails) for r in connected_identities(edges).collect()}
    assert got == brute_force(set(pairs))
