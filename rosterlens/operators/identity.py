"""Identities: connected components of person ids and e-mail addresses.

The graph is bipartite: a person id and an e-mail are joined when they occur
on the same roster row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.operators.components import connected_components


def identity_edges(roster: DataFrame) -> DataFrame:
    """Distinct (person_id, email) pairs with both present."""
    return roster.where(F.col("person_id").isNotNull() & F.col("email").isNotNull()).select("person_id", "email").distinct()


def connected_identities(edges: DataFrame) -> DataFrame:
    """``person_id, identity, n_ids, n_emails`` per distinct person id in ``edges``.

    ``identity`` is the least person id of the component (code-point order).
    Person ids without any e-mail can be unioned in by the caller as their own
    component.
    """
    # the marks keep both kinds apart and put person ids first, so that each component is named by one
    nodes = connected_components(edges.select(F.concat(F.lit("0"), "person_id").alias("a"), F.concat(F.lit("1"), "email").alias("b")))
    named = nodes.select(F.expr("substr(node, 2)").alias("person_id"), F.expr("substr(component, 2)").alias("identity"), F.col("node").startswith("0").alias("_is_id"))
    sizes = named.groupBy("identity").agg(F.count_if("_is_id").alias("n_ids"), F.count_if(~F.col("_is_id")).alias("n_emails"))
    return named.where("_is_id").join(sizes, "identity").select("person_id", "identity", "n_ids", "n_emails")
