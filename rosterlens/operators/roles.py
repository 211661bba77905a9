"""Role strings: the role vocabulary and matching people to roles.

A role string lists roles joined by ``", "``. Three ways of deciding that a
person holds a vocabulary role are offered:

* ``regex``     - the role, read as a case-sensitive regular expression, is
  found anywhere in the role string (so ``Utvikler`` also matches
  ``Utvikler i opplæring`` and ``Designer (UX)`` does not match itself);
* ``substring`` - the role occurs in the role string as literal text;
* ``token``     - the role is one of the pieces of the role string.

Matching runs on the *distinct* role strings only and is joined back to the
pre-aggregated counts, so its cost does not grow with the number of people,
only with the number of distinct strings. Plain roles are looked up in an index
of the strings' character groups; only patterns are tried on every string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.sizing import broadcast_if_small
from rosterlens.functions.text import PATTERN_CHARACTERS, regex_contains, split_roles
from rosterlens.operators.composition import COUNT_COLUMNS, composition_counts

MATCH_MODES = ("regex", "substring", "token")

#: Characters by which plain roles are looked up in role strings.
INDEXED = 3

#: Vocabulary size up to which it is broadcast when its rows must be counted.
VOCABULARY_BROADCAST_LIMIT = 100_000


def role_pieces(people: DataFrame, distinct_per_row: bool = True) -> DataFrame:
    """``roles, role``: each distinct role string with each of its pieces."""
    strings = people.where(F.col("roles").isNotNull()).select("roles").distinct()
    pieces = split_roles(F.col("roles"))
    if distinct_per_row:
        pieces = F.array_distinct(pieces)
    return strings.select("roles", F.explode(pieces).alias("role"))


def role_vocabulary(people: DataFrame) -> DataFrame:
    """Distinct role pieces over all months, the empty piece included."""
    return role_pieces(people).select("role").distinct()


def role_holders(people: DataFrame) -> DataFrame:
    """``role, n_rows``: people rows holding each piece at least once."""
    per_string = people.where(F.col("roles").isNotNull()).groupBy("roles").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_string.select(F.explode(F.array_distinct(split_roles(F.col("roles")))).alias("role"), "n")
        .groupBy("role")
        .agg(F.sum("n").cast("long").alias("n_rows"))
    )


def match_role_strings(strings: DataFrame, vocabulary: DataFrame, mode: str = "regex") -> DataFrame:
    """``roles, role`` for every distinct role string and each role it matches."""
    if mode not in MATCH_MODES:
        raise ValueError(f"mode must be one of {MATCH_MODES}, not {mode!r}")
    spark = strings.sparkSession
    strings = strings.where(F.col("roles").isNotNull()).select("roles").distinct()
    if mode == "token":
        pieces = strings.select("roles", F.explode(F.array_distinct(split_roles(F.col("roles")))).alias("role"))
        return pieces.join(vocabulary.select("role").distinct(), "role").select("roles", "role")
    # The vocabulary is derived data; counting it would run the cleaning plan
    # again, so the planner's size check (static estimate, then the runtime
    # size under adaptive execution) decides on broadcasting it. Without
    # adaptive execution the static estimate is too coarse, so the rows are
    # counted instead.
    vocab = vocabulary.select("role").distinct()
    if spark.conf.get("spark.sql.adaptive.enabled", "true").lower() != "true":
        vocab = broadcast_if_small(vocab, VOCABULARY_BROADCAST_LIMIT)
    # The strings are few bytes but much work, so they are spread by number, which adaptive execution leaves as it is.
    strings = strings.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "roles")
    if mode == "substring":
        return _containing(strings, vocab)
    pattern = F.regexp_like("role", F.lit(PATTERN_CHARACTERS))
    # A role without pattern characters is found as plain text; only the others are tried on every string.
    found = strings.join(vocab.where(pattern), regex_contains(F.col("roles"), F.col("role"))).select("roles", "role")
    return found.unionByName(_containing(strings, vocab.where(~pattern)))


def _containing(strings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``roles, role`` for every string and each role it contains as plain text.

    A role is looked up by its first characters, ``INDEXED`` at most, among
    those found anywhere in the strings. So an equal-key join finds the few
    pairs that are worth a comparison.
    """
    groups = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("roles"), F.lit(1))),
        lambda at: F.array(*[F.substring("roles", at, F.lit(n)) for n in range(INDEXED + 1)]),
    )
    indexed = strings.select("roles", F.explode(F.array_distinct(F.flatten(groups))).alias("_start"))
    roles = vocabulary.withColumn("_start", F.substring("role", 1, INDEXED))
    return indexed.join(roles, "_start").where(F.contains(F.col("roles"), F.col("role"))).select("roles", "role")


def newest_matched_month(people: DataFrame, vocabulary: DataFrame) -> Column:
    """Scalar subquery: the newest month in which someone with an area matches a role."""
    placed = people.where(F.col("area").isNotNull()).select("month", "roles").distinct()
    matched = match_role_strings(placed.select("roles"), vocabulary).select("roles").distinct()
    return placed.join(matched, "roles", "left_semi").select(F.max("month")).scalar()


def area_role_counts(people: DataFrame, vocabulary: DataFrame, mode: str = "regex") -> DataFrame:
    """Counts per (month, area, role); a person counts once per matching role.

    People are first counted per (month, area, role string), then the counts
    are joined to the matches of their string and summed per role.
    """
    by_string = composition_counts(people, ["month", "area", "roles"])
    matches = match_role_strings(by_string.select("roles"), vocabulary, mode)
    return (
        by_string.join(matches, "roles")
        .groupBy("month", "area", "role")
        .agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS])
    )


def person_role_pairs(people: DataFrame, vocabulary: DataFrame, mode: str = "regex") -> DataFrame:
    """Each people row with every vocabulary role its role string matches."""
    matches = match_role_strings(people.select("roles"), vocabulary, mode)
    return people.join(matches, "roles")
