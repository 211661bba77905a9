"""Roster data quality: rule checks with reasons, exact duplicates, shared ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.dates import parse_iso_date
from rosterlens.functions.sizing import broadcast_if_small
from rosterlens.session import checkpoint_root

#: Roster checks, in reporting order.
ROSTER_CHECKS = ("null_person_id", "null_email", "null_area", "bad_start", "bad_end", "end_before_start")


def flag_roster_rows(roster: DataFrame) -> DataFrame:
    """Every roster row with ``reasons``, the names of the checks it fails."""
    start = parse_iso_date(F.col("start_date"))
    end = parse_iso_date(F.col("end_date"))
    checks = {
        "null_person_id": F.col("person_id").isNull(),
        "null_email": F.col("email").isNull(),
        "null_area": F.col("area").isNull(),
        "bad_start": start.isNull(),
        "bad_end": F.col("end_date").isNotNull() & end.isNull(),
        "end_before_start": F.coalesce(end < start, F.lit(False)),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[c], F.lit(c)) for c in ROSTER_CHECKS]))
    return roster.withColumn("reasons", reasons)


def reason_counts(flagged: DataFrame, keys: tuple[str, ...] = ("month",)) -> DataFrame:
    """Rows failing each check, per key."""
    return flagged.select(*keys, F.explode("reasons").alias("reason")).groupBy(*keys, "reason").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def exact_duplicates(df: DataFrame, candidate_limit: int = 1_000_000) -> DataFrame:
    """Distinct rows occurring two or more times, with ``n_copies``; nulls equal nulls.

    Two passes keep the wide shuffle small: first only a 64-bit hash of each
    row is counted (partial aggregation collapses copies map-side), then the
    rows whose hash occurs more than once are grouped exactly on every
    column, which also removes hash collisions.
    """
    checkpoint_root(df.sparkSession)
    cols = df.columns
    hashed = df.withColumn("_h", F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in cols]))
    # The repeated hashes are materialised once (a reliable checkpoint), so
    # counting them and joining them do not run the first pass twice.
    repeated = hashed.groupBy("_h").count().where(F.col("count") > 1).select("_h").checkpoint()
    candidates = hashed.join(broadcast_if_small(repeated, candidate_limit), "_h", "left_semi").drop("_h")
    return candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)


def ids_with_several_emails(roster: DataFrame) -> DataFrame:
    """(month, person id) pairs with two or more distinct e-mail addresses."""
    pairs = roster.where(F.col("person_id").isNotNull() & F.col("email").isNotNull()).select(
        "month", "person_id", "email"
    ).distinct()
    return (
        pairs.groupBy("month", "person_id")
        .agg(F.count(F.lit(1)).alias("n_emails"), F.sort_array(F.collect_list("email")).alias("emails"))
        .where(F.col("n_emails") > 1)
    )
