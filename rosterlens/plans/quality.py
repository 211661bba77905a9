"""Roster quality reports: quarantine of bad rows, duplicates, shared ids, identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.identity import connected_identities, identity_edges
from rosterlens.operators.quality import exact_duplicates, flag_roster_rows, ids_with_several_emails, reason_counts
from rosterlens.plans.inputs import roster_inputs, run_warehouse
from rosterlens.session import checkpoint_root
from rosterlens.warehouse import Warehouse


def roster_validation(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Roster rows failing a check, stored in a quarantine table with their reasons.

    Also stores the counts per reason and month, and the passing rows
    unchanged, beside the quarantine.
    """
    wh = run_warehouse(spark, warehouse, "quality")
    flagged = flag_roster_rows(roster_inputs(spark, folder).roster)
    bad = flagged.where(F.size("reasons") > 0).select(
        "month", "person_id", "email", "area", "team", "start_date", "end_date", "reasons"
    )
    bad.write.mode("overwrite").parquet(wh.path("roster_quarantine"))
    stored = spark.read.parquet(wh.path("roster_quarantine"))
    reason_counts(stored).write.mode("overwrite").parquet(wh.path("roster_quarantine_counts"))
    flagged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(wh.path("roster_passed"))
    return stored


def duplicate_roster_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows that occur more than once in identical form."""
    checkpoint_root(spark)
    dups = exact_duplicates(roster_inputs(spark, folder).roster)
    return dups.select("month", "person_id", "email", "team", "roles", "n_copies")


def person_multi_email(spark: SparkSession, folder: str) -> DataFrame:
    """Person ids seen with more than one e-mail address in the same month."""
    return ids_with_several_emails(roster_inputs(spark, folder).roster)


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Person ids grouped with their e-mail addresses into identities over all history.

    Person ids that never occur with an e-mail form an identity of their own.
    """
    checkpoint_root(spark)
    roster = roster_inputs(spark, folder).roster
    linked = connected_identities(identity_edges(roster))
    alone = (
        roster.where(F.col("person_id").isNotNull()).select("person_id").distinct()
        .join(linked.select("person_id"), "person_id", "left_anti")
        .select("person_id", F.col("person_id").alias("identity"), F.lit(1).cast("long").alias("n_ids"), F.lit(0).cast("long").alias("n_emails"))
    )
    return linked.unionByName(alone)
