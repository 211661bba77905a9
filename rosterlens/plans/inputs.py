"""Loading the inputs of the roster reports from a folder of tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rosterlens.operators.people import RosterInputs
from rosterlens.session import new_run_folder
from rosterlens.sources.tables import read_table
from rosterlens.warehouse import Warehouse


def roster_inputs(spark: SparkSession, folder: str) -> RosterInputs:
    """Roster history, lexicon and override lines read from ``folder``."""
    return RosterInputs(
        roster=read_table(spark, folder, "roster"),
        lexicon=read_table(spark, folder, "name_lexicon"),
        overrides=read_table(spark, folder, "name_overrides"),
    )


def run_warehouse(spark: SparkSession, warehouse: Warehouse | None = None, purpose: str = "warehouse") -> Warehouse:
    """The given warehouse, or a fresh one under the shared checkpoint folder."""
    return warehouse or Warehouse(spark, new_run_folder(spark, purpose))
