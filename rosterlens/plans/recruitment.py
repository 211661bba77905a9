"""Recruitment reports: postings merged with hires, shares, yearly sums, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens import schemas
from rosterlens.operators.recruitment import (
    best_applicant_row as best_rows,
    failing_rows,
    flag_applicants,
    flag_hires,
    merge_hires,
    posting_shares as shares_of,
    yearly_recruitment,
)
from rosterlens.plans.inputs import run_warehouse
from rosterlens.sources.csv_files import read_semicolon_csv, write_semicolon_csv
from rosterlens.sources.tables import read_table
from rosterlens.warehouse import Warehouse


def _merged(spark: SparkSession, folder: str) -> DataFrame:
    return merge_hires(best_rows(read_table(spark, folder, "applicants")), read_table(spark, folder, "hires"))


def best_applicant_row(spark: SparkSession, folder: str) -> DataFrame:
    """One applicant row per posting: the one with the most applicants."""
    return best_rows(read_table(spark, folder, "applicants"))


def recruitment_merge(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Postings with their hires, written as a ``;``-separated file and returned."""
    wh = run_warehouse(spark, warehouse, "recruitment")
    merged = _merged(spark, folder)
    # A warehouse the caller passes holds the file as a table, replaced on each run.
    write_semicolon_csv(merged, wh.path("recruitment_merge_csv"), "overwrite" if warehouse else "errorifexists")
    return merged


def recruitment_csv_round_trip(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the merged postings as ``;``-separated text and read them back typed."""
    wh = run_warehouse(spark, warehouse, "recruitment")
    path = wh.path("recruitment_merge_csv")
    write_semicolon_csv(_merged(spark, folder), path, "overwrite" if warehouse else "errorifexists")
    return read_semicolon_csv(spark, path, schemas.RECRUITMENT_MERGE)


def posting_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Merged postings with a deadline date and female shares of applicants and hires."""
    return shares_of(_merged(spark, folder))


def recruitment_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants and hires per calendar year with shares of the yearly sums."""
    return yearly_recruitment(shares_of(_merged(spark, folder)))


def applicant_validation(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Applicant and hire rows failing a check, stored in a quarantine table.

    The rows that pass are stored beside it, each table with its own columns,
    for the downstream reports.
    """
    wh = run_warehouse(spark, warehouse, "recruitment")
    applicants = read_table(spark, folder, "applicants")
    flagged = {"applicants": flag_applicants(applicants), "hires": flag_hires(read_table(spark, folder, "hires"), applicants)}
    failing_rows(*flagged.values()).write.mode("overwrite").parquet(wh.path("recruitment_quarantine"))
    for name, rows in flagged.items():
        rows.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(wh.path(f"{name}_passed"))
    return wh.spark.read.parquet(wh.path("recruitment_quarantine"))
