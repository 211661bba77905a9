"""Reports on labour statistics, study admissions and other companies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.comparisons import (
    DEFAULT_EXCLUDED_COMPANIES,
    admission_share as share_of_offers,
    align_years,
    company_shares,
)
from rosterlens.operators.cube import ALL, female_share_by_age, female_share_yearly, sex_pivot, slice_cells
from rosterlens.plans.inputs import run_warehouse
from rosterlens.sources.jsonstat import flatten_cells, validate_documents
from rosterlens.sources.tables import read_table
from rosterlens.warehouse import Warehouse


def stat_document_validation(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Structural checks of every statistics document.

    Documents failing a check are written to a quarantine table (with their
    body and checks) before anything is flattened; the check rows of all
    documents are returned.
    """
    wh = run_warehouse(spark, warehouse, "statistics")
    checked = validate_documents(read_table(spark, folder, "stat_documents"))
    checked.where(~F.col("ok")).write.mode("overwrite").parquet(wh.path("stat_documents_quarantine"))
    return checked.select("doc_id", "parses", "n_cells", "n_values", "n_null", "dimension_order", "ok")


def valid_documents(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Documents that pass the checks; the others are set aside in a quarantine table."""
    checked = validate_documents(read_table(spark, folder, "stat_documents"))
    if warehouse is not None:
        checked.where(~F.col("ok")).write.mode("overwrite").parquet(warehouse.path("stat_documents_quarantine"))
    return checked.where(F.col("ok")).select("doc_id", "fetched_at", "body")


def stat_cube_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled row per cell of every valid statistics document."""
    return flatten_cells(valid_documents(spark, folder))


def cube_slice(
    spark: SparkSession,
    folder: str,
    occupations: Sequence[str] | str = ("Y2500",),
    ages: Sequence[str] | str = ALL,
    sexes: Sequence[str] | str = ALL,
    measures: Sequence[str] | str = ("Sysselsatte",),
) -> DataFrame:
    """Cells selected by occupation, age, sex and measure codes."""
    return slice_cells(stat_cube_rows(spark, folder), occupations, ages, sexes, measures)


def cube_sex_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Both-sexes, men and women side by side per document, quarter and age."""
    return sex_pivot(stat_cube_rows(spark, folder))


def occupation_share_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Female share per first quarter and age band, per document."""
    return female_share_by_age(cube_sex_pivot(spark, folder))


def occupation_share_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly all-ages female share per document."""
    return female_share_yearly(occupation_share_by_age(spark, folder))


def admission_share(spark: SparkSession, folder: str) -> DataFrame:
    """Female share of study-place offers per admission year."""
    return share_of_offers(read_table(spark, folder, "admissions"))


def admission_vs_workforce(spark: SparkSession, folder: str, doc_id: int | None = None) -> DataFrame:
    """Admission share beside one document's workforce share, years from either side."""
    yearly = occupation_share_yearly(spark, folder)
    if doc_id is None:
        docs = read_table(spark, folder, "stat_documents")
        chosen = yearly.where(F.col("doc_id") == docs.select(F.min("doc_id")).scalar())
    else:
        chosen = yearly.where(F.col("doc_id") == F.lit(doc_id))
    return align_years(admission_share(spark, folder), chosen)


def company_comparison(spark: SparkSession, folder: str, excluded: Sequence[str] = DEFAULT_EXCLUDED_COMPANIES) -> DataFrame:
    """Developers and share of women at other companies, less the excluded ones."""
    return company_shares(read_table(spark, folder, "companies"), excluded)
