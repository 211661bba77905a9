"""Outside comparisons: study admissions and other companies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.shares import pct_rounded, pct_scaled_first

#: Series name of the admission share.
ADMISSION_SERIES = "Tilbud studieplass"
#: Companies left out of the comparison by default.
DEFAULT_EXCLUDED_COMPANIES = ("Kestrel Rail", "Brightline Consulting")


def admission_share(admissions: DataFrame, series: str = ADMISSION_SERIES) -> DataFrame:
    """Female share of study-place offers per admission row, one decimal."""
    return admissions.select(
        "year", pct_rounded(F.col("n_female"), F.col("n_total"), 1).alias("female_pct"), F.lit(series).alias("series")
    )


def align_years(admissions: DataFrame, workforce: DataFrame) -> DataFrame:
    """Full outer join of the two yearly series, keeping both keys and a coalesced year."""
    a = admissions.select(F.col("year").alias("admission_year"), F.col("female_pct").alias("admission_pct"))
    w = workforce.select(F.col("year").alias("workforce_year"), F.col("female_pct").alias("workforce_pct"))
    joined = a.join(w, a["admission_year"] == w["workforce_year"], "full")
    return joined.select(
        F.coalesce("admission_year", "workforce_year").alias("year"),
        "admission_year", "workforce_year", "admission_pct", "workforce_pct",
    )


def company_shares(companies: DataFrame, excluded: Sequence[str] = DEFAULT_EXCLUDED_COMPANIES) -> DataFrame:
    """Companies less the excluded ones (a null name stays), with ``100 * n / total``."""
    kept = companies.where(F.col("company").isNull() | ~F.col("company").isin(*excluded))
    return kept.select("company", "n_total", "n_female", pct_scaled_first(F.col("n_female"), F.col("n_total")).alias("female_pct"))
