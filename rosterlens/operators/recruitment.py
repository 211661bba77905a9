"""Recruitment: applicants per posting, hires per posting, yearly summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.dates import parse_dotted_date
from rosterlens.functions.shares import pct_rounded, ratio_pct


def best_applicant_row(applicants: DataFrame) -> DataFrame:
    """One applicant row per posting: the one with the most applicants.

    A null applicant total beats every number; ties go to the greater female
    count, then the greater deadline text, nulls last. All null posting ids
    form one group. The ``row_number() == 1`` filter is planned as a partial
    group limit before the shuffle.
    """
    w = Window.partitionBy("posting_id").orderBy(
        F.col("n_total").desc_nulls_first(), F.col("n_female").desc_nulls_last(), F.col("deadline").desc_nulls_last()
    )
    return (
        applicants.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("posting_id", "deadline", "n_total", "n_female")
    )


def merge_hires(best: DataFrame, hires: DataFrame) -> DataFrame:
    """Postings with each of their hire rows; a null posting id matches a null one.

    Hires are not deduplicated, so a posting appears once per hire row, or
    once with null hire columns when none matches. Hires without a posting id
    can be many and would meet in one task, so they are kept out of the large
    join: the few postings without an id are sent to them instead.
    """
    left = best.select(
        "posting_id", "deadline",
        F.col("n_total").alias("n_total_applicants"), F.col("n_female").alias("n_female_applicants"),
    )
    right = hires.select(
        F.col("posting_id").alias("_hire_posting"), "published_until",
        F.col("n_total").alias("n_total_hired"), F.col("n_female").alias("n_female_hired"),
    )
    same = F.col("posting_id") == F.col("_hire_posting")
    joined = left.where(F.col("posting_id").isNotNull()).join(right.where(F.col("_hire_posting").isNotNull()), same, "left")
    unnamed, hired = left.where(F.col("posting_id").isNull()), right.where(F.col("_hire_posting").isNull())
    both_null = F.col("posting_id").eqNullSafe(F.col("_hire_posting"))
    matched = hired.join(F.broadcast(unnamed), both_null)
    alone = unnamed.join(hired.select("_hire_posting").limit(1), both_null, "left_anti")
    columns = (
        "posting_id", "deadline", "n_total_applicants", "n_female_applicants",
        "published_until", "n_total_hired", "n_female_hired",
    )
    return joined.select(*columns).unionByName(matched.select(*columns)).unionByName(alone, allowMissingColumns=True)


def posting_shares(merged: DataFrame) -> DataFrame:
    """Each merged row with a deadline date and the female shares, two decimals.

    The deadline falls back to the end of publication when it is missing.
    """
    return merged.select(
        "posting_id",
        parse_dotted_date(F.coalesce(F.col("deadline"), F.col("published_until"))).alias("deadline_date"),
        "n_total_applicants", "n_female_applicants", "n_total_hired", "n_female_hired",
        pct_rounded(F.col("n_female_applicants"), F.col("n_total_applicants"), 2).alias("applicant_pct"),
        pct_rounded(F.col("n_female_hired"), F.col("n_total_hired"), 2).alias("hired_pct"),
    )


SUMMED = ("n_total_applicants", "n_female_applicants", "n_total_hired", "n_female_hired")


def yearly_recruitment(shares: DataFrame) -> DataFrame:
    """Sums per calendar year, every year from first to last, shares of the sums.

    Empty years are 0; rows without a date are left out.
    """
    dated = shares.where(F.col("deadline_date").isNotNull()).withColumn("year", F.year("deadline_date"))
    sums = dated.groupBy("year").agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in SUMMED])
    span = dated.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    years = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("year"))
    full = years.join(sums, "year", "left").fillna(0, subset=list(SUMMED))
    return full.select(
        F.col("year").cast("int").alias("year"),
        *SUMMED,
        ratio_pct(F.col("n_female_applicants"), F.col("n_total_applicants")).alias("applicant_pct"),
        ratio_pct(F.col("n_female_hired"), F.col("n_total_hired")).alias("hired_pct"),
        (F.col("n_total_hired") - F.col("n_female_hired")).alias("n_male_hired"),
    )


#: Checks on applicant and hire rows, in reporting order.
RECRUITMENT_CHECKS = ("null_posting_id", "null_total", "null_female", "female_over_total", "bad_date", "orphan_hire")


def _failed_checks(date_text: str, orphan: Column) -> Column:
    """Names of the checks that a row fails (maybe none)."""
    checks = {
        "null_posting_id": F.col("posting_id").isNull(),
        "null_total": F.col("n_total").isNull(),
        "null_female": F.col("n_female").isNull(),
        "female_over_total": F.coalesce(F.col("n_female") > F.col("n_total"), F.lit(False)),
        "bad_date": F.col(date_text).isNotNull() & parse_dotted_date(F.col(date_text)).isNull(),
        "orphan_hire": orphan,
    }
    return F.array_compact(F.array(*[F.when(checks[c], F.lit(c)) for c in RECRUITMENT_CHECKS]))


def flag_applicants(applicants: DataFrame) -> DataFrame:
    """Applicant rows with ``reasons``, the checks that each fails."""
    return applicants.withColumn("reasons", _failed_checks("deadline", F.lit(False)))


def flag_hires(hires: DataFrame, applicants: DataFrame) -> DataFrame:
    """Hire rows with ``reasons``; a posting id that no applicant row has is one of them."""
    known = applicants.where(F.col("posting_id").isNotNull()).select(F.col("posting_id").alias("_known")).distinct()
    rows = hires.join(known, hires["posting_id"] == known["_known"], "left")
    orphan = F.col("posting_id").isNotNull() & F.col("_known").isNull()
    return rows.withColumn("reasons", _failed_checks("published_until", orphan)).drop("_known")


def failing_rows(flagged_applicants: DataFrame, flagged_hires: DataFrame) -> DataFrame:
    """Rows that fail a check, of both tables, as ``source, posting_id, date_text, n_total, n_female, reasons``."""
    parts = [
        rows.where(F.size("reasons") > 0).select(
            F.lit(source).alias("source"), "posting_id", F.col(date_text).alias("date_text"), "n_total", "n_female", "reasons"
        )
        for source, rows, date_text in (("applicants", flagged_applicants, "deadline"), ("hires", flagged_hires, "published_until"))
    ]
    return parts[0].unionByName(parts[1])
