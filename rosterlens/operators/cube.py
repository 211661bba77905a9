"""Labour-statistics cube reports: slices, sex pivot and female shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.dates import quarter_year
from rosterlens.functions.shares import pct_rounded
from rosterlens.operators.ranking import list_position
from rosterlens.operators.reshape import pivot_wide

#: Sex labels of the cube, as published.
SEX_LABELS = {"both": "Begge kjønn", "men": "Menn", "women": "Kvinner"}
#: Age bands of the cube, in display order.
AGE_BANDS = ("Under 40 år", "40-54 år", "55 år eller eldre", "Alle aldre")
#: The all-ages band.
ALL_AGES = "Alle aldre"
ALL = "all"


def slice_cells(
    cells: DataFrame,
    occupations: Sequence[str] | str = ("Y2500",),
    ages: Sequence[str] | str = ALL,
    sexes: Sequence[str] | str = ALL,
    measures: Sequence[str] | str = ("Sysselsatte",),
) -> DataFrame:
    """Keep cells whose codes are all selected; ``'all'`` keeps every value."""
    out = cells
    for col, chosen in (("occupation_code", occupations), ("age_code", ages), ("sex_code", sexes), ("measure_code", measures)):
        if chosen != ALL:
            out = out.where(F.col(col).isin(*chosen))
    return out


def sex_pivot(cells: DataFrame) -> DataFrame:
    """Both-sexes, men and women side by side per document, quarter and age.

    A null or missing cell is 0. Two cells of one sex for the same key raise
    an error instead of being silently merged.
    """
    return pivot_wide(
        cells, ["doc_id", "occupation_code", "quarter", "age"], "sex",
        {label: out for out, label in SEX_LABELS.items()}, "value", fill=0.0,
    )


def female_share_by_age(pivot: DataFrame) -> DataFrame:
    """Female share of the both-sexes cell per first quarter and age band."""
    return pivot.where(F.col("quarter").endswith("K1")).select(
        "doc_id", "occupation_code", "quarter", "age",
        pct_rounded(F.col("women"), F.col("both"), 2).alias("female_pct"),
        list_position(F.col("age"), AGE_BANDS).alias("age_order"),
    )


def female_share_yearly(by_age: DataFrame) -> DataFrame:
    """The all-ages share per document and year (from the first quarter)."""
    return by_age.where(F.col("age") == ALL_AGES).select(
        "doc_id", "occupation_code", quarter_year(F.col("quarter")).alias("year"), "female_pct"
    )
