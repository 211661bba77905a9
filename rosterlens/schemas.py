"""Declared schemas of the stored and input tables, and schema conformance.

Every table is read and written with an explicit ``StructType`` so that no
job depends on inference, and so that a missing column fails loudly before
anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DateType()


def struct_of(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A schema of nullable fields from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ROSTER_EXPORT_COLUMNS = [
    "affiliation", "area", "cluster", "team", "person_id", "given_names",
    "surname", "member_type", "roles", "other", "email", "start_date",
    "end_date",
]

ROSTER = struct_of(*[(c, S) for c in ROSTER_EXPORT_COLUMNS], ("month", D))

ROSTER_EXPORT = struct_of(
    ("exported_at", T.TimestampType()), *[(c, S) for c in ROSTER_EXPORT_COLUMNS]
)

NAME_LEXICON = struct_of(("first_name", S), ("label", S))
NAME_OVERRIDES = struct_of(("name", S), ("label", S))
SELF_REPORTED_GENDER = struct_of(("person_id", S), ("month", D), ("gender", S))

APPLICANTS = struct_of(("posting_id", L), ("deadline", S), ("n_total", L), ("n_female", L))
HIRES = struct_of(("posting_id", L), ("published_until", S), ("n_total", L), ("n_female", L))

STAT_DOCUMENTS = struct_of(("doc_id", L), ("fetched_at", T.TimestampType()), ("body", S))
ADMISSIONS = struct_of(("year", L), ("n_female", L), ("n_total", L))
COMPANIES = struct_of(("company", S), ("n_female", L), ("n_total", L))

PEOPLE = struct_of(
    ("month", D), ("person_id", S), ("area", S), ("team", S), ("roles", S),
    ("member_type", S), ("first_name", S), ("label", S),
)
COUNTS = [("n_total", L), ("n_female", L), ("n_unknown", L)]
AREA_STATS = struct_of(("month", D), ("area", S), *COUNTS)
AREA_ROLE_STATS = struct_of(("month", D), ("area", S), ("role", S), *COUNTS)
ROLE_STATS = struct_of(("month", D), ("role", S), *COUNTS)

RECRUITMENT_MERGE = struct_of(
    ("posting_id", L), ("deadline", S), ("n_total_applicants", L),
    ("n_female_applicants", L), ("published_until", S), ("n_total_hired", L),
    ("n_female_hired", L),
)

#: Schemas of the named input tables, used when reading a folder of tables.
INPUT_TABLES: dict[str, T.StructType] = {
    "roster": ROSTER,
    "roster_export": ROSTER_EXPORT,
    "name_lexicon": NAME_LEXICON,
    "name_overrides": NAME_OVERRIDES,
    "self_reported_gender": SELF_REPORTED_GENDER,
    "applicants": APPLICANTS,
    "hires": HIRES,
    "stat_documents": STAT_DOCUMENTS,
    "admissions": ADMISSIONS,
    "companies": COMPANIES,
}

#: Schemas of the tables the monthly jobs store.
STORED_TABLES: dict[str, T.StructType] = {
    "roster": ROSTER,
    "people": PEOPLE,
    "area_stats": AREA_STATS,
    "area_role_stats": AREA_ROLE_STATS,
    "role_stats": ROLE_STATS,
    "self_reported_gender": SELF_REPORTED_GENDER,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``, in the schema's column order.

    Raises ``ValueError`` naming every declared column that ``df`` lacks, so
    a renamed or dropped export column never reaches a stored table.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns for conformed schema: {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
