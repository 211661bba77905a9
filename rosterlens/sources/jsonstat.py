"""JSON-stat 2.0 datasets: validation and flattening to one row per cell.

A dataset lists its dimensions in ``id`` with their sizes in ``size``; the
dense ``value`` array is row-major with the last dimension fastest, so the
category of dimension ``k`` at flat position ``p`` is
``(p div stride_k) mod size_k`` where ``stride_k`` is the product of the sizes
after ``k``. Everything runs as Spark SQL expressions: each document is
parsed once, its per-dimension strides and inverse category indexes are
computed once, and only then are the cells exploded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CATEGORY = T.StructType([
    T.StructField("index", T.StringType()),
    T.StructField("label", T.MapType(T.StringType(), T.StringType())),
])
_DIMENSION = T.StructType([T.StructField("label", T.StringType()), T.StructField("category", _CATEGORY)])

#: Parsed shape of a dataset; ``index`` is kept as text since it may be an
#: object (code -> position) or an array of codes, and so are cells, since one
#: may hold a mark such as ":" in place of a number.
DATASET = T.StructType([
    T.StructField("id", T.ArrayType(T.StringType())),
    T.StructField("size", T.ArrayType(T.LongType())),
    T.StructField("dimension", T.MapType(T.StringType(), _DIMENSION)),
    T.StructField("value", T.ArrayType(T.StringType())),
])

#: Output columns per dimension: (dimension id, code column, label column or None).
CUBE_DIMENSIONS = (
    ("Region", "region_code", None),
    ("Yrke", "occupation_code", None),
    ("Alder", "age_code", "age"),
    ("Kjonn", "sex_code", "sex"),
    ("ContentsCode", "measure_code", None),
    ("Tid", "quarter", None),
)


def parse_dataset(body: Column) -> Column:
    """Parse a JSON-stat body into :data:`DATASET` (null fields when malformed)."""
    return F.from_json(body, DATASET)


def _ordered_codes(index_text: Column) -> Column:
    """Codes of a category index by position; the index is an array of codes or an object of code and position."""
    entries = F.map_entries(F.from_json(index_text, T.MapType(T.StringType(), T.LongType())))
    placed = F.array_sort(F.transform(entries, lambda e: F.struct(e["value"], e["key"])))
    as_array = F.from_json(index_text, T.ArrayType(T.StringType()))
    return F.when(F.ltrim(index_text).startswith("["), as_array).otherwise(F.transform(placed, lambda e: e["key"]))


def _lists_positions(index_text: Column, n: Column) -> Column:
    """Whether a category index gives the positions 0 to ``n`` - 1 to ``n`` different codes."""
    positions = F.map_values(F.from_json(index_text, T.MapType(T.StringType(), T.LongType())))
    in_range = F.forall(positions, lambda p: F.coalesce((p >= 0) & (p < n), F.lit(False)))
    codes = F.from_json(index_text, T.ArrayType(T.StringType()))
    is_array = F.ltrim(index_text).startswith("[")
    listed = F.when(is_array, codes).otherwise(positions.cast("array<string>"))
    all_there = (F.size(listed) == n) & (F.size(F.array_distinct(listed)) == n)
    return all_there & F.when(is_array, F.forall(codes, lambda c: c.isNotNull())).otherwise(in_range)


def validate_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Structural checks per document.

    Adds ``parses``, ``n_cells`` (product of ``size``), ``n_values``,
    ``n_null``, ``dimension_order`` (``id`` joined with ``,``) and ``ok``: the
    body parses, ``id`` and ``size`` have equal length, every id names a
    dimension whose index lists exactly size-many distinct positions 0 to
    size-1, and there are as many values as cells. A document without
    dimensions has one cell.
    """
    ds = parse_dataset(F.col(body))
    parses = F.try_parse_json(F.col(body)).isNotNull()
    out = docs.withColumn("_ds", ds).withColumn("parses", parses)
    cells = F.col("_ds.value")
    ids, sizes, dims = F.col("_ds.id"), F.col("_ds.size"), F.col("_ds.dimension")
    n_cells = F.when(F.col("parses") & sizes.isNotNull(), F.aggregate(sizes, F.lit(1).cast("long"), F.try_multiply))

    def dim_ok(i: Column) -> Column:
        name = F.element_at(ids, i)
        return dims[name].isNotNull() & _lists_positions(dims[name]["category"]["index"], F.element_at(sizes, i))

    ok = (
        F.col("parses")
        & ids.isNotNull() & sizes.isNotNull() & (F.size(ids) == F.size(sizes))
        & ((F.size(ids) == 0) | F.forall(F.sequence(F.lit(1), F.size(ids)), dim_ok))
        & (F.size(cells) == F.col("n_cells"))
    )
    return (
        out.withColumn("n_cells", n_cells)
        .withColumn("n_values", F.when(cells.isNotNull(), F.size(cells).cast("long")))
        .withColumn("n_null", F.when(cells.isNotNull(), F.size(F.filter(cells, lambda v: v.isNull())).cast("long")))
        .withColumn("dimension_order", F.array_join(ids, ","))
        .withColumn("ok", F.coalesce(ok, F.lit(False)))
        .drop("_ds")
    )


def flatten_cells(
    docs: DataFrame, body: str = "body", keys: Sequence[str] = ("doc_id",), dimensions=CUBE_DIMENSIONS
) -> DataFrame:
    """One row per (document, cell) with each dimension's code (and label) and ``value``, null if it is no number."""
    ds = F.col("_ds")
    prepared = docs.select(*keys, parse_dataset(F.col(body)).alias("_ds"))
    per_dim = []
    for dim_id, code_col, _ in dimensions:
        # A dimension the document lacks gives null codes rather than an error.
        k = F.array_position(ds["id"], dim_id).cast("int")
        present = k > 0
        after = F.slice(ds["size"], k + 1, F.greatest(F.size(ds["size"]) - k, F.lit(0)))
        per_dim += [
            F.when(present, F.element_at(ds["size"], k)).alias(f"_n_{code_col}"),
            F.when(present, F.aggregate(after, F.lit(1).cast("long"), lambda a, x: a * x)).alias(f"_stride_{code_col}"),
            _ordered_codes(ds["dimension"][dim_id]["category"]["index"]).alias(f"_codes_{code_col}"),
            ds["dimension"][dim_id]["category"]["label"].alias(f"_labels_{code_col}"),
        ]
    # Per-document columns are computed in their own projection, below the
    # explode, so each document's strides and inverse indexes are built once.
    per_doc = prepared.select(*keys, *per_dim, ds["value"].alias("_values"))
    shaped = per_doc.select("*", F.posexplode("_values").alias("_pos", "value")).drop("_values")
    cols = [F.col(k) for k in keys]
    for _, code_col, label_col in dimensions:
        digit = F.pmod(F.floor(F.col("_pos") / F.col(f"_stride_{code_col}")), F.col(f"_n_{code_col}"))
        code = F.get(F.col(f"_codes_{code_col}"), digit.cast("int"))
        cols.append(code.alias(code_col))
        if label_col:
            cols.append(F.element_at(F.col(f"_labels_{code_col}"), code).alias(label_col))
    cols.append(F.col("value").try_cast("double").alias("value"))
    return shaped.select(*cols)
