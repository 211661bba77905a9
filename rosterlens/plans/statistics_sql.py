"""Reference SQL for the comparison reports, written for DuckDB over the input tables."""

ADMISSION_SHARE_SQL = """SELECT year,
  round_even(CASE WHEN n_total <> 0 THEN CAST(n_female AS DOUBLE) / n_total END * 100 * 10, 0) / 10 AS female_pct,
  'Tilbud studieplass' AS series
FROM admissions"""

COMPANY_COMPARISON_SQL = """SELECT company, n_total, n_female,
  CASE WHEN n_total <> 0 THEN CAST(100 * n_female AS DOUBLE) / n_total END AS female_pct
FROM companies
WHERE company IS NULL OR company NOT IN ('Kestrel Rail', 'Brightline Consulting')"""

# JSON-stat documents read with DuckDB's JSON functions; each cell's category per
# dimension is found by its digit in mixed radix over `size`, last dimension fastest.
_DOCS_CTE = r"""docs AS (
  SELECT doc_id, body, json_valid(body) AS parses,
    CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.id') AS VARCHAR[]) END AS ids,
    CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.size') AS BIGINT[]) END AS sizes,
    CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.value') AS DOUBLE[]) END AS vals
  FROM stat_documents
),
checked AS (
  SELECT *,
    CASE WHEN parses AND sizes IS NOT NULL
         THEN CAST(coalesce(list_aggregate(sizes, 'product'), 1) AS BIGINT) END AS n_cells,
    coalesce(parses AND ids IS NOT NULL AND sizes IS NOT NULL AND len(ids) = len(sizes) AND len(ids) > 0
      AND list_bool_and(list_transform(range(1, len(ids) + 1), lambda i:
            json_extract(body, '$.dimension."' || ids[i] || '".category.index') IS NOT NULL
            AND len(json_keys(json_extract(body, '$.dimension."' || ids[i] || '".category.index'))) = sizes[i]
            AND list_sort(list_distinct(list_transform(
                  json_keys(json_extract(body, '$.dimension."' || ids[i] || '".category.index')),
                  lambda k: CAST(json_extract(body, '$.dimension."' || ids[i] || '".category.index."' || k || '"') AS BIGINT))))
                = range(0, sizes[i])))
      AND len(vals) = coalesce(list_aggregate(sizes, 'product'), 1), false) AS ok
  FROM docs
)"""


def _dim(dim: str) -> str:
    """Code of dimension ``dim`` at flat position ``pos`` of the current document."""
    idx = f"""json_extract(body, '$.dimension.{dim}.category.index')"""
    k = f"list_position(ids, '{dim}')"
    stride = f"CAST(coalesce(list_aggregate(list_slice(sizes, {k} + 1, len(sizes)), 'product'), 1) AS BIGINT)"
    digit = f"((pos // {stride}) % sizes[{k}])"
    return (
        f"list_filter(json_keys({idx}), lambda key: "
        f"""CAST(json_extract({idx}, '$."' || key || '"') AS BIGINT) = {digit})[1]"""
    )


def _label(dim: str, code: str) -> str:
    return f"""json_extract_string(body, '$.dimension.{dim}.category.label."' || {code} || '"')"""


STAT_CUBE_ROWS_SQL = f"""WITH {_DOCS_CTE},
cells AS (
  SELECT doc_id, body, ids, sizes, vals, unnest(range(0, len(vals))) AS pos FROM checked WHERE ok
),
coded AS (
  SELECT doc_id, body, pos, vals[pos + 1] AS value,
    {_dim("Region")} AS region_code, {_dim("Yrke")} AS occupation_code,
    {_dim("Alder")} AS age_code, {_dim("Kjonn")} AS sex_code,
    {_dim("ContentsCode")} AS measure_code, {_dim("Tid")} AS quarter
  FROM cells
)
SELECT doc_id, region_code, occupation_code, age_code, {_label("Alder", "age_code")} AS age,
  sex_code, {_label("Kjonn", "sex_code")} AS sex, measure_code, quarter, value
FROM coded"""

CUBE_SLICE_SQL = f"""SELECT * FROM ({STAT_CUBE_ROWS_SQL})
WHERE occupation_code IN ('Y2500') AND measure_code IN ('Sysselsatte')"""

CUBE_SEX_PIVOT_SQL = f"""WITH c AS ({STAT_CUBE_ROWS_SQL})
SELECT doc_id, occupation_code, quarter, age,
  coalesce(max(CASE WHEN sex = 'Begge kjønn' THEN value END), 0.0) AS "both",
  coalesce(max(CASE WHEN sex = 'Menn' THEN value END), 0.0) AS men,
  coalesce(max(CASE WHEN sex = 'Kvinner' THEN value END), 0.0) AS women
FROM c GROUP BY doc_id, occupation_code, quarter, age"""

OCCUPATION_SHARE_BY_AGE_SQL = f"""WITH p AS ({CUBE_SEX_PIVOT_SQL})
SELECT doc_id, occupation_code, quarter, age,
  round_even(CASE WHEN "both" <> 0 THEN women / "both" END * 100 * 100, 0) / 100 AS female_pct,
  CAST(CASE age WHEN 'Under 40 år' THEN 1 WHEN '40-54 år' THEN 2 WHEN '55 år eller eldre' THEN 3
       WHEN 'Alle aldre' THEN 4 ELSE 0 END AS INTEGER) AS age_order
FROM p WHERE ends_with(quarter, 'K1')"""

OCCUPATION_SHARE_YEARLY_SQL = f"""WITH a AS ({OCCUPATION_SHARE_BY_AGE_SQL})
SELECT doc_id, occupation_code, CAST(substr(quarter, 1, 4) AS BIGINT) AS year, female_pct
FROM a WHERE age = 'Alle aldre'"""

ADMISSION_VS_WORKFORCE_SQL = f"""WITH w AS (
  SELECT * FROM ({OCCUPATION_SHARE_YEARLY_SQL}) WHERE doc_id = (SELECT min(doc_id) FROM stat_documents)
),
a AS ({ADMISSION_SHARE_SQL})
SELECT coalesce(a.year, w.year) AS year, a.year AS admission_year, w.year AS workforce_year,
  a.female_pct AS admission_pct, w.female_pct AS workforce_pct
FROM a FULL OUTER JOIN w ON a.year = w.year"""

STAT_DOCUMENT_VALIDATION_SQL = f"""WITH {_DOCS_CTE}
SELECT doc_id, parses, n_cells,
  CAST(len(vals) AS BIGINT) AS n_values,
  CAST(len(list_filter(vals, lambda v: v IS NULL)) AS BIGINT) AS n_null,
  array_to_string(ids, ',') AS dimension_order, ok
FROM checked"""
