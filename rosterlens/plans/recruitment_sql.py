"""Reference SQL for the recruitment reports, written for DuckDB over the input tables."""

_DOTTED = r"""CASE WHEN regexp_full_match({x}, '\d{{1,2}}\.\d{{1,2}}\.\d{{4}}')
     THEN CAST(try_strptime({x}, '%d.%m.%Y') AS DATE) END"""

_MERGE_CTE = """best AS (
  SELECT posting_id, deadline, n_total, n_female FROM (
    SELECT *, row_number() OVER (PARTITION BY posting_id
      ORDER BY n_total DESC NULLS FIRST, n_female DESC NULLS LAST, deadline DESC NULLS LAST) AS rn
    FROM applicants) WHERE rn = 1
),
merged AS (
  SELECT b.posting_id, b.deadline, b.n_total AS n_total_applicants, b.n_female AS n_female_applicants,
         h.published_until, h.n_total AS n_total_hired, h.n_female AS n_female_hired
  FROM best b LEFT JOIN hires h ON b.posting_id IS NOT DISTINCT FROM h.posting_id
)"""

_SHARES_CTE = f"""{_MERGE_CTE},
shares AS (
  SELECT posting_id, {_DOTTED.format(x="coalesce(deadline, published_until)")} AS deadline_date,
    n_total_applicants, n_female_applicants, n_total_hired, n_female_hired,
    round_even(CASE WHEN n_total_applicants <> 0 THEN CAST(n_female_applicants AS DOUBLE) / n_total_applicants END
               * 100 * 100, 0) / 100 AS applicant_pct,
    round_even(CASE WHEN n_total_hired <> 0 THEN CAST(n_female_hired AS DOUBLE) / n_total_hired END
               * 100 * 100, 0) / 100 AS hired_pct
  FROM merged
)"""

BEST_APPLICANT_ROW_SQL = f"""WITH {_MERGE_CTE}
SELECT * FROM best"""

RECRUITMENT_MERGE_SQL = f"""WITH {_MERGE_CTE}
SELECT * FROM merged"""

POSTING_SHARES_SQL = f"""WITH {_SHARES_CTE}
SELECT * FROM shares"""

RECRUITMENT_YEARLY_SQL = f"""WITH {_SHARES_CTE},
d AS (SELECT year(deadline_date) AS year, * FROM shares WHERE deadline_date IS NOT NULL),
s AS (SELECT year,
        sum(coalesce(n_total_applicants, 0)) AS a, sum(coalesce(n_female_applicants, 0)) AS af,
        sum(coalesce(n_total_hired, 0)) AS h, sum(coalesce(n_female_hired, 0)) AS hf
      FROM d GROUP BY year),
y AS (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM d),
f AS (SELECT y.year, CAST(coalesce(a, 0) AS BIGINT) AS n_total_applicants,
        CAST(coalesce(af, 0) AS BIGINT) AS n_female_applicants,
        CAST(coalesce(h, 0) AS BIGINT) AS n_total_hired, CAST(coalesce(hf, 0) AS BIGINT) AS n_female_hired
      FROM y LEFT JOIN s ON y.year = s.year)
SELECT CAST(year AS INTEGER) AS year, n_total_applicants, n_female_applicants, n_total_hired, n_female_hired,
  CASE WHEN n_total_applicants <> 0 THEN CAST(n_female_applicants AS DOUBLE) / n_total_applicants * 100 END AS applicant_pct,
  CASE WHEN n_total_hired <> 0 THEN CAST(n_female_hired AS DOUBLE) / n_total_hired * 100 END AS hired_pct,
  n_total_hired - n_female_hired AS n_male_hired
FROM f"""

APPLICANT_VALIDATION_SQL = f"""WITH rows AS (
  SELECT 'applicants' AS source, posting_id, deadline AS date_text, n_total, n_female FROM applicants
  UNION ALL
  SELECT 'hires', posting_id, published_until, n_total, n_female FROM hires
),
known AS (SELECT DISTINCT posting_id FROM applicants WHERE posting_id IS NOT NULL),
flagged AS (
  SELECT r.*, list_filter([
    CASE WHEN r.posting_id IS NULL THEN 'null_posting_id' END,
    CASE WHEN r.n_total IS NULL THEN 'null_total' END,
    CASE WHEN r.n_female IS NULL THEN 'null_female' END,
    CASE WHEN r.n_female > r.n_total THEN 'female_over_total' END,
    CASE WHEN r.date_text IS NOT NULL AND ({_DOTTED.format(x="r.date_text")}) IS NULL THEN 'bad_date' END,
    CASE WHEN r.source = 'hires' AND r.posting_id IS NOT NULL AND k.posting_id IS NULL THEN 'orphan_hire' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM rows r LEFT JOIN known k ON r.posting_id = k.posting_id
)
SELECT * FROM flagged WHERE len(reasons) > 0"""

RECRUITMENT_WORKBOOK_READ_SQL = """SELECT 'applicants' AS sheet, posting_id, deadline AS date_text, n_total, n_female FROM applicants
UNION ALL
SELECT 'hires', posting_id, published_until, n_total, n_female FROM hires"""
