"""Reference SQL for the roster quality reports, written for DuckDB over the input tables."""

_ISO = r"""CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{1,2}}-\d{{1,2}}')
     THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"""

ROSTER_VALIDATION_SQL = f"""WITH f AS (
  SELECT month, person_id, email, area, team, start_date, end_date, list_filter([
    CASE WHEN person_id IS NULL THEN 'null_person_id' END,
    CASE WHEN email IS NULL THEN 'null_email' END,
    CASE WHEN area IS NULL THEN 'null_area' END,
    CASE WHEN ({_ISO.format(x="start_date")}) IS NULL THEN 'bad_start' END,
    CASE WHEN end_date IS NOT NULL AND ({_ISO.format(x="end_date")}) IS NULL THEN 'bad_end' END,
    CASE WHEN ({_ISO.format(x="end_date")}) < ({_ISO.format(x="start_date")}) THEN 'end_before_start' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM roster
)
SELECT * FROM f WHERE len(reasons) > 0"""

DUPLICATE_ROSTER_ROWS_SQL = """SELECT month, person_id, email, team, roles, CAST(count(*) AS BIGINT) AS n_copies
FROM roster
GROUP BY affiliation, area, cluster, team, person_id, given_names, surname, member_type, roles, other,
         email, start_date, end_date, month
HAVING count(*) > 1"""

PERSON_MULTI_EMAIL_SQL = """SELECT month, person_id, CAST(count(DISTINCT email) AS BIGINT) AS n_emails,
  list_sort(list(DISTINCT email)) AS emails
FROM roster WHERE person_id IS NOT NULL AND email IS NOT NULL
GROUP BY month, person_id HAVING count(DISTINCT email) > 1"""

MONTHS_TO_LOAD_SQL = """WITH e AS (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', exported_at) AS DATE)) AS DATE) AS month
  FROM roster_export
)
SELECT e.month, CAST(count(*) AS BIGINT) AS n_rows,
  e.month IN (SELECT DISTINCT month FROM roster) AS stored
FROM e GROUP BY e.month"""

APPROX_PEOPLE_EXACT_SQL = """SELECT month, area, CAST(count(DISTINCT person_id) AS BIGINT) AS n_people
FROM roster WHERE area IS NOT NULL AND person_id IS NOT NULL GROUP BY month, area"""
