"""DuckDB statements that restate the reports on people over time, re-exports and name spelling."""

from rosterlens.plans.roster_sql import _PEOPLE_CTE

MEMBERSHIP_SPELLS_SQL = f"""WITH {_PEOPLE_CTE},
stored AS (SELECT month, row_number() OVER (ORDER BY month) AS nth FROM (SELECT DISTINCT month FROM roster)),
held AS (SELECT DISTINCT person_id, team, month, nth FROM active JOIN stored USING (month)
         WHERE person_id IS NOT NULL AND team IS NOT NULL),
runs AS (SELECT *, nth - row_number() OVER (PARTITION BY person_id, team ORDER BY nth) AS run FROM held)
SELECT person_id, team, min(month) AS first_month, max(month) AS last_month, count(*) AS n_months,
  max(nth) = (SELECT max(nth) FROM stored) AS ongoing
FROM runs GROUP BY person_id, team, run"""

COHORT_RETENTION_SQL = f"""WITH {_PEOPLE_CTE},
p AS (SELECT person_id, month, label FROM people WHERE person_id IS NOT NULL),
j AS (SELECT person_id, min(month) AS cohort FROM p GROUP BY person_id),
c AS (SELECT j.person_id, cohort, min(label) AS label FROM j JOIN p ON p.person_id = j.person_id AND month = cohort
      WHERE cohort > (SELECT min(month) FROM p) GROUP BY j.person_id, cohort),
n AS (SELECT cohort, label, count(*) AS n_joined FROM c GROUP BY cohort, label),
g AS (SELECT * FROM n JOIN (SELECT DISTINCT month FROM p) ON month >= cohort),
r AS (SELECT cohort, c.label, month, count(DISTINCT person_id) AS n FROM c JOIN p USING (person_id) GROUP BY cohort, c.label, month)
SELECT cohort, label, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since, n_joined,
  coalesce(n, 0) AS n_present, 100 * coalesce(n, 0) / n_joined AS retained_pct
FROM g LEFT JOIN r USING (cohort, label, month)"""

AREA_MOVES_SQL = f"""WITH {_PEOPLE_CTE},
stored AS (SELECT month, lag(month) OVER (ORDER BY month) AS prev FROM (SELECT DISTINCT month FROM roster))
SELECT a.month, b.area AS from_area, a.area AS to_area, a.label, count(*) AS n_moved
FROM people a JOIN stored s ON a.month = s.month JOIN people b ON b.month = s.prev AND b.email = a.email
WHERE a.area <> b.area GROUP BY ALL"""

REEXPORT_CHANGES_SQL = """WITH
e AS (SELECT date_trunc('month', exported_at)::DATE AS month, affiliation, area, cluster, team, person_id, given_names,
        surname, member_type, roles, other, email, start_date, end_date FROM roster_export),
r AS (SELECT month, affiliation, area, cluster, team, person_id, given_names,
        surname, member_type, roles, other, email, start_date, end_date FROM roster),
added AS (SELECT * FROM e WHERE month IN (SELECT month FROM r) EXCEPT SELECT * FROM r),
removed AS (SELECT * FROM r WHERE month IN (SELECT month FROM e) EXCEPT SELECT * FROM e)
SELECT month, status, * EXCLUDE (month, status)
FROM (SELECT 'added' AS status, * FROM added UNION ALL SELECT 'removed', * FROM removed)"""

NAME_SPELLING_FIXES_SQL = f"""WITH {_PEOPLE_CTE.replace("member_type, email,", "member_type, email, given_names,").replace("email, source,", "email, source, given_names,")},
w AS (SELECT regexp_extract(regexp_replace(given_names, '^\\s+', ''), '^[^ \\-]*', 0) AS written, count(*) AS n
      FROM people WHERE source = 'none' AND given_names IS NOT NULL GROUP BY 1)
SELECT written, first_name AS lexicon_name,
  CASE WHEN label IN ('male', 'female') THEN label ELSE 'unknown' END AS label, n
FROM w JOIN name_lexicon ON lower(nfc_normalize(written)) = lower(nfc_normalize(first_name))"""
