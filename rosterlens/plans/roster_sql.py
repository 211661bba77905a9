"""Reference SQL for the roster reports, written for DuckDB.

Each constant computes one report straight from the input tables
(``roster``, ``name_lexicon``, ``name_overrides``), independently of the
Spark plans, and serves as a test oracle for them. Shares use DuckDB's
``round_even`` on the same scaled doubles as the Spark code, so the bits
agree.
"""

# Active, deduplicated, labelled roster rows (with the e-mail key and the label source).
_PEOPLE_CTE = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(start_date, '\d{4}-\d{1,2}-\d{1,2}')
         THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
    CASE WHEN regexp_full_match(end_date, '\d{4}-\d{1,2}-\d{1,2}')
         THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e
  FROM roster
),
active AS (
  SELECT * FROM parsed
  WHERE s IS NOT NULL AND month > s AND month < coalesce(e, DATE '2099-01-01')
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY month, email
    ORDER BY area DESC NULLS LAST, team ASC NULLS LAST, person_id ASC NULLS LAST,
             roles ASC NULLS LAST, given_names ASC NULLS LAST, member_type ASC NULLS LAST) AS rn
  FROM active
),
kept AS (
  SELECT month, person_id, area, team, roles, member_type, email,
         regexp_extract(given_names, '^[^ \-]*', 0) AS first_name
  FROM ranked WHERE rn = 1
),
forced AS (
  SELECT regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
         bool_or(label = 'female') AS on_female, bool_or(label = 'male') AS on_male
  FROM name_overrides GROUP BY 1
),
named AS (
  SELECT k.*,
    CASE WHEN f.on_male THEN 'male' WHEN f.on_female THEN 'female' ELSE x.label END AS raw_label,
    CASE WHEN f.on_male THEN 'male_list' WHEN f.on_female THEN 'female_list'
         WHEN x.label IS NOT NULL THEN 'lexicon' ELSE 'none' END AS source
  FROM kept k
  LEFT JOIN forced f ON k.first_name = f.name
  LEFT JOIN name_lexicon x ON k.first_name = x.first_name
),
people AS (
  SELECT month, person_id, area, team, roles, member_type, first_name, email, source,
    CASE WHEN raw_label IS NULL OR raw_label IN ('mostly_male', 'mostly_female', 'andy')
         THEN 'unknown' ELSE raw_label END AS label
  FROM named
)"""

_COUNTS = """CAST(count(*) AS BIGINT) AS n_total,
    CAST(count_if(label = 'female') AS BIGINT) AS n_female,
    CAST(count_if(label = 'unknown') AS BIGINT) AS n_unknown"""

_AREA_STATS_CTE = f"""{_PEOPLE_CTE},
area_stats AS (
  SELECT month, area, {_COUNTS}
  FROM people WHERE area IS NOT NULL GROUP BY month, area
)"""

_VOCAB_CTE = """vocab AS (
  SELECT DISTINCT unnest(string_split(roles, ', ')) AS role FROM people WHERE roles IS NOT NULL
)"""

_AREA_ROLE_CTE = f"""{_PEOPLE_CTE},
{_VOCAB_CTE},
area_role_stats AS (
  SELECT p.month, p.area, v.role, {_COUNTS}
  FROM people p JOIN vocab v ON regexp_matches(p.roles, v.role)
  WHERE p.area IS NOT NULL AND p.roles IS NOT NULL
  GROUP BY p.month, p.area, v.role
),
role_stats AS (
  SELECT month, role, CAST(sum(n_total) AS BIGINT) AS n_total,
    CAST(sum(n_female) AS BIGINT) AS n_female, CAST(sum(n_unknown) AS BIGINT) AS n_unknown
  FROM area_role_stats GROUP BY month, role
)"""

PEOPLE_SQL = f"""WITH {_PEOPLE_CTE}
SELECT month, person_id, area, team, roles, member_type, first_name, label FROM people"""

ACTIVE_MEMBERSHIPS_SQL = f"""WITH {_PEOPLE_CTE}
SELECT month, person_id, email, area, team, roles, given_names, member_type, s AS start, e AS "end"
FROM active"""

AREA_STATS_SQL = f"""WITH {_AREA_STATS_CTE}
SELECT * FROM area_stats"""

AREA_SHARE_SUMMARY_SQL = f"""WITH {_AREA_STATS_CTE}
SELECT *, round_even(100 * n_female / n_total * 10, 0) / 10 AS female_pct,
          round_even(100 * n_unknown / n_total * 10, 0) / 10 AS unknown_pct
FROM area_stats"""

MONTHLY_TOTALS_SQL = f"""WITH {_PEOPLE_CTE},
t AS (SELECT month, {_COUNTS} FROM people GROUP BY month)
SELECT *, round_even(100 * n_female / n_total * 10, 0) / 10 AS female_pct,
          round_even(100 * n_unknown / n_total * 10, 0) / 10 AS unknown_pct
FROM t"""

MEMBER_TYPE_STATS_SQL = f"""WITH {_PEOPLE_CTE}
SELECT month, member_type, {_COUNTS} FROM people WHERE member_type IS NOT NULL
GROUP BY month, member_type"""

LABEL_MIX_BY_AREA_SQL = f"""WITH {_PEOPLE_CTE},
c AS (SELECT month, area, label, CAST(count(*) AS BIGINT) AS n FROM people
      WHERE area IS NOT NULL GROUP BY month, area, label)
SELECT *, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY month, area) * 100 AS pct FROM c"""

LATEST_AREA_SHARES_SQL = f"""WITH {_AREA_STATS_CTE},
s AS (
  SELECT month, area, n_total,
    round_even(n_female / n_total * 100, 0) / 100 * 100 AS female_pct,
    round_even(n_unknown / n_total * 100, 0) / 100 * 100 AS unknown_pct
  FROM area_stats WHERE month = (SELECT max(month) FROM area_stats) AND n_total >= 10
)
SELECT *, CAST(row_number() OVER (ORDER BY female_pct + unknown_pct, area) AS INTEGER) AS position FROM s"""

AREA_SHARE_TREND_SQL = f"""WITH {_AREA_STATS_CTE}
SELECT month, area, n_total,
  round_even(n_female / n_total * 100, 0) / 100 * 100 AS female_pct,
  round_even(n_unknown / n_total * 100, 0) / 100 * 100 AS unknown_pct
FROM area_stats WHERE n_total >= 10"""

AREA_SHARE_CHANGE_SQL = f"""WITH {_AREA_STATS_CTE},
s AS (SELECT month, area, round_even(100 * n_female / n_total * 10, 0) / 10 AS female_pct FROM area_stats)
SELECT month, area, female_pct,
  lag(month) OVER (PARTITION BY area ORDER BY month) AS prev_month,
  lag(female_pct) OVER (PARTITION BY area ORDER BY month) AS prev_female_pct,
  female_pct - lag(female_pct) OVER (PARTITION BY area ORDER BY month) AS change
FROM s"""

AREA_ROLE_STATS_SQL = f"""WITH {_AREA_ROLE_CTE}
SELECT * FROM area_role_stats"""

ROLE_STATS_SQL = f"""WITH {_AREA_ROLE_CTE}
SELECT * FROM role_stats"""

ROLE_STATS_SUBSTRING_SQL = f"""WITH {_PEOPLE_CTE},
{_VOCAB_CTE}
SELECT p.month, v.role, {_COUNTS}
FROM people p JOIN vocab v ON contains(p.roles, v.role)
WHERE p.area IS NOT NULL AND p.roles IS NOT NULL
GROUP BY p.month, v.role"""

ROLE_STATS_TOKEN_SQL = f"""WITH {_PEOPLE_CTE},
pieces AS (
  SELECT month, label, unnest(list_distinct(string_split(roles, ', '))) AS role
  FROM people WHERE area IS NOT NULL AND roles IS NOT NULL
)
SELECT month, role, {_COUNTS} FROM pieces GROUP BY month, role"""

ROLE_VOCABULARY_SQL = f"""WITH {_PEOPLE_CTE},
pieces AS (
  SELECT unnest(list_distinct(string_split(roles, ', '))) AS role FROM people WHERE roles IS NOT NULL
),
c AS (SELECT role, CAST(count(*) AS BIGINT) AS n_rows FROM pieces GROUP BY role)
SELECT *, CAST(row_number() OVER (ORDER BY role) AS INTEGER) AS position FROM c"""

PERSON_ROLE_MATCHES_SQL = f"""WITH {_PEOPLE_CTE},
{_VOCAB_CTE}
SELECT p.month, p.person_id, p.area, p.roles, p.label, v.role
FROM people p JOIN vocab v ON regexp_matches(p.roles, v.role)
WHERE p.roles IS NOT NULL"""

ROLE_SHARE_TREND_SQL = f"""WITH {_AREA_ROLE_CTE},
wanted AS (SELECT * FROM (VALUES ('Jurist', 1), ('Designer', 2), ('Data scientist', 3),
           ('Data engineer', 4), ('Utvikler', 5), ('Tech lead', 6)) t(role, role_order))
SELECT r.month, r.role, r.n_total, round_even(r.n_female / r.n_total * 100, 0) / 100 * 100 AS female_pct,
       CAST(w.role_order AS INTEGER) AS role_order
FROM role_stats r JOIN wanted w ON r.role = w.role WHERE r.n_total >= 10"""

LATEST_ROLE_SHARES_SQL = f"""WITH {_AREA_ROLE_CTE}
SELECT month, role, n_total,
  round_even(n_female / n_total * 100, 0) / 100 * 100 AS female_pct,
  round_even(n_unknown / n_total * 100, 0) / 100 * 100 AS unknown_pct
FROM role_stats WHERE month = (SELECT max(month) FROM role_stats) AND n_total >= 10"""

LATEST_AREA_ROLE_SHARES_SQL = f"""WITH {_AREA_ROLE_CTE}
SELECT month, area, role, n_total, round_even(n_female / n_total * 100, 0) / 100 * 100 AS female_pct
FROM area_role_stats WHERE month = (SELECT max(month) FROM area_role_stats) AND n_total >= 10"""

NAME_LABELS_SQL = f"""WITH {_PEOPLE_CTE},
names AS (
  SELECT regexp_extract(given_names, '^[^ \\-]*', 0) AS first_name, CAST(count(*) AS BIGINT) AS n_rows
  FROM roster WHERE given_names IS NOT NULL GROUP BY 1
)
SELECT n.first_name,
  CASE WHEN f.on_male THEN 'male' WHEN f.on_female THEN 'female'
       WHEN x.label IS NULL OR x.label IN ('mostly_male', 'mostly_female', 'andy') THEN 'unknown'
       ELSE x.label END AS label,
  CASE WHEN f.on_male THEN 'male_list' WHEN f.on_female THEN 'female_list'
       WHEN x.label IS NOT NULL THEN 'lexicon' ELSE 'none' END AS source,
  n.n_rows
FROM names n LEFT JOIN forced f ON n.first_name = f.name
LEFT JOIN name_lexicon x ON n.first_name = x.first_name"""

LEXICON_COVERAGE_SQL = f"""WITH {_PEOPLE_CTE},
c AS (SELECT month, source, CAST(count(*) AS BIGINT) AS n,
             CAST(count_if(label = 'unknown') AS BIGINT) AS n_unknown
      FROM people GROUP BY month, source)
SELECT *, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY month) * 100 AS pct FROM c"""

UNKNOWN_FIRST_NAMES_SQL = f"""WITH {_PEOPLE_CTE},
c AS (SELECT first_name, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT month) AS BIGINT) AS n_months
      FROM people WHERE label = 'unknown' AND first_name IS NOT NULL GROUP BY first_name)
SELECT *, CAST(row_number() OVER (ORDER BY n DESC, first_name) AS INTEGER) AS position FROM c"""

OVERRIDE_CONFLICTS_SQL = r"""WITH forced AS (
  SELECT regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
         bool_or(label = 'female') AS on_female, bool_or(label = 'male') AS on_male
  FROM name_overrides GROUP BY 1
)
SELECT f.name, f.on_female, f.on_male, x.label AS lexicon_label,
       CASE WHEN f.on_male THEN 'male' ELSE 'female' END AS effective
FROM forced f LEFT JOIN name_lexicon x ON f.name = x.first_name
WHERE (f.on_female AND f.on_male)
   OR (x.label IS NOT NULL AND x.label <> CASE WHEN f.on_male THEN 'male' ELSE 'female' END)"""

JOINERS_LEAVERS_SQL = f"""WITH {_PEOPLE_CTE},
p AS (SELECT month, email, area, label FROM people WHERE email IS NOT NULL),
m AS (SELECT month, lag(month) OVER (ORDER BY month) AS prev FROM (SELECT DISTINCT month FROM roster)),
j AS (SELECT a.month, a.area, a.label FROM p a JOIN m ON a.month = m.month
      WHERE m.prev IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM p b WHERE b.month = m.prev AND b.email = a.email)),
l AS (SELECT m.month, b.area, b.label FROM p b JOIN m ON b.month = m.prev
      WHERE NOT EXISTS (SELECT 1 FROM p a WHERE a.month = m.month AND a.email = b.email)),
u AS (SELECT *, 1 AS jn, 0 AS lf FROM j UNION ALL SELECT *, 0, 1 FROM l)
SELECT month, area, label, CAST(sum(jn) AS BIGINT) AS joined, CAST(sum(lf) AS BIGINT) AS "left"
FROM u WHERE area IS NOT NULL GROUP BY month, area, label"""

ROLE_SHARE_CHANGE_SQL = f"""WITH {_AREA_ROLE_CTE},
s AS (SELECT month, role, round_even(100 * n_female / n_total * 10, 0) / 10 AS female_pct FROM role_stats)
SELECT month, role, female_pct,
  lag(month) OVER (PARTITION BY role ORDER BY month) AS prev_month,
  lag(female_pct) OVER (PARTITION BY role ORDER BY month) AS prev_female_pct,
  female_pct - lag(female_pct) OVER (PARTITION BY role ORDER BY month) AS change
FROM s"""
