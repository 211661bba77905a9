"""Reference SQL for the team reports, written for DuckDB over the input tables."""

from rosterlens.plans.roster_sql import _PEOPLE_CTE

_TEAM_MEMBERS_CTE = f"""{_PEOPLE_CTE},
team_members AS (
  SELECT r.team, p.label, r.roles
  FROM (SELECT * FROM roster WHERE month = (SELECT max(month) FROM roster) AND end_date IS NULL) r
  LEFT JOIN (SELECT * FROM people WHERE month = (SELECT max(month) FROM people)) p
    ON r.person_id = p.person_id
),
crosstab AS (
  SELECT team, CAST(count_if(label = 'female') AS BIGINT) AS female,
         CAST(count_if(label = 'male') AS BIGINT) AS male,
         CAST(count_if(label = 'unknown') AS BIGINT) AS unknown
  FROM team_members WHERE team IS NOT NULL AND label IS NOT NULL GROUP BY team
)"""

TEAM_MEMBERS_SQL = f"""WITH {_TEAM_MEMBERS_CTE}
SELECT * FROM team_members"""

TEAM_CROSSTAB_SQL = f"""WITH {_TEAM_MEMBERS_CTE}
SELECT * FROM crosstab"""

WOMEN_PER_TEAM_SQL = f"""WITH {_TEAM_MEMBERS_CTE}
SELECT female AS n_female, CAST(count(*) AS BIGINT) AS n_teams FROM crosstab GROUP BY female"""

WOMEN_PER_TEAM_BY_ROLE_SQL = f"""WITH {_TEAM_MEMBERS_CTE},
c AS (
  SELECT team, CAST(count_if(label = 'female') AS BIGINT) AS female
  FROM team_members WHERE team IS NOT NULL AND label IS NOT NULL AND roles = 'Utvikler' GROUP BY team
)
SELECT female AS n_female, CAST(count(*) AS BIGINT) AS n_teams FROM c GROUP BY female"""

TEAM_LABEL_COUNTS_SQL = f"""WITH {_TEAM_MEMBERS_CTE}
SELECT team, label, CAST(count(*) AS BIGINT) AS n FROM team_members
WHERE team IS NOT NULL AND label IS NOT NULL GROUP BY team, label"""

TEAM_CROSSTAB_HISTORY_SQL = f"""WITH {_PEOPLE_CTE},
m AS (
  SELECT r.month, r.team, p.label
  FROM (SELECT * FROM roster WHERE end_date IS NULL) r
  LEFT JOIN people p ON r.month = p.month AND r.person_id = p.person_id
)
SELECT month, team, CAST(count_if(label = 'female') AS BIGINT) AS female,
       CAST(count_if(label = 'male') AS BIGINT) AS male,
       CAST(count_if(label = 'unknown') AS BIGINT) AS unknown
FROM m WHERE team IS NOT NULL AND label IS NOT NULL GROUP BY month, team"""

TEAM_SIZE_DISTRIBUTION_SQL = f"""WITH {_TEAM_MEMBERS_CTE},
sizes AS (SELECT team, CAST(count(*) AS BIGINT) AS n_members FROM team_members WHERE team IS NOT NULL GROUP BY team)
SELECT n_members, CAST(count(*) AS BIGINT) AS n_teams FROM sizes GROUP BY n_members"""
