-- Open memberships of the newest roster month with each person's estimated label.
-- The newest roster month and the newest people month are found independently;
-- a membership is open when its end date is null, whatever its start.
-- Memberships without a person id can never match; they bypass the join so that
-- they do not all land in the shuffle partition that null keys hash to.
WITH newest_roster AS (
  SELECT team, person_id, roles
  FROM {roster}
  WHERE month = (SELECT max(month) FROM {roster})
    AND end_date IS NULL
),
newest_people AS (
  SELECT person_id, label
  FROM {people}
  WHERE month = (SELECT max(month) FROM {people})
)
SELECT r.team, p.label, r.roles
FROM newest_roster r
LEFT JOIN newest_people p
  ON r.person_id = p.person_id
WHERE r.person_id IS NOT NULL
UNION ALL
SELECT team, CAST(NULL AS STRING) AS label, roles
FROM newest_roster
WHERE person_id IS NULL
