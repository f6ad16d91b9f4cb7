-- Finish position and flags of every current entry.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId
                                 ORDER BY updated_at DESC NULLS LAST, resultId DESC) AS rn
    FROM results) WHERE rn = 1
)
SELECT c.raceId, c.driverId, c.positionOrder AS finish_pos,
  CASE WHEN c.positionOrder = 1 THEN 1 ELSE 0 END AS did_win,
  CASE WHEN c.positionOrder BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS did_podium,
  CASE WHEN lower(s.status) LIKE '%finished%' THEN 1 ELSE 0 END AS did_finish,
  c.points
FROM cur c LEFT JOIN status_codes s ON s.statusId = c.statusId
