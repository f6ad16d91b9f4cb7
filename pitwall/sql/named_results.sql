-- Current entries with driver, team and status text.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId
                                 ORDER BY updated_at DESC NULLS LAST, resultId DESC) AS rn
    FROM results) WHERE rn = 1
)
SELECT c.raceId, c.driverId, c.constructorId, d.forename, d.surname, k.name AS constructor_name, st.status
FROM cur c
LEFT JOIN drivers d ON d.driverId = c.driverId
LEFT JOIN constructors k ON k.constructorId = c.constructorId
LEFT JOIN status_codes st ON st.statusId = c.statusId
