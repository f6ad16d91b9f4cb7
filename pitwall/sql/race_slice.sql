-- Current entries at the circuit of the first 2024 race with results, in 2024.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId
                                 ORDER BY updated_at DESC NULLS LAST, resultId DESC) AS rn
    FROM results) WHERE rn = 1
),
track AS (SELECT k.name FROM races r JOIN circuits k ON k.circuitId = r.circuitId
          WHERE r.year = 2024 AND r.raceId IN (SELECT raceId FROM cur) ORDER BY r.raceId LIMIT 1),
rs AS (SELECT r.raceId FROM races r JOIN circuits k ON k.circuitId = r.circuitId
       WHERE r.year = 2024 AND lower(trim(k.name)) = (SELECT lower(trim(name)) FROM track))
SELECT c.raceId, c.driverId, c.constructorId, c.grid, c.positionOrder FROM cur c WHERE c.raceId IN (SELECT raceId FROM rs)
