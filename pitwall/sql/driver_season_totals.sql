-- Starts, points, wins and podiums per series, season and driver.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId
                                 ORDER BY updated_at DESC NULLS LAST, resultId DESC) AS rn
    FROM results) WHERE rn = 1
)
SELECT r.seriesId, r.year, c.driverId, count(*) AS starts, CAST(coalesce(sum(c.points), 0) AS DOUBLE) AS points,
       CAST(sum(CASE WHEN c.positionOrder = 1 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(sum(CASE WHEN c.positionOrder BETWEEN 1 AND 3 THEN 1 ELSE 0 END) AS BIGINT) AS podiums
FROM cur c JOIN races r USING (raceId)
GROUP BY r.seriesId, r.year, c.driverId
