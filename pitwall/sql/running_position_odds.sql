-- Share of laps in each position and tenth of the race whose driver ended on the podium.
WITH cur AS (
  SELECT * FROM results
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY updated_at DESC NULLS LAST, resultId DESC) = 1
),
laps AS (
  SELECT raceId, driverId, lap, any_value(position) AS position FROM lap_times GROUP BY ALL
),
lengths AS (
  SELECT raceId, max(lap) AS length FROM lap_times GROUP BY raceId
),
placed AS (
  SELECT CAST((10 * l.lap + length - 1) // length AS INTEGER) AS stage, l.position,
         CASE WHEN c.positionOrder BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS podium
  FROM laps l JOIN lengths USING (raceId) JOIN cur c USING (raceId, driverId) JOIN races r USING (raceId)
  WHERE r.year >= 2014
)
SELECT stage, position, count(*) AS laps, CAST(sum(podium) AS BIGINT) AS podium_laps, avg(podium) AS podium_share
FROM placed GROUP BY stage, position
