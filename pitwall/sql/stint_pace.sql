-- Pace and wear of every stint, from laps within 107% of the driver's fastest in the race.
WITH laps AS (
  SELECT raceId, driverId, lap, any_value(milliseconds) AS ms FROM lap_times GROUP BY ALL
),
placed AS (
  SELECT l.*, min(ms) OVER (PARTITION BY raceId, driverId) AS fastest,
         CAST(1 + (SELECT count(DISTINCT p.lap) FROM pit_stops p
                   WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap < l.lap) AS INTEGER) AS stint
  FROM laps l
),
marked AS (
  SELECT *, CASE WHEN 100 * CAST(ms AS BIGINT) <= 107 * CAST(fastest AS BIGINT) THEN ms END AS clean FROM placed
)
SELECT raceId, driverId, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps, count(clean) AS clean_laps,
       avg(clean) AS pace_ms, CASE WHEN count(clean) > 1 THEN regr_slope(clean, lap) END AS wear_ms_per_lap
FROM marked GROUP BY raceId, driverId, stint
