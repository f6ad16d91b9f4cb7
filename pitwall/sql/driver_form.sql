-- Driver form over the previous three starts.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId
                                 ORDER BY updated_at DESC NULLS LAST, resultId DESC) AS rn
    FROM results) WHERE rn = 1
),
starts AS (
  SELECT c.*, r.seriesId, r.year, r.round, r.circuitId,
         CASE WHEN regexp_full_match(r.date, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) END AS race_date
  FROM cur c JOIN races r USING (raceId)
  WHERE r.year >= 2014
)
SELECT raceId, driverId, CAST(row_number() OVER w - 1 AS BIGINT) AS driver_career_starts,
  CASE WHEN count(points) OVER w3 = 3 THEN avg(points) OVER w3 END AS driver_prev_points_3r,
  CASE WHEN count(*) OVER w3 = 3 THEN avg(CASE WHEN positionOrder = 1 THEN 1.0 ELSE 0.0 END) OVER w3 END AS driver_prev_wins_3r,
  CASE WHEN count(*) OVER w3 = 3 THEN avg(CASE WHEN positionOrder BETWEEN 1 AND 3 THEN 1.0 ELSE 0.0 END) OVER w3 END AS driver_prev_podium_3r,
  CASE WHEN count(positionOrder) OVER w3 = 3 THEN avg(positionOrder) OVER w3 END AS driver_prev_avg_finish_3r
FROM starts
WINDOW w AS (PARTITION BY driverId ORDER BY race_date ASC NULLS LAST, raceId),
       w3 AS (PARTITION BY driverId ORDER BY race_date ASC NULLS LAST, raceId ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
