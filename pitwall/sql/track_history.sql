-- Mean earlier finish of the driver at the circuit of each race.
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
),
k AS (SELECT raceId, driverId,
        avg(positionOrder) OVER (PARTITION BY driverId, circuitId ORDER BY race_date ASC NULLS LAST, raceId
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h
      FROM starts WHERE circuitId IN (SELECT circuitId FROM circuits))
SELECT s.raceId, s.driverId, s.circuitId, k.h AS driver_track_hist_finish
FROM starts s LEFT JOIN k ON k.raceId = s.raceId AND k.driverId = s.driverId
