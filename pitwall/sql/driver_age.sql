-- Age in years of the driver on the day of each start.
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
SELECT s.raceId, s.driverId,
       CAST(date_diff('day', CASE WHEN regexp_full_match(d.dob, '\d{4}-\d{2}-\d{2}')
                                  THEN CAST(try_strptime(d.dob, '%Y-%m-%d') AS DATE) END,
                      s.race_date) AS DOUBLE) / 365.25 AS driver_age
FROM starts s LEFT JOIN drivers d USING (driverId)
