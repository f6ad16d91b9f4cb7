-- Each driver's last start at each circuit in the circuit's latest season.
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
known AS (SELECT s.* FROM starts s WHERE s.circuitId IN (SELECT circuitId FROM circuits)),
l AS (SELECT circuitId, max(year) AS latest_year FROM known GROUP BY circuitId),
latest AS (SELECT * FROM (
  SELECT k.*, row_number() OVER (PARTITION BY k.circuitId, k.driverId ORDER BY k.race_date DESC NULLS FIRST, k.raceId DESC) rn
  FROM known k JOIN l ON l.circuitId = k.circuitId AND l.latest_year = k.year) WHERE rn = 1)
SELECT circuitId, driverId, raceId, year FROM latest
