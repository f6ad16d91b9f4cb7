-- Latest season with results per circuit, with race and entry counts.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId
                                 ORDER BY updated_at DESC NULLS LAST, resultId DESC) AS rn
    FROM results) WHERE rn = 1
),
rr AS (SELECT r.raceId, r.year, r.circuitId, count(*) AS entries
       FROM races r JOIN cur c USING (raceId) JOIN circuits k ON k.circuitId = r.circuitId
       WHERE r.year >= 2014 GROUP BY r.raceId, r.year, r.circuitId),
l AS (SELECT circuitId, max(year) AS latest_year FROM rr GROUP BY circuitId)
SELECT l.circuitId, l.latest_year, count(*) AS races, CAST(sum(rr.entries) AS BIGINT) AS entries
FROM rr JOIN l ON l.circuitId = rr.circuitId AND l.latest_year = rr.year
GROUP BY l.circuitId, l.latest_year
