-- Circuit names and seasons with results.
SELECT DISTINCT c.name AS circuit_name, r.year
FROM races r JOIN circuits c ON c.circuitId = r.circuitId
WHERE r.year >= 2014 AND r.raceId IN (SELECT raceId FROM results)
