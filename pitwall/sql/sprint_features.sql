-- Sprint finish, points and podium flag of each start.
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
sp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId DESC) rn FROM sprint_results) WHERE rn = 1)
SELECT s.raceId, s.driverId, sp.positionOrder AS sprint_finish_pos, sp.points AS sprint_points,
       CASE WHEN sp.positionOrder BETWEEN 1 AND 3 THEN 1.0 ELSE 0.0 END AS sprint_podium
FROM starts s LEFT JOIN sp ON sp.raceId = s.raceId AND sp.driverId = s.driverId
