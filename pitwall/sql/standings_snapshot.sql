-- Championship points and position after each start's race, for driver and team.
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
ds AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY driverStandingsId DESC) rn
                      FROM driver_standings) WHERE rn = 1),
cs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY raceId, constructorId ORDER BY constructorStandingsId DESC) rn
                      FROM constructor_standings) WHERE rn = 1)
SELECT s.raceId, s.driverId, ds.points AS driver_season_points, ds.position AS driver_season_pos,
       cs.points AS team_season_points, cs.position AS team_season_pos
FROM starts s
LEFT JOIN ds ON ds.raceId = s.raceId AND ds.driverId = s.driverId
LEFT JOIN cs ON cs.raceId = s.raceId AND cs.constructorId = s.constructorId
