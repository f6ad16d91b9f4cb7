-- Team form seeing only rows of earlier dates.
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
f AS (SELECT raceId, driverId, constructorId, race_date,
        row_number() OVER (PARTITION BY constructorId ORDER BY race_date ASC NULLS LAST, driverId, raceId) AS pos,
  CASE WHEN count(points) OVER w3 = 3 THEN avg(points) OVER w3 END AS team_prev_points_3r,
  CASE WHEN count(positionOrder) OVER w3 = 3 THEN avg(positionOrder) OVER w3 END AS team_prev_avg_finish_3r,
  CASE WHEN count(*) OVER w3 = 3 THEN avg(CASE WHEN positionOrder BETWEEN 1 AND 3 THEN 1.0 ELSE 0.0 END) OVER w3 END AS team_prev_podium_3r
      FROM starts
      WINDOW w3 AS (PARTITION BY constructorId ORDER BY race_date ASC NULLS LAST, driverId, raceId ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
firsts AS (SELECT constructorId, race_date, min(pos) AS first_pos FROM f WHERE race_date IS NOT NULL GROUP BY constructorId, race_date)
SELECT a.raceId, a.driverId, a.constructorId,
       coalesce(b.team_prev_points_3r, CASE WHEN a.race_date IS NULL THEN a.team_prev_points_3r END) AS team_prev_points_3r,
       coalesce(b.team_prev_avg_finish_3r, CASE WHEN a.race_date IS NULL THEN a.team_prev_avg_finish_3r END) AS team_prev_avg_finish_3r,
       coalesce(b.team_prev_podium_3r, CASE WHEN a.race_date IS NULL THEN a.team_prev_podium_3r END) AS team_prev_podium_3r
FROM f a
LEFT JOIN firsts x ON x.constructorId = a.constructorId AND x.race_date = a.race_date
LEFT JOIN f b ON b.constructorId = a.constructorId AND b.pos = x.first_pos
