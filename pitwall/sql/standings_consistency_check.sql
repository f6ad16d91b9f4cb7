-- Standings rows whose points differ from points recomputed from current results.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId
                                 ORDER BY updated_at DESC NULLS LAST, resultId DESC) AS rn
    FROM results) WHERE rn = 1
),
pts AS (SELECT c.driverId, r.seriesId, r.year, r.round, coalesce(c.points, 0) AS p FROM cur c JOIN races r USING (raceId)),
st AS (SELECT s.*, r.seriesId, r.year, r.round FROM driver_standings s JOIN races r USING (raceId)),
j AS (SELECT st.driverStandingsId, st.raceId, st.driverId, st.points AS stored_points,
             (SELECT coalesce(sum(p), 0) FROM pts WHERE pts.driverId = st.driverId AND pts.seriesId = st.seriesId
                AND pts.year = st.year AND pts.round <= st.round) AS computed_points
      FROM st)
SELECT driverStandingsId, raceId, driverId, stored_points, CAST(computed_points AS DOUBLE) AS computed_points
FROM j WHERE stored_points IS NULL OR abs(stored_points - computed_points) > 1e-6
