-- Results conformed to the model columns grid, laps, points, milliseconds, fastestLap.
SELECT resultId, raceId, driverId,
  CASE WHEN grid IS NULL OR isnan(CAST(grid AS DOUBLE)) THEN 0.0 ELSE CAST(grid AS DOUBLE) END AS grid,
  CASE WHEN laps IS NULL OR isnan(CAST(laps AS DOUBLE)) THEN 0.0 ELSE CAST(laps AS DOUBLE) END AS laps,
  CASE WHEN points IS NULL OR isnan(points) THEN 0.0 ELSE CAST(points AS DOUBLE) END AS points,
  CASE WHEN milliseconds IS NULL THEN 0.0 ELSE CAST(milliseconds AS DOUBLE) END AS milliseconds,
  0.0 AS fastestLap
FROM results
