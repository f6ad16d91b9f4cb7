-- Repeated whole rows and repeated natural keys per table.
SELECT 'results' AS table_name, (SELECT count(*) FROM results) AS "rows",
  (SELECT count(*) FROM results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM results)) AS extra_rows,
  (SELECT count(*) FROM results) - (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId FROM results)) AS extra_keys
UNION ALL
SELECT 'qualifying' AS table_name, (SELECT count(*) FROM qualifying) AS "rows",
  (SELECT count(*) FROM qualifying) - (SELECT count(*) FROM (SELECT DISTINCT * FROM qualifying)) AS extra_rows,
  (SELECT count(*) FROM qualifying) - (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId FROM qualifying)) AS extra_keys
UNION ALL
SELECT 'sprint_results' AS table_name, (SELECT count(*) FROM sprint_results) AS "rows",
  (SELECT count(*) FROM sprint_results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sprint_results)) AS extra_rows,
  (SELECT count(*) FROM sprint_results) - (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId FROM sprint_results)) AS extra_keys
UNION ALL
SELECT 'pit_stops' AS table_name, (SELECT count(*) FROM pit_stops) AS "rows",
  (SELECT count(*) FROM pit_stops) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pit_stops)) AS extra_rows,
  (SELECT count(*) FROM pit_stops) - (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, stop FROM pit_stops)) AS extra_keys
UNION ALL
SELECT 'lap_times' AS table_name, (SELECT count(*) FROM lap_times) AS "rows",
  (SELECT count(*) FROM lap_times) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times)) AS extra_rows,
  (SELECT count(*) FROM lap_times) - (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, lap FROM lap_times)) AS extra_keys
