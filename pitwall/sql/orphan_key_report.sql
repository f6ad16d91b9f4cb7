-- Rows per reference whose id is NULL or has no parent.
SELECT 'races' AS child, 'circuits' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE circuitId IS NULL OR circuitId NOT IN (SELECT circuitId FROM circuits WHERE circuitId IS NOT NULL)) AS orphans FROM races
UNION ALL
SELECT 'results' AS child, 'races' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphans FROM results
UNION ALL
SELECT 'qualifying' AS child, 'races' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphans FROM qualifying
UNION ALL
SELECT 'sprint_results' AS child, 'races' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphans FROM sprint_results
UNION ALL
SELECT 'pit_stops' AS child, 'races' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphans FROM pit_stops
UNION ALL
SELECT 'lap_times' AS child, 'races' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphans FROM lap_times
UNION ALL
SELECT 'driver_standings' AS child, 'races' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphans FROM driver_standings
UNION ALL
SELECT 'constructor_standings' AS child, 'races' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphans FROM constructor_standings
UNION ALL
SELECT 'results' AS child, 'drivers' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphans FROM results
UNION ALL
SELECT 'qualifying' AS child, 'drivers' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphans FROM qualifying
UNION ALL
SELECT 'sprint_results' AS child, 'drivers' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphans FROM sprint_results
UNION ALL
SELECT 'pit_stops' AS child, 'drivers' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphans FROM pit_stops
UNION ALL
SELECT 'lap_times' AS child, 'drivers' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphans FROM lap_times
UNION ALL
SELECT 'driver_standings' AS child, 'drivers' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphans FROM driver_standings
UNION ALL
SELECT 'results' AS child, 'constructors' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)) AS orphans FROM results
UNION ALL
SELECT 'qualifying' AS child, 'constructors' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)) AS orphans FROM qualifying
UNION ALL
SELECT 'sprint_results' AS child, 'constructors' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)) AS orphans FROM sprint_results
UNION ALL
SELECT 'constructor_standings' AS child, 'constructors' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)) AS orphans FROM constructor_standings
UNION ALL
SELECT 'results' AS child, 'status_codes' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE statusId IS NULL OR statusId NOT IN (SELECT statusId FROM status_codes WHERE statusId IS NOT NULL)) AS orphans FROM results
UNION ALL
SELECT 'sprint_results' AS child, 'status_codes' AS parent, count(*) AS "rows",
  count(*) FILTER (WHERE statusId IS NULL OR statusId NOT IN (SELECT statusId FROM status_codes WHERE statusId IS NOT NULL)) AS orphans FROM sprint_results
