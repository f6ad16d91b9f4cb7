-- Fastest timed lap of every race.
SELECT raceId, driverId, lap, milliseconds FROM (
  SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY milliseconds, driverId, lap) rn
  FROM lap_times WHERE milliseconds IS NOT NULL) WHERE rn = 1
