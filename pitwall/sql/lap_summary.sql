-- Mean and spread of lap times and the highest lap per entry.
SELECT raceId, driverId, avg(milliseconds) AS lap_ms_mean, stddev_samp(milliseconds) AS lap_ms_std,
       CAST(max(lap) AS INTEGER) AS laps_completed
FROM (SELECT DISTINCT * FROM lap_times)
GROUP BY raceId, driverId
