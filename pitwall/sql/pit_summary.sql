-- Pit stop count and total duration in seconds per entry.
SELECT raceId, driverId, count(stop) AS pit_count,
       CAST(coalesce(sum(coalesce(CASE WHEN regexp_full_match(trim(duration), '-?(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') AND len(string_split(trim(duration), ':')) = 2 THEN CAST(string_split(trim(duration), ':')[1] AS DOUBLE) * 60 + CAST(string_split(trim(duration), ':')[2] AS DOUBLE)
          WHEN regexp_full_match(trim(duration), '-?(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') AND len(string_split(trim(duration), ':')) = 3 THEN CAST(string_split(trim(duration), ':')[1] AS DOUBLE) * 3600 + CAST(string_split(trim(duration), ':')[2] AS DOUBLE) * 60 + CAST(string_split(trim(duration), ':')[3] AS DOUBLE)
          WHEN regexp_full_match(trim(duration), '(\d+\.?\d*|\.\d+)') THEN CAST(trim(duration) AS DOUBLE)
     END, 0)), 0) AS DOUBLE) AS pit_total_duration
FROM (SELECT DISTINCT * FROM pit_stops)
GROUP BY raceId, driverId
