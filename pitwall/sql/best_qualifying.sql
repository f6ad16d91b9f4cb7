-- Best qualifying row per entry.
SELECT raceId, driverId, qualifyId, position AS qual_pos, q1, q2, q3 FROM (
  SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY position ASC NULLS LAST, qualifyId) rn
  FROM qualifying) WHERE rn = 1
