-- Season and round of every start, as one text.
WITH current AS (
  SELECT resultId, raceId, ROW_NUMBER() OVER (
    PARTITION BY raceId, driverId ORDER BY updated_at DESC NULLS LAST, resultId DESC NULLS LAST) AS r
  FROM results)
SELECT resultId, races.year || '_' || races.round AS race_key
FROM current JOIN races USING (raceId)
WHERE current.r = 1 AND races.year >= 2014
