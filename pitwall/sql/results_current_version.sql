-- One current version per race entry.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId
                                 ORDER BY updated_at DESC NULLS LAST, resultId DESC) AS rn
    FROM results) WHERE rn = 1
)
SELECT * FROM cur
