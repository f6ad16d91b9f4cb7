-- Races from 2014 with parsed date and circuit name and country.
SELECT r.raceId, r.seriesId, r.year, r.round, r.circuitId,
  CASE WHEN regexp_full_match(r.date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) END AS race_date,
  c.name AS circuit_name, c.country AS circuit_country
FROM races r LEFT JOIN circuits c ON c.circuitId = r.circuitId
WHERE r.year >= 2014
