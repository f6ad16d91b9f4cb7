-- Non-null raw values per converted column and how many fail.
SELECT 'races' AS table_name, 'date' AS column_name, count(date) AS "values",
  count(*) FILTER (WHERE date IS NOT NULL AND (CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL THEN 1 END) IS NULL) AS failed FROM races
UNION ALL
SELECT 'drivers' AS table_name, 'dob' AS column_name, count(dob) AS "values",
  count(*) FILTER (WHERE dob IS NOT NULL AND (CASE WHEN regexp_full_match(dob, '\d{4}-\d{2}-\d{2}') AND try_strptime(dob, '%Y-%m-%d') IS NOT NULL THEN 1 END) IS NULL) AS failed FROM drivers
UNION ALL
SELECT 'qualifying' AS table_name, 'q1' AS column_name, count(q1) AS "values",
  count(*) FILTER (WHERE q1 IS NOT NULL AND (CASE WHEN regexp_full_match(trim(q1), '-?(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') AND len(string_split(trim(q1), ':')) = 2 THEN CAST(string_split(trim(q1), ':')[1] AS DOUBLE) * 60 + CAST(string_split(trim(q1), ':')[2] AS DOUBLE)
          WHEN regexp_full_match(trim(q1), '-?(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') AND len(string_split(trim(q1), ':')) = 3 THEN CAST(string_split(trim(q1), ':')[1] AS DOUBLE) * 3600 + CAST(string_split(trim(q1), ':')[2] AS DOUBLE) * 60 + CAST(string_split(trim(q1), ':')[3] AS DOUBLE)
     END) IS NULL) AS failed FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'q2' AS column_name, count(q2) AS "values",
  count(*) FILTER (WHERE q2 IS NOT NULL AND (CASE WHEN regexp_full_match(trim(q2), '-?(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') AND len(string_split(trim(q2), ':')) = 2 THEN CAST(string_split(trim(q2), ':')[1] AS DOUBLE) * 60 + CAST(string_split(trim(q2), ':')[2] AS DOUBLE)
          WHEN regexp_full_match(trim(q2), '-?(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') AND len(string_split(trim(q2), ':')) = 3 THEN CAST(string_split(trim(q2), ':')[1] AS DOUBLE) * 3600 + CAST(string_split(trim(q2), ':')[2] AS DOUBLE) * 60 + CAST(string_split(trim(q2), ':')[3] AS DOUBLE)
     END) IS NULL) AS failed FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'q3' AS column_name, count(q3) AS "values",
  count(*) FILTER (WHERE q3 IS NOT NULL AND (CASE WHEN regexp_full_match(trim(q3), '-?(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') AND len(string_split(trim(q3), ':')) = 2 THEN CAST(string_split(trim(q3), ':')[1] AS DOUBLE) * 60 + CAST(string_split(trim(q3), ':')[2] AS DOUBLE)
          WHEN regexp_full_match(trim(q3), '-?(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') AND len(string_split(trim(q3), ':')) = 3 THEN CAST(string_split(trim(q3), ':')[1] AS DOUBLE) * 3600 + CAST(string_split(trim(q3), ':')[2] AS DOUBLE) * 60 + CAST(string_split(trim(q3), ':')[3] AS DOUBLE)
     END) IS NULL) AS failed FROM qualifying
UNION ALL
SELECT 'pit_stops' AS table_name, 'duration' AS column_name, count(duration) AS "values",
  count(*) FILTER (WHERE duration IS NOT NULL AND (CASE WHEN regexp_full_match(trim(duration), '-?(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') AND len(string_split(trim(duration), ':')) = 2 THEN CAST(string_split(trim(duration), ':')[1] AS DOUBLE) * 60 + CAST(string_split(trim(duration), ':')[2] AS DOUBLE)
          WHEN regexp_full_match(trim(duration), '-?(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') AND len(string_split(trim(duration), ':')) = 3 THEN CAST(string_split(trim(duration), ':')[1] AS DOUBLE) * 3600 + CAST(string_split(trim(duration), ':')[2] AS DOUBLE) * 60 + CAST(string_split(trim(duration), ':')[3] AS DOUBLE)
          WHEN regexp_full_match(trim(duration), '(\d+\.?\d*|\.\d+)') THEN CAST(trim(duration) AS DOUBLE)
     END) IS NULL) AS failed FROM pit_stops
