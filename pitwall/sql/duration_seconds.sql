-- Qualifying session times in seconds.
SELECT qualifyId,
  CASE WHEN regexp_full_match(trim(q1), '-?(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') AND len(string_split(trim(q1), ':')) = 2 THEN CAST(string_split(trim(q1), ':')[1] AS DOUBLE) * 60 + CAST(string_split(trim(q1), ':')[2] AS DOUBLE)
          WHEN regexp_full_match(trim(q1), '-?(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') AND len(string_split(trim(q1), ':')) = 3 THEN CAST(string_split(trim(q1), ':')[1] AS DOUBLE) * 3600 + CAST(string_split(trim(q1), ':')[2] AS DOUBLE) * 60 + CAST(string_split(trim(q1), ':')[3] AS DOUBLE)
     END AS q1_s,
  CASE WHEN regexp_full_match(trim(q2), '-?(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') AND len(string_split(trim(q2), ':')) = 2 THEN CAST(string_split(trim(q2), ':')[1] AS DOUBLE) * 60 + CAST(string_split(trim(q2), ':')[2] AS DOUBLE)
          WHEN regexp_full_match(trim(q2), '-?(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') AND len(string_split(trim(q2), ':')) = 3 THEN CAST(string_split(trim(q2), ':')[1] AS DOUBLE) * 3600 + CAST(string_split(trim(q2), ':')[2] AS DOUBLE) * 60 + CAST(string_split(trim(q2), ':')[3] AS DOUBLE)
     END AS q2_s,
  CASE WHEN regexp_full_match(trim(q3), '-?(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') AND len(string_split(trim(q3), ':')) = 2 THEN CAST(string_split(trim(q3), ':')[1] AS DOUBLE) * 60 + CAST(string_split(trim(q3), ':')[2] AS DOUBLE)
          WHEN regexp_full_match(trim(q3), '-?(\d+\.?\d*|\.\d+)(:(\d+\.?\d*|\.\d+)){1,2}') AND len(string_split(trim(q3), ':')) = 3 THEN CAST(string_split(trim(q3), ':')[1] AS DOUBLE) * 3600 + CAST(string_split(trim(q3), ':')[2] AS DOUBLE) * 60 + CAST(string_split(trim(q3), ':')[3] AS DOUBLE)
     END AS q3_s
FROM qualifying
