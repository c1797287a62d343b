-- All observations in one long table: distinct (series_id, date, value,
-- realtime_start) after typing; other vintages stay.
WITH typed AS (
  SELECT series_id,
         CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
         regexp_replace(value, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS value_text,
         realtime_start
  FROM macro_observations
)
SELECT DISTINCT series_id, date,
       CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(CAST(value_text AS DOUBLE)) THEN CAST(value_text AS DOUBLE) END AS value,
       realtime_start
FROM typed
