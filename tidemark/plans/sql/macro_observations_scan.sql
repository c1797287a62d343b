-- Typed macro observations: date as yyyy-MM-dd, value stripped and read as a
-- finite decimal (else NULL); one row per (series_id, date, realtime_start),
-- keeping the smaller value, NULL last, where a key carries two.
WITH typed AS (
  SELECT DISTINCT series_id,
         CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
         regexp_replace(value, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS value_text,
         realtime_start
  FROM macro_observations
), valued AS (
  SELECT series_id, date, realtime_start,
         CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(CAST(value_text AS DOUBLE)) THEN CAST(value_text AS DOUBLE) END AS value
  FROM typed
)
SELECT series_id, date, value, realtime_start FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, date, realtime_start ORDER BY value ASC NULLS LAST) AS rn
  FROM valued
) WHERE rn = 1
