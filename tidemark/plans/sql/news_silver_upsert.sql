-- Silver after merging a later batch: silver built from rows fetched before
-- 2024-10-01 keeps its rows; each id new to silver gets the batch's first
-- row (by ingest_seq), dropped when its time does not parse.
WITH typed AS (
  SELECT article_id, query_label, domain, regexp_replace(tone, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS tone_text, seendate, fetched_at, ingest_seq,
         CASE WHEN regexp_full_match(seendate, '[0-9]{8}T[0-9]{6}Z')
              THEN try_strptime(seendate, '%Y%m%dT%H%M%SZ') END AS ts_utc,
         fetched_at < TIMESTAMPTZ '2024-10-01 00:00:00+00' AS before_cut
  FROM news_articles
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY before_cut, article_id ORDER BY ingest_seq) AS rn FROM typed
  ) WHERE rn = 1
), old AS (
  SELECT * FROM firsts WHERE before_cut AND ts_utc IS NOT NULL
), added AS (
  SELECT * FROM firsts f
  WHERE NOT f.before_cut AND f.ts_utc IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM old o WHERE o.article_id = f.article_id)
), merged AS (
  SELECT * FROM old UNION ALL SELECT * FROM added
)
SELECT article_id, coalesce(query_label, '') AS query_label,
       lower(regexp_replace(coalesce(domain, ''), '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS domain,
       CASE WHEN regexp_full_match(tone_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(CAST(tone_text AS DOUBLE)) THEN CAST(tone_text AS DOUBLE) END AS tone,
       ts_utc, strftime(ts_utc, '%Y-%m-%d') AS dt, strftime(ts_utc, '%H') AS hour, ingest_seq
FROM merged
