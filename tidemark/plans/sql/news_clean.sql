-- Silver articles: first landed row per article_id, then rows without a
-- strictly parsed time dropped; text filled, case and white space fixed.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingest_seq) AS rn
    FROM news_articles
  ) WHERE rn = 1
), typed AS (
  SELECT
    article_id,
    coalesce(query_label, '') AS query_label,
    coalesce(title, '') AS title,
    lower(regexp_replace(coalesce(domain, ''), '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS domain,
    lower(regexp_replace(coalesce(language, ''), '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS language,
    upper(regexp_replace(coalesce(sourcecountry, ''), '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS sourcecountry,
    regexp_replace(tone, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS tone_text,
    CASE WHEN regexp_full_match(seendate, '[0-9]{8}T[0-9]{6}Z')
         THEN try_strptime(seendate, '%Y%m%dT%H%M%SZ') END AS ts_utc
  FROM kept
)
SELECT article_id, query_label, title, domain, language, sourcecountry,
       CASE WHEN regexp_full_match(tone_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(CAST(tone_text AS DOUBLE)) THEN CAST(tone_text AS DOUBLE) END AS tone,
       ts_utc
FROM typed
WHERE ts_utc IS NOT NULL
