-- Silver articles with every column: first landed row per article_id, then
-- rows without a strictly parsed time dropped; text NULLs become '', domain
-- and language stripped and lower-cased, country stripped and upper-cased,
-- tone read as a finite decimal.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingest_seq) AS rn
    FROM news_articles
  ) WHERE rn = 1
), typed AS (
  SELECT article_id,
    coalesce(query_label, '') AS query_label, coalesce(url, '') AS url, coalesce(url_mobile, '') AS url_mobile,
    coalesce(title, '') AS title, coalesce(seendate, '') AS seendate_text,
    lower(regexp_replace(coalesce(domain, ''), '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS domain,
    lower(regexp_replace(coalesce(language, ''), '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS language,
    upper(regexp_replace(coalesce(sourcecountry, ''), '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS sourcecountry,
    coalesce(socialimage, '') AS socialimage,
    regexp_replace(tone, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS tone_text,
    coalesce(themes, '') AS themes, coalesce(locations, '') AS locations, coalesce(persons, '') AS persons,
    coalesce(organizations, '') AS organizations,
    CASE WHEN regexp_full_match(seendate, '[0-9]{8}T[0-9]{6}Z')
         THEN try_strptime(seendate, '%Y%m%dT%H%M%SZ') END AS ts_utc,
    ingest_seq
  FROM kept
)
SELECT article_id, query_label, url, url_mobile, title, seendate_text AS seendate, domain, language,
       sourcecountry, socialimage,
       CASE WHEN regexp_full_match(tone_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(CAST(tone_text AS DOUBLE)) THEN CAST(tone_text AS DOUBLE) END AS tone,
       themes, locations, persons, organizations, ts_utc,
       strftime(ts_utc, '%Y-%m-%d') AS dt, strftime(ts_utc, '%H') AS hour, ingest_seq
FROM typed
WHERE ts_utc IS NOT NULL
