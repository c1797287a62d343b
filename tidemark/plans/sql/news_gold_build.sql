-- Gold news features: one row per non-empty 15-minute bucket of silver.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingest_seq) AS rn
    FROM news_articles
  ) WHERE rn = 1
), silver AS (
  SELECT
    article_id, ingest_seq,
    coalesce(query_label, '') AS query_label,
    lower(regexp_replace(coalesce(domain, ''), '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS domain,
    lower(regexp_replace(coalesce(language, ''), '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS language,
    upper(regexp_replace(coalesce(sourcecountry, ''), '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS sourcecountry,
    CASE WHEN regexp_full_match(trim(tone, E' \t\n\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(tone, E' \t\n\r') AS DOUBLE) END AS tone,
    CASE WHEN regexp_full_match(seendate, '[0-9]{8}T[0-9]{6}Z')
         THEN try_strptime(seendate, '%Y%m%dT%H%M%SZ') END AS ts_utc
  FROM kept
), b AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, ts_utc) AS bucket FROM silver WHERE ts_utc IS NOT NULL
), main AS (
  SELECT bucket, count(*) AS article_count,
         count(DISTINCT domain) AS unique_domains, count(DISTINCT sourcecountry) AS unique_countries,
         count(*) FILTER (WHERE language = 'english') AS english_count,
         avg(tone) AS avg_tone, stddev_samp(tone) AS tone_std, min(tone) AS tone_min, max(tone) AS tone_max
  FROM b GROUP BY bucket
), dom AS (
  SELECT bucket, string_agg(domain, ',' ORDER BY rk) AS top_domains FROM (
    SELECT bucket, domain, row_number() OVER (PARTITION BY bucket ORDER BY n DESC, domain) AS rk
    FROM (SELECT bucket, domain, count(*) AS n FROM b GROUP BY ALL)
  ) WHERE rk <= 5 GROUP BY bucket
), cty AS (
  SELECT bucket, string_agg(sourcecountry, ',' ORDER BY rk) AS top_countries FROM (
    SELECT bucket, sourcecountry, row_number() OVER (PARTITION BY bucket ORDER BY n DESC, sourcecountry) AS rk
    FROM (SELECT bucket, sourcecountry, count(*) AS n FROM b GROUP BY ALL)
  ) WHERE rk <= 5 GROUP BY bucket
), lab AS (
  SELECT bucket, string_agg(query_label, ',' ORDER BY first_ts DESC, first_seq) AS query_labels FROM (
    SELECT bucket, query_label, arg_max(ts_utc, ts_utc) AS first_ts,
           min(ingest_seq) FILTER (WHERE ts_utc = max_ts) AS first_seq
    FROM (SELECT *, max(ts_utc) OVER (PARTITION BY bucket, query_label) AS max_ts FROM b)
    GROUP BY bucket, query_label
  ) GROUP BY bucket
), g AS (
  SELECT main.*, dom.top_domains, cty.top_countries, lab.query_labels
  FROM main JOIN dom USING (bucket) JOIN cty USING (bucket) JOIN lab USING (bucket)
)
SELECT bucket AS ts, bucket AS ts_utc, article_count, unique_domains, unique_countries, english_count,
       english_count / article_count AS english_ratio, avg_tone, tone_std, tone_min, tone_max,
       top_domains, top_countries, query_labels,
       (article_count - avg(article_count) OVER w)
         / coalesce(nullif(stddev_samp(article_count) OVER w, 0), 1) AS news_shock,
       strftime(bucket, '%Y-%m-%d') AS dt, strftime(bucket, '%H') AS hour
FROM g
WINDOW w AS (ORDER BY bucket ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
