-- The combined bronze set: the first landed row of each article id across
-- all days, raw values unchanged.
SELECT article_id, query_label, url, title, seendate, domain, language, sourcecountry, tone, run_id, ingest_seq
FROM (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingest_seq) AS rn FROM news_articles
) WHERE rn = 1
