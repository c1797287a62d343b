-- The latest snapshot: rows of the newest run, first landed row per article id.
SELECT article_id, query_label, url, title, seendate, domain, tone, run_id, ingest_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingest_seq) AS rn
  FROM news_articles WHERE run_id = (SELECT max(run_id) FROM news_articles)
) WHERE rn = 1
