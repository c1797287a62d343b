-- The first landed row (lowest ingest_seq) of each article id.
SELECT article_id, query_label, seendate, run_id, ingest_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingest_seq) AS rn FROM news_articles
) WHERE rn = 1
