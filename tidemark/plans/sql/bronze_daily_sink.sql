-- Daily bronze sets: per pull day (the run stamp's date), the first landed
-- row of each article id, raw values unchanged.
SELECT day, article_id, query_label, seendate, domain, tone, ingest_seq FROM (
  SELECT *, substr(run_id, 1, 4) || '-' || substr(run_id, 5, 2) || '-' || substr(run_id, 7, 2) AS day,
         row_number() OVER (
           PARTITION BY substr(run_id, 1, 4) || '-' || substr(run_id, 5, 2) || '-' || substr(run_id, 7, 2), article_id
           ORDER BY ingest_seq) AS rn
  FROM news_articles
) WHERE rn = 1
