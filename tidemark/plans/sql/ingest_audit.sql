-- Reference result of ingest audit over the landed tables.
WITH b AS (
  SELECT substr(run_id, 1, 4) || '-' || substr(run_id, 5, 2) || '-' || substr(run_id, 7, 2) AS day, query_label, article_id
  FROM news_articles
), per_day AS (SELECT day, count(*) AS fetched, count(DISTINCT article_id) AS unique_ids FROM b GROUP BY day)
SELECT day, query_label, count(*) AS fetched, count(DISTINCT article_id) AS unique_ids, CAST(NULL AS BIGINT) AS cross_day_unique
FROM b GROUP BY day, query_label
UNION ALL
SELECT day, NULL, fetched, unique_ids, NULL FROM per_day
UNION ALL
SELECT NULL, NULL, (SELECT count(*) FROM b), (SELECT sum(unique_ids) FROM per_day), (SELECT count(DISTINCT article_id) FROM b)
