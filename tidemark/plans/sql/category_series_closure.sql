-- Series of category 22 and every category below it, each with the fewest
-- edges from 22; walks never revisit a category on their own path.
WITH RECURSIVE walk(category_id, depth, path) AS (
  SELECT CAST(22 AS BIGINT), CAST(0 AS BIGINT), [CAST(22 AS BIGINT)]
  UNION ALL
  SELECT c.category_id, w.depth + 1, list_append(w.path, c.category_id)
  FROM walk w JOIN macro_categories c ON c.parent_id = w.category_id
  WHERE NOT list_contains(w.path, c.category_id)
), reach AS (
  SELECT category_id, min(depth) AS depth FROM walk GROUP BY category_id
)
SELECT s.series_id, min(r.depth) AS depth
FROM macro_series s JOIN reach r USING (category_id)
GROUP BY s.series_id
