-- Default topic rules over the first landed title of each article: a phrase
-- matches case-insensitively as whole words, white-space runs counting as
-- one space. inflation_fed needs both of its groups.
WITH firsts AS (
  SELECT article_id,
         regexp_replace(title, '[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingest_seq) AS rn FROM news_articles)
  WHERE rn = 1 AND title IS NOT NULL
)
SELECT article_id, 'rate_decision' AS topic FROM firsts
WHERE regexp_matches(t, '(?i)(^|[^\p{L}\p{N}])(rate cut|rate hike|interest rate|rate decision|rate increase|rate decrease|basis points)($|[^\p{L}\p{N}])')
UNION ALL
SELECT article_id, 'monetary_policy' FROM firsts
WHERE regexp_matches(t, '(?i)(^|[^\p{L}\p{N}])(monetary policy|quantitative easing|QE|tightening|hawkish|dovish|fed funds rate)($|[^\p{L}\p{N}])')
UNION ALL
SELECT article_id, 'inflation_fed' FROM firsts
WHERE regexp_matches(t, '(?i)(^|[^\p{L}\p{N}])(Federal Reserve)($|[^\p{L}\p{N}])')
  AND regexp_matches(t, '(?i)(^|[^\p{L}\p{N}])(inflation|CPI|PCE|price stability)($|[^\p{L}\p{N}])')
