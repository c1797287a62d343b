-- Distinct token trades of configured markets, only each market's YES token
-- (its earliest trade above one half; all tokens when there is none), with
-- label, slug, question, the UTC instant and the New York wall-clock time.
WITH tr AS (
  SELECT DISTINCT * FROM token_trades
), labelled AS (
  SELECT tr.*, m.label, m.slug, m.question
  FROM tr JOIN event_markets m ON m.condition_id = tr.condition_id
), yes AS (
  SELECT condition_id, token_id AS yes_token FROM (
    SELECT condition_id, token_id,
           row_number() OVER (PARTITION BY condition_id ORDER BY timestamp, tx_hash, token_id) AS rn
    FROM labelled WHERE price > 0.5
  ) WHERE rn = 1
)
SELECT l.label, l.slug, l.question, l.condition_id, l.token_id, l.tx_hash, l.side, l.price, l.size,
       l.timestamp, to_timestamp(l.timestamp) AS utc_time,
       timezone('America/New_York', to_timestamp(l.timestamp)) AS ny_time
FROM labelled l LEFT JOIN yes USING (condition_id)
WHERE yes.yes_token IS NULL OR l.token_id = yes.yes_token
