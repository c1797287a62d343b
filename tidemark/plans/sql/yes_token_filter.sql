-- Per market, the trades of the token of its earliest trade priced above
-- one half (by timestamp, tx_hash, token_id); all trades when there is none.
WITH tr AS (
  SELECT DISTINCT * FROM token_trades
), yes AS (
  SELECT condition_id, token_id AS yes_token FROM (
    SELECT condition_id, token_id,
           row_number() OVER (PARTITION BY condition_id ORDER BY timestamp, tx_hash, token_id) AS rn
    FROM tr WHERE price > 0.5
  ) WHERE rn = 1
)
SELECT tr.condition_id, tr.token_id, tr.tx_hash, tr.price, tr.size, tr.timestamp
FROM tr LEFT JOIN yes USING (condition_id)
WHERE yes.yes_token IS NULL OR tr.token_id = yes.yes_token
