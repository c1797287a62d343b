-- Last traded YES price per market label and 15-minute bucket, with the
-- bucket's trade count and volume. Trades: distinct, of configured markets,
-- of the market's YES token (its earliest trade above one half; all tokens
-- when there is none), price present. The latest trade is taken by
-- timestamp, then tx_hash, price and size, all descending.
WITH tr AS (
  SELECT DISTINCT * FROM token_trades
), labelled AS (
  SELECT tr.*, m.label FROM tr JOIN event_markets m ON m.condition_id = tr.condition_id
), yes AS (
  SELECT condition_id, token_id AS yes_token FROM (
    SELECT condition_id, token_id,
           row_number() OVER (PARTITION BY condition_id ORDER BY timestamp, tx_hash, token_id) AS rn
    FROM labelled WHERE price > 0.5
  ) WHERE rn = 1
), kept AS (
  SELECT l.*, time_bucket(INTERVAL 15 MINUTE, to_timestamp(l.timestamp)) AS bucket
  FROM labelled l LEFT JOIN yes USING (condition_id)
  WHERE (yes.yes_token IS NULL OR l.token_id = yes.yes_token) AND l.price IS NOT NULL
)
SELECT label, bucket,
       arg_max(price, struct_pack(t := timestamp, h := tx_hash, p := price, s := size)) AS last_price,
       count(*) AS trades, sum(size) AS volume
FROM kept GROUP BY label, bucket
