-- Both venues' trades in one layout: distinct token trades, and contract
-- trades (one per trade_id) whose creation time parses.
WITH tok AS (
  SELECT 'token' AS venue, to_timestamp(timestamp) AS ts, token_id, CAST(NULL AS VARCHAR) AS market_ticker,
         upper(side) AS side, price, size, tx_hash, CAST(NULL AS BIGINT) AS count
  FROM (SELECT DISTINCT * FROM token_trades)
), con AS (
  SELECT 'contract' AS venue, ts, CAST(NULL AS VARCHAR) AS token_id, ticker AS market_ticker,
         taker_side AS side, yes_price / 100 AS price, CAST(NULL AS DOUBLE) AS size,
         CAST(NULL AS VARCHAR) AS tx_hash, count
  FROM (
    SELECT DISTINCT trade_id, ticker, taker_side, yes_price, count,
           CASE WHEN regexp_full_match(created_time,
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN CAST(created_time AS TIMESTAMPTZ) END AS ts
    FROM contract_trades
  ) WHERE ts IS NOT NULL
)
SELECT *, strftime(ts, '%Y-%m-%d') AS dt, strftime(ts, '%H') AS hour
FROM (SELECT * FROM tok UNION ALL SELECT * FROM con)
