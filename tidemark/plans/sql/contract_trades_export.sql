-- One row per contract trade of a configured ticker, with its label, parsed
-- creation time in UTC and New York, and the yes price in dollars.
WITH t AS (
  SELECT DISTINCT trade_id, ticker, created_time, yes_price, no_price, count, taker_side,
         CASE WHEN regexp_full_match(created_time,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN CAST(created_time AS TIMESTAMPTZ) END AS created_time_utc
  FROM contract_trades
)
SELECT t.trade_id, t.ticker, m.label, t.created_time, t.created_time_utc,
       timezone('America/New_York', t.created_time_utc) AS created_time_ny,
       t.yes_price, t.no_price, t.yes_price / 100 AS price, t.count, t.taker_side
FROM t JOIN contract_markets m ON m.market_ticker = t.ticker
