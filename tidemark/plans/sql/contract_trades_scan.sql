-- One row per contract trade; creation time read as ISO 8601 with Z or an
-- offset and up to six fraction digits (else NULL), and its New York
-- wall-clock time.
WITH t AS (
  SELECT DISTINCT trade_id, ticker, yes_price, no_price, count, taker_side,
         CASE WHEN regexp_full_match(created_time,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN CAST(created_time AS TIMESTAMPTZ) END AS created_time_utc
  FROM contract_trades
)
SELECT trade_id, ticker, created_time_utc,
       timezone('America/New_York', created_time_utc) AS created_time_ny,
       yes_price, no_price, count, taker_side
FROM t
