-- Distinct token trades, side upper-cased, with each trade's UTC instant, its
-- New York wall-clock time, and the UTC day and hour.
SELECT tx_hash, condition_id, token_id, upper(side) AS side, price, size, timestamp,
       to_timestamp(timestamp) AS utc_time,
       timezone('America/New_York', to_timestamp(timestamp)) AS ny_time,
       strftime(to_timestamp(timestamp), '%Y-%m-%d') AS dt,
       strftime(to_timestamp(timestamp), '%H') AS hour
FROM (SELECT DISTINCT * FROM token_trades)
