-- Distinct price points as instants, cents and probability.
SELECT token_id, to_timestamp(t) AS ts, p * 100 AS price_cents, p AS probability,
       strftime(to_timestamp(t), '%Y-%m-%d') AS dt, strftime(to_timestamp(t), '%H') AS hour
FROM (SELECT DISTINCT token_id, t, p FROM token_prices)
