-- Distinct token trades of configured markets, with label, slug and question.
WITH tr AS (SELECT DISTINCT * FROM token_trades)
SELECT tr.tx_hash, tr.condition_id, tr.token_id, tr.price, tr.timestamp, m.label, m.slug, m.question
FROM tr JOIN event_markets m ON m.condition_id = tr.condition_id
