-- Best yes and no bids per contract snapshot in dollars; each ask is one
-- dollar less the opposite bid.
WITH snaps AS (
  SELECT DISTINCT ON (snapshot_seq) market_key, ts, snapshot_seq, levels
  FROM book_snapshots WHERE venue = 'contract'
), lv AS (
  SELECT snapshot_seq, l.side AS side, l.price AS price
  FROM (SELECT snapshot_seq, unnest(levels) AS l FROM snaps)
), best AS (
  SELECT snapshot_seq,
         max(price) FILTER (WHERE side = 'yes') / 100.0 AS yes_bid,
         max(price) FILTER (WHERE side = 'no') / 100.0 AS no_bid
  FROM lv GROUP BY snapshot_seq
)
SELECT s.market_key AS market_ticker, s.ts, s.snapshot_seq,
       b.yes_bid, 1 - b.no_bid AS yes_ask, b.no_bid, 1 - b.yes_bid AS no_ask,
       strftime(s.ts, '%Y-%m-%d') AS dt, strftime(s.ts, '%H') AS hour
FROM snaps s LEFT JOIN best b USING (snapshot_seq)
