-- Top of book per token snapshot: highest bid, lowest ask, the summed size
-- at each of those prices, and the spread (negative when crossed).
WITH snaps AS (
  SELECT DISTINCT ON (snapshot_seq) market_key, ts, snapshot_seq, levels
  FROM book_snapshots WHERE venue = 'token'
), lv AS (
  SELECT snapshot_seq, l.side AS side, l.price AS price, l.size AS size
  FROM (SELECT snapshot_seq, unnest(levels) AS l FROM snaps)
), best AS (
  SELECT snapshot_seq,
         max(price) FILTER (WHERE side = 'bid') AS bid,
         min(price) FILTER (WHERE side = 'ask') AS ask
  FROM lv GROUP BY snapshot_seq
), sized AS (
  SELECT b.snapshot_seq, b.bid, b.ask,
         sum(l.size) FILTER (WHERE l.side = 'bid' AND l.price = b.bid) AS bid_size,
         sum(l.size) FILTER (WHERE l.side = 'ask' AND l.price = b.ask) AS ask_size
  FROM best b JOIN lv l USING (snapshot_seq)
  GROUP BY b.snapshot_seq, b.bid, b.ask
)
SELECT s.market_key AS token_id, s.ts, s.snapshot_seq,
       z.bid AS best_bid_price, z.bid_size AS best_bid_size,
       z.ask AS best_ask_price, z.ask_size AS best_ask_size,
       z.ask - z.bid AS spread,
       strftime(s.ts, '%Y-%m-%d') AS dt, strftime(s.ts, '%H') AS hour
FROM snaps s LEFT JOIN sized z USING (snapshot_seq)
