-- Mid, spread in basis points and top-5 depth imbalance of every valid, uncrossed snapshot.
WITH lv AS (
    SELECT snapshot_id, 'bid' AS side, unnest(bids, recursive := true) FROM book_snapshots
    UNION ALL
    SELECT snapshot_id, 'ask' AS side, unnest(asks, recursive := true) FROM book_snapshots
), kept AS (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_id, side
        ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END, qty) AS rk
    FROM lv WHERE isfinite(price) AND price > 0 AND isfinite(qty) AND qty > 0
), agg AS (
    SELECT snapshot_id,
           max(price) FILTER (WHERE side = 'bid') AS best_bid,
           min(price) FILTER (WHERE side = 'ask') AS best_ask,
           sum(qty) FILTER (WHERE side = 'bid' AND rk <= 5) AS bid_depth,
           sum(qty) FILTER (WHERE side = 'ask' AND rk <= 5) AS ask_depth
    FROM kept GROUP BY snapshot_id
)
SELECT b.snapshot_id, b.symbol, b.venue, b.snapshot_time,
       (a.best_bid + a.best_ask) / 2 AS mid,
       (a.best_ask - a.best_bid) / ((a.best_bid + a.best_ask) / 2) * 10000 AS spread_bps,
       (a.bid_depth - a.ask_depth) / (a.bid_depth + a.ask_depth) AS imbalance
FROM book_snapshots b JOIN agg a USING (snapshot_id)
WHERE a.best_bid < a.best_ask
