-- Kept level counts, best prices and the crossed flag of every snapshot, from unnested levels.
WITH lv AS (
    SELECT snapshot_id, 'bid' AS side, unnest(bids, recursive := true) FROM book_snapshots
    UNION ALL
    SELECT snapshot_id, 'ask' AS side, unnest(asks, recursive := true) FROM book_snapshots
), kept AS (
    SELECT * FROM lv WHERE isfinite(price) AND price > 0 AND isfinite(qty) AND qty > 0
), agg AS (
    SELECT snapshot_id,
           count(*) FILTER (WHERE side = 'bid') AS bid_levels,
           count(*) FILTER (WHERE side = 'ask') AS ask_levels,
           max(price) FILTER (WHERE side = 'bid') AS best_bid,
           min(price) FILTER (WHERE side = 'ask') AS best_ask
    FROM kept GROUP BY snapshot_id
)
SELECT b.snapshot_id, b.symbol, b.venue, b.snapshot_time, b.update_seq,
       CAST(coalesce(a.bid_levels, 0) AS INTEGER) AS bid_levels,
       CAST(coalesce(a.ask_levels, 0) AS INTEGER) AS ask_levels,
       a.best_bid, a.best_ask, a.best_bid >= a.best_ask AS crossed
FROM book_snapshots b LEFT JOIN agg a USING (snapshot_id)
