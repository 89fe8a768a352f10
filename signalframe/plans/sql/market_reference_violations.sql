-- Trades with an unknown symbol or executed outside the listing period.
WITH u AS (SELECT DISTINCT trade_id, symbol, trade_time FROM trades)
SELECT u.trade_id, u.symbol, u.trade_time,
       CASE
           WHEN m.symbol IS NULL THEN 'unknown_symbol'
           WHEN u.trade_time < m.listed_at THEN 'before_listing'
           WHEN m.delisted_at IS NOT NULL AND u.trade_time >= m.delisted_at THEN 'after_delisting'
       END AS reason
FROM u LEFT JOIN markets m ON u.symbol = m.symbol
WHERE m.symbol IS NULL OR u.trade_time < m.listed_at
   OR (m.delisted_at IS NOT NULL AND u.trade_time >= m.delisted_at)
