-- Scaled price of every trade and its move against the previous trade of its poll.
WITH t AS (
    SELECT seq, poll_id, ticker, trade_date, round((price * 1000)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS price FROM trades
)
SELECT seq, poll_id, ticker, price,
       coalesce(price - lag(price) OVER (PARTITION BY ticker, trade_date, poll_id ORDER BY seq), 0.0) AS prevPriceChange
FROM t
