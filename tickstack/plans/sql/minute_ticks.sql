-- Minute-tick records: price moves before thinning, then the first trade of each minute per poll.
WITH t AS (
    SELECT seq, poll_id, trade_date, ticker, time, volume, match_type, id,
           round((price * 1000)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS price,
           CASE WHEN try_strptime(time, '%H:%M:%S') IS NOT NULL
                THEN TRY_CAST(substr(time, 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(time, 4, 2) AS INTEGER) - 555 END AS total_minutes
    FROM trades
), moved AS (
    SELECT *, coalesce(price - lag(price) OVER (PARTITION BY ticker, trade_date, poll_id ORDER BY seq), 0.0) AS prevPriceChange,
           coalesce(lag(seq) OVER (PARTITION BY ticker, trade_date, poll_id ORDER BY seq) = seq, false) AS repeat
    FROM t
)
SELECT seq, poll_id, trade_date, ticker, time, price, volume, match_type, id, total_minutes, prevPriceChange
FROM (SELECT *, row_number() OVER (PARTITION BY poll_id, total_minutes ORDER BY seq, repeat) AS rn FROM moved)
WHERE rn = 1
