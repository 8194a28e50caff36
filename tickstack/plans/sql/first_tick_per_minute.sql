-- The lowest-seq trade of each (ticker, trade_date, poll_id, total_minutes).
WITH t AS (
    SELECT *, CASE WHEN try_strptime(time, '%H:%M:%S') IS NOT NULL
                   THEN TRY_CAST(substr(time, 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(time, 4, 2) AS INTEGER) - 555 END AS total_minutes
    FROM trades
)
SELECT seq, poll_id, ticker, trade_date, time, price, volume, match_type, id, fetched_at, total_minutes
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date, poll_id, total_minutes ORDER BY seq) AS rn FROM t)
WHERE rn = 1
