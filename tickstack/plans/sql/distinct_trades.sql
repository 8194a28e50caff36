-- One row per (ticker, trade_date, id): the first-landed copy and the number of polls carrying it.
SELECT ticker, trade_date, id, seq, poll_id, time, price, volume, match_type, fetched_at, CAST(polls AS INTEGER) AS polls
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date, id ORDER BY seq) AS rn,
           count(*) OVER (PARTITION BY ticker, trade_date, id) AS polls
    FROM trades
)
WHERE rn = 1
