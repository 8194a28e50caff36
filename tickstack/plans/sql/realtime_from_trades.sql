-- Minute ticks of every poll consumed with event times: kafka_ts is the poll's arrival, and the
-- event time joins its exchange date to the tick's time on the exchange clock.
WITH t AS (
    SELECT seq, poll_id, trade_date, ticker, time, volume, match_type, id, fetched_at,
           round((price * 1000)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS price,
           CASE WHEN try_strptime(time, '%H:%M:%S') IS NOT NULL
                THEN TRY_CAST(substr(time, 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(time, 4, 2) AS INTEGER) - 555 END AS total_minutes
    FROM trades
), moved AS (
    SELECT *, coalesce(price - lag(price) OVER (PARTITION BY ticker, trade_date, poll_id ORDER BY seq), 0.0) AS prevPriceChange,
           coalesce(lag(seq) OVER (PARTITION BY ticker, trade_date, poll_id ORDER BY seq) = seq, false) AS repeat
    FROM t
), kept AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id, total_minutes ORDER BY seq, repeat) AS rn FROM moved)
    WHERE rn = 1
)
SELECT ticker, time, price, volume, match_type, id, total_minutes, prevPriceChange, fetched_at AS kafka_ts,
       timezone('Asia/Ho_Chi_Minh', try_strptime(strftime(CAST(timezone('Asia/Ho_Chi_Minh', fetched_at) AS DATE), '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S')) AS event_time
FROM kept
