-- Daily OHLCV bars of trades counted once, with the first known price and volume of each, in units.
WITH known AS (
    SELECT ticker, trade_date, id, min(seq) AS seq, arg_min(time, seq) AS time,
           arg_min(price, seq) FILTER (WHERE price IS NOT NULL) AS price,
           arg_min(volume, seq) FILTER (WHERE volume IS NOT NULL) AS volume
    FROM trades
    GROUP BY ticker, trade_date, id
)
SELECT ticker, trade_date, strftime(trade_date, '%Y-%m-%d') || ' 00:00:00' AS time,
       round((arg_min(price, (time, seq)) FILTER (WHERE price IS NOT NULL) * 1000)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS open,
       round((max(price) * 1000)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS high,
       round((min(price) * 1000)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS low,
       round((arg_max(price, (time, seq)) FILTER (WHERE price IS NOT NULL) * 1000)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS close,
       CAST(sum(volume) AS BIGINT) AS volume,
       CAST(count(*) AS INTEGER) AS trades
FROM known
GROUP BY ticker, trade_date
