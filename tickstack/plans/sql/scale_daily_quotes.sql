-- All quotes with prices in units (4 places, half-up) and normalised times.
SELECT fetch_id, ticker,
       strftime(coalesce(try_strptime(time, '%Y-%m-%d %H:%M:%S'), try_strptime(time, '%Y-%m-%d')), '%Y-%m-%d %H:%M:%S') AS time,
       round((open * 1000)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS open,
       round((high * 1000)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS high,
       round((low * 1000)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS low,
       round((close * 1000)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS close,
       volume, fetched_at
FROM daily_quotes
