-- Every deduplicated bar with event time, date and returns.
WITH dedup AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, time
            ORDER BY kafka_ts DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
                     high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST
        ) AS rn
        FROM bar_archive
    ) WHERE rn = 1
), parsed AS (
    SELECT *, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS wall FROM dedup
)
SELECT ticker, time, open, high, low, close, volume, kafka_ts,
       timezone('UTC', wall) AS event_time,
       CAST(wall AS DATE) AS date_only,
       close - open AS daily_change,
       round(((close - open) / nullif(open, 0) * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS daily_pct_change
FROM parsed
