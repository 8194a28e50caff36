-- One bar per (ticker, time), nulls equal: latest kafka_ts, then greater close, open, high, low, volume.
SELECT ticker, time, open, high, low, close, volume, kafka_ts
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, time
        ORDER BY kafka_ts DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
                 high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST
    ) AS rn
    FROM bar_archive
)
WHERE rn = 1
