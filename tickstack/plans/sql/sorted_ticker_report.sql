-- The first 50 tickers of each stage in byte order, null first, with their counts.
WITH clean AS (
    SELECT DISTINCT ticker, time FROM bar_archive
    WHERE CAST(try_strptime(time, '%Y-%m-%d %H:%M:%S') AS DATE) BETWEEN DATE '2024-02-26' AND DATE '2024-03-02'
), counts AS (
    SELECT 'raw' AS stage, ticker, count(*) AS rows FROM bar_archive GROUP BY ticker
    UNION ALL
    SELECT 'clean', ticker, count(*) FROM clean GROUP BY ticker
)
SELECT stage, ticker, rows FROM (
    SELECT *, row_number() OVER (PARTITION BY stage ORDER BY ticker ASC NULLS FIRST) AS rn FROM counts
) WHERE rn <= 50
