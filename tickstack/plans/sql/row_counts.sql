-- Archive rows raw and after dedup plus last week's filter.
WITH clean AS (
    SELECT DISTINCT ticker, time FROM bar_archive
    WHERE CAST(try_strptime(time, '%Y-%m-%d %H:%M:%S') AS DATE) BETWEEN DATE '2024-02-26' AND DATE '2024-03-02'
)
SELECT 'raw' AS stage, count(*) AS rows FROM bar_archive
UNION ALL
SELECT 'clean', count(*) FROM clean
