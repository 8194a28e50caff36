-- Member quotes dated 2024-02-26 to 2024-03-02, unchanged.
SELECT q.* FROM daily_quotes q
WHERE q.ticker IN (SELECT ticker FROM universe)
  AND CAST(coalesce(try_strptime(q.time, '%Y-%m-%d %H:%M:%S'), try_strptime(q.time, '%Y-%m-%d')) AS DATE)
      BETWEEN DATE '2024-02-26' AND DATE '2024-03-02'
