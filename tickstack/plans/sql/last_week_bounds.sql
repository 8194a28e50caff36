-- Monday and Saturday of the previous week for every trading date.
SELECT as_of, as_of - CAST(isodow(as_of) + 6 AS INTEGER) AS week_start, as_of - CAST(isodow(as_of) + 1 AS INTEGER) AS week_end
FROM (SELECT DISTINCT trade_date AS as_of FROM trades)
