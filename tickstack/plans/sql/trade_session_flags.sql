-- Whether each trade lies in 09:15-11:30 or 13:00-14:45 on a weekday; null for an unparsable time.
WITH t AS (
    SELECT seq, trade_date, try_strptime(time, '%H:%M:%S') IS NOT NULL AS ok,
           TRY_CAST(substr(time, 1, 2) AS INTEGER) * 100 + TRY_CAST(substr(time, 4, 2) AS INTEGER) AS hhmm
    FROM trades
)
SELECT seq, CASE WHEN ok THEN isodow(trade_date) <= 5 AND (hhmm BETWEEN 915 AND 1130 OR hhmm BETWEEN 1300 AND 1445) END AS in_session
FROM t
