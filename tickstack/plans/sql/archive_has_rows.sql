-- Whether the archive holds any row.
SELECT count(*) > 0 AS has_rows FROM (SELECT 1 FROM bar_archive LIMIT 1)
