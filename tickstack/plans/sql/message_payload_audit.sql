-- Lenient payload parsing: arrays give one record per element, a lone object one; invalid JSON or
-- an array holding a scalar or an array gives none; wrong JSON types null only their field.
-- Per message of both topics: records yielded, all-null records and validity.
WITH bar_messages AS (
    SELECT "partition", "offset", "key", "timestamp" AS kafka_ts, decode(value) AS txt FROM bar_messages
), bar_elements AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN [txt::JSON]
                   WHEN json_valid(txt) AND json_type(txt::JSON) = 'ARRAY' THEN json_extract(txt, '$[*]') END AS els
    FROM bar_messages
), bar_parsed AS (
    SELECT * FROM bar_elements
    WHERE els IS NOT NULL AND len(list_filter(els, lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))) = 0
), bar_items AS (
    SELECT "partition", "offset", "key", kafka_ts, CAST(i AS INTEGER) AS pos, els[i + 1] AS e
    FROM bar_parsed, unnest(range(len(els))) AS t(i)
), bar_records AS (
    SELECT "partition", "offset", "key", kafka_ts, pos,
           CASE WHEN json_type(e, '$.ticker') <> 'NULL' THEN e ->> '$.ticker' END AS ticker,
           CASE WHEN json_type(e, '$.time') <> 'NULL' THEN e ->> '$.time' END AS time,
           CASE WHEN json_type(e, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e ->> '$.open' AS DOUBLE) END AS open,
           CASE WHEN json_type(e, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e ->> '$.high' AS DOUBLE) END AS high,
           CASE WHEN json_type(e, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e ->> '$.low' AS DOUBLE) END AS low,
           CASE WHEN json_type(e, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e ->> '$.close' AS DOUBLE) END AS close,
           CASE WHEN json_type(e, '$.volume') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e ->> '$.volume' AS BIGINT) END AS volume
    FROM bar_items
),
tick_messages AS (
    SELECT "partition", "offset", "key", "timestamp" AS kafka_ts, decode(value) AS txt FROM tick_messages
), tick_elements AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN [txt::JSON]
                   WHEN json_valid(txt) AND json_type(txt::JSON) = 'ARRAY' THEN json_extract(txt, '$[*]') END AS els
    FROM tick_messages
), tick_parsed AS (
    SELECT * FROM tick_elements
    WHERE els IS NOT NULL AND len(list_filter(els, lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))) = 0
), tick_items AS (
    SELECT "partition", "offset", "key", kafka_ts, CAST(i AS INTEGER) AS pos, els[i + 1] AS e
    FROM tick_parsed, unnest(range(len(els))) AS t(i)
), tick_records AS (
    SELECT "partition", "offset", "key", kafka_ts, pos,
           CASE WHEN json_type(e, '$.ticker') <> 'NULL' THEN e ->> '$.ticker' END AS ticker,
           CASE WHEN json_type(e, '$.time') <> 'NULL' THEN e ->> '$.time' END AS time,
           CASE WHEN json_type(e, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e ->> '$.price' AS DOUBLE) END AS price,
           CASE WHEN json_type(e, '$.volume') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e ->> '$.volume' AS BIGINT) END AS volume,
           CASE WHEN json_type(e, '$.match_type') <> 'NULL' THEN e ->> '$.match_type' END AS match_type,
           CASE WHEN json_type(e, '$.id') <> 'NULL' THEN e ->> '$.id' END AS id,
           CASE WHEN json_type(e, '$.total_minutes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e ->> '$.total_minutes' AS INTEGER) END AS total_minutes,
           CASE WHEN json_type(e, '$.prevPriceChange') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e ->> '$.prevPriceChange' AS DOUBLE) END AS prevPriceChange
    FROM tick_items
),
per_message_bar AS (
    SELECT m."partition", m."offset", coalesce(c.n, 0) AS records, coalesce(c.nulls, 0) AS null_records
    FROM bar_messages m LEFT JOIN (
        SELECT "partition", "offset", count(*) AS n, count(*) FILTER (WHERE ticker IS NULL AND time IS NULL AND open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL) AS nulls
        FROM bar_records GROUP BY "partition", "offset"
    ) c ON m."partition" = c."partition" AND m."offset" = c."offset"
),
per_message_tick AS (
    SELECT m."partition", m."offset", coalesce(c.n, 0) AS records, coalesce(c.nulls, 0) AS null_records
    FROM tick_messages m LEFT JOIN (
        SELECT "partition", "offset", count(*) AS n, count(*) FILTER (WHERE ticker IS NULL AND time IS NULL AND price IS NULL AND volume IS NULL AND match_type IS NULL AND id IS NULL AND total_minutes IS NULL AND prevPriceChange IS NULL) AS nulls
        FROM tick_records GROUP BY "partition", "offset"
    ) c ON m."partition" = c."partition" AND m."offset" = c."offset"
)
SELECT 'bar_messages' AS source, "partition", "offset", CAST(records AS INTEGER) AS records, CAST(null_records AS INTEGER) AS null_records, records > 0 AS valid FROM per_message_bar
UNION ALL
SELECT 'tick_messages', "partition", "offset", CAST(records AS INTEGER), CAST(null_records AS INTEGER), records > 0 FROM per_message_tick
