-- Lenient payload parsing: arrays give one record per element, a lone object one; invalid JSON or
-- an array holding a scalar or an array gives none; wrong JSON types null only their field.
-- Every minute-tick message flattened into typed records keyed by message position.
WITH messages AS (
    SELECT "partition", "offset", "key", "timestamp" AS kafka_ts, decode(value) AS txt FROM tick_messages
), elements AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN [txt::JSON]
                   WHEN json_valid(txt) AND json_type(txt::JSON) = 'ARRAY' THEN json_extract(txt, '$[*]') END AS els
    FROM messages
), parsed AS (
    SELECT * FROM elements
    WHERE els IS NOT NULL AND len(list_filter(els, lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))) = 0
), items AS (
    SELECT "partition", "offset", "key", kafka_ts, CAST(i AS INTEGER) AS pos, els[i + 1] AS e
    FROM parsed, unnest(range(len(els))) AS t(i)
), records AS (
    SELECT "partition", "offset", "key", kafka_ts, pos,
           CASE WHEN json_type(e, '$.ticker') <> 'NULL' THEN e ->> '$.ticker' END AS ticker,
           CASE WHEN json_type(e, '$.time') <> 'NULL' THEN e ->> '$.time' END AS time,
           CASE WHEN json_type(e, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e ->> '$.price' AS DOUBLE) END AS price,
           CASE WHEN json_type(e, '$.volume') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e ->> '$.volume' AS BIGINT) END AS volume,
           CASE WHEN json_type(e, '$.match_type') <> 'NULL' THEN e ->> '$.match_type' END AS match_type,
           CASE WHEN json_type(e, '$.id') <> 'NULL' THEN e ->> '$.id' END AS id,
           CASE WHEN json_type(e, '$.total_minutes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e ->> '$.total_minutes' AS INTEGER) END AS total_minutes,
           CASE WHEN json_type(e, '$.prevPriceChange') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e ->> '$.prevPriceChange' AS DOUBLE) END AS prevPriceChange
    FROM items
)
SELECT "partition", "offset", pos, ticker, time, price, volume, match_type, id, total_minutes, prevPriceChange, kafka_ts FROM records
