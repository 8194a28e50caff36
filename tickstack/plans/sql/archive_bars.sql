-- Lenient payload parsing: arrays give one record per element, a lone object one; invalid JSON or
-- an array holding a scalar or an array gives none; wrong JSON types null only their field.
-- The bar archive the archiving stream appends: one row per payload record of every message.
WITH messages AS (
    SELECT "partition", "offset", "key", "timestamp" AS kafka_ts, decode(value) AS txt FROM bar_messages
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
           CASE WHEN json_type(e, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e ->> '$.open' AS DOUBLE) END AS open,
           CASE WHEN json_type(e, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e ->> '$.high' AS DOUBLE) END AS high,
           CASE WHEN json_type(e, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e ->> '$.low' AS DOUBLE) END AS low,
           CASE WHEN json_type(e, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e ->> '$.close' AS DOUBLE) END AS close,
           CASE WHEN json_type(e, '$.volume') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e ->> '$.volume' AS BIGINT) END AS volume
    FROM items
)
SELECT ticker, time, open, high, low, close, volume, kafka_ts FROM records
