"""JSON message payloads and documents.

Payload parsing is lenient, as a message consumer must be: an array gives one record per
element and a lone object one record; invalid JSON or an array holding a scalar or an array
gives none; a null element or an object with no known field gives an all-null record; names
match exactly; unknown fields are ignored; a value of the wrong JSON type nulls only that field;
a number in a string field gives its text (integers digit for digit; decimals as Java renders
the value, so 1e3 reads as "1000.0").  Text after the JSON value makes the payload invalid.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str = "value") -> Column:
    """Message value bytes decoded as UTF-8 text."""
    return _col(value).cast("string")


# Plain JSON only: no single quotes, and neither a bare NaN nor one in quotes is a number.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Text that a string field may have got from an object, an array or a boolean.
_NO_TEXT = r"\A([\[{]|true\z|false\z)"


def parse_records(text: Column | str, record: T.StructType) -> Column:
    """Array of ``record`` structs from JSON text; null when the payload yields nothing.
    Null elements become records whose fields are all null."""
    text = _col(text)
    # The parser stops after the first value; as the first of two array elements, text after it shows.
    whole = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))).eqNullSafe(2)
    found = F.from_json(F.when(whole, text), T.ArrayType(record), _STRICT)
    names = record.fieldNames()
    strings = [f.name for f in record.fields if f.dataType == T.StringType()]
    if not strings:
        return F.transform(found, lambda x: F.struct(*[x[n].alias(n) for n in names]))

    def doubtful(x: Column) -> Column:
        return reduce(Column.__or__, [F.coalesce(x[n].rlike(_NO_TEXT), F.lit(False)) for n in strings])

    def read_as(kind: T.DataType) -> Column:
        return F.from_json(text, T.ArrayType(T.StructType([T.StructField(n, kind) for n in strings])), _STRICT)

    def either(x: Column, y: Column, seen: Callable[[Column], Column]) -> Column:
        return F.struct(*[(seen(x[n]) | y[n].isNotNull()).alias(n) for n in strings])

    def checked(x: Column, wrong: Column) -> Column:
        return F.struct(*[(F.when(wrong[n], None).otherwise(x[n]) if n in strings else x[n]).alias(n) for n in names])

    # Only payloads with such a text are read again, for string fields that hold an object, an array or a boolean.
    nested = F.zip_with(read_as(T.MapType(T.StringType(), T.StringType())), read_as(T.ArrayType(T.StringType())),
                        lambda x, y: either(x, y, Column.isNotNull))
    wrong = F.zip_with(nested, read_as(T.BooleanType()), lambda x, y: either(x, y, lambda seen: seen))
    return F.when(F.exists(found, doubtful), F.zip_with(found, wrong, checked)).otherwise(
        F.transform(found, lambda x: F.struct(*[x[n].alias(n) for n in names])))


def parse_bar_payload(text: Column | str) -> Column:
    """Daily-bar records of a message text (see ``parse_records``)."""
    from tickstack.schemas import BAR_RECORD

    return parse_records(text, BAR_RECORD)


def parse_tick_payload(text: Column | str) -> Column:
    """Minute-tick records of a message text (see ``parse_records``)."""
    from tickstack.schemas import TICK_RECORD

    return parse_records(text, TICK_RECORD)


def all_fields_null(rec: Column, record: T.StructType) -> Column:
    cond = F.lit(True)
    for n in record.fieldNames():
        cond = cond & rec[n].isNull()
    return cond


def records_json(records: Column) -> Column:
    """JSON array text of ``records``, writing null fields as null."""
    return F.to_json(records, {"ignoreNullFields": "false"})


def document_json(*cols: Column | str) -> Column:
    """One flat JSON object per row: null fields omitted, instants as ISO-8601 UTC text to the
    millisecond, dates as yyyy-MM-dd."""
    return F.to_json(
        F.struct(*[_col(c) for c in cols]),
        {
            "ignoreNullFields": "true",
            "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
            "dateFormat": "yyyy-MM-dd",
        },
    )


def stable_id(*cols: Column | str) -> Column:
    """Document id that depends only on the given values: SHA-256 of their JSON array, so
    equal keys give equal ids and nulls are encoded distinctly."""
    return F.sha2(F.to_json(F.array(*[_col(c).cast("string") for c in cols])), 256)
