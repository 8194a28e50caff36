"""Lenient payload parsing against a plain-Python statement of the rules, on generated
payloads: wrong JSON types, nulls, lone objects, scalars inside arrays, cut-off text and
surrounding white space.  All payloads are made up by the generator."""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickstack.operators.messages import flatten_messages
from tickstack.schemas import MESSAGE, TICK_RECORD

KINDS = {f.name: f.dataType.typeName() for f in TICK_RECORD.fields}
INT32, INT64 = 2**31, 2**63


def java_text(f):
    """A decimal as Spark's JSON reader writes it into a string field, which is Java's rendering:
    plain from 1e-3 up to 1e7, otherwise d.dddEn, with the shortest digits."""
    if f == 0.0 or 1e-3 <= abs(f) < 1e7:
        return repr(f)
    sign, digits, exponent = Decimal(repr(f)).as_tuple()
    shown = "".join(map(str, digits)).rstrip("0") or "0"
    power = len(digits) + exponent - 1
    return ("-" if sign else "") + shown[0] + "." + (shown[1:] or "0") + "E" + str(power)


def typed(kind, v):
    if v is None or isinstance(v, bool):
        return None
    if kind == "string":
        if isinstance(v, float):
            return java_text(v)
        return v if isinstance(v, str) else str(v)
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) else None
    if kind == "long":
        return v if isinstance(v, int) and -INT64 <= v < INT64 else None
    if kind == "integer":
        return v if isinstance(v, int) and -INT32 <= v < INT32 else None
    raise AssertionError(kind)


def by_hand(text):
    try:
        doc = json.loads(text)
    except ValueError:
        return []
    items = [doc] if isinstance(doc, dict) else doc if isinstance(doc, list) else None
    if items is None or any(not (x is None or isinstance(x, dict)) for x in items):
        return []
    return [tuple(typed(KINDS[n], (x or {}).get(n)) for n in TICK_RECORD.fieldNames()) for x in items]


values = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**40), 2**40), st.sampled_from([3000000000, -5, 0, 2**31 - 1, 2**31]),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(float).filter(lambda f: f != int(f) if abs(f) < 1e15 else False),
    st.text(alphabet="AB09:. ", max_size=6),
    st.integers(-(2**70), 2**70),
    st.text(max_size=4),
)
names = st.sampled_from(TICK_RECORD.fieldNames() + ["Ticker", "extra"])
record = st.one_of(st.none(), st.dictionaries(names, values, max_size=5))
payload = st.one_of(
    st.lists(record, max_size=4).map(json.dumps),
    st.dictionaries(names, values, max_size=4).map(json.dumps),
    st.lists(st.one_of(record, st.integers(), st.just([1])), min_size=1, max_size=3).map(json.dumps),
    st.lists(record, min_size=1, max_size=3).map(lambda r: json.dumps(r)[:-1]),
    st.lists(record, max_size=3).map(lambda r: "  \n" + json.dumps(r) + "\t "),
    st.sampled_from(["oops", "null", "", "5", '"text"']),
)


def test_java_rendering_of_decimals():
    cases = {9.925471555760623e-11: "9.925471555760623E-11", 0.0005: "5.0E-4", 10000000.5: "1.00000005E7",
             1.5e20: "1.5E20", -2.5e-7: "-2.5E-7", 0.001: "0.001", 1234.5: "1234.5", 0.0: "0.0"}
    assert {f: java_text(f) for f in cases} == cases


def test_spark_renders_decimals_in_string_fields_that_way(spark):
    floats = [9.925471555760623e-11, 0.0005, 10000000.5, 1.5e20, -2.5e-7, 0.001, 1234.5, 0.1, 123456789.25]
    arrival = dt.datetime(2024, 1, 10, 7, 46, tzinfo=dt.timezone.utc)
    msgs = spark.createDataFrame(
        [(b"K", json.dumps([{"ticker": f}]).encode(), "t", 0, i, arrival, 0) for i, f in enumerate(floats)], MESSAGE
    )
    got = {r.offset: r.ticker for r in flatten_messages(msgs, TICK_RECORD, with_position=True).collect()}
    assert got == {i: java_text(f) for i, f in enumerate(floats)}


def flattened(spark, texts):
    """(message, position, record) of every record that the payloads yield."""
    arrival = dt.datetime(2024, 1, 10, 7, 46, tzinfo=dt.timezone.utc)
    msgs = spark.createDataFrame([(b"K", t.encode(), "t", 0, i, arrival, 0) for i, t in enumerate(texts)], MESSAGE)
    return sorted((r.offset, r.pos, tuple(r[n] for n in TICK_RECORD.fieldNames()))
                  for r in flatten_messages(msgs, TICK_RECORD, with_position=True).collect())


def test_text_fields_take_no_objects_arrays_or_booleans(spark):
    texts = ['{"ticker": false}', '{"ticker": "false", "id": true}', '{"id": {"a": 1, "a": 2}, "ticker": "[x"}',
             '[{"id": [{"a": 1, "a": 2}], "ticker": "{", "match_type": "true"}, null, {"id": 7, "ticker": {}}]', '{"id": [], "ticker": "[]"}']
    record = lambda **fields: tuple(fields.get(n) for n in TICK_RECORD.fieldNames())
    assert flattened(spark, texts) == [
        (0, 0, record()), (1, 0, record(ticker="false")), (2, 0, record(ticker="[x")),
        (3, 0, record(ticker="{", match_type="true")), (3, 1, record()), (3, 2, record(id="7")), (4, 0, record(ticker="[]"))]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payload, min_size=1, max_size=12))
def test_flattening_follows_the_rules(spark, texts):
    want = sorted((i, p, rec) for i, t in enumerate(texts) for p, rec in enumerate(by_hand(t)))
    assert flattened(spark, texts) == want
