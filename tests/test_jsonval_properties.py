"""Property test: the strict-JSON classification agrees with Python's json on generated payloads."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from textsieve.operators.records import decode_payloads, with_reason
from tests.test_jsonval import expected_reason

_scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**12), max_value=10**12),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(max_size=12),
)
_values = st.recursive(
    _scalars,
    lambda kids: st.one_of(st.lists(kids, max_size=3), st.dictionaries(st.text(max_size=5), kids, max_size=3)),
    max_leaves=8,
)
_records = st.fixed_dictionaries(
    {},
    optional={"id": _values, "text": _values, "label": st.one_of(_values, st.sampled_from(["1", " 0 ", "1.0", "0.9", "-0.5", "2", "spam"]))},
)
_junk = st.sampled_from(["", " ", "\n", " junk", "}", "]", ",", ", 1", "{}", " x]", "\t\r\n"])


@st.composite
def payloads(draw):
    value = draw(st.one_of(_records, _values))
    text = json.dumps(value, ensure_ascii=draw(st.booleans()), separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    mutation = draw(st.sampled_from(["none", "junk", "cut", "quote", "nan"]))
    if mutation == "junk":
        text += draw(_junk)
    elif mutation == "cut" and len(text) > 1:
        text = text[: draw(st.integers(min_value=1, max_value=len(text) - 1))]
    elif mutation == "quote":
        text = text.replace('"', "'", 1)
    elif mutation == "nan":
        text = text.replace("1", "NaN", 1)
    return draw(st.sampled_from(["", " ", "\n"])) + text


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(batch=st.lists(payloads(), min_size=20, max_size=40))
def test_generated_payloads_match_python(spark, batch):
    df = spark.createDataFrame([("k:train", i, p) for i, p in enumerate(batch)], "list_key string, pos bigint, payload string")
    got = {r.pos: r.reason for r in with_reason(decode_payloads(df)).select("pos", "reason").collect()}
    for i, p in enumerate(batch):
        assert got[i] == expected_reason(p), p
