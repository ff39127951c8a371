"""Strict payload decoding against Python's json module as the brute-force reference."""

import json
import math
import re

from textsieve.operators.records import decode_payloads, labelled_records, quarantined_records, with_reason

_NUM = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")


def _no_constants(x):
    raise ValueError(x)


def _label(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        d = float(v)
    elif isinstance(v, str):
        t = v.strip()
        if not _NUM.match(t):
            return None
        d = float(t)
    else:
        return None
    if not math.isfinite(d):
        return None
    i = math.trunc(d)
    return i if i in (0, 1) else None


def expected_reason(payload):
    try:
        o = json.loads(payload, parse_constant=_no_constants)
    except Exception:
        return "unparsable"
    if not isinstance(o, dict):
        return "not_object"

    def scalar(v):
        return isinstance(v, (str, int, float)) and not isinstance(v, bool)

    if "id" not in o:
        return "no_id"
    if not scalar(o["id"]):
        return "bad_id"
    if "text" not in o:
        return "no_text"
    if not scalar(o["text"]):
        return "null_text"
    if "label" not in o:
        return "no_label"
    if _label(o["label"]) is None:
        return "bad_label"
    return None


# Made-up payloads for the test, covering malformed and edge cases.
PAYLOADS = [
    '{"id":"1","text":"a","label":1}',
    '{"id":1,"text":"a","label":"1"}',
    '{"id":"2","text":"a"}',
    '{"id":"3","label":1}',
    '{"id":"4","text":null,"label":1}',
    '{"id":"5","text":"a","label":null}',
    "{bad",
    "",
    "   ",
    "{'id':'6'}",
    "[1,2]",
    "5",
    "null",
    '{"id":"7","text":"x","label":1} junk',
    '{"id":"7","text":"x","label":1}]',
    '{"id":"7","text":"x","label":1}, {"a":1}',
    '{"id":"7","text":"x","label":1}}',
    '{"id": "8", "text": "a", "label": NaN}',
    '{"id": "9", "text": "unterminated',
    '{"id":"10","text":"t","label":" 1 "}',
    '{"id":"11","text":"t","label":"1.0"}',
    '{"id":"12","text":"t","label":0.9}',
    '{"id":"13","text":"t","label":true}',
    '{"id":"14","text":"t","label":2}',
    '{"id":"15","text":"t","label":-1}',
    '{"id":"16","text":"t","label":"spam"}',
    '{"id":true,"text":"t","label":1}',
    '{"id":"17","text":{"a":[1,{"b":2}]},"label":1}',
    '{"id":"18","text":"\\u0440 \\"q\\" ]}","label":0}',
    '  {"id":"19","text":"t","label":1}\n',
    '{"id":"20","text":"t","label":1,"meta":{"x":[1,2,{"y":"}"}]}}',
    '"just a string"',
    '{"id":"21","id":"22","text":"t","label":1}',
    '{"id":"23","text":"t","label":1} ',
    '{"id":"24","text":"a\tb","label":1}',
    '{"id":"25","text":"t","label":1e0}',
    '{"id":"26","text":"t","label":1e400}',
]


def test_reasons_match_python_json(spark):
    df = spark.createDataFrame([("k:train", i, p) for i, p in enumerate(PAYLOADS)], "list_key string, pos bigint, payload string")
    got = {r.pos: r.reason for r in with_reason(decode_payloads(df)).collect()}
    for i, p in enumerate(PAYLOADS):
        assert got[i] == expected_reason(p), (p, got[i])


def test_accepted_and_quarantined_partition_input(spark):
    df = spark.createDataFrame([("k:train", i, p) for i, p in enumerate(PAYLOADS)], "list_key string, pos bigint, payload string")
    acc = {r.pos for r in labelled_records(df).collect()}
    qua = {r.pos for r in quarantined_records(df).collect()}
    assert acc.isdisjoint(qua)
    assert acc | qua == set(range(len(PAYLOADS)))


def test_values_are_unescaped_and_numbers_become_text(spark):
    df = spark.createDataFrame([("k:train", 0, '{"id":12,"text":"\\u0440 x","label":"1.0"}')], "list_key string, pos bigint, payload string")
    r = labelled_records(df).first()
    assert (r.id, r.text, r.label) == ("12", "р x", 1)


def test_odd_tables_match_python_json(spark, data_dir):
    for name in ("train_list", "infer_list"):
        df = spark.read.parquet(f"{data_dir}/odd/{name}.parquet")
        rows = with_reason(decode_payloads(df)).select("payload", "reason").collect()
        bad = [r.payload for r in rows if r.reason != expected_reason(r.payload)]
        assert not bad, bad[:3]


def test_filters_do_not_reparse(spark):
    df = spark.createDataFrame([("k:train", 0, PAYLOADS[0])], "list_key string, pos bigint, payload string")
    plan = labelled_records(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan


def test_numbers_keep_their_spelling_and_nested_names_may_repeat(spark):
    # Made-up payloads for the test.
    cases = {
        '{"id": 1.0, "text": "x", "label": 1}': ("1.0", "x", None),
        '{"text": "\\"id\\": 3", "id": 2.50, "label": 0}': ("2.50", '"id": 3', None),
        '{"meta": {"id": 9}, "id": 1e3, "text": 12.0, "label": 0}': ("1e3", "12.0", None),
        '{"id": 1E400, "text": "x", "label": 1}': ("1E400", "x", None),
        '{"id": "a", "text": {"k": 1, "k": 2}, "label": 1}': ("a", '{"k":2}', "null_text"),
    }
    lists = spark.createDataFrame([("t:train", i, p) for i, p in enumerate(cases)], "list_key string, pos bigint, payload string")
    rows = with_reason(decode_payloads(lists)).orderBy("pos").collect()
    assert [(r.id, r.text, r.reason) for r in rows] == list(cases.values())


def test_numbers_are_read_from_the_record_itself(spark):
    payloads = {
        '{"id": 1.0, "text": "a {b", "meta": {"id": 1, "deep": [{"id": 1.00}]}}': "1.0",
        ' {"meta": [[{"id": 7}]], "id": 7.0, "text": "c } \\"id\\": 7e0"}': "7.0",
        '{"id": 1, "id": 2.50, "text": "x", "x": {"id": 2.5}}': "2.50",
    }
    rows = spark.createDataFrame([("l", i, p) for i, p in enumerate(payloads)], "list_key string, pos bigint, payload string")
    assert [r.id for r in decode_payloads(rows).orderBy("pos").collect()] == list(payloads.values())
