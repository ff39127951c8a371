"""Personal data against plain patterns, and words that reveal it. All addresses and numbers are made up for the tests."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from textsieve.llm import sanitise
from textsieve.session import new_work_dir

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def spans_by_hand(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            spans.append((kind, *m.span()))
    return spans


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a@b.c", "@", ".", "x", "_", "10", "1.2.3.4", "999", "-", " ", "+", "+49 30 123456", "4111111111111111", "é"]), max_size=14))
def test_spans_equal_the_patterns(parts):
    text = "".join(parts)
    assert sanitise.personal_spans(text) == spans_by_hand(text)


def test_given_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = sanitise.document_disclosures(spark, tables).collect()
    assert len(found) == len(texts)
    for r in found:
        spans = spans_by_hand(texts[r.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and r.spans.startswith(joined)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in PATTERNS]


def test_words_that_reveal_a_person_go(spark, scratch):
    rows = [(i, f"number {i} wrote to Quixby at q@people.example about matter {i}") for i in range(6)]
    rows += [(10 + i, f"they wrote to us at noon about matter number {i}") for i in range(20)]
    rows += [(40, None), (41, ""), (None, "call +49 30 1234567 now"), (42, "Quixby alone")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, terms int, row string")
    clean = sanitise.sanitised(docs, f"{scratch}/clean")
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[3] == "number 3 wrote to [REMOVED] at [EMAIL] about matter 3"
    assert texts[None] == "call [PHONE] now"
    assert all(texts[i] == t for i, t in rows if i is not None and i >= 10)


def test_names_far_from_values_that_occur_once_go(spark, scratch):
    rows = [(i, f"Quixby asked again whether matter {i} was still open and left m{i}@people.example for us") for i in range(4)]
    rows += [(10, "Zorbling, as we heard later on that day, answers at ada.zorbling7@home.example for us")]
    rows += [(20 + i, f"we asked again whether that matter was still open and left on day {i} as we heard later") for i in range(30)]
    rows += [(60 + i, f"who answers for us at home {i}") for i in range(9)]
    texts = {r.doc_id: r.text for r in sanitise.sanitised(spark.createDataFrame(rows, "doc_id bigint, text string"), f"{scratch}/clean").collect()}
    assert texts[2] == "[REMOVED] asked again whether matter 2 was still open and left [EMAIL] for us"
    assert texts[10] == "[REMOVED], as we heard later on that day, answers at [EMAIL] for us"
    assert all(texts[i] == t for i, t in rows if i >= 20)


def test_a_value_in_most_texts_is_told_by_no_word(spark, scratch):
    rows = [(i, f"{'all@site.example' if i > 7 else 'none'} a{i} b{i} c{i} tale{i // 4} told") for i in range(120)]
    texts = {r.doc_id: r.text for r in sanitise.sanitised(spark.createDataFrame(rows, "doc_id bigint, text string"), f"{scratch}/clean").collect()}
    assert texts == {i: t.replace("all@site.example", "[EMAIL]") for i, t in rows}


def test_copies_alone_reveal_nothing(spark, scratch):
    docs = spark.createDataFrame([(i, "Ask for Quixby at q@people.example today") for i in range(50)], "doc_id bigint, text string")
    assert {r.text for r in sanitise.sanitised(docs, f"{scratch}/clean").collect()} == {"Ask for Quixby at [EMAIL] today"}


def test_odd_rows(spark, odd_documents, no_documents):
    clean = sanitise.sanitised(odd_documents, new_work_dir(spark, "test-clean"))
    assert sorted(clean.collect(), key=str) == sorted(odd_documents.collect(), key=str)
    assert sanitise.sanitised(no_documents, new_work_dir(spark, "test-clean")).count() == 0


def test_very_long_runs_are_read_once():
    # Made-up values after a million digits, which took hours when read from each digit.
    text = "7" * 1_000_000 + " 10.0.0.1 " + "x" * 1_000_000 + " ann@mail.test"
    spans = sanitise.personal_spans(text)
    assert [(kind, text[a:b]) for kind, a, b in spans] == [("email", "ann@mail.test"), ("ip", "10.0.0.1")]
    # The nearest words count, however long they are.
    beside = [(r["entity"], r["term"][:1], len(r["term"])) for r in sanitise._words_beside(text, spans)]
    # Two of the three words before the address are parts of the IP, and so personal data themselves.
    assert beside == [("ann@mail.test", "x", 1_000_000), ("10.0.0.1", "7", 1_000_000), ("10.0.0.1", "x", 1_000_000)]
