import pytest

#: Rows that real tables also hold: no text, no id, the same row twice, odd characters, very long words and texts.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (None, "no id"), (4, "twice over"), (4, "twice over"),
    (5, "it's  DON'T stop\r\n\r\n  café ΑΣ İx \U0001f600\U0001f600 12,345.60 <|endoftext|>"),
    (6, "x" * 3000), (7, "long text, " * 9000), (8, "é ́ \x1c a\x1cb \x85 　z"),
]


@pytest.fixture
def odd_documents(spark):
    """Odd rows, with extra columns named like those that operators make."""
    rows = [(i, t, "en", "s", 0, "x", 1) for i, t in ODD]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, start int"
    ).repartition(3)


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
