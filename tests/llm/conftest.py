import pytest

ODD_TEXTS = [
    (3, "one two  three\n\nfour"),
    (1, None),
    (2, ""),
    (None, "no id"),
    (5, "same"),
    (5, "same"),
    (4, "Été à la plage, 42 fois!\n- \tfin <|endoftext|>" * 30),
    (9, "word " * 9000),
]


@pytest.fixture()
def odd_docs(spark):
    """Small documents with nulls, repeats, a long text and columns whose names clash with an operator's own."""
    rows = [(i, t, "start", 7, "key") for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, n_tokens int, key string").repartition(2)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
