import pytest

# Texts, chats and pages in these tests are made up for them.
ODD_TEXTS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one two three"), (6, "One two three"), (7, "é 中文 😀  x\n \ny "),
    (8, "w" * 5000), (9, "a b " * 300), (10, " ".join(f"word{i}" for i in range(200))), (11, " ".join(f"word{i}" for i in range(200))),
    (12, " ".join(f"word{i}" for i in range(3, 203))), (13, "new " * 3 + " ".join(f"word{i}" for i in range(60, 120)) + " end"),
]


@pytest.fixture(scope="session")
def odd_texts():
    return dict(ODD_TEXTS)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, short, long and equal texts, with columns named like the operators' own."""
    return spark.createDataFrame(
        [(i, t, 7, "x", 1) for i, t in ODD_TEXTS], "doc_id long, text string, size int, word string, part int"
    )


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
