import os

import pytest

# Rows invented for these tests: nulls, empty and blank texts, copies, ties and a very long text.
ODD_DOCUMENTS = [
    (4, None), (1, ""), (2, " \n\t "), (3, "a"), (7, "a"), (8, "A B"), (9, "x" * 5000),
    (10, "The same long line stands here.\nOwn line of ten."), (11, "  the same long line stands here.\r\nother"),
    (12, "THE SAME LONG LINE STANDS HERE.\nthe same long line stands here."), (13, "日本語 ñ é 😀 \x00 ok"),
    (14, "word " * 30000), (15, "\n\n\n"), (16, "a\nb\n"),
]


@pytest.fixture()
def odd_documents(spark):
    """Odd rows with a further column whose name operators use themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in ODD_DOCUMENTS], "doc_id long, text string, size string")


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, size string")


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ["TOKENIZER_DIR"]
    return lambda name: os.path.join(folder, name)


def table(folder, name):
    import pyarrow.parquet as pq

    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()
