import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Invented rows: nulls in every column, empty and blank texts, repeated rows and ids, a very long text."""
    words = " ".join(f"word{i % 997}" for i in range(20_000))
    rows = [(1, "one two three four five six", "en", "a", 27), (1, "one two three four five six", "en", "a", 27),
            (2, None, None, None, None), (3, "", "en", "a", 0), (4, " \n\t ", "en", None, 4), (None, "no id here at all", "en", "b", 17),
            (5, "123 !!! 456", "de", "b", 11), (5, "another text under the same id", "en", "b", 30), (6, words, "en", "a", len(words))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
