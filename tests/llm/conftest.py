import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "shard string, fingerprint string, weight string, kept string, host string")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, empty and very long texts, ties, repeats, and extra
    columns named like the operators' own."""
    extra = ("s", "f", "w", "k", "h")
    long_text = " ".join(f"word{i % 977}" for i in range(150_000))
    rows = [(1, "One two three four five six.", "en", "a", 28),
            (2, "one TWO three four five six.", "en", "a", 28),
            (2, "one TWO three four five six.", "en", "a", 28),
            (3, None, None, None, None), (4, "", "en", "b", 0), (5, " \n\t ", "de", "b", 4),
            (6, long_text, "en", "b", len(long_text)), (7, "Ünï cödé ß", "de", None, 10),
            (None, "no number", "en", "a", 9), (8, "x", "en", "c", -5)]
    return spark.createDataFrame([r + extra for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
