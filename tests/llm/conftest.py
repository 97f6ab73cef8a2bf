import pytest

#: Made-up texts with the cases that trip text tools: nulls, blanks, odd signs, repeats, one long text.
TEXTS = [
    None, "", "   \n\t", "word", "A b C", "a B c", "the cat sat on the mat " * 30, "the cat sat on the mat " * 30,
    "don't  stop 's ''s \n\n end 　 ", "naïve façade 東京 😀😀 ²Ⅷ", "x" * 5000, "line one\nline one\n\nline two",
    " ".join(f"w{i}" for i in range(20000)), "a b\x1cc", "### $$$ &&& " * 40,
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, size long")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
