import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, length int"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from texts, with extra columns whose names operators also use."""
    def make(texts, first=0):
        rows = [(first + n, t, None, "src", None, "x", 1) for n, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def varied_texts():
    """Made up for the tests: shared passages, near copies, repeats, odd and long texts."""
    import random
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passage = prose(30)
    base = prose(120).split(" ")
    near = []
    for _ in range(25):
        copy = list(base)
        copy[rng.randrange(len(copy))] = "changed"
        near.append(" ".join(copy))
    return ([None, "", " \n\t", "one", "One", "a b c", "A b  c", passage, passage.upper(), "ab " * 400]
            + near + [f"{prose(20)} {passage} {prose(rng.randint(0, 60))}" for _ in range(20)]
            + [prose(rng.randint(1, 80)) for _ in range(30)] + [prose(6000), passage])
