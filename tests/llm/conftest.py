import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, bucket long, digest string, draw double, doc string, own_id long"


def invented_words(seed: int, n: int) -> list[str]:
    """Words made up for the tests."""
    r = random.Random(seed)
    return ["".join(r.choice("aeinorst") for _ in range(r.randint(2, 9))) for _ in range(n)]


def odd_rows() -> list[tuple]:
    """Texts made up for the tests: null, empty, blank, tied, repeated, very long, with rare characters."""
    base = invented_words(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    texts = {
        1: None, 2: "", 3: " \t\n ", 4: "one", 5: "one", 6: "a b c d", 7: " ".join(base), 8: " ".join(near), 9: " ".join(base),
        10: "\n".join(["the same line again"] * 40), 11: " ".join(invented_words(2, 30_000)), 12: "café   naïve \U0001f600 \x00 end <|endoftext|>",
        13: " ".join(f"{w}***" for w in invented_words(3, 60)), 14: "x" * 5000, 15: "First line.\nSecond line\r\n\n" + " ".join(invented_words(4, 50)),
        16: None, 17: " ".join(base[:119]),
    }
    sources = [None, "b", "a", "é", "b"]
    rows = [(i, t, "en", sources[i % 5], len(t or ""), 1, "x", 0.5, "y", 9) for i, t in texts.items()]
    return rows + [rows[6], (-3, "negative id", None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), COLUMNS).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
