import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, place int"


def words(seed: int, count: int) -> list[str]:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(count)]


def text(seed: int, count: int = 60) -> str:
    return " ".join(words(seed, count))


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: nulls, blanks, copies, near copies, a long text, a row that
    occurs twice, and two columns whose names clash with those of results."""
    base = text(1, 120)
    changed = base.split()
    changed[60] = "zzz"
    long_text = "\n".join(text(k, 40) for k in range(100, 900))
    texts = [
        base, base, " ".join(changed), base.upper(), None, "", " \n\t ", "one", "one two three", text(2, 30) + "\n" + base,
        text(3, 400), text(3, 400)[:900], long_text, "ab" * 400, "Größe naïve 東京 " * 8, "&&& *** ### " * 30, text(4, 5) + " " + text(5, 50),
        "x" * 99, "x" * 100, "shared notice of all sites\n" + text(6), "shared notice of all sites\n" + text(7), text(8, 10) * 30,
    ]
    rows = [(k, t, "aa", f"s{k % 4}" if k % 5 else None, len(t or ""), "kept", k) for k, t in enumerate(texts)]
    rows.append(rows[10])
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)
