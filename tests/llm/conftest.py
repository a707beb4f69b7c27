import random

import pytest

ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "one",
    "One  two",
    "one two",
    "É é A a b",
    "same line\nsame line\n\nother line\nsame line",
    "a b c a b c a b c",
    "x " * 200,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented prose with copies, near copies and odd rows: null, blank and very long texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(800)]
    texts = list(ODD_TEXTS)
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(20, 300))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            near = list(base)
            for _ in range(rng.randint(0, 5)):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            texts.append("\n".join([" ".join(near[:10]), " ".join(near[10:]).upper()]))
            base = near if rng.random() < 0.5 else base
    texts += [texts[12], texts[12], texts[15], " ".join(rng.choices(vocabulary, k=60_000))]
    rng.shuffle(texts)
    rows = [(k, t, rng.choice(["s1", "s2", None, "s1"]), "en") for k, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string").repartition(3)
