"""A local session whose Python workers can import the package, and small made-up corpora."""

from __future__ import annotations

import random

import pytest

# Words of the made-up texts; none of them comes from a real corpus.
WORDS = "alpha beta gamma delta été straße 日本 mat cat sat on the of and, to. it's".split()


def made_up_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Odd texts: null, empty, white space, copies, near copies and one long text."""
    base = made_up_text(1, 120)
    near = base.replace("alpha", "omega", 1)
    lines = "\n".join(made_up_text(s, 9) for s in range(12))
    return [None, "", " ", "\n\n x\t", "one", "▁ <s> <|endoftext|> 🙂", base, base, near, "intro\n" + lines,
            "another start\n" + lines, made_up_text(5, 12_000), made_up_text(6, 30) + base, "a" * 300, "a" * 300]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with ids, and a column whose names operators use inside."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, node string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, node string")


