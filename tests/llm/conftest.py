import random

import pytest

from hazardcast.llm import jobs


@pytest.fixture(scope="session")
def made_up_texts():
    """Made-up documents: prose of random words, edited copies, shared passages and odd rows."""
    rng = random.Random(5)

    def word():
        return "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))

    passage = " ".join(word() for _ in range(70))
    rows = []
    for i in range(120):
        if i % 4 == 0:
            base = [word() for _ in range(rng.choice([3, 12, 40, 150]))]
        words = list(base)
        for _ in range(rng.randint(0, 1 + len(words) // 25)):
            words[rng.randrange(len(words))] = word()
        text = " ".join(words)
        rows.append((i, text + "\n" + passage if i % 9 == 0 else text))
    rows += [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "é"), (1004, "a " * 3000), (1005, "x" * 2000), (1006, rows[3][1]),
             (None, "no id"), (1006, rows[3][1])]
    return rows


@pytest.fixture(scope="session")
def made_up(spark, made_up_texts):
    """The same as a table with columns that bear names which the operators use."""
    rows = [(i, t, "kept", 7, "row") for i, t in made_up_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, length int, name string").repartition(3)


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return jobs.table(spark, sf001, "documents")
