"""Small document tables that the tests build; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, node long"
ODD = [None, "", " \n\t ", "one", "é́ 😀 ñ", "a" * 30_000, "word " * 20_000]


def documents(spark, texts, langs=None, sources=None, first=0):
    """A table of texts, with extra columns whose names the operators use inside."""
    rows = [(first + i, t, langs[i] if langs else None, sources[i] if sources else "web",
             None if t is None else len(t), "key", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words=60, letters="abcdefghijklmnoprstuvwz"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(words))


def edited(text, seed, changes):
    """The text with some words replaced."""
    rng = random.Random(seed)
    words = text.split()
    for i in rng.sample(range(len(words)), changes):
        words[i] = "changed%d" % rng.randrange(10**6)
    return " ".join(words)
