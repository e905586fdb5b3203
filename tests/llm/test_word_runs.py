"""Periodic runs against a search with every period at every place."""

import random

from flowtriage.llm.word_runs import periodic_runs
from tests.llm.samples import ODD, documents, prose


def runs_by_force(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def check(spark, texts):
    rows = {r.doc_id: r for r in periodic_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    total = 0
    for key, text in enumerate(texts):
        words = (text or "").split()
        wanted = runs_by_force(words)
        assert [tuple(r) for r in rows[key].runs] == wanted
        dropped = {i for start, length, period in wanted for i in range(start + period, start + length)}
        assert rows[key].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        total += len(wanted)
    return total


def test_runs_of_random_words(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(1500):
        words = [rng.choice("abcd"[:rng.choice([1, 2, 2, 3, 4])]) for _ in range(rng.randint(1, 60))]
        period, place = rng.randint(1, max(1, len(words) // 4)), rng.randint(0, len(words) - 1)
        cycle = words[place:place + period]
        texts.append(" ".join(words[:place] + [cycle[i % len(cycle)] for i in range(rng.randint(0, 90))] + words[place:]))
    assert check(spark, texts) > 1000


def test_runs_of_odd_texts(spark):
    phrase = prose(2, 40)
    texts = [t for t in ODD if t != "word " * 20_000] + [
        "same " * 5, "same " * 6, phrase + " " + phrase, (phrase + "\n") * 4, (phrase + "\t") * 9 + "other", prose(3, 500)]
    assert check(spark, texts) == 3
    assert [tuple(r) for r in periodic_runs(documents(spark, ["word " * 20_000])).first().runs] == [(0, 20_000, 1)]
    assert periodic_runs(documents(spark, [])).collect() == []


def test_equal_texts_do_not_join(spark):
    assert check(spark, ["again"] * 50 + ["two words"] * 50) == 0
