"""Learned operators: languages, quality and personal data."""

import itertools
import random
import re

import numpy as np
import pytest

from flowtriage.llm import personal_data, quality_rules
from flowtriage.llm.language_id import UNKNOWN, WordChain, identify_languages, train_language_chain, with_language
from tests.llm.samples import ODD, documents, prose

LETTERS = {"xa": "abcdefgh", "xb": "stuvwxyzé"}


def test_languages(spark):
    langs = [("xa", "xb")[i % 2] for i in range(60)]
    docs = documents(spark, [prose(i, 80, LETTERS[lang]) for i, lang in enumerate(langs)], langs)
    model = train_language_chain(docs)
    fresh = [prose(900 + i, 5 + 30 * i, LETTERS[("xa", "xb")[i % 2]]) for i in range(10)]
    switched = prose(990, 200, LETTERS["xb"]) + " " + prose(991, 50, LETTERS["xa"])
    table = documents(spark, fresh + [switched, "123 !?"] + ODD)
    rows = identify_languages(table, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:10]] == ["xa", "xb"] * 5
    assert rows[10].lang_pred == "xb" and 0.6 < rows[10].score < 0.95
    assert [r.lang_pred for r in rows[11:15]] == [UNKNOWN] * 4
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 12 + len(ODD)
    kept = with_language(table, model)
    assert kept.columns == table.columns
    assert [r.lang for r in kept.orderBy("doc_id").collect()] == [r.lang_pred for r in rows]


def test_languages_without_labels(spark):
    model = train_language_chain(documents(spark, ["some text", None]))
    assert isinstance(model, WordChain) and model.languages == []
    assert {r.lang_pred for r in identify_languages(documents(spark, ODD), model).collect()} == {UNKNOWN}


def test_quality_rules_find_shouting(spark):
    texts = [prose(i, 50) if i % 3 else prose(i, 50).upper() + "!!" for i in range(150)]
    found = quality_rules.text_statistics(documents(spark, texts + ODD)).cache()
    rows = [(i, int(i % 3 > 0)) for i in range(100)] + [(101, None), (102, 7)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    model = quality_rules.fit_rules(found.join(labels, "doc_id"))
    assert 0 < len(model.rules) < 60
    scores = {r.doc_id: r.score for r in found.select("doc_id", model.score().alias("score")).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(100, 150))
    assert len(scores) == 150 + len(ODD) and all(0 <= s <= 1 for s in scores.values())


def test_quality_of_one_class(spark):
    found = quality_rules.text_statistics(documents(spark, ["a", "b"]))
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    score = quality_rules.fit_rules(found.join(labels, "doc_id")).score()
    assert all(r[0] > 0.99 for r in found.select(score).collect())


@pytest.fixture(scope="module")
def chain():
    return personal_data.ShapeChain()


def plain_patterns(text):
    """The item patterns as plain searches."""
    out = []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
                          ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                          ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            if (kind == "ip" and any(int(p) > 255 for p in m[0].split("."))
                    or kind == "card" and (not 16 <= len(digits) <= 19 or sum(d - 9 * (d > 9) for d in doubled) % 10)
                    or kind == "phone" and not 8 <= len(digits) <= 15):
                continue
            out.append((kind, *m.span()))
    return out


def test_patterns_equal_plain_searches():
    rng = random.Random(8)
    parts = ["a", "@", ".", "b.c", "1", "22", "333", "+", "-", " ", "(", ")", "_", "é",
             "4111111111111111", "x@y.z", "1.2.3.4"]  # made up for the test
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert personal_data.find_patterns(text) == plain_patterns(text), text


def test_personal_data_table(spark, chain):
    texts = ["😀 mail jo@example.org now", "please call 555 010 9999 before noon", "in 1998 we had 40 of them"] + ODD
    rows = personal_data.find_personal_data(documents(spark, texts), chain).orderBy("doc_id").collect()
    assert (rows[0].n_email, rows[0].spans) == (1, "email:7:21")
    assert (rows[1].n_phone, rows[1].spans) == (0, "phone:12:24")
    assert {r.spans for r in rows[2:]} == {""} and len({r.base_sha256 for r in rows[1:]}) == 1


def test_addresses_without_digit_or_at_sign(spark, chain):
    # Addresses and numbers are made up for the test.
    far = "word " * 100 + "write to anna.b (at) example.org about it"
    texts = ["write to anna.b (at) example.org about it", "send mail to t.berg [at] example.net please", far]
    rows = personal_data.find_personal_data(documents(spark, texts), chain).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["email:9:32", "email:13:36", "email:509:532"]


# Made-up sentences that share no wording with the training table; items stand in brackets behind their kind.
UNSEEN = """
Leave a message under [phone 0141 496 0777], we listen to it daily.
Plumber wanted, [phone 555 013 6021] after five.
Reservations ([phone 555-014-7300]) are free.
Kitchen: [phone (0131) 496 0210]!
Ilse can be found under [phone 01632 960 144] until the holidays
Complaints? [email ilse.m (at) example.org] reads them all.
Old box [email ben@mailroom], emptied weekly
Drafts should reach [email tom_w [at] example.com] soon.
Refund went to [card 4000-1111 2222 3335] yesterday morning
Someone copied [card 5200 1111 2222 3337], so it is blocked.
Printers live in [ip 10.7.3.x], phones elsewhere
Around 1,750 visitors saw 36 paintings in 2016.
The ISBN 978-1-00-000000-5 belongs to another edition.
Area: 2 450 300 acres (2001 survey), down 1.7 percent.
Doors open 19:00 - 19:30, seats 14 to 28
Born 02 11 1958, died 17 03 2009
Act 212/1987 replaced number 14 of 1950
Parcel 6620194837 weighs 1200 g
Scores were 4 2 0 1 3 after 5 games
Screens with 1366 x 768 pixels sell best.
""".strip().splitlines()


def test_items_in_unseen_sentences(chain):
    right = false = items = 0
    for sentence in UNSEEN:
        item = re.search(r"\[(email|ip|card|phone) (.*\S)\]", sentence)
        text = sentence[:item.start()] + item[2] + sentence[item.end():] if item else sentence
        want = [(item[1], item.start(), item.start() + len(item[2]))] if item else []
        found = personal_data.add_spans(chain, [text], [personal_data.find_patterns(text)])[0]
        items += len(want)
        right += len(set(found) & set(want))
        false += len(set(found) - set(want))
    assert items == 11 and right >= 9 and false <= 1, (right, false)


def test_best_labels_equal_brute_force(chain):
    words = "call 555 010 now".split()
    index = np.array([[chain._index(word) for word in words]])
    scores = chain.scores(index)[0]
    value = lambda path: (sum(scores[t, label] for t, label in enumerate(path))
                          + sum(chain.moves[a, b] for a, b in zip(path, path[1:])))
    best = max(itertools.product(range(len(personal_data.LABELS)), repeat=len(words)), key=value)
    assert tuple(chain.label([words, ["longer"] * 9])[0][:len(words)]) == best


def test_items_are_not_cut_between_chains(chain):
    for words in range(56, 70):
        text = "word " * words + "please call 555 010 9999 before noon"
        start = 5 * words + 12
        assert personal_data.add_spans(chain, [text], [[]]) == [[("phone", start, start + 12)]], words


def test_many_signs_take_linear_time():
    for text in ("a" * 200_000, "1" * 200_000, "@" * 100_000, "1.." * 60_000):
        assert personal_data.find_patterns(text) == []
