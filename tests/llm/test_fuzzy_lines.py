import time

import pyarrow as pa

from flowtriage.llm.fuzzy_lines import edit_distance, remove_lines, repeated_lines, similar_lines
from tests.llm.samples import ODD, documents, edited, prose


def test_edit_distance():
    assert edit_distance("kitten", "sitting") == 3
    assert edit_distance("", "abc") == 3 and edit_distance("same", "same") == 0
    assert edit_distance("ab" * 200, "ba" * 200) == 2


def test_edit_distance_stops_early():
    lines = [edited(prose(7, 30), s, s % 15) for s in range(20)] + ["", "a", prose(8, 30)]
    for a in lines:
        for b in lines:
            whole = edit_distance(a, b)
            assert all(edit_distance(a, b, most) == (whole if whole <= most else float("inf"))
                       for most in (whole - 1, whole, whole + 0.5, 20) if a != b and a and b)


def test_similar_lines_are_those_within_the_edit_distance():
    lines = [edited(prose(7, 20), s, s % 12) for s in range(24)] + [prose(7, 20)[3:] + "é😀", "", "a", "ab", "\0b", prose(8, 20)]
    pairs = [(a, b) for b in lines for a in lines]
    found = similar_lines(*(pa.array(x) for x in zip(*pairs)), similarity=0.75)
    assert found == [edit_distance(a, b) <= 0.25 * max(len(a), len(b)) for a, b in pairs]
    assert similar_lines(pa.array([], pa.string()), pa.array([], pa.string()), 0.75) == []


def test_one_line_is_compared_with_many_at_once():
    line, others = prose(1, 60), [prose(2 + s, 60) for s in range(300)]
    started = time.process_time()
    assert not any(edit_distance(line, other, 0.25 * max(len(line), len(other))) < float("inf") for other in others)
    apart = time.process_time() - started
    started = time.process_time()
    assert not any(similar_lines(pa.array([line] * 300), pa.array(others), 0.75))
    assert time.process_time() - started < apart / 2


def test_first_occurrence_stays(spark):
    long = prose(1, 80)
    near = long + " end"
    texts = [f"{long}\n{prose(2)}", f"{prose(3)}\n{near}\n{prose(2).upper()}!", f"{prose(4)}\n---\n---", "x y\nx, Y"] + ODD
    docs = documents(spark, texts)
    found = repeated_lines(docs)
    removed = {r.doc_id: r.removed for r in found.collect()}
    assert len(removed) == len(texts)
    assert [removed[i] for i in range(4)] == [[], [2, 3], [], [2]]
    left = {r.doc_id: r.text for r in remove_lines(docs, found).collect()}
    assert left[1] == prose(3) and left[0] == texts[0] and left[4] is None


def test_recall_of_lines_with_replaced_words(spark):
    texts, similar = [], []
    for number in (5, 8, 12, 20, 40):
        for s in range(60):
            line = prose(1000 * number + s, number)
            other = edited(line, s, 1 + s % max(1, number // 8))
            texts += [line, other]
            similar.append(edit_distance(line, other) <= 0.25 * max(len(line), len(other)))
    removed = {r.doc_id: r.removed for r in repeated_lines(documents(spark, texts)).collect()}
    found = [removed[2 * i + 1] == [1] for i in range(len(similar))]
    assert not any(f and not s for f, s in zip(found, similar))
    assert sum(similar) > 150 and sum(found) >= 0.95 * sum(similar), (sum(found), sum(similar))


def test_empty_table(spark):
    assert repeated_lines(documents(spark, [])).collect() == []
