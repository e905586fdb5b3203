import hashlib
import random

import pytest

from flowtriage.llm import suffix_dedup
from flowtriage.llm.suffix_dedup import remove_repeats, sorted_suffixes
from tests.llm.samples import ODD, documents, edited, prose


def brute_force(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        left = bytes(c for c, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), runs, hashlib.sha256(left).hexdigest())
    return out


def test_suffixes_are_sorted_with_common_prefixes():
    rng = random.Random(4)
    for _ in range(200):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) for _ in range(rng.randint(1, 7))]
        owner, size, shared = sorted_suffixes(texts)
        found = [texts[o][len(texts[o]) - n:] for o, n in zip(owner, size)]
        assert found == sorted(found) and len(found) == sum(map(len, texts)) + len(texts)
        for one, other, n in zip(found, found[1:], shared[1:]):
            assert one[:n] == other[:n] and one[n:n + 1] != other[n:n + 1] or one == other[:n]


@pytest.mark.parametrize("block", [4, 2048])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(suffix_dedup, "BLOCK", block)  # groups larger than a block are cut
    passage, base = prose(5, 60), prose(6, 300)
    texts = ([prose(10 + s, 30) + " " + passage + " " + prose(50 + s, s) for s in range(12)]
             + [edited(base, s, 4) for s in range(10)] + [base, base, "abc" * 200, "xabc" * 90, passage * 3]
             + ["é" * 130, "x" * 99, "x" * 100, "x" * 101] + [t for t in ODD if t is None or len(t) < 40_000])
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in remove_repeats(documents(spark, texts)).collect()}
    assert got == brute_force(texts)


def test_no_task_holds_a_large_group(spark, monkeypatch):
    passage, plain = prose(5, 60), suffix_dedup.repeated_windows

    def of_one_block(segments, earlier=None):
        assert earlier is None, "windows of earlier blocks are kept in the task"
        return plain(segments)

    monkeypatch.setattr(suffix_dedup, "BLOCK", 8)
    monkeypatch.setattr(suffix_dedup, "repeated_windows", of_one_block)
    texts = [prose(10 + s, 30) + " " + passage + " " + prose(90 + s, 20) for s in range(40)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in remove_repeats(documents(spark, texts)).collect()}
    assert got == brute_force(texts)


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
