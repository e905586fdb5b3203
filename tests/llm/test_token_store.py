import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowtriage.llm import simple8b
from flowtriage.llm.token_store import read_tokens, write_tokens
from flowtriage.session import run_folder
from tests.llm.samples import ODD, documents, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size", [0, 1, 60, 511, 512, 513, 4000])
@pytest.mark.parametrize("bits", [1, 7, 16, 59, 64])
def test_packed_values_round_trip(size, bits):
    rng = np.random.default_rng(size + bits)
    values = rng.integers(0, 2**bits, size, dtype=np.uint64, endpoint=False) if bits < 64 else rng.integers(
        0, 2**64 - 1, size, dtype=np.uint64)
    values[rng.random(size) < 0.5] %= np.uint64(3)
    words, blocks, escapes = simple8b.pack(values)
    assert (simple8b.unpack(words, escapes) == values).all()
    if len(blocks) > 1:  # a block can be read without the ones before
        assert (simple8b.unpack(words[blocks[1]:], escapes) == values[simple8b.BLOCK:]).all()


def test_store_gives_back_the_tokenizers_ids(spark):
    texts = ODD + [prose(s, 300) for s in range(20)] + [
        "It's Jo's (well-known) HOUSE, no. 42!!", "J̌ T̈ x y", "<|endoftext|> a<|endoftext|>",
        "a_b ...c ?!. d'll", "İstanbul ẞ ΑΣ. ,;", "ANKARA BELEDİYESİ, 2020"]
    path = run_folder(spark, "tokens-test")
    write_tokens(documents(spark, texts).repartition(5), path, PATH)
    rows = read_tokens(spark, path).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(PATH), 0
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, row.ids) == (start, len(want), want)
        start += len(want)


def test_empty_table(spark):
    path = run_folder(spark, "tokens-test")
    write_tokens(documents(spark, []), path, PATH)
    assert read_tokens(spark, path).collect() == []
