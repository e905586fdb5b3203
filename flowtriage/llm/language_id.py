"""Language of documents from a linear-chain conditional random field over words.

Each word of a text is a position in the chain and its language the label.
A word's features are its affixes, its character n-grams and the word itself
(the lexicon), hashed into one weight table; learned transition weights
carry context, so a word shared by two languages follows its neighbours and
code-switched text keeps one label per part.  Forward-backward gives each word a
probability per language; a document's language is the one with the largest
mean probability, which is also its score.

Odd input: a null text or one without any letter is ``und`` with score 0.
Words without letters carry no weight.  Repeated rows are predicted alike.
If there is nothing to learn from, every text is ``und``.  Columns other than
the ones named in the call are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from flowtriage.llm.batches import raw_bytes, text_slices

UNKNOWN = "und"
# Words per chain; longer texts are several chains.
CHAIN_WORDS = 64
TABLE_BITS = 18
GRAM_SIZES = (1, 2, 3, 4)
_PRIME = np.uint32(16777619)
_MIX = np.uint32(2654435769)


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of each word: (indexes, start of each word's features
    within a gram size, whether the word has a letter).

    ``indexes`` has one row per feature kind and one column per byte of the
    marked words; the last table row, which keeps weight 0, stands for "none".
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}]+", "")
    has_letter = np.asarray(pc.greater(pc.binary_length(letters), 0))
    # Markers turn prefixes and suffixes into n-grams of their own.
    marked = pc.binary_join_element_wise(pa.scalar("^"), letters, pa.scalar("$"), pa.scalar(""))
    data, offsets = raw_bytes(marked)
    size, none = len(data), 1 << TABLE_BITS
    lengths = np.diff(offsets)
    left = np.repeat(offsets[1:], lengths) - np.arange(size)  # bytes up to the word's end
    padded = np.concatenate([data, np.zeros(max(GRAM_SIZES), np.uint8)]).astype(np.uint32)
    shift = np.uint32(32 - TABLE_BITS)
    out = np.full((len(GRAM_SIZES) + 1, size), none, np.int32)
    gram = np.zeros(size, np.uint32)
    for n in range(1, max(GRAM_SIZES) + 1):
        gram = gram * _PRIME + padded[n - 1:n - 1 + size] + np.uint32(n)
        if n in GRAM_SIZES:
            index = ((gram * _MIX) >> shift).astype(np.int32)
            out[GRAM_SIZES.index(n)] = np.where(left >= n, index, none)
    if size:
        place = np.arange(size) - np.repeat(offsets[:-1], lengths)
        powers = np.cumprod(np.full(64, _PRIME, np.uint32), dtype=np.uint32)
        whole = np.add.reduceat(padded[:size] * powers[place % 64], offsets[:-1], dtype=np.uint32)
        out[-1, offsets[:-1]] = ((whole * _MIX) >> shift).astype(np.int32)
    return out, offsets[:-1], has_letter


@dataclass
class WordChain:
    """Weights of the field: one row per hashed feature, one column per language."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Score of each word for each language, and whether it has a letter."""
        index, starts, has_letter = word_features(words)
        total = np.zeros((len(words), len(self.languages)), np.float32)
        if len(words):
            for row in index[:-1]:
                total += np.add.reduceat(self.weights[row], starts, axis=0)
            total += self.weights[index[-1, starts]]
        total[~has_letter] = 0
        return total, has_letter


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray,
                     pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Label probabilities of padded chains (chain, position, label).

    With ``pairs`` also the expected number of each label transition.
    """
    chains, steps, labels = scores.shape
    potential = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions).astype(scores.dtype)
    ahead = np.empty_like(potential)
    state = np.ones((chains, labels), scores.dtype)
    for t in range(steps):
        state = potential[:, t] * (state @ move if t else state)
        state /= state.sum(axis=1, keepdims=True)
        ahead[:, t] = state
    expected = np.zeros((labels, labels)) if pairs else None
    state = np.ones((chains, labels), scores.dtype)
    for t in range(steps - 2, -1, -1):
        inside = (t + 1 < lengths)[:, None]
        later = potential[:, t + 1] * state
        if pairs:
            joint = ahead[:, t, :, None] * move * later[:, None, :]
            joint /= joint.sum(axis=(1, 2), keepdims=True)
            expected += (joint * inside[:, :, None]).sum(axis=0)
        state = np.where(inside, later @ move.T, 1)
        state /= state.sum(axis=1, keepdims=True)
        ahead[:, t] *= state
    ahead /= ahead.sum(axis=2, keepdims=True)
    return ahead, expected


def fit_chain(chains: list[list[str]], labels: list[np.ndarray], languages: list[str],
              epochs: int = 6, batch: int = 128, rate: float = 0.2, penalty: float = 1e-6,
              seed: int = 7) -> WordChain:
    """Maximise the likelihood of labelled word chains with AdaGrad steps."""
    count, table = len(languages), (1 << TABLE_BITS) + 1
    model = WordChain(languages, np.zeros((table, count), np.float32), np.zeros((count, count)))
    seen, seen_moves = np.full((table, count), 1e-4, np.float32), np.full((count, count), 1e-4)
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        order = random.permutation(len(chains))
        for first in range(0, len(order), batch):
            picked = order[first:first + batch]
            lengths = np.array([len(chains[i]) for i in picked])
            words = pa.array([w for i in picked for w in chains[i]], pa.string()).dictionary_encode()
            index, starts, has_letter = word_features(words.dictionary)
            emission, _ = model.emissions(words.dictionary)
            place = np.arange(lengths.max()) < lengths[:, None]
            codes = np.asarray(words.indices)
            scores = np.zeros((*place.shape, count), np.float32)
            scores[place] = emission[codes]
            found, moves = forward_backward(scores, lengths, model.transitions, pairs=True)
            truth = np.concatenate([labels[i] for i in picked])
            error = -found[place]
            error[np.arange(len(truth)), truth] += 1
            last = np.cumsum(lengths) - 1
            inner = np.setdiff1d(np.arange(len(truth)), last, assume_unique=True)
            moved = np.zeros((count, count))
            np.add.at(moved, (truth[inner], truth[inner + 1]), 1)
            step = (moved - moves) / len(truth)
            seen_moves += step ** 2
            model.transitions += rate * step / np.sqrt(seen_moves)
            widths = np.diff(np.append(starts, index.shape[1]))
            gradient = np.empty((table, count), np.float32)
            for k in range(count):
                by_word = np.bincount(codes, error[:, k], len(words.dictionary)) * has_letter
                by_byte = np.repeat(by_word, widths)
                gradient[:, k] = np.bincount(index.ravel(), np.tile(by_byte, len(index)), table)
            gradient = gradient / len(truth) - penalty * model.weights
            gradient[-1] = 0
            seen += gradient ** 2
            model.weights += rate * gradient / np.sqrt(seen)
    return model


def train_language_chain(labelled: DataFrame, text: str = "text", lang: str = "lang",
                         key: str = "doc_id", per_language: int = 600) -> WordChain:
    """Learn the field from labelled documents.

    At most about ``per_language`` documents of each language are sampled by a
    hash of ``key``; each gives one
    chain of words from a pseudo-random place.  Pairs of chains are also spliced, so
    that switches between languages are seen.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()
                          & F.col(text).rlike(r"\p{L}"))
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return WordChain([], np.zeros((1, 0), np.float32), np.zeros((0, 0)))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages
                                        for x in (k, min(1.0, per_language / sizes[k]))]), F.col(lang))
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30))
    start = 1 + F.pmod(F.xxhash64("id", F.lit(1)),
                       F.greatest(F.lit(1), F.size("words") - CHAIN_WORDS + 1)).cast("int")
    sample = (rows.where(F.col(lang).isin(languages) & (draw < share * (1 << 30)))
              .select(F.col(lang).alias("lang"), draw.alias("draw"), F.col(key).alias("id"),
                      F.split(F.trim(F.col(text)), r"\s+").alias("words"))
              .select("lang", "draw", F.transform(F.slice("words", start, CHAIN_WORDS),
                                                  lambda w: F.substring(w, 1, 64)).alias("words"))
              .orderBy("draw").limit(2 * per_language * len(languages)).collect())
    code = {k: i for i, k in enumerate(languages)}
    chains = [r["words"] for r in sample]
    labels = [np.full(len(r["words"]), code[r["lang"]]) for r in sample]
    half = CHAIN_WORDS // 2
    for i in range(0, len(sample) - 1, 2):
        chains.append(chains[i][:half] + chains[i + 1][:half])
        labels.append(np.concatenate([labels[i][:half], labels[i + 1][:half]]))
    return fit_chain(chains, labels, languages)


def label_texts(model: WordChain, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    texts = pc.fill_null(texts, "")
    split = pc.ascii_split_whitespace(texts)
    words = pc.list_flatten(split).dictionary_encode()
    counts = np.asarray(pc.list_value_length(split), dtype=np.int64)
    emission, has_letter = model.emissions(words.dictionary)
    codes = np.asarray(words.indices)
    chains = -(-counts // CHAIN_WORDS)
    firsts = np.cumsum(chains) - chains
    lengths = np.full(chains.sum(), CHAIN_WORDS)
    filled = counts > 0
    lengths[(firsts + chains - 1)[filled]] = (counts - (chains - 1) * CHAIN_WORDS)[filled]
    place = np.arange(CHAIN_WORDS) < lengths[:, None]
    scores = np.zeros((*place.shape, len(model.languages)), np.float32)
    scores[place] = emission[codes]
    found, _ = forward_backward(scores, lengths, model.transitions)
    owner = np.repeat(np.arange(len(texts)), counts)
    weight = has_letter[codes].astype(float)
    by_word = found[place]
    sums = np.stack([np.bincount(owner, by_word[:, k] * weight, len(texts))
                     for k in range(len(model.languages))], axis=1)
    total = np.bincount(owner, weight, len(texts))
    share = sums / np.maximum(total, 1)[:, None]
    best = share.argmax(axis=1)
    names = np.where(total > 0, np.array(model.languages, object)[best], UNKNOWN)
    return names.tolist(), np.where(total > 0, np.clip(share.max(axis=1), 0, 1), 0.0)


def identify_languages(docs: DataFrame, model: WordChain, text: str = "text",
                       key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` for every row of ``docs``."""
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = narrow.schema["key"].dataType.simpleString()
    if not model.languages:
        return narrow.select(F.col("key").alias(key), F.lit(UNKNOWN).alias("lang_pred"),
                             F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                names, score = label_texts(shared.value, part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(names, pa.string()), pa.array(score, pa.float64())],
                    names=["key", "lang_pred", "score"])

    return (narrow.mapInArrow(predict, f"key {kind}, lang_pred string, score double")
            .withColumnRenamed("key", key))


def with_language(docs: DataFrame, model: WordChain, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with column ``lang`` set to the predicted language; all other columns as they are."""
    if not model.languages:
        return docs.withColumn(lang, F.lit(UNKNOWN))
    columns = docs.columns
    docs = docs.withColumn(lang, F.lit(None).cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                names, _ = label_texts(shared.value, part.column(text))
                yield part.set_column(part.schema.get_field_index(lang), lang, pa.array(names, pa.string()))

    return docs.mapInArrow(predict, docs.schema).select(*columns)
