"""Fill-in-the-middle examples: texts cut in three and put in another order.

A model learns to insert text when the middle part comes last.  Texts are cut
between units, which are whole ASCII words or single other characters, so that no
word and no UTF-8 sequence is torn.  The two cuts and the form are drawn from a hash of
seed and key: the same row always gives the same example.

Cuts are found without a loop over units.  The UTF-8 bytes of a batch are viewed as
64-bit words; arithmetic on whole words marks the last byte of each unit, the marks are
counted with ``bitwise_count``, a search in the running total finds the word that holds a
cut, and one multiplication resolves the byte within it.

Forms: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and
``plain`` (the text as it was).  Texts that hold a marker themselves stay plain, so
``restored_text`` always gives back the exact text.

Odd input: a null text counts as empty, and an empty text is plain.  A null key is hashed like
an empty one.  Repeated rows give equal examples.  Columns other than the ones named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from flowtriage.llm.batches import raw_bytes, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _each(byte: int) -> np.uint64:
    """A 64-bit word that repeats one byte."""
    return np.uint64(byte * 0x0101010101010101)


_TOP, _LOW, _ONE = _each(0x80), _each(0x7F), _each(1)


def _next(marks: np.ndarray) -> np.ndarray:
    """Marks of the following byte, moved to each byte."""
    later = np.append(marks[1:], np.uint64(0))
    return (marks >> np.uint64(8)) | (later << np.uint64(56))


class MarkedBytes:
    """Places in a byte array, marked by the top bit of each byte of 64-bit words."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.total = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def before(self, place: np.ndarray) -> np.ndarray:
        """Marked bytes before each byte place."""
        word, byte = place >> 3, (place & 7).astype(np.uint64)
        inside = np.append(self.marks, np.uint64(0))[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
        return self.total[word] + np.bitwise_count(inside)

    def end_of(self, count: np.ndarray) -> np.ndarray:
        """The byte place just behind the ``count``-th mark (from 1)."""
        word = np.searchsorted(self.total, count) - 1
        wanted = (count - self.total[word]).astype(np.uint64)
        # Every byte of `running` counts the marks up to it; at most 8, so sums never carry.
        running = (self.marks[word] >> np.uint64(7)) * _ONE
        reached = (running + (np.uint64(0x80) - wanted) * _ONE) & _TOP
        return 8 * word + 8 - np.bitwise_count(reached) + 1


def mark_units(data: np.ndarray, offsets: np.ndarray) -> tuple[MarkedBytes, MarkedBytes]:
    """Last bytes of all units, and first bytes of all characters, of texts put together."""
    padded = np.zeros(-(-len(data) // 8) * 8, np.uint8)
    padded[:len(data)] = data
    words = padded.view("<u8")
    lower = words | _each(0x20)
    # The sums set the top bit of bytes from 'a' on, and of bytes behind 'z'.
    letter = (((lower & _LOW) + _each(0x80 - ord("a"))) & ~((lower & _LOW) + _each(0x7F - ord("z")))
              & ~words & _TOP)
    following = words & ~(words << np.uint64(1)) & _TOP  # 10xxxxxx continues a character
    ends = ~_next(following) & ~(letter & _next(letter)) & _TOP
    last = offsets[1:][np.diff(offsets) > 0] - 1
    np.bitwise_or.at(ends, last >> 3, np.uint64(0x80) << ((last & 7) * 8).astype(np.uint64))
    starts = ~following & _TOP
    for marks in (ends, starts):
        if len(data) % 8:
            marks[-1] &= (np.uint64(1) << np.uint64(len(data) % 8 * 8)) - np.uint64(1)
    return MarkedBytes(ends), MarkedBytes(starts)


def _examples(texts: pa.Array, draws: np.ndarray, plain_from: int, spm_below: int) -> dict[str, pa.Array]:
    """Units, form, part lengths and example of each text; ``draws`` holds four numbers a row."""
    texts = pc.fill_null(texts, "")
    data, offsets = raw_bytes(texts)
    units, characters = mark_units(data, offsets)
    before = units.before(offsets)
    count = np.diff(before)
    marked = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    plain = (count == 0) | np.asarray(marked) | (draws[:, 2] % 100 >= plain_from)
    spm = ~plain & (draws[:, 3] % 100 < spm_below)
    cuts = np.sort(draws[:, :2] % (count + 1)[:, None], axis=1)
    place = np.repeat(offsets[:-1, None], 2, axis=1)
    inner = cuts > 0
    place[inner] = units.end_of((before[:-1, None] + cuts)[inner])
    size = np.diff(np.stack([characters.before(x) for x in (offsets[:-1], place[:, 0], place[:, 1])]), axis=0)
    raw, made = data.tobytes(), []
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    for start, one, two, end, as_is, turned in zip(offsets[:-1].tolist(), *place.T.tolist(), offsets[1:].tolist(),
                                                   plain.tolist(), spm.tolist()):
        if as_is:
            made.append(raw[start:end])
        elif turned:
            made.append(b"".join((s, raw[two:end], p, raw[start:one], m, raw[one:two])))
        else:
            made.append(b"".join((p, raw[start:one], s, raw[two:end], m, raw[one:two])))
    return {"n_units": pa.array(count, pa.int64()),
            "form": pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm")).tolist(), pa.string()),
            "prefix_chars": pa.array(size[0], pa.int64(), mask=plain),
            "middle_chars": pa.array(size[1], pa.int64(), mask=plain),
            "example": pa.array(made, pa.binary()).cast(pa.string())}


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 1,
                   share: int = 90, spm_share: int = 20) -> DataFrame:
    """An example for every text: ``key``, ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars`` (null
    if plain) and ``example``.

    ``share`` per cent of the texts are reordered, ``spm_share`` per cent of these as ``spm``.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), *draws)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                drawn = np.stack([np.asarray(rows.column(f"draw{i}")) for i in range(4)], axis=1)
                yield pa.RecordBatch.from_pydict(
                    {"key": rows.column("key")} | _examples(rows.column("text"), drawn, share, spm_share))

    kind = narrow.schema["key"].dataType.simpleString()
    return narrow.mapInArrow(cut, f"key {kind}, n_units long, form string, prefix_chars long, middle_chars long, "
                                  "example string").withColumnRenamed("key", key)


def restored_text(example: Column, form: Column) -> Column:
    """The exact text that an example was made of."""
    parts = F.split(example, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    return (F.when(form == "psm", F.concat(*[parts[i] for i in order["psm"]]))
            .when(form == "spm", F.concat(*[parts[i] for i in order["spm"]])).otherwise(example))
