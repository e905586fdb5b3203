"""Token ids of a corpus as word-aligned binary blocks.

``write_tokens`` encodes every text, appends an end id and writes the ids in
key order.  The store is a Parquet folder, so Spark commits it as a whole and
any storage it can write to will do.  A row holds a run of whole documents:

* ``part``, ``before``: the range partition, and the ids before this row in it;
* ``keys``, ``lengths``: the documents in order, and the number of ids of each;
* ``words``: their ids in Simple-8b words (little-endian, see ``simple8b``);
* ``blocks``: the first word of each block of 512 ids, so that a reader
  can decode any stretch without the words before it;
* ``escapes``: the ids that do not fit a word.

Odd input: a null or empty text is a document with the end id alone.  Rows
with the same key are separate documents, ordered by a hash of their text;
rows without a key come first.  An empty table gives an empty store.
Other columns are ignored.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from flowtriage.llm import simple8b
from flowtriage.llm.batches import text_slices
from flowtriage.session import run_folder

# Pieces of text whose ids a worker remembers; about 100 bytes each.
REMEMBERED = 1_000_000
# ASCII signs behind a letter, up to white space, are tokenized apart from it anyway.
# Closing brackets may end a special token, and an apostrophe a contraction.
_SIGNS = r"(\pL)([!-&(-/:-=?-@\[\\^-`{-~]+\s)"


class WordEncoder:
    """Ids of texts, for lower-casing tokenizers that never join text across white space.

    Distinct words are tokenized once and remembered, as a corpus repeats them.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends_word = np.array([bool(suffix) and (self.tokenizer.id_to_token(i) or "").endswith(suffix)
                                   for i in range(self.tokenizer.get_vocab_size())])

    def _learn(self, words: list[str]) -> None:
        if len(self.known) + len(words) > REMEMBERED:
            self.known = {}
        letters = [word for word in words if word.isalpha()]
        # Words of letters end in one marked id each, so one call can encode them all.
        got = self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0]
        ids = np.array(got.ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(letters):
            packed, start = ids.tobytes(), 0
            for word, end in zip(letters, (4 * ends).tolist()):
                self.known[word] = packed[start:end]
                start = end
            words = [word for word in words if not word.isalpha()]
        for word, got in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = array("I", got.ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        texts = pc.fill_null(texts, "")
        # Lower case and a space before closing signs leave fewer distinct words and
        # the same ids.  Only combining marks can make lower-casing ahead differ, and the
        # capital that becomes a letter with such a mark.
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), _SIGNS, r"\1 \2")
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(texts, r"[\pM\x{130}]"), texts, plain))
        words = pc.list_flatten(split).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        missing = [word for word in distinct if word not in self.known]
        if missing:
            before = self.known
            self._learn(missing)
            if self.known is not before:
                self._learn([word for word in distinct if word not in self.known])
        coded = [self.known[word] for word in distinct]
        flat = np.frombuffer(b"".join(coded), np.uint32)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        codes = np.asarray(words.indices)
        counts = sizes[codes]
        ends = np.cumsum(counts)
        first = (np.cumsum(sizes) - sizes)[codes]
        ids = flat[np.repeat(first - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(np.asarray(
            pc.list_value_length(split), dtype=np.int64))])]
        return ids, np.diff(bounds)


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for each worker process, so that tasks share what it remembers."""
    return WordEncoder(definition)


_STORE = ("part int, before long, keys array<{key}>, lengths array<long>, words binary, "
          "blocks array<long>, escapes array<decimal(20,0)>")


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1,
                 text: str = "text", key: str = "doc_id", order: list[Column] | None = None) -> None:
    """Encode the texts of ``docs`` in order of ``key``, or of ``order``, and write them to ``path``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    order = [F.col(key), F.xxhash64(text)] if order is None else order
    ranks = [f"rank{i}" for i in range(len(order))]
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), *[x.alias(r) for x, r in zip(order, ranks)])
    kind = narrow.schema["key"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        encoder = word_encoder(definition.value)
        for batch in batches:
            for rows in text_slices(batch):
                ids, lengths = encoder.encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                words, blocks, escapes = simple8b.pack(ids)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "before": pa.array([before], pa.int64()),
                    "keys": pa.ListArray.from_arrays([0, len(rows)], rows.column("key")),
                    "lengths": pa.array([lengths + 1], pa.list_(pa.int64())),
                    "words": pa.array([words.astype("<u8").tobytes()], pa.binary()),
                    "blocks": pa.array([blocks], pa.list_(pa.int64())),
                    "escapes": pa.array([[int(x) for x in escapes]], pa.list_(pa.decimal128(20, 0)))})
                before += len(ids)

    (narrow.repartitionByRange(*ranks).sortWithinPartitions(*ranks)
     .mapInArrow(encode, _STORE.format(key=kind))
     .write.option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str, value: Callable[[np.ndarray], object] | None = None,
                value_type: str = "array<long>", key: str = "doc_id") -> DataFrame:
    """Documents of a store: ``key``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``, or ``value(ids)`` of type ``value_type`` in their place."""
    store = spark.read.parquet(path)
    # One row for each range partition, written so that the planner knows how small it is
    # and the packed ids need no shuffle to meet it.
    totals = store.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"),
                                                         lambda a, b: a + b)).alias("total"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    folder = run_folder(spark, "token-starts")
    totals.select("part", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("offset")).write.parquet(folder)
    starts = spark.read.parquet(folder)
    kind = store.schema["keys"].dataType.elementType.simpleString()
    out_type = pa.list_(pa.int64())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row]
                escapes = np.array([int(x) for x in get("escapes").as_py()], np.uint64)
                ids = simple8b.unpack(np.frombuffer(get("words").as_buffer(), "<u8"), escapes)
                lengths = np.asarray(get("lengths").values)
                ends = np.cumsum(lengths)
                each = np.split(ids, ends[:-1])
                values = pa.array(each, out_type) if value is None else pa.array([value(x) for x in each])
                yield pa.RecordBatch.from_arrays(
                    [get("keys").values, pa.array(get("offset").as_py() + get("before").as_py() + ends - lengths),
                     pa.array(lengths), values], names=["key", "start", "n_tokens", "ids"])

    return (store.join(starts, "part")
            .mapInArrow(decode, f"key {kind}, start long, n_tokens long, ids {value_type}")
            .withColumnRenamed("key", key))


def ids_checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
