"""Remove passages that already occur earlier in the corpus, byte by byte.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier (in a
document with a smaller key, or further ahead in the same one).

Sorting the suffixes of whole documents side by side would take as many rounds as the longest
document has bytes.  So the text is first cut where equal strings are cut
alike: the windows of ``LENGTH`` bytes are grouped by the smallest hash of the
byte grams inside, and neighbouring windows of one group form a segment of at most
``LENGTH + 127`` bytes.  Equal windows always meet in the same group:

* segments that repeat an earlier one as a whole are repeats throughout;
* different segments of a group go through ``sorted_suffixes``: the collection's
  Burrows-Wheeler transform and common prefixes are built column by column, one symbol of
  every segment in each round.  Runs of common prefixes of ``LENGTH`` bytes are
  equal windows, and all but the earliest are repeats;
* groups of more than ``BLOCK`` such segments are not sorted: their windows are known by 128-bit hashes,
  and all but the earliest of each hash are repeats.  So no task holds such a group.

Odd input: null texts are empty.  Texts of fewer than ``LENGTH`` bytes lose nothing.
Repeated rows with one key are treated as one document.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from flowtriage.llm.batches import raw_bytes, text_slices
from flowtriage.session import run_folder

LENGTH = 100
GRAM = 32
MOST_WINDOWS = 128
# Most segments of a group whose suffixes are sorted together.
BLOCK = 2048
# Text cut or joined again at once; the arrays take about 75 times as much.
SLICE_BYTES = 1_000_000
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_NONE = 255  # never part of UTF-8


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _PRIME
    return x ^ (x >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def cut_segments(data: np.ndarray, offsets: np.ndarray):
    """Segments of the texts: group, hash of the content, text, first window, number of windows, and
    place of the least gram, or -1 where it occurs twice and windows inside may be equal."""
    size = len(data) - LENGTH + 1
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    if size <= 0:
        return (np.zeros(0, np.int64),) * 6
    grams, reach = _BYTES[data], 1
    factor = int(_PRIME)
    while reach < GRAM:
        grams = grams[:-reach] * np.uint64(factor) + grams[reach:]
        factor, reach = factor * factor % (1 << 64), reach * 2
    grams = _mix(grams) << np.uint64(7)
    place = np.arange(len(grams)).astype(np.uint64) & np.uint64(127)
    # The least gram of a window, with its place; read both ways, a gram that occurs twice shows.
    ahead = _least(grams | place, LENGTH - GRAM + 1)
    behind = _least(grams | (np.uint64(127) - place), LENGTH - GRAM + 1)
    twice = ((ahead ^ behind) & np.uint64(127)) != (np.uint64(127))
    whole = text[:size] == text[LENGTH - 1:]
    change = np.ones(size, bool)
    change[1:] = ((np.where(twice[1:], ahead[1:] | np.uint64(127), ahead[1:])
                   != np.where(twice[:-1], ahead[:-1] | np.uint64(127), ahead[:-1]))
                  | (twice[1:] != twice[:-1]) | (whole[1:] != whole[:-1]) | (text[1:size] != text[:size - 1]))
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], size)
    starts, ends = starts[whole[starts]], ends[whole[starts]]
    pieces = -(-(ends - starts) // MOST_WINDOWS)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    ends = np.minimum(np.repeat(ends, pieces), np.repeat(starts, pieces) + (piece + 1) * MOST_WINDOWS)
    starts = np.repeat(starts, pieces) + piece * MOST_WINDOWS
    powers = np.cumprod(np.full(len(data), _PRIME, np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * powers)])
    back = np.cumprod(np.full(len(data), _INVERSE, np.uint64))
    content = (sums[ends + LENGTH - 1] - sums[starts]) * back[starts]
    number = ends - starts
    content = _mix(content + number.astype(np.uint64))
    return ((ahead[starts] >> np.uint64(7)).view(np.int64), content.view(np.int64), text[starts],
            starts - offsets[text[starts]], number,
            np.where(twice[starts], -1, (ahead[starts].astype(np.int64) - starts) & 127))


def sorted_suffixes(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of a collection in order: segment, length, and prefix shared with the one before.

    Built column by column from the last: each round puts the next symbol of every segment
    in front of its latest suffix.  The transform (the symbol before each suffix) gives
    the new suffixes' places, and the common prefixes of the shorter suffixes give theirs.
    """
    count = len(segments)
    lengths = np.array([len(s) for s in segments], np.int64)
    data = np.frombuffer(b"".join(segments), np.uint8)
    ends = np.cumsum(lengths)
    before, shared = np.full(count, _NONE, np.uint8), np.zeros(count, np.int16)
    latest = np.arange(count)
    for column in range(1, lengths.max(initial=0) + 1):
        grown = np.flatnonzero(lengths >= column)
        before[latest[grown]] = data[ends[grown] - column]
        order = np.argsort(before, kind="stable")
        # Ranks of the grown suffixes: the order is by symbol, then by place.
        places = before[order] * np.int64(len(order)) + order
        ranks = np.searchsorted(places, before[latest[grown]] * np.int64(len(order)) + latest[grown])
        new = np.sort(ranks)

        def prefix(first: np.ndarray) -> np.ndarray:
            """Shared prefix of the suffixes at ranks ``first`` and ``first + 1``."""
            out = np.zeros(len(first), np.int16)
            inside = np.flatnonzero((first >= 0) & (first + 1 < len(order)))
            a, b = order[first[inside]], order[first[inside] + 1]
            same = (before[a] == before[b]) & (before[a] != _NONE)
            if same.any():
                inside, a, b = inside[same], a[same], b[same]
                last_first = np.argsort(-a)  # so that nothing is read between two ranges
                ranges = np.stack([a[last_first], b[last_first]], axis=1).ravel() + 1
                out[inside[last_first]] = np.minimum.reduceat(np.append(shared, np.int16(0)), ranges)[::2] + 1
            return out

        fresh = np.zeros(len(before) + len(new), bool)
        fresh[new + count] = True
        kept = ~fresh
        latest += np.searchsorted(new + count - np.arange(len(new)), latest, side="right")
        latest[grown] = ranks + count
        ahead, behind = prefix(new - 1), prefix(new)
        grown_shared, grown_before = np.empty(len(fresh), np.int16), np.full(len(fresh), _NONE, np.uint8)
        grown_shared[kept], grown_before[kept] = shared, before
        grown_shared[new + count] = ahead
        known = new + count + 1 < len(fresh)
        grown_shared[new[known] + count + 1] = behind[known]
        before, shared = grown_before, grown_shared
    # Walk from every whole segment to its shorter suffixes to name them.
    owner, size = np.arange(len(before)), np.zeros(len(before), np.int16)
    order = np.argsort(before, kind="stable")
    at, left, which = latest.copy(), lengths.copy(), np.arange(count)
    while len(which := which[left[which] > 0]):
        owner[at[which]], size[at[which]] = which, left[which]
        at[which] = order[at[which] - count]
        left[which] -= 1
    return owner, size, shared


def may_share(groups: list[int], segments: list[bytes], grams: list[int]) -> list[bool]:
    """Whether a segment may have a window in common with another one of its group.

    A window holds the least gram and half of the rest on one side of it at least, so the
    segments must agree there.
    """
    half = (LENGTH - GRAM) // 2
    sides = [((g, s[at - half:at + GRAM]) if at >= half else None,
              (g, s[at:at + GRAM + half], 1) if len(s) >= at + GRAM + half else None)
             for g, s, at in zip(groups, segments, grams)]
    number = Counter(side for pair in sides for side in pair if side)
    return [at < 0 or any(side and number[side] > 1 for side in pair) for pair, at in zip(sides, grams)]


def repeated_windows(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that occur earlier: segment, first byte and number; segments come in order."""
    owner, size, shared = sorted_suffixes(segments)
    lengths = np.array([len(s) for s in segments])
    group = np.cumsum(shared < LENGTH)
    full = size >= LENGTH
    owner, start, group = owner[full].astype(np.int64), (lengths[owner] - size)[full], group[full]
    order = np.lexsort((start, owner, group))
    owner, start, group = owner[order], start[order], group[order]
    again = np.concatenate([[False], group[1:] == group[:-1]])[:len(group)]
    owner, start = owner[again], start[again]
    order = np.lexsort((start, owner))
    owner, start = owner[order], start[order]
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)])[:len(owner)])
    return owner[first], start[first], np.diff(np.append(first, len(owner)))


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", with_kept: bool = True) -> DataFrame:
    """Per document: key, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept`` (bytes left,
    null without ``with_kept``) and ``kept_sha256``."""
    spark = docs.sparkSession
    folder = run_folder(spark, "suffixes")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, limit=2 * SLICE_BYTES):
                group, content, owner, start, number, gram = cut_segments(*raw_bytes(rows.column("text")))
                keys = rows.column("key").take(pa.array(owner))
                # Repeats inside the slice are settled here, so a common passage costs one row a slice.
                rank = np.empty(len(rows), np.int64)
                rank[np.asarray(pc.sort_indices(rows.column("key")))] = np.arange(len(rows))
                order = np.lexsort((start, rank[owner], content, group))
                same = (group[order][1:] == group[order][:-1]) & (content[order][1:] == content[order][:-1])
                known = np.zeros(len(group), bool)
                known[order[1:][same]] = True
                group = np.where(known, _mix(np.arange(len(group)).astype(np.uint64)).view(np.int64), group)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group), pa.array(content), keys, pa.array(start.astype(np.int32)),
                     pa.array(number.astype(np.int16)), pa.array(known), pa.array(gram.astype(np.int16))],
                    names=["group", "content", "key", "start", "n", "known", "gram"])

    schema = f"group long, content long, key {kind}, start int, n short, known boolean, gram short"
    settled = F.col("known")
    within = Window.partitionBy("group")
    ordered = within.orderBy("content", "known", "key", "start")
    unsettled = F.when(~settled, F.col("content"))
    rows = (docs.mapInArrow(cut, schema)
            .withColumn("repeats", settled | (F.coalesce(F.lag(unsettled).over(ordered) == F.col("content"), F.lit(False))))
            .withColumn("several", F.min(unsettled).over(within) != F.max(unsettled).over(within))
            .withColumn("large", F.sum((~F.col("repeats")).cast("int")).over(within) > BLOCK)
            .where(F.col("repeats") | (F.col("gram") < 0) | F.col("several")))
    rows = written(rows.select("group", "key", "start", "n", "gram", "repeats", "large"), "segments")

    def wanted(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.groupBy("key").agg(F.collect_list(F.struct(*columns)).alias("segments"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_BYTES):
                data, offsets = raw_bytes(part.column("text"))
                lists = part.column("segments")
                owner = np.repeat(np.arange(len(part)), np.asarray(pc.list_value_length(lists)))
                flat = pc.list_flatten(lists)
                group, start, number, gram = (np.asarray(pc.struct_field(flat, i), dtype=np.int64) for i in range(4))
                first = offsets[owner] + start
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group), part.column("key").take(pa.array(owner)), pa.array(start.astype(np.int32)),
                     pa.array([data[a:b].tobytes() for a, b in zip(first, first + number + LENGTH - 1)], pa.binary()),
                     pa.array(gram.astype(np.int16))], names=["group", "key", "start", "bytes", "gram"])

    def repeats_in(part: pa.RecordBatch) -> pa.RecordBatch:
        sides = (part.column(c).to_pylist() for c in ("group", "bytes", "gram"))
        part = part.filter(pa.array(may_share(*sides), pa.bool_()))
        owner, start, number = repeated_windows(part.column("bytes").to_pylist())
        return pa.RecordBatch.from_arrays(
            [part.column("key").take(pa.array(owner)),
             pa.array((np.asarray(part.column("start"))[owner] + start).astype(np.int32)),
             pa.array(number.astype(np.int16))], names=["key", "start", "n"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort the suffixes of whole groups, about a block of segments at a time."""
        rest = None
        for batch in batches:
            rest = batch if rest is None else pa.concat_batches([rest, batch])
            while rest.num_rows > BLOCK:
                groups = np.asarray(rest.column("group"))
                ends = np.flatnonzero(groups[1:] != groups[:-1]) + 1
                if not len(ends):
                    break
                cut = int(ends[max(0, np.searchsorted(ends, BLOCK, side="right") - 1)])
                yield repeats_in(rest.slice(0, cut))
                rest = rest.slice(cut)
        if rest is not None and rest.num_rows:
            yield repeats_in(rest)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "bytes", 100_000):
                segments = part.column("bytes").to_pylist()
                number = np.array([len(s) - LENGTH + 1 for s in segments])
                owner = np.repeat(np.arange(len(segments)), number)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(owner)),
                     pa.array((np.asarray(part.column("start"))[owner] + place).astype(np.int32)),
                     pa.array([hashlib.blake2b(s[i:i + LENGTH], digest_size=16).digest()
                               for s in segments for i in range(len(s) - LENGTH + 1)], pa.binary())],
                    names=["key", "start", "window"])

    def segments_of(rows: DataFrame) -> DataFrame:
        return (docs.join(wanted(rows, "group", "start", "n", "gram"), "key")
                .mapInArrow(fetch, f"group long, key {kind}, start int, bytes binary, gram short"))

    compared = (segments_of(rows.where("not repeats and not large"))
                .repartition("group").sortWithinPartitions("group", "key", "start")
                .mapInArrow(compare, f"key {kind}, start int, n short"))
    large = rows.where("not repeats and large")
    if not large.isEmpty():
        windows = written(segments_of(large).mapInArrow(hash_windows, f"key {kind}, start int, window binary"), "windows")
        earliest = (windows.groupBy("window").agg(F.min(F.struct("key", "start")).alias("first"), F.count("*").alias("times"))
                    .where("times > 1").select("window", "first"))
        compared = compared.union(windows.join(earliest, "window").where(F.struct("key", "start") != F.col("first"))
                                  .select("key", "start", F.lit(1).cast("short").alias("n")))
    repeats = written(rows.where("repeats").select("key", "start", "n").union(compared), "repeats")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_BYTES):
                data, offsets = raw_bytes(part.column("text"))
                lists = part.column("segments")
                owner = np.repeat(np.arange(len(part)), np.asarray(pc.fill_null(
                    pc.list_value_length(lists), 0)))
                flat = pc.list_flatten(lists)
                start, number = (np.asarray(pc.struct_field(flat, i), dtype=np.int64) for i in range(2))
                first = offsets[owner] + start
                depth = np.bincount(first, minlength=len(data) + 1) - np.bincount(
                    first + number + LENGTH - 1, minlength=len(data) + 1)
                gone = np.cumsum(depth)[:len(data)] > 0
                left = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                begins = gone & ~np.concatenate([[False], gone[:-1]])[:len(gone)]
                begins[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
                spans = np.diff(np.concatenate([[0], np.cumsum(begins)])[offsets])
                sizes = np.diff(offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(sizes), pa.array(sizes - np.array([len(x) for x in left])),
                     pa.array(spans), pa.array(left if with_kept else [None] * len(left), pa.binary()),
                     pa.array([hashlib.sha256(x).hexdigest() for x in left], pa.string())],
                    names=["key", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return (docs.join(wanted(repeats, "start", "n"), "key", "left")
            .mapInArrow(remove, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
            .withColumnRenamed("key", key))
