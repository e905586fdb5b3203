"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are turned into template tokens: lower-case words, with typed
placeholders for numbers, for names (capitalised words inside a sentence) and for
units of measure behind a number.  Windows of five template tokens are hash-joined
with those of the benchmark items.  For the documents that share enough windows with an
item, the windows are then lined up and the slots compared: within one
occurrence a value of the item must always stand for the same value of the
document.  That holds for a copy and for a re-parameterised question.  Windows with
values that stand for several others are no evidence; the rest of the occurrence still is.

Items without any window that is evidence, because they are short or full of numbers, are
found as a whole: all their words and values in a row.

Everything runs as DataFrame expressions.

Odd input: null and empty texts match nothing, nor do items of fewer than ``PLAIN_WORDS``
words.  Windows with fewer than three plain words are no evidence.  Repeated
documents are reported alike, repeated items once for each item id.  Empty
tables give an empty result.  Only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

WINDOW = 5
PLAIN_WORDS = 3
#: Units of measure that count as one after a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hrs hours minutes seconds days "
         "weeks months years usd eur gbp dollars euros pounds cents percent meters metres miles "
         "kilometers kilometres grams kilograms liters litres degrees").split()
_NUMBER, _NAME, _UNIT = "\u0001", "\u0002", "\u0003"


def template_tokens(text: Column, values: bool = False) -> Column:
    """Template tokens of a text.  With ``values`` a placeholder is followed by what it stands for."""
    keep = "$1" if values else ""
    text = F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", "")
    text = F.regexp_replace(text, r"(?<=[^.!?\s]\s)(\p{Lu}\p{Ll}+)(?![\p{L}\p{N}])", _NAME + keep)
    text = F.regexp_replace(text, rf"(?<=\d)\s?({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f" {_UNIT}{keep}")
    text = F.regexp_replace(text, r"(\d+)", _NUMBER + keep)
    return F.array_remove(F.split(F.lower(text), rf"[^\p{{L}}\p{{N}}{_NUMBER}-{_UNIT}]+"), "")


def _windows(tokens: Column, make) -> Column:
    """``make(position)`` for each window of ``tokens``; none for short texts."""
    return F.when(F.size(tokens) >= WINDOW,
                  F.transform(F.sequence(F.lit(1), F.size(tokens) - WINDOW + 1), make))


def _window_slots(texts: DataFrame, key: str, text: str) -> DataFrame:
    """One row per window: key, place, hash, its slots with values, and its number of plain words."""
    tokens = texts.select(F.col(key).alias("key"), template_tokens(F.col(text), values=True).alias("full"))
    tokens = tokens.withColumn("short", F.transform("full", lambda x: F.when(
        x.rlike(f"^[{_NUMBER}-{_UNIT}]"), F.substring(x, 1, 1)).otherwise(x)))
    slot = lambda x: x.rlike(f"^[{_NUMBER}-{_UNIT}]")
    made = _windows(F.col("short"), lambda i: F.struct(
        i.alias("place"), F.xxhash64(F.slice("short", i, WINDOW)).alias("hash"),
        F.filter(F.slice("full", i, WINDOW), slot).alias("slots")))
    return tokens.select("key", F.explode(made).alias("w")).select("key", "w.*")


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.75, run: int = 9,
               key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """Pairs of document and benchmark item that the document gives away.

    A document gives an item away when it holds ``share`` of the item's windows, or
    ``run`` windows of one stretch (13 words in line).  Returns the keys, ``n_windows``
    (windows of the item found), ``share`` and ``n_slots`` (values that were compared).
    """
    items = (_window_slots(benchmark, item, item_text)
             .where(F.size("slots") <= WINDOW - PLAIN_WORDS)
             .select(F.col("key").alias("item"), F.col("place").alias("item_place"), "hash",
                     F.col("slots").alias("item_slots")))
    sizes = items.groupBy("item").agg(F.count_distinct("hash").alias("n_item"))
    needed = F.least(F.lit(run), F.ceil(F.col("n_item") * share))

    tokens = docs.select(F.col(key).alias("doc"), template_tokens(F.col(text)).alias("tokens"))
    hashes = tokens.select("doc", F.explode(_windows(
        F.col("tokens"), lambda i: F.xxhash64(F.slice("tokens", i, WINDOW)))).alias("hash"))
    candidates = (hashes.join(items.select("item", "hash").distinct(), "hash")
                  .groupBy("doc", "item").agg(F.count_distinct("hash").alias("n"))
                  .join(sizes, "item").where(F.col("n") >= needed)
                  .select("doc", "item"))

    suspects = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).join(
        candidates.select("doc").distinct(), "doc", "left_semi")
    aligned = (_window_slots(suspects, "doc", "text").withColumnRenamed("key", "doc")
               .join(items, "hash").join(candidates, ["doc", "item"], "left_semi")
               .withColumn("pairs", F.arrays_zip("item_slots", "slots")))
    stretches = (aligned.groupBy("doc", "item", (F.col("place") - F.col("item_place")).alias("shift"))
                 .agg(F.collect_set(F.struct("item_place", "hash", "pairs")).alias("windows"))
                 .withColumn("pairs", F.array_distinct(F.flatten("windows.pairs"))))
    torn = F.filter("pairs", lambda p: F.exists("pairs", lambda q: (q["item_slots"] == p["item_slots"])
                                                & (q["slots"] != p["slots"])))
    stretches = (stretches.withColumn("torn", torn)
                 .withColumn("windows", F.filter("windows", lambda w: ~F.arrays_overlap(w["pairs"], F.col("torn"))))
                 .select("doc", "item", F.col("windows.item_place").alias("places"), F.col("windows.hash").alias("found"),
                         F.array_distinct(F.flatten("windows.pairs")).alias("pairs")))
    found = (stretches.groupBy("doc", "item")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n_windows"),
                 F.max(F.size("places")).alias("longest"), F.max(F.size("pairs")).alias("n_slots"))
            .join(sizes, "item")
            .where((F.col("n_windows") >= F.col("n_item") * share) | (F.col("longest") >= run))
            .select(F.col("doc").alias(key), F.col("item").alias(item), F.col("n_windows").cast("long"),
                    (F.col("n_windows") / F.col("n_item")).alias("share"), F.col("n_slots").cast("long")))
    whole = _whole_items(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")),
                         benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")), sizes)
    if whole is None:
        return found
    return found.union(whole.select("doc", "item", F.lit(1).cast("long"), F.lit(1.0), F.col("n_slots").cast("long")))


def _whole_items(docs: DataFrame, benchmark: DataFrame, usable: DataFrame) -> DataFrame | None:
    """Documents that hold items without usable windows word by word; None if there are no such items."""
    full_text = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "").alias("full")
    full = benchmark.join(usable, "item", "left_anti").select("item", full_text)
    items = full.where(F.size("full") >= PLAIN_WORDS).select(
        "item", F.size("full").alias("n"), F.xxhash64("full").alias("hash"),
        F.size(F.filter("full", lambda x: x.rlike(r"^\d"))).alias("n_slots"))
    # A few lengths: short items, and longer ones with hardly a word between their numbers.
    lengths = [r.n for r in items.select("n").distinct().collect()]
    if not lengths:
        return None
    tokens = docs.select("doc", full_text)

    def windows(n: int) -> Column:
        """Hashes of all stretches of ``n`` tokens."""
        made = F.transform(F.sequence(F.lit(1), F.size("full") - n + 1), lambda i: F.struct(
            F.lit(n).alias("n"), F.xxhash64(F.slice("full", i, n)).alias("hash")))
        return F.when(F.size("full") >= n, made).otherwise(F.array().cast("array<struct<n:int,hash:bigint>>"))

    found = F.array_distinct(F.flatten(F.array(*map(windows, lengths))))
    return (tokens.select("doc", F.explode(found).alias("w")).select("doc", "w.*")
            .join(items, ["n", "hash"]).select("doc", "item", "n_slots").distinct())
