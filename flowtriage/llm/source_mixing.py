"""Mix the sources of a corpus to temperature-scaled weights.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they come), normalised.  The exponent is the
smallest that keeps every source within ``max_repeats`` passes and the
weights' entropy within ``max_entropy``; it is narrowed down by repeated
sectioning.  The weights are then realised with documents: a source gets whole passes
over its documents, and a last partial pass that ends where its token budget does.

The documents of a source follow a seeded permutation, so a partial pass is
"all keys up to the source's cut".  Cuts are found from token totals of key blocks and
then inside the one block that holds the cut, never by ranking a whole source.

Odd input: a null source is a source of its own.  Texts without words cost no
tokens and stay in every whole pass; a source of only such texts is passed once.  Repeated
rows share their place in the permutation, so they are kept or left together.  An empty
table gives an empty mix.  All columns of the input are kept; added
names that clash replace the input's.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, Window, functions as F

from flowtriage.session import run_folder

KEY_BLOCKS = 4096
_SECTIONS = 32


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Cut lineage with a table in the shared work folder; its size is then known to the planner."""
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def find_exponent(sizes: DataFrame, max_repeats: float, max_entropy: float | None = None,
                  rounds: int = 4) -> float:
    """Smallest exponent in 0..1 whose weights meet the limits.

    ``sizes`` has one row per source with its ``tokens``.  Each round evaluates
    ``_SECTIONS`` exponents in one aggregation and keeps the section that holds the
    answer.  Both limits ease as the exponent grows.
    """
    total, = sizes.agg(F.sum("tokens").cast("double")).first()
    if not total:
        return 1.0
    share = F.col("tokens") / F.lit(total)
    low, high = 0.0, 1.0
    for _ in range(rounds):
        tried = [low + (high - low) * k / _SECTIONS for k in range(_SECTIONS + 1)]
        row = sizes.where("tokens > 0").agg(*[
            F.struct(F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log(share) * a),
                     F.max(F.pow(share, F.lit(a - 1))) / F.min(F.pow(share, F.lit(a - 1)))) for a in tried]).first()
        fits = [repeats <= max_repeats * (1 + 1e-9)
                and (max_entropy is None or math.log(norm) - weighted / norm <= max_entropy + 1e-9)
                for norm, weighted, repeats in row]
        first = next((k for k, ok in enumerate(fits) if ok), _SECTIONS)
        if first == 0:
            return tried[0]
        low, high = tried[first - 1], tried[first]
    return high


def count_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, max_entropy: float | None = None,
                budget: int | None = None, tokens: Column | None = None, source: str = "source",
                key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Rows of ``docs`` repeated or left out so that sources have their weights.

    ``budget`` is the number of tokens wanted, of which less is given where a source would need more
    than ``max_repeats`` passes; by default it is the least that uses every document at least once.  ``tokens`` prices a document (its words by default).
    Added columns: ``epoch`` (pass over the source, from 1), ``block`` and ``place``;
    read in that order, every pass is a permutation of its own.
    """
    folder = run_folder(docs.sparkSession, "mixing")
    place = F.xxhash64(F.lit(seed), F.col(key))
    cost = count_words() if tokens is None else tokens
    priced = _written(docs.select(F.col(source).alias("source"), place.alias("at"), cost.alias("tokens")),
                      folder, "priced")
    block = F.pmod(F.shiftright("at", 40), F.lit(KEY_BLOCKS))
    blocks = _written(priced.groupBy("source", block.alias("part")).agg(F.sum("tokens").alias("tokens")),
                      folder, "blocks")
    sizes = _written(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), folder, "sizes")
    exponent = find_exponent(sizes, max_repeats, max_entropy)
    weight = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent - 1)))
    least, norm = sizes.agg(F.min(weight), F.sum(weight * F.col("tokens"))).first()
    scale = 1.0 if least is None else 1 / least if budget is None else budget / norm
    passes = F.least(F.coalesce(F.round(weight * scale, 9), F.lit(1.0)), F.lit(float(max(1.0, max_repeats))))
    plan = sizes.select(F.col("source").alias("of"), F.floor(passes).alias("whole"),
                        ((passes - F.floor(passes)) * F.col("tokens")).alias("rest"))

    # The partial pass: first the block of keys in which the rest runs out, then the key.
    until = Window.partitionBy("source").orderBy("part")
    cut_blocks = (blocks.withColumn("upto", F.sum("tokens").over(until))
                  .join(plan, F.col("source").eqNullSafe(F.col("of")))
                  .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("tokens") <= F.col("rest")))
                  .select("of", F.col("part").alias("cut_part"),
                          (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left")))
    cut_blocks = _written(cut_blocks, folder, "cut_blocks")
    spent = F.sum("tokens").over(Window.partitionBy("of").orderBy("at"))
    cuts = (priced.join(cut_blocks, F.col("source").eqNullSafe(F.col("of")) & (block == F.col("cut_part")))
            .withColumn("spent", spent).where("spent <= left")
            .groupBy(F.col("of").alias("cut_of")).agg(F.max("at").alias("cut_at")))
    table = (plan.join(cut_blocks.withColumnRenamed("of", "cut_of"),
                       F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of")
             .join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left")
             .select("of", "whole", "cut_part", "cut_at"))
    # Names that no column of the documents has.
    of, whole, cut_part, cut_at = (F.col(f"_mix_{c}") for c in table.columns)
    table = _written(table, folder, "plan").toDF(*[f"_mix_{c}" for c in table.columns])
    at = F.col("_mix_place")
    part = F.pmod(F.shiftright(at, 40), F.lit(KEY_BLOCKS))
    more = F.coalesce((part < cut_part) | ((part == cut_part) & (at <= cut_at)), F.lit(False))
    kept = [c for c in docs.columns if c not in ("epoch", "block", "place")]
    return (docs.select(*kept, place.alias("_mix_place"))
            .join(table, F.col(source).eqNullSafe(of))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), whole + more.cast("int"))))
            .where("epoch > 0")
            .select(*kept, F.col("epoch").cast("int").alias("epoch"),
                    F.pmod(F.xxhash64("epoch", part), F.lit(KEY_BLOCKS)).cast("int").alias("block"),
                    F.xxhash64("epoch", at).alias("place")))
