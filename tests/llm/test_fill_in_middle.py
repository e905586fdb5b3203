"""Fill-in-the-middle examples against cuts found with a regular expression."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from flowtriage.llm.fill_in_middle import fill_in_middle, restored_text
from tests.llm.samples import ODD, documents, prose


def expected(key, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    one, two = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:one], units[one:two], units[two:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_a_plain_cut_and_restore(spark):
    rng = random.Random(3)
    letters = ["a", "Z", "[", "`", "{", "@", "é", "ß", "中", "😀", " ", "\n", "\x00", "́", "7", "<", "S", ">"]
    texts = ODD + ["a <S> b", "<P>", "<M", "S>"] + [prose(i, 30) for i in range(20)] + [
        "".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(400)]
    made = fill_in_middle(documents(spark, texts)).withColumn("back", restored_text(F.col("example"), F.col("form")))
    rows = {r.doc_id: r for r in made.collect()}
    assert len(rows) == len(texts)
    for key, text in enumerate(texts):
        row = rows[key]
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.example) == expected(key, text)
        assert row.back == (text or "")
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}


def test_examples_of_empty_tables_and_null_keys(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
    rows = fill_in_middle(documents(spark, ["some words"] * 2).withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
