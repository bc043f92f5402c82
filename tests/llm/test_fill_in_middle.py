"""Fill-in-the-middle examples against a plain version, on small invented texts."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from listenlake.llm.fill_in_middle import fill_in_middle, restored_text

UNIT = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")


def expected(doc_id, text):
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    draw = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    first, last = sorted((draw[0] % (len(units) + 1), draw[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, last), (last, None)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if draw[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_restores_every_text(spark):
    rng = random.Random(4)
    pieces = ["a", "Ünï", "漢字", " ", "\n", "\t ", "\x0b", "\x85", "\x1f", "<", "<P", "P>", "<M>", "long-word"]
    odd = [None, "", " \n ", "one", "<P>", "<<P", "a <S> b", "é" * 70000]
    texts = odd + ["".join(rng.choices(pieces, k=rng.randrange(1, 40))) for _ in range(200)] + ["same text"] * 20
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    found = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id] or ""
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text)
        assert r.restored == text
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, None)], "doc_id long, text string")
    found = fill_in_middle(docs, percent=100).collect()
    assert len(found) == 3 and len({r.output for r in found if r.doc_id is None}) == 1
    assert fill_in_middle(docs.where("false")).count() == 0
