"""Every query of the package on small tables, column by column; credentials here are made up for the test."""

import hashlib
import random
import re

import pytest

from listenlake.llm import queries
from tests.llm.test_operators import ODD, prose

PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    found = dict(ODD)
    # Other numbers of each kind, so that no two counts can be taken for each other.
    parts = ["password: abcdefgh12345", "api_key='QWERTY-uiop.1234'", "AKIA" + "ABCDEFGH12345678", "0123456789abcdef" * 2, "token=short",
             "AKIA12", "12ab", "é"]
    for i in range(10, 60):
        found[i] = " ".join(rng.choice(parts) if rng.random() < 0.3 else prose(rng, 4) for _ in range(rng.randrange(1, 25)))
    found[60] = found[61] = prose(rng, 200)
    found[62] = prose(rng, 30) + found[60] + prose(rng, 30)
    return found


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    pages = [(1, "http://a/1", "<nav>menu</nav><article><p>Some &amp; text</p> <p>more</p></article>"), (2, "http://a/2", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    spark.createDataFrame([(5, texts[60][:400])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i < 40), 0) for i in range(10, 60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def digest(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_document_secrets(spark, folder, texts):
    found = queries.document_secrets(spark, folder).collect()
    assert len(found) == len(texts)
    totals = {}
    for r in found:
        text, spans = texts[r.doc_id] or "", []
        for k, (kind, (pattern, least)) in enumerate(PATTERNS.items()):
            own = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[1]) >= least]
            assert r[f"n_{kind}"] == len(own)
            totals[kind] = totals.get(kind, 0) + len(own)
            spans += own
        assert r.base_sha256 == digest(",".join(name for *_, name in sorted(spans)))
        assert {name for *_, name in spans} <= set(r.spans.split(","))
    assert len(set(totals.values())) == 3 and all(totals.values())


def test_page_texts(spark, folder):
    found = {r.page_id: (r.url, r.text, r.n_chars) for r in queries.page_texts(spark, folder).collect()}
    assert found == {1: ("http://a/1", "Some & text\nmore", 16), 2: ("http://a/2", "", 0)}


def test_near_duplicate_documents(spark, folder, texts):
    found = {r.doc_id: r for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert found.keys() == texts.keys()
    assert [found[i].component_id for i in (60, 61, 1)] == [60, 60, 1] and not found[61].kept and found[60].kept
    assert found[60].n_shingles == 197 and found[1].n_shingles == 0


def test_packed_documents_hold_every_byte_once(spark, folder, texts):
    pieces = {}
    for r in queries.packed_documents(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
    assert pieces.keys() == texts.keys()
    for i, own in pieces.items():
        at = 0
        for start, length in sorted(own):
            assert start == at
            at += length
        assert at == len((texts[i] or "").encode()) + 1


def test_documents_without_repeated_passages(spark, folder, texts):
    found = {r.doc_id: r for r in queries.documents_without_repeated_passages(spark, folder).collect()}
    assert found.keys() == texts.keys()
    left = texts[62].replace(texts[60], "")
    assert (found[62].text, found[62].n_spans, found[62].n_removed) == (left, 1, len(texts[60]))
    assert found[62].kept_sha256 == digest(left) and found[60].text == "" and found[60].kept_sha256 == digest("")
    assert all(found[i].text == (texts[i] or "") and found[i].n_removed == 0 for i in texts if i < 60)


def test_line_quality_judges_sentence_ends_in_all_scripts(spark, tmp_path):
    lines = {
        1: "漢字 " * 10 + "終わり。\n" + "漢字 " * 15 + "。", 2: "mot " * 25 + "parû", 3: "word " * 3 + "end.",
        4: "نص " * 25 + "؟", 5: "हिन्दी " * 25 + "।",
    }
    # Numbers keep the words apart, so that no text counts as repetitive.
    varied = {i: " ".join(f"{k}{w}" if k % 3 else w for k, w in enumerate(t.split(" "))) for i, t in lines.items()}
    path = str(tmp_path)
    spark.createDataFrame(list(varied.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    found = {r.doc_id: (r.base_failed, r.kept) for r in queries.line_quality(spark, path).collect()}
    assert found == {1: (False, True), 2: (False, False), 3: (True, False), 4: (False, True), 5: (False, True)}


def test_benchmark_leaks(spark, folder):
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()}
    assert found == {(60, 5), (61, 5), (62, 5)}


def test_documents_like_target_and_recurring_lines_return_every_document(spark, folder, texts):
    scored = queries.documents_like_target(spark, folder).collect()
    assert {r.doc_id for r in scored} == texts.keys() and len(scored) == len(texts)
    lines = {r.doc_id: r.text for r in queries.documents_without_recurring_lines(spark, folder).collect()}
    assert lines == texts


def test_fill_in_middle_documents(spark, folder, texts):
    found = queries.fill_in_middle_documents(spark, folder).collect()
    assert {r.doc_id: r.restored_sha256 for r in found} == {i: digest(t or "") for i, t in texts.items()}
    assert any(r.form != "plain" and r.output_sha256 != r.restored_sha256 for r in found)
