"""The text operators against brute-force versions and expected rows, on small invented texts."""

import html
import random
import re

import numpy as np
import pytest

from corpus_pipeline import drop_boilerplate_lines, keep_one_of_near_duplicates, select_quality
from listenlake.llm.components import components
from listenlake.llm.decontamination import benchmark_overlaps, without_benchmark
from listenlake.llm.html_text import extract_text
from listenlake.llm.importance import select_like_target
from listenlake.llm.language_id import PieceModel, _WordScores, fit_piece_model, word_parts
from listenlake.llm.line_rules import clean_lines
from listenlake.llm.line_templates import drop_recurring_lines
from listenlake.llm.near_duplicates import near_duplicates
from listenlake.llm.packing import pack_documents
from listenlake.llm.repeated_passages import remove_repeated_passages
from listenlake.llm.secrets import KINDS, find_secrets

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "rs", "t") for c in ("a", "em", "i", "os", "u")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") for _ in range(n))


def table(spark, texts: dict, **more):
    """A documents table with a column whose name clashes with the operators' own."""
    rows = [(i, t, "x") for i, t in texts.items()] if isinstance(texts, dict) else texts
    return spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(3)


ODD = {1: None, 2: "", 3: " \n\t ", 4: "one", 5: "one", 6: "Ünïcode – “quoted” 漢字 text.", 7: "\n\n.\n"}


def test_components_are_the_smallest_reachable_vertices(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 6), (6, 5), (5, 4), (20, 10), (10, 30), (4, 4), (2, 1)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    expected = {n: 1 for n in (1, 2, 3)} | {n: 4 for n in range(4, 10)} | {n: 10 for n in (10, 20, 30)}
    assert {r.node: r.component for r in found.collect()} == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingle_set(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("star_rounds", [2, 0])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, star_rounds):
    monkeypatch.setattr("listenlake.llm.near_duplicates.STAR_ROUNDS", star_rounds)
    rng = random.Random(5)
    texts, bases = dict(ODD), [prose(rng, 120) for _ in range(4)]
    for i in range(10, 130):
        words = bases[i % 4].split()
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts[i] = " ".join(words)
    sets = {i: shingle_set(t, 4) for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in texts):
            break
    found = near_duplicates(table(spark, texts), shingle_words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == root
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    text = prose(random.Random(1), 50)
    rows = [(1, text, ""), (1, text, ""), (2, text, ""), (None, text, ""), (3, "other words here", ""), (3, text, "")]
    found = near_duplicates(table(spark, rows)).collect()
    assert len(found) == 6
    assert {(r.doc_id, r.component_id, r.kept) for r in found} == {
        (1, 1, True), (2, 1, False), (3, 1, False), (None, None, True)
    }
    assert near_duplicates(table(spark, [])).count() == 0


def test_documents_without_id_stay_and_repeated_rows_go(spark):
    text = prose(random.Random(1), 50)
    rows = [(1, text, ""), (1, text, ""), (2, text, ""), (None, text, ""), (None, "other words here", ""), (3, "more", "")]
    left = keep_one_of_near_duplicates(spark, table(spark, rows), "").collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in table(spark, [rows[0], *rows[3:]]).collect())


@pytest.mark.parametrize("length", [60, 400])
def test_repeated_passages_equal_brute_force(spark, length):
    rng, scale = random.Random(3), length // 60
    shared = [prose(rng, 30 * scale) for _ in range(3)]
    texts = dict(ODD)
    for i in range(10, 40):
        copied = rng.choice(shared)[rng.randrange(40 * scale) :] if i % 3 else ""
        texts[i] = prose(rng, 20 * scale) + " é " + copied + prose(rng, 15)
    texts[50] = texts[10]
    texts[51] = shared[0] * 2
    starts = {}
    raw = {i: (t or "").encode() for i, t in texts.items()}
    for i, data in raw.items():
        for at in range(len(data) - length + 1):
            starts.setdefault(data[at : at + length], []).append((i, at))
    gone = {i: set() for i in raw}
    for places in starts.values():
        if len(places) > 1:
            for i, at in places:
                gone[i].update(range(at, at + length))
    for r in remove_repeated_passages(table(spark, texts), length=length).collect():
        data, lost = raw[r.doc_id], gone[r.doc_id]
        assert bytes(r.kept) == bytes(b for k, b in enumerate(data) if k not in lost)
        assert (r.n_bytes, r.n_removed) == (len(data), len(lost))
        assert r.n_spans == sum(k - 1 not in lost for k in lost)


def test_line_rules_equal_plain_counts(spark):
    rng = random.Random(8)
    texts = dict(ODD)
    for i in range(10, 30):
        line = prose(rng, 12) + "."
        texts[i] = "\n".join([line, prose(rng, 30) + ".", "", line, "Home | News | Sport | About", "#* <b> done!"])
    texts[40] = "Privacy policy and more words for this line.\n" + prose(rng, 60) + "."
    for r in clean_lines(table(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = {}
        for k in range(len(words) - 7):
            windows.setdefault(tuple(words[k : k + 8]), []).append(k)
        repeated = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(8)}
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.n_dup_lines == len(lines) - len(set(lines)) and r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert "Home |" not in r.text and "Privacy" not in r.text
    assert clean_lines(table(spark, [])).count() == 0


def test_recurring_lines_go_and_copied_documents_stay(spark):
    rng = random.Random(2)
    copied = "\n".join(prose(rng, 15) for _ in range(3))
    rows = [(i, f"{prose(rng, 9)}\nPosted on day {i} by the editors\n{prose(rng, 9)}", "") for i in range(40)]
    rows += [(100 + i, copied, "") for i in range(40)] + [(i, t, "") for i, t in enumerate(ODD.values(), 200)]
    found = {r.doc_id: r for r in drop_recurring_lines(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        expected = re.sub(r"Posted on day .*\n", "", text) if text else text
        assert found[i].text == expected and found[i].n_dropped_lines == (i < 40)


def test_different_lines_with_one_opening_stay(spark):
    rng = random.Random(12)
    openings = ["Was found that", "12 7 2024"]
    rows = [
        (100 * k + i, f"{prose(rng, 9)}\n{openings[k % 2]} {' '.join(rng.sample(WORDS, size))}\n{prose(rng, 9)}", "")
        for k, size in enumerate((2, 3, 9, 9))
        for i in range(30)
    ]
    found = {r.doc_id: r.text for r in drop_recurring_lines(table(spark, rows)).collect()}
    assert found == {i: text for i, text, _ in rows}


def test_recurring_passages_go_whole_and_near_copies_stay(spark):
    rng = random.Random(13)
    passage = "\n".join(["Share.", prose(rng, 8), "All rights reserved", prose(rng, 12)])
    rows = [(i, f"{prose(rng, 20)}\n{passage}\n{prose(rng, 20)}", "") for i in range(40)]
    # One document with the passage, copied many times, must not protect it.
    rows += [(100 + i, rows[0][1], "") for i in range(300)]
    base = [prose(rng, 15) for _ in range(8)]
    for i in range(60):
        lines = [line.split() for line in base]
        rng.choice(lines)[rng.randrange(15)] = f"edit{chr(97 + i % 26)}{chr(97 + i // 26)}"
        rows.append((500 + i, "\n".join(map(" ".join, lines)), ""))
    found = {r.doc_id: r.text for r in drop_recurring_lines(table(spark, rows)).collect()}
    assert found == {i: text.replace(passage + "\n", "") for i, text, _ in rows}


def test_overlaps_tolerate_replaced_words(spark):
    rng = random.Random(4)
    items = {i: prose(rng, 30) for i in range(5)} | {7: None, 8: "", 9: "too short"}
    edited = items[1].split()
    edited[9] = edited[20] = "replaced"
    texts = ODD | {
        10: prose(rng, 50) + " " + items[0].upper() + " " + prose(rng, 20),
        11: prose(rng, 50) + "\n" + " ".join(edited),
        12: prose(rng, 200),
        13: "too short",
    }
    bench = spark.createDataFrame([(i, t) for i, t in items.items()], "item_id long, text string")
    found = benchmark_overlaps(table(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id, r.n_matched_words) for r in found} == {(10, 0, 30), (11, 1, 28)}
    clean = without_benchmark(table(spark, texts), bench)
    assert {r.doc_id for r in clean.collect()} == set(texts) - {10, 11} and clean.columns == ["doc_id", "text", "n"]
    assert benchmark_overlaps(table(spark, texts), bench.limit(0)).count() == 0


def test_packing_round_trip(spark):
    rng = random.Random(6)
    texts = ODD | {i: prose(rng, rng.randrange(1, 120)) for i in range(10, 200)} | {500: prose(rng, 3000)}
    pieces = pack_documents(table(spark, texts), capacities=(256, 512, 1024)).collect()
    rebuilt = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(rebuilt.setdefault(p.doc_id, b""))
        rebuilt[p.doc_id] += ((texts[p.doc_id] or "").encode() + b"\0")[p.start : p.start + p.length]
    assert rebuilt == {i: (t or "").encode() + b"\0" for i, t in texts.items()}
    bins = {}
    for p in pieces:
        bins.setdefault((p.shard, p.bin, p.capacity), []).append(p)
    for (_, _, capacity), inside in bins.items():
        used = sum(p.length for p in inside)
        assert capacity == min(c for c in (256, 512, 1024) if c >= used)
        assert sorted(p.position for p in inside) == list(range(len(inside)))
    assert sum(p.length for p in pieces) / sum(b[2] for b in bins) > 0.9


def test_importance_rejects_what_the_target_lacks(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 80) + (" wug wugly" if i % 5 == 0 else ""), "") for i in range(400)]
    rows += [(1000 + i, t, "") for i, t in enumerate(ODD.values())]
    docs = table(spark, rows)
    target = docs.where("doc_id % 5 <> 0 AND doc_id % 2 = 0 AND doc_id < 400").select("doc_id")
    found = {r.doc_id: r.sampled for r in select_like_target(docs, target).collect()}
    assert len(found) == len(rows)
    assert not any(found[i] for i in range(0, 400, 5))
    assert sum(found[i] for i in range(400) if i % 5) > 310
    assert select_like_target(docs, target, keep=50).where("sampled").count() == 50
    assert select_like_target(docs, target.limit(0)).where("sampled").count() == len(rows)


@pytest.mark.parametrize("labels", [60, 2500])
def test_importance_rejects_one_word_texts_at_any_number_of_labels(spark, labels):
    rng = random.Random(10)
    rows = [(i, prose(rng, 20) if i % 5 else " ".join([rng.choice(WORDS)] * 20), "") for i in range(4000)]
    docs = table(spark, rows)
    target = docs.where("doc_id % 5 <> 0").orderBy("doc_id").limit(labels).select("doc_id")
    found = {r.doc_id: r.sampled for r in select_like_target(docs, target).collect()}
    assert sum(found[i] for i in range(0, 4000, 5)) < 8
    assert sum(found[i] for i in range(4000) if i % 5) > 3190


def test_forward_algorithm_sums_all_segmentations():
    model = PieceModel(["▁", "a", "b", "ab", "▁a", "ba"], ["x", "y"])
    rng = random.Random(1)
    for row in model.probability:
        row[:] = rng.random(), rng.random()
    chance = {}
    for piece in ("▁", "a", "b", "ab", "▁a", "ba"):
        other = PieceModel([piece], ["x", "y"])
        chance[piece.encode()] = model.probability[list(model.hashes).index(other.hashes[0])]

    def total(rest: bytes):
        if not rest:
            return 1.0
        ways = [chance[p] * total(rest[len(p) :]) for p in chance if rest.startswith(p)]
        return sum(ways) + 1e-7 * total(rest[1:])

    word = b"abbaab"
    assert model.log_probability(word_parts(word))[0] == pytest.approx(np.log(total(word_parts(word)[0])))
    assert _WordScores(model).best([None, "", "12 34", "abba"])[:3] == [("und", 0.0)] * 3


def test_language_is_learned_from_whole_texts(spark, monkeypatch):
    monkeypatch.setattr("listenlake.llm.language_id.read_pieces", lambda vocabulary: ["▁a", "▁b", "▁c"])
    notice = "a " * 3000
    labelled = spark.createDataFrame([("x", notice + "b " * 9000), ("y", notice + "c " * 9000)], "lang string, text string")
    found = _WordScores(fit_piece_model(labelled, "")).best(["b", "c"])
    assert [lang for lang, _ in found] == ["x", "y"] and min(score for _, score in found) > 0.9


def test_secrets_equal_plain_search_and_weak_parts_need_company(spark):
    # Made-up credentials: none of these is or was valid.
    key = "AKIA" + "Q7" * 8
    texts = ODD | {
        10: f"é password=0123456789abcdef01, then {key} and token: 'short'",
        11: "user=anna " + "x " * 300 + "password=abcdef",
        12: "see https://db.example.org/x user=anna password=abcdef",
        13: "token=secret=abcdefghijklmnop SECRET : zzzzzzzzzzzz",
        14: "user=anna at https://example.org",
    }
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
    found = {r.doc_id: r for r in find_secrets(table(spark, texts)).collect()}
    for i, text in texts.items():
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [tuple(s) for s in found[i].base] == sorted(spans)
    linked = {i: [KINDS[s.kind] for s in r.linked] for i, r in found.items() if r.linked}
    assert linked == {10: ["short_secret"], 12: ["endpoint", "login", "short_secret"]}


def test_logins_in_any_case_and_after_a_prefix_link_short_secrets(spark):
    # Made-up credentials: none of these is or was valid.
    texts = {
        1: "Username: admin\nPassword: hunter2",
        2: "DB_USER=admin\nDB_PASSWORD=hunter2",
        3: "superuser=admin",
    }
    found = {r.doc_id: r for r in find_secrets(table(spark, texts)).collect()}
    spans = {i: [(KINDS[s.kind], texts[i][s.start : s.end]) for s in r.linked] for i, r in found.items()}
    assert spans == {
        1: [("login", "Username: admin"), ("short_secret", "Password: hunter2")],
        2: [("login", "USER=admin"), ("short_secret", "PASSWORD=hunter2")],
        3: [],
    }


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>T</title><script>var a='<p>no</p>';</script></head><body>{body}</body></html>"


def test_page_text(spark):
    menu, footer = "<nav><a href='/'>Home</a></nav>", "<footer>&copy; all of us</footer>"
    notice = " ".join(f"word{i}" for i in range(20))
    pages = {
        1: (page(f"{menu}<article><h1>A &amp; B</h1><p>One\n two<br>three<p>four <b>five</b></article>{footer}"), "A & B\nOne two three\nfour five"),
        2: (page("<main><div class='ad'>Buy</div><p>x &lt; y</p><section class='comments'><p>Me too</p></section></main>"), "x < y"),
        3: (page(f"<div>{notice}</div><p>Only here, on page three.</p>"), "Only here, on page three."),
        4: (page(f"<div>{notice}</div><p>Another text for page four.</p>"), "Another text for page four."),
        5: (None, ""),
        6: ("", ""),
        7: (page("<article><header><h1>Head</h1><p>by Me</p></header><p>Body</p><form>Mail</form></article>"), "Head\nBody"),
        8: ("<article>cut off <p", "cut off <p"),
        9: (page("<div class='layout has-sidebar'><article><p>In a layout</p></article><div class='left-sidebar'>Tags</div></div>"), "In a layout"),
        10: (page("<div id='widget'><article><header><h1>Head</h1>Me</header><p>Wrapped</p><div class='share'>Share</div></article></div>"), "Head\nWrapped"),
        11: (page("<article>Text</article><div class='related'><article>Teaser</article></div>"), "Text"),
    }
    rows = [(i, f"https://host.example/{i}", source) for i, (source, _) in pages.items()]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: text for i, (_, text) in pages.items()}
    assert html.unescape("&copy;") not in "".join(r.text for r in found)


def test_pipeline_stages_keep_columns_that_clash(spark, tmp_path):
    rng = random.Random(1)
    names = ["sampled", "n_lines", "n_dropped_lines", "log_importance", "text_key", "dropped"]
    rows = [(i, prose(rng, 40), 9, *[f"{c}-{i}" for c in names]) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, " + ", ".join(f"{c} string" for c in names))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (select_quality, drop_boilerplate_lines):
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        assert {tuple(r[3:]) for r in left.collect()} == {r[3:] for r in rows}


def test_long_documents_do_not_fill_a_shard(spark, monkeypatch):
    monkeypatch.setattr("listenlake.llm.packing.SHARD_PIECES", 50)
    packed = pack_documents(table(spark, {i: "x" * 2_000_000 for i in range(8)}))
    assert packed.groupBy("shard").count().agg({"count": "max"}).first()[0] < 100


def test_items_that_share_an_instruction_give_one_row_for_it(spark):
    rng = random.Random(5)
    instruction = prose(rng, 30)
    items = {i: f"{instruction} {prose(rng, 30)}" for i in range(300)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    texts = {1: prose(rng, 20) + " " + instruction + " " + prose(rng, 20), 2: prose(rng, 9) + " " + items[7], 3: prose(rng, 90)}
    found = {r.doc_id: r for r in benchmark_overlaps(table(spark, texts), benchmark).collect()}
    assert found.keys() == {1, 2} and benchmark_overlaps(table(spark, texts), benchmark).count() == 2
    assert found[1].n_items == 300 and 30 <= found[1].n_matched_words < 40
    assert (found[2].item_id, found[2].n_matched_words, found[2].n_items) == (7, 60, 300)
