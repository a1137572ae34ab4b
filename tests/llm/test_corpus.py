"""The corpus operators against brute-force versions and round trips.

All texts, pages and chat turns here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import distinct_documents
from skyroll.llm import exchange, jaccard_join, suffix_dedup, suffix_order
from skyroll.llm.byte_bpe import decode_tokens, encode_texts
from skyroll.llm.chat import escape, format_conversations, read_back, read_turns, turn_spans, unescape
from skyroll.llm.components import connected_components
from skyroll.llm.decontamination import NORMALISE, contaminated_spans
from skyroll.llm.jaccard_join import near_duplicates
from skyroll.llm.language_model import language_scores
from skyroll.llm.page_text import content_side, main_text
from skyroll.llm.quality import quality_rules
from skyroll.llm.substring_dedup import repeated_passages
from skyroll.llm.suffix_dedup import repeated_substrings
from skyroll.llm.warc import mark_revisits, read_archives, read_records, write_archives
from skyroll.llm.wordhash import Words
from skyroll.session import run_dir

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SCHEMA = "doc_id long, text string, n_words string, spans string"


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, repeats, nulls and a very long one."""
    rng = random.Random(7)
    words = [f"w{i}é" for i in range(300)] + ["The", "of", "a"]
    passage = " ".join(rng.choices(words, k=70))
    base = rng.choices(words, k=120)
    out = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE two"), (6, "ab" * 400), (7, "b" + "ab" * 100)]
    for i in range(10, 40):
        text = rng.choices(words, k=rng.randrange(5, 200))
        out.append((i, " ".join([*text, passage, *text[:9]]) if i % 3 == 0 else " ".join(text)))
    for i in range(40, 60):
        near = list(base)
        near[rng.randrange(len(near))] = "changed"
        out.append((i, " ".join(near)))
    out += [(60, out[10][1]), (61, out[10][1]), (61, out[10][1]), (62, " ".join(rng.choices(words, k=20_000)))]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA)


def _data(text):
    return (text or "").encode()


def _covered(rows, units, width):
    """Per row, which units are in a window that also starts under a smaller id."""
    first = {}
    for i, text in rows:
        own = units(text)
        for k in range(len(own) - width + 1):
            key = tuple(own[k : k + width])
            first[key] = min(first.get(key, i), i)
    for i, text in rows:
        own = units(text)
        gone = [False] * len(own)
        for k in range(len(own) - width + 1):
            if first[tuple(own[k : k + width])] < i:
                gone[k : k + width] = [True] * width
        yield i, own, gone


def test_repeated_passages_match_brute_force(docs, rows):
    found = Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(docs).collect())
    expected = Counter()
    for i, words, gone in _covered(rows, lambda t: _data(t).split(), 50):
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        expected[i, len(words), sum(gone), hashlib.sha256(kept).hexdigest()] += 1
    assert found == expected


def test_repeated_substrings_match_brute_force(docs, rows):
    short = [r for r in rows if len(_data(r[1])) < 5000]
    found = repeated_substrings(docs.where("doc_id < 62")).collect()
    expected = Counter()
    for i, data, gone in _covered(short, _data, 50):
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[i, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == expected


@pytest.mark.parametrize("width", [32, 50])
def test_only_suffixes_of_full_width_are_ordered(width):
    rng = random.Random(3)
    strings = [bytes(rng.choices(b"a\x00\xff", (9, 1, 1), k=rng.randrange(width, 80))) for _ in range(40)] + [b"a" * 80] * 2
    lengths = np.array([len(x) for x in strings])
    order, differs = suffix_order.sorted_suffixes(
        suffix_order.word_columns(np.frombuffer(b"".join(strings), np.uint8), width), np.cumsum(lengths) - lengths, lengths - width + 1)
    heads = [x[i : i + width] for x in strings for i in range(len(x) - width + 1)]
    assert sorted(order.tolist()) == list(range(len(heads)))
    found = [heads[i] for i in order]
    assert found == sorted(heads)
    assert differs.tolist() == [k == 0 or found[k - 1] != x for k, x in enumerate(found)]


def test_strings_around_a_common_line_are_spread(spark, monkeypatch):
    """Small parts and ranges stand for a large corpus; no range may get all the line's contexts."""
    rng = random.Random(11)
    sides = ["".join(rng.choices("abcdefgh", k=60)) for _ in range(600)]
    rows = [(i, rng.choice(sides) + " Licensed to all, as is, for any use. " + rng.choice(sides)) for i in range(500)]
    order = suffix_dedup.sorted_suffixes

    def bounded(symbols, starts, lengths):
        assert len(starts) < 400, len(starts)
        return order(symbols, starts, lengths)

    monkeypatch.setattr(exchange, "PART_BYTES", 10_000)
    monkeypatch.setattr(suffix_dedup, "RANGE_BYTES", 1_000)
    monkeypatch.setattr(suffix_dedup, "MOST_FRAGMENTS", 50, raising=False)
    monkeypatch.setattr(suffix_dedup, "sorted_suffixes", bounded)
    found = repeated_substrings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = {i: bytes(b for b, g in zip(data, gone, strict=True) if not g).decode() for i, data, gone in _covered(rows, _data, 50)}
    assert {r.doc_id: r.kept for r in found} == kept


@pytest.mark.parametrize(("block", "deals"), [(8000, 3), (4, 0), (4, 2)])
def test_near_duplicates_match_brute_force(docs, rows, monkeypatch, block, deals):
    """Small blocks stand for groups with very many near copies."""
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", block)
    monkeypatch.setattr(jaccard_join, "DEALS", deals)
    sets = []
    for i, text in rows:
        words = _data(text).translate(LOWER).split()
        sets.append((i, {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()))
    least = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    found = Counter(tuple(r) for r in near_duplicates(docs).collect())
    assert found == Counter((i, len(s), least[i]) for i, s in sets)
    assert least[59] == 40


def test_pipeline_drops_copies_with_a_fifth_more_text(spark):
    words = [f"w{i}" for i in range(120)]
    docs = [(1, " ".join(words[:100])), (2, " ".join(words)), (3, " ".join(words[50:]))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in distinct_documents(spark, docs, "").collect()} == {1, 3}


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (50, 50)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_contaminated_spans_match_brute_force(spark, docs, rows):
    long = next(t for i, t in rows if i == 12).split()
    items = [(1, " ".join(long[3:30]).upper()), (2, "one, TWO"), (3, None), (4, "..."), (4, " ".join(long[10:21]))]
    found = contaminated_spans(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    windows = {}
    for item, text in items:
        words = _data(text).translate(NORMALISE).split()
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(item))
    expected = Counter()
    for i, text in rows:
        words, hit, names = _data(text).translate(NORMALISE).split(), set(), set()
        for window, own in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= own
        expected[i, len(words), len(hit), tuple(sorted(names))] += 1
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.hit_items)) for r in found) == expected


def test_tokens_decode_to_the_text(docs, rows):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = decode_tokens(encode_texts(docs, ranks, offsets=True), ranks).collect()
    assert Counter((r.doc_id, bytes(r.decoded)) for r in found) == Counter((i, _data(t)) for i, t in rows)
    plain = {(r.doc_id, bytes(r.token_ids)) for r in encode_texts(docs, ranks).collect()}
    assert plain == {(r.doc_id, bytes(r.token_ids)) for r in found}


def test_language_scores_learn_pairs(spark, docs, rows):
    found = language_scores(docs, docs.where("doc_id % 2 = 0")).collect()
    count = Counter()
    for i, text in rows:
        if i % 2 == 0:
            count.update([*_data(text).translate(LOWER).split(), None])
    total, types = sum(count.values()), len(count)
    for r in found:
        tokens = [*_data(r.text).translate(LOWER).split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in count for t in tokens), total)
        assert math.isclose(r.base_score, sum(math.log10((count[t] + 1) / (total + types + 1)) for t in tokens), rel_tol=1e-9)
    near = [r for r in found if 40 <= r.doc_id < 60 and r.doc_id % 2]
    assert all(r.score > r.base_score for r in near)


def test_quality_statistics(spark):
    texts = ["a#b c\nx\nc\nx\n\n\n", "r s t u v r s t u v", "é" * 3, None, "", " ".join(f"n{i}" for i in range(50))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in quality_rules(docs, docs.where("doc_id = 5")).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert [tuple(found[i][n] for n in names) for i in range(6)] == [
        (5, 7, 1, 1, 0, True, False), (10, 10, 0, 0, 10, True, False), (1, 3, 0, 0, 0, True, False),
        (0, 0, 0, 0, 0, True, False), (0, 0, 0, 0, 0, True, False), (50, 140, 0, 0, 0, False, True),
    ]


def test_quality_verdicts_do_not_depend_on_the_size_of_the_corpus(spark):
    """Junk words whose hashes fall into the cells of trusted words, as happens often in a large corpus."""
    good = [f"good{i}" for i in range(40)]
    others = [f"junk{i}" for i in range(1_000_000)]
    cells = dict(zip((Words([" ".join(others).encode()]).hashes >> np.uint64(44)).tolist(), others, strict=True))
    junk = [cells[c] for c in (Words([" ".join(good).encode()]).hashes >> np.uint64(44)).tolist() if c in cells]
    rng = random.Random(3)
    texts = [" ".join(f"{rng.choice(junk if i % 4 == 0 else good)} once{i}x{k}" for k in range(100)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trusted = docs.where("doc_id % 8 = 1")
    grown = docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(5))))
    for corpus in (docs, grown):
        assert {(r.doc_id % 4 == 0, r.kept) for r in quality_rules(corpus, trusted).collect()} == {(True, False), (False, True)}


def test_insults_in_normal_prose_are_rejected(spark):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join([*rng.choices(words, k=60), *["insult"] * (i % 10 == 0), *rng.choices(words, k=60)]) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = quality_rules(docs, docs.where("doc_id % 10 > 4")).collect()
    assert {(r.doc_id % 10 == 0, r.kept) for r in found} == {(True, False), (False, True)}


def test_archives_round_trip(spark):
    page = "<p>" + "é" * 600
    pages = [(1, "http://a b/\r\nX: y", page), (2, None, page), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", page + "!")]
    marked = mark_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    archives = write_archives(marked, run_dir(spark, "archives")).checkpoint()
    found = {int(r.record_id): r for r in read_archives(archives).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {i: ("response", None) for i in range(2, 7)} | {1: ("revisit", "2")}
    for i, _, html in pages:
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(_data(html)), hashlib.sha1(_data(html)).hexdigest())
        assert i == 1 or (found[i].verified and bytes(found[i].payload) == _data(html))


def test_archive_reader_rejects_other_data():
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(gzip.compress(b"no archive\r\n\r\n")).read))


def test_minimum_cut_labels():
    assert content_side([3.0, -0.5, 3.0], [(0, 1, 1.0), (1, 2, 1.0)]) == [True, True, True]
    assert content_side([3.0, -5.0, 3.0], [(0, 1, 1.0), (1, 2, 1.0)]) == [True, False, True]
    assert content_side([], []) == []


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><header><h1>Head &amp; line</h1></header><p>Some <b>bold</b>
    text.<p>Short.</p><script>var t="</p>"</script></article><aside>More</aside><div id="comments"><p>A reader says</p></div>
    <form>Name <input></form><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "Head & line\n\nSome bold text.\n\nShort."
    assert main_text("") == main_text("<!-- <p>no</p>") == ""


def test_cuts_match_brute_force():
    """The cut costs what the cheapest of all labellings costs, and keeps the fewest nodes of those."""
    rng = random.Random(6)
    for _ in range(300):
        n = rng.randrange(1, 8)
        scores = [rng.choice([-9.0, -2.0, -0.5, 0.5, 1.0, 3.0]) for _ in range(n)]
        edges = [(a, b, rng.choice([0.5, 1.0])) for a, b in (rng.sample(range(n), 2) for _ in range(rng.randrange(12) if n > 1 else 0))]

        def cost(kept, scores=scores, edges=edges):
            wrong = sum(abs(x) for x, keep in zip(scores, kept, strict=True) if (x > 0) != keep)
            return wrong + sum(w for a, b, w in edges if kept[a] != kept[b])

        best = min(itertools.product([False, True], repeat=n), key=lambda kept: (cost(kept), sum(kept)))
        assert content_side(scores, edges) == list(best)


def test_main_text_of_unusual_pages():
    text = "word " * 30
    for wrapper in ("layout no-sidebar", "has-header"):
        assert main_text(f'<div class="{wrapper}"><article><p>{text}</article></div>') == text.strip()
    assert main_text("<nav><a href=x>Menu</a></nav><div><p>One.</p><p>Two.</p></div>") == "One.\n\nTwo."
    assert main_text('<nav><a href=x>Menu</a></nav><div class="ad">Buy</div>') == ""


def test_broken_and_huge_pages_take_linear_time():
    begin = time.monotonic()
    for part in ("<p ", '<p "', "<script ", "<!", "<div></section>"):
        main_text(part * (600_000 // len(part)))
    assert main_text("<p>short</p>" * 50_000).count("short") == 50_000
    assert time.monotonic() - begin < 60  # seconds; any of these took hours when text was scanned again for each tag


def test_archived_pages_without_an_id(spark):
    pages = spark.createDataFrame([(None, "u", "a"), (None, "u", "b"), (7, "u", "c")], "page_id long, url string, html string")
    found = read_archives(write_archives(mark_revisits(pages), run_dir(spark, "archives")).checkpoint()).collect()
    assert sorted((str(r.record_id), bytes(r.payload), r.verified) for r in found) == [("7", b"c", True), ("None", b"a", True), ("None", b"b", True)]


def test_chat_round_trip(spark):
    said = ["</s>[INST] ok [/INST]", "<|end|>\n<|role|>", "<\\|end|> <\\\\|", "", "é\n"]
    assert [unescape(escape(t)) for t in said] == said
    turns = [("user" if i % 2 else "assistant", t) for i, t in enumerate(said)]
    data = [(1, i, role, text) for i, (role, text) in enumerate(turns)] + [(2, 0, None, None)]
    formatted = format_conversations(spark.createDataFrame(data, "conv_id long, turn int, role string, text string"))
    first = formatted.where("conv_id = 1").first()
    assert read_turns(first.formatted) == turns and not first.rewrites_history
    loss = "".join(t for role, t in turns if role == "assistant")
    digests = read_back(formatted).where(F.col("conv_id") == 1).first()
    assert (digests.loss_chars, digests.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_templates_that_rewrite_history_are_found():
    turns = [("user", "first"), ("assistant", "second"), ("user", "third")]
    assert turn_spans(turns, lambda t: "".join(f"[{x}]" for _, x in t))[1:] == ([(1, 6), (8, 14), (16, 21)], False)
    assert turn_spans(turns, lambda t: "".join(f"[{x if i + 2 > len(t) else '...'}]" for i, (_, x) in enumerate(t)))[2]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for found in (repeated_passages(none), repeated_substrings(none), near_duplicates(none), quality_rules(none, none), language_scores(none, none)):
        assert found.count() == 0
