"""Corpus operators on small documents that the tests make up, against brute force."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from paddock.llm import html_extraction, language_id, line_cleaning, mixing, near_duplicates, packing
from paddock.llm import fingerprints, repeated_passages, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, class string, node int"


def words(count: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(count)) + "."


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base, shared = words(120, 1), words(30, 2)
    edited = base.split(" ")
    edited[50] = "changed"
    return [base, base, " ".join(edited), words(120, 3), words(60, 4) + " " + shared, shared + "\n" + words(60, 5), None, "",
            "one", "a b c d", "la " * 60, "ü" * 70 + words(20, 6), "ü" * 70, words(9000, 7)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3]], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_near_duplicates_form_classes_and_one_row_stays(docs, empty, texts):
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    groups = {0: 0, 1: 0, 2: 0, 6: 6, 7: 6}
    assert found == {i: groups.get(i, i) for i in range(len(texts))}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(range(len(texts))) - {1, 2, 7})
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_signatures_estimate_weighted_similarity():
    hashes = near_duplicates.mix(np.arange(1, 300, dtype=np.uint64))
    one = np.random.default_rng(1).integers(1, 9, 299)
    two = np.where(np.arange(299) % 3 == 0, 1, one)
    signs = near_duplicates.bag_signatures(np.repeat([0, 1], 299), np.tile(hashes, 2), np.concatenate([one, two]), 2, 4096)
    assert abs((signs[0] == signs[1]).mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum()) < 0.04


def test_packing_equals_best_fit_decreasing(docs, empty):
    def naive(lengths, capacity):
        rooms = []
        for length in sorted(lengths, reverse=True):
            room = min((r for r in rooms if r >= length), default=None)
            if room is None:
                room = capacity
            else:
                rooms.remove(room)
            rooms.append(room - length)
        return len(rooms)

    pick = random.Random(3)
    for capacity in (7, 20, 33):
        lengths = [pick.randint(1, capacity) for _ in range(80)]
        plan = packing.best_fit_plan(Counter(lengths), capacity)
        used = {first + k for length, start, first, _, each in plan.tolist() for k in range(
            -(-(min([r[1] for r in plan.tolist() if r[0] == length and r[1] > start], default=Counter(lengths)[length]) - start) // each))}
        assert len(used) == naive(lengths, capacity)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    rows = packing.pack_pieces(packing.token_pieces(docs, tokenizer)).collect()
    places = {}
    for row in rows:
        assert len(row.token_ids) == 4 * row.length
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in places.values():
        assert [o for o, _ in sorted(pieces)] == [sum(n for p, n in pieces if p < o) for o, _ in sorted(pieces)]
        assert sum(n for _, n in pieces) <= packing.CAPACITY
    assert packing.pack_pieces(packing.token_pieces(empty, tokenizer)).count() == 0


def test_pieces_are_not_sorted_with_their_token_ids(spark, capsys):
    rows = [(k // 2, k % 7 + 1, bytearray(4 * (k % 7 + 1))) for k in range(40)] + [(0, 1, bytearray(4))]
    packed = packing.pack_pieces(spark.createDataFrame(rows, "doc_id long, length long, token_ids binary"), capacity=9)
    assert sorted(tuple(r)[:3] for r in packed.collect()) == sorted(rows)
    packed.explain("formatted")
    steps = re.findall(r"^\(\d+\) (Sort|Window|ArrowEvalPython)\b.*\n((?:.+\n)+)", capsys.readouterr().out, re.M)
    assert {name for name, _ in steps} == {"Sort", "Window", "ArrowEvalPython"}
    assert not [name for name, columns in steps if re.search(r"\b(piece|token_ids)#", columns)]


def test_texts_with_more_words_than_are_remembered(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    samples = [["one two"], ["one " + words(40, 8), "two"], ["one  two three"], [words(30, 9)]]
    samples = [pa.array(s) for s in samples]
    expected = [packing.WordTokenizer(path).encode(s) for s in samples]
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 10)
    tokenizer = packing.WordTokenizer(path)
    for sample, (ids, counts) in zip(samples, expected):
        found = tokenizer.encode(sample)
        assert found[0].tolist() == ids.tolist() and found[1].tolist() == counts.tolist()


def test_pieces_hold_the_ids_of_the_tokenizer(spark, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    texts = texts + ["It's <|endoftext|> here<|startoftext|>x  ÉTÉ\tΣΑΣ\r\n", " \n ", "x" * 5000, "a\x01b \x01 c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    rows = sorted(packing.token_pieces(docs, path, capacity=100).collect())
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = [r for r in rows if r.doc_id == i]
        assert [(r.piece, r.start, r.length) for r in own] == [
            (k, 100 * k, min(100, len(ids) - 100 * k)) for k in range(-(-len(ids) // 100))]
        assert [crc32(r.token_ids) for r in own] == [crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]


def test_repeated_passages_match_brute_force(docs, empty, texts):
    first, expected = {}, {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k:k + 50], doc_id) < doc_id:
                gone[k:k + 50] = b"\1" * 50
        expected[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    found = repeated_passages.repeated_passages(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert repeated_passages.drop_repeated_passages(docs).columns == docs.columns
    assert repeated_passages.drop_repeated_passages(docs).count() == docs.count()
    assert repeated_passages.repeated_passages(empty).count() == 0


def test_only_characters_cut_in_half_go_with_a_passage(spark):
    # Made-up texts: the passage ends inside a character, and the second text holds a replacement character of its own.
    shared = words(20, 11)
    rows = [(1, shared + "é"), (2, "a\ufffdb " + shared + "èü\ufffd"), (3, "other")]
    found = repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "a\ufffdb ü\ufffd", 3: "other"}


def test_line_rules_count_and_clean(docs, empty):
    judged = {r.doc.doc_id: r for r in line_cleaning.judge_documents(docs).collect()}
    assert judged[10].n_repeat_words == 60 and judged[10].base_failed
    assert judged[0].n_repeat_words == 0 and judged[0].kept and not judged[6].kept
    clean = line_cleaning.clean_documents(docs)
    assert clean.columns == docs.columns and clean.where("doc_id in (6, 7, 8, 9, 10)").isEmpty()
    assert line_cleaning.clean_documents(empty).count() == 0


def test_mix_meets_targets(docs, empty):
    sized = docs.selectExpr("source", "doc_id", "cast(100 + doc_id as long) size", "xxhash64(doc_id) as order")
    rows = mixing.plan_copies(sized).collect()
    taken = Counter()
    for row in rows:
        taken[row.source] += row.copies * row["size"]
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert all(abs(taken[r.source] - r.target) <= 120 for r in rows)
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(empty).count() == 0


def test_fingerprints_of_equal_texts_are_equal(spark, texts):
    pairs = [(i, t, texts[i - 1], "x") for i, t in enumerate(texts)]
    rows = {r.doc_id: r for r in fingerprints.add_fingerprints(
        spark.createDataFrame(pairs, "doc_id long, text string, other string, source string"), "text", "other").collect()}
    assert rows[0].text_fingerprint == rows[1].text_fingerprint != rows[3].text_fingerprint
    assert rows[1].other_fingerprint == rows[0].text_fingerprint and rows[1].source == "x"
    assert rows[1].other_likeness == 1 and rows[4].other_likeness < 0.1
    # Texts of words in common: the estimate is close to the share of common shingles.
    for i in (2, 5):
        bags = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (texts[i].split(), texts[i - 1].split())]
        assert abs(rows[i].other_likeness - len(bags[0] & bags[1]) / len(bags[0] | bags[1])) < 0.13


def test_token_counts_equal_the_unigram_tokenizer(texts):
    from tokenizers import Tokenizer, models, pre_tokenizers
    pieces = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    lowest = min(pieces.values())
    vocabulary = [("<unk>", 0.0), *pieces.items(), *((f"<0x{i:02X}>", lowest) for i in range(256))]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    samples = [t or "" for t in texts] + [" a  b ", "日本語 😀x", "x\ty\nz"]
    assert token_counts.PieceCounter(pieces).texts(samples).tolist() == [len(tokenizer.encode(t).ids) for t in samples]


def test_article_is_taken_from_the_template(spark):
    page = ('<html><body><header>Site</header><div class="cookie-notice">We use cookies</div><article><h1>Ti&amp;tle {0}</h1>'
            '<p>Some <b>bo</b>ld\n text {0}<br>more</article><div class="comments"><p>Nice!</p></div><footer>end')
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(4)] + [(5, None, None), (6, "http://b.example/", "<p>x")]
    found = {r.page_id: r.text for r in html_extraction.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Ti&tle {i} Some bold text {i} more" for i in range(4)}, 5: "", 6: "x"}


def test_hosts_without_article_elements_keep_all_own_text(spark):
    page = ('<body><div class="top">Home About</div><div class="page"><div class="intro">{0}</div><div class="story"><p>{1}</p>'
            '<table><tr><td>{2}</table><p>{3}</div></div><div class="end">All rights reserved')
    parts = [[words(n, 10 * i + n) for n in (30, 20, 70, 5)] for i in range(4)]
    copy = "<body><div class=page>" + words(50, 1) + "</div><div class=x>Shown {0}"
    rows = [(i, f"http://a.example/{i}", page.format(*p)) for i, p in enumerate(parts)]
    rows += [(4 + i, f"http://copies.example/{i}", copy.format(i)) for i in range(3)]
    found = {r.page_id: r.text for r in html_extraction.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: " ".join(p) for i, p in enumerate(parts)}, **{4 + i: f"{words(50, 1)} Shown {i}" for i in range(3)}}


def test_self_closed_icons_keep_the_text_after_them():
    page = '<article><svg class=i/><p>One</p><svg viewBox="0 > 1" /><p>two</p><svg><path d="M0"/><text>Icon</text></svg><p>three</article>'
    assert html_extraction.main_text(page, "") == "One two three"


def test_labels_that_mention_side_blocks_keep_the_text():
    page = ('<body class="single-post no-sidebar"><div class="content has-sidebar"><article class="post comments-open"><p>Story</article>'
            '<div class="elementor-widget-text-editor">More</div></div><div id="primary-sidebar">Side</div><div class="ad-slot-1">Buy</div>'
            '<div class="box cookie-notice">Cookies</div><ol class="comment-list"><li><article class="comment">Nice</article></ol>')
    assert html_extraction.main_text(page, "") == "Story More"


def test_language_follows_text_and_surroundings(spark):
    samples = spark.createDataFrame([("en", "the cat and the dog with that " * 20), ("de", "der hund und die katze nicht " * 20)], "lang string, text string")
    pages = [(1, "http://x.example/1", "<html lang=de><p>der hund und die katze nicht der hund"), (2, "http://x.example/2", None),
             (3, "http://y.test/3", "<p>the dog and the cat with that cat")]
    found = {r.page_id: r.lang for r in language_id.identify_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), samples).collect()}
    assert found == {1: "de", 2: "de", 3: "en"}


def test_toxicity_is_learnt_and_held_out(spark):
    # Made-up insults mark the toxic rows.
    rows = [(i, words(30, 100 + i) + (" you grumblefoot" if i % 3 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = toxicity.toxicity_scores(docs, labels).collect()
    assert len(found) == 401
    assert all(r.predicted == (r.doc_id % 3 == 0) for r in found if r.held_out)
    assert all(0 < r.score < 1 for r in toxicity.toxicity_scores(docs, labels.where("false")).collect())


def test_toxicity_keeps_the_class_ratio_of_all_labels(spark, monkeypatch):
    # Random words say nothing about the class, so every score is the toxic share.
    monkeypatch.setattr(toxicity, "SAMPLE", 20)
    docs = spark.createDataFrame([(i, words(5, i)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(400)], "doc_id long, toxic int")
    known = [i for i in range(400) if crc32(str(i).encode()) % 4 != 2]
    share = sum(i % 8 == 0 for i in known) / len(known)
    assert all(r.score == pytest.approx(share) for r in toxicity.toxicity_scores(docs, labels).collect())
