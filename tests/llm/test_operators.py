"""Corpus operators against plain, brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from parcelflow.llm import chosen_path, decontamination, line_windows, piece_sampling, quality_rules, sharding, suffix_levels, surrogates, tag_paths, token_counts
from parcelflow.llm.text_arrays import text_blocks

SCHEMA = "doc_id long, text string, n_words string, shard string, kept string"


def _texts() -> dict[int, str | None]:
    """Made-up texts: random words, copies, near copies, shared passages, odd and empty rows."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["ka", "Lo", "mi", "né", "su", "ta"]) for _ in range(rng.randint(1, 4)))
    line = lambda n: " ".join(word() for _ in range(n))
    texts = {i: "\n".join(line(rng.randint(3, 12)) for _ in range(rng.randint(1, 12))) for i in range(60)}
    passage = "\n".join(line(9) for _ in range(4))
    for i in range(60, 75):
        texts[i] = f"{line(5)}\n{passage}\n{line(rng.randint(1, 60))}"
    for i in range(75, 90):
        texts[i] = texts[i - 70]
    for i in range(90, 110):
        words = texts[3 if i < 100 else 4].split(" ")
        words[rng.randrange(len(words))] = word()
        texts[i] = " ".join(words)
    texts |= {200: None, 201: "", 202: " \n\n ", 203: "one", 204: "x" * 3000, 205: "a\n" * 500, 206: "日本語 ▁ é́", 207: line(9000)}
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in TEXTS.items()], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_equal_whole_and_gapless(documents, empty):
    rows = sharding.shard_documents(documents, 8).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in TEXTS.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_documents(empty).count() == 0


@pytest.mark.parametrize("good, bad, drawn", [(3 * 10**9, 5 * 10**9, 12), (7, 10**12, 5), (10**10, 3, 9), (4, 6, 7), (0, 5, 3), (5, 0, 3), (5, 5, 0)])
def test_draws_follow_the_exact_law_at_any_size(good, bad, drawn):
    first, odds = sharding.count_odds(good, bad, drawn)
    exact = [math.comb(good, k) * math.comb(bad, drawn - k) / math.comb(good + bad, drawn) for k in range(first, first + len(odds))]
    assert np.allclose(odds, exact, rtol=1e-9, atol=1e-15) and abs(sum(exact) - 1) < 1e-12


def test_large_draws_have_the_exact_mean_and_spread():
    rng, good, bad, drawn = np.random.default_rng(1), 10**11, 7 * 10**11, 4 * 10**6
    draws = np.array([sharding.draw_without_return(rng, good, bad, drawn) for _ in range(3000)])
    mean, spread = drawn / 8, (drawn * 7 / 64) ** 0.5
    assert abs(draws.mean() - mean) < 4 * spread / 3000**0.5
    assert abs(draws.std() / spread - 1) < 0.06


def test_communication_matrix_has_exact_sums_and_means():
    draws = np.array([sharding.communication_matrix([10, 0, 25, 6], 4, seed) for seed in range(400)])
    assert (draws.sum(axis=2) == [10, 0, 25, 6]).all()
    assert (draws.sum(axis=1) == [11, 10, 10, 10]).all()
    assert abs(draws[:, 2, 0].mean() - 25 * 11 / 41) < 0.4


TOKENIZERS = os.environ.get("TOKENIZER_DIR")


@pytest.mark.skipif(not TOKENIZERS, reason="needs vocabulary files")
def test_token_counts_equal_whole_encoding(documents, empty):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    tokenizer = token_counts.load_tokenizer(open(path, encoding="utf-8").read())
    whole = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in TEXTS.items()}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents, path).collect()} == whole
    assert token_counts.count_tokens(empty, path).count() == 0
    rng = random.Random(3)
    for _ in range(100):
        text = "".join(rng.choice([" ", "a", "É", "x1", "\n", "<|endoftext|>", "日", "́", "'s", "foo-bar"]) for _ in range(200))
        assert token_counts.count_by_chunks(tokenizer, text, 20, 4) == len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.skipif(not TOKENIZERS, reason="needs vocabulary files")
def test_sampled_pieces_decode_and_repeat(documents, empty):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    rows = {r.doc_id: r for r in piece_sampling.sample_pieces(documents, path).collect()}
    table = piece_sampling.load_pieces(open(path, "rb").read())
    assert all(r.restored and table.decode(r.pieces) == (TEXTS[i] or "") for i, r in rows.items())
    again = {r.doc_id: r.pieces for r in piece_sampling.sample_pieces(documents.repartition(2), path).collect()}
    assert again == {i: r.pieces for i, r in rows.items()}
    assert piece_sampling.sample_pieces(empty, path).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="needs vocabulary files")
def test_pieces_cross_spaces_and_long_runs():
    table = piece_sampling.load_pieces(open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb").read())
    texts = ["        x = 1"] * 200 + ["a" * 63 + "the" + "b" * 20] * 400
    block = next(text_blocks(pa.array(texts)))
    pieces, counts = piece_sampling.sample_block(table, block, np.arange(len(texts), dtype=np.uint64), 0)
    rows = [[table.raw[p] for p in x] for x in np.split(pieces, np.cumsum(counts)[:-1])]
    assert [b"".join(x).decode() for x in rows] == texts
    assert any(p.startswith(b"  ") for x in rows[:200] for p in x)
    ends = [set(np.cumsum([len(p) for p in x]).tolist()) for x in rows[200:]]
    assert any(64 not in x for x in ends)


@pytest.mark.skipif(not TOKENIZERS, reason="needs vocabulary files")
def test_sampling_a_large_batch_takes_little_memory():
    table = piece_sampling.load_pieces(open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb").read())
    rng = random.Random(5)
    texts = [" ".join(f"{rng.choice(['late', 'river', 'Kom'])}{rng.randrange(10**6)}" for _ in range(100)) for _ in range(2000)]  # made-up words
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array(texts), pa.array(range(2000))], ["doc_id", "text", "key"])
    tracemalloc.start()
    rows = sum(part.num_rows for part in piece_sampling.draw_pieces(iter([batch]), table, 0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 2000 and peak < 200e6


def _near(texts):
    """Links and classes of a brute-force comparison of all pairs."""
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    links = {i: [j for j in sets if j != i and sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])] for i in sets}
    classes = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            if (j := todo.pop()) not in classes:
                classes[j] = i
                todo += links[j]
    return {i: (classes[i], len(links[i])) for i in sets}


@pytest.mark.parametrize("bucket, part", [(256, 512), (4, 3)])
def test_near_duplicates_equal_all_pairs(documents, empty, monkeypatch, bucket, part):
    monkeypatch.setattr(chosen_path, "SMALL_BUCKET", bucket)
    monkeypatch.setattr(chosen_path, "PART_DOCUMENTS", part)
    expected = _near(TEXTS)
    assert {r.doc_id: (r.class_id, r.n_links) for r in chosen_path.link_near_duplicates(documents).collect()} == expected
    kept = chosen_path.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {c for c, _ in expected.values()}
    assert chosen_path.link_near_duplicates(empty).count() == 0


def test_repeated_passages_equal_all_strings(documents, empty):
    seen, expected = set(), {}
    for i in sorted(TEXTS):
        raw = (TEXTS[i] or "").encode()
        strings = [raw[a : a + 50] for a in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for a, s in enumerate(strings):
            if s in seen:
                gone[a : a + 50] = b"\1" * 50
        seen |= set(strings)
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        expected[i] = (len(raw), sum(gone), len(re.findall(rb"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in suffix_levels.passage_report(documents).collect()} == expected
    assert suffix_levels.passage_report(empty).count() == 0


def test_crowded_passages_are_sent_once():
    # Made up: long runs of one and of three characters, and one passage in 500 documents.
    passage = "".join(random.Random(5).choice("abcdefgh ") for _ in range(300))
    texts = ["x" * 300_000, "y" + "abc" * 50_000, *[f"{i}{passage}{i}" for i in range(500)], "x" * 200_000]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    rows = pa.Table.from_batches(suffix_levels._deal_segments(1)([batch])).to_pandas()
    # What is left is the surroundings of the passage, which differ in each document.
    assert sum(x[1] for x in rows["sizes"]) < 120 * len(texts)
    found = suffix_levels._match_bucket(rows)
    gone = {i: np.zeros(len(t), bool) for i, t in enumerate(texts)}
    for i, start, end in found.itertuples(index=False):
        gone[i][start:end] = True
    counts = [int(gone[i].sum()) for i in range(len(texts))]
    assert counts[:3] == [0, 0, 0] and counts[-1] == 200_000
    assert all(300 <= n <= 306 for n in counts[3:-1])  # some numbers share digits


def test_suffix_levels_merge_geometrically():
    index, first = suffix_levels.SuffixLevels(), {}
    rng = np.random.default_rng(1)
    for _ in range(64):
        suffixes, docs = rng.integers(0, 3000, 100).astype(np.uint64), rng.integers(0, 1000, 100)
        index.add(suffixes, docs)
        for s, d in zip(suffixes.tolist(), docs.tolist(), strict=True):
            first[s] = min(d, first.get(s, d))
    assert len(index.levels) <= 8
    keys = np.array(list(first), np.uint64)
    assert index.first_holder(keys).tolist() == list(first.values())


def test_benchmark_words_equal_every_window(spark, documents, empty):
    long = re.findall(r"[^\W_]+", TEXTS[60])
    items = [(1, " ".join(long[5:25])), (2, "!!"), (3, None), (4, "One"), (5, " ".join(long[3:16])), (5, " ".join(long[3:16])), (10, "日本語")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for i, t in items:
        w = words(t)
        for a in range(max(len(w) - 9, min(len(w), 1))):
            windows[tuple(w[a : a + 10])].add(str(i))
    expected = {}
    for i, t in TEXTS.items():
        w, hit, found = words(t), set(), set()
        for n in {len(k) for k in windows}:
            for a in range(len(w) - n + 1):
                if (k := tuple(w[a : a + n])) in windows:
                    hit |= set(range(a, a + n))
                    found |= windows[k]
        expected[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    assert any(v[4] for v in expected.values())
    assert {r[0]: tuple(r[1:]) for r in decontamination.contamination_report(documents, benchmark).collect()} == expected
    kept = decontamination.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, v in expected.items() if not v[4]}
    assert decontamination.contamination_report(empty, benchmark).count() == 0
    assert decontamination.drop_contaminated(documents, benchmark.limit(0)).count() == len(TEXTS)


def test_benchmark_words_keep_letters_beyond_a_to_z(spark):
    documents = spark.createDataFrame([(1, "πριν Ο.Σ. ΕΝΑ ΔΥΟ μετά"), (2, "ο.σ. ενα δυο")], "doc_id long, text string")
    found = decontamination.contamination_report(documents, spark.createDataFrame([(7, "Ο.Σ. ΕΝΑ ΔΥΟ")], "item_id long, text string"))
    assert {r.doc_id: (r.n_hit, r.contaminated) for r in found.collect()} == {1: (4, True), 2: (0, False)}


def test_repeated_lines_equal_a_plain_pass(documents, empty):
    seen, expected = set(), {}
    for i in sorted(TEXTS):
        lines = (TEXTS[i] or "").split("\n")
        filled, gone = [k for k, x in enumerate(lines) if x.strip(" ")], set()
        for a in range(max(len(filled) - 2, min(len(filled), 1))):
            window = tuple(lines[k] for k in filled[a : a + 3])
            if window in seen:
                gone |= set(range(filled[a], filled[a : a + 3][-1] + 1))
            seen.add(window)
        expected[i] = None if TEXTS[i] is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    assert {r.doc_id: r.text for r in line_windows.drop_repeated_lines(documents).collect()} == expected
    assert line_windows.drop_repeated_lines(empty).count() == 0


def _plain_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = Counter(zip(words, words[1:], words[2:], strict=False))
    again = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = Counter(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(again)


def test_quality_metrics_equal_plain_counts(spark, documents, empty):
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    model = quality_rules.fit_likeness(documents, labels)
    rows = quality_rules.judge_texts(documents, model).collect()
    assert {r[0]: tuple(r[1:6]) for r in rows} == {i: _plain_metrics(t or "") for i, t in TEXTS.items()}
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in rows)
    assert quality_rules.judge_texts(empty, quality_rules.fit_likeness(empty, labels.limit(0))).count() == 0


def test_quality_verdict_on_held_out_rows(spark, sf):
    documents, labels = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_rules.fit_likeness(documents, labels.where("doc_id % 2 = 0"))
    held_out = quality_rules.judge_texts(documents, model).where("not base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    right = sum(r.kept == (r.quality == 1) for r in held_out)
    assert right >= 0.97 * len(held_out) > 0


# All personal data below is invented.
PRIVATE = {
    1: "Call Mr. Ivan Petrov or Mrs Anna Petrova at +1 (017) 555-7713, +1 017 555 7713; mail Jane.Doe@Corp.com or jane.doe@corp.com.",
    2: "Card 4111 1111 1111 1111, 4111111111111111, host 10.2.3.4, number 123-45-6789, key 9b8457435718dcc700c184a7e303cdc64c6a8f7f",
    3: None, 4: "", 5: "Version 1.2.3 of 2024-05-06 costs 1,000.", 6: "Госпожа Анна Петрова",
}


def test_surrogates_keep_kind_and_references(spark):
    documents = spark.createDataFrame(list(PRIVATE.items()), "doc_id long, text string")
    texts = {r.doc_id: r.text for r in surrogates.replace_personal_data(documents, "k").collect()}
    assert texts[3] is None and texts[4] == "" and texts[5] == PRIVATE[5]
    one = re.fullmatch(r"Call Mr\. (\w+ \w+v) or Mrs (\w+ \w+a) at \+1 \((\d{3})\) (\d{3})-(\d{4}), \+1 (\d{3}) (\d{3}) (\d{4}); mail (\S+\.example) or (\S+\.example)\.", texts[1])
    assert one and one.group(3, 4, 5) == one.group(6, 7, 8) and one[9].lower() == one[10]
    two = re.fullmatch(r"Card (\d{4} \d{4} \d{4} \d{4}), (\d{16}), host (\d+\.\d+\.\d+\.\d+), number \d{3}-\d\d-\d{4}, key [0-9a-f]{40}", texts[2])
    assert two and two[1].replace(" ", "") == two[2]
    assert re.fullmatch(r"Госпожа [а-яА-Я]+ [а-яА-Я]+а", texts[6])
    for value in ("Petrov", "555", "Jane", "4111", "10.2.3.4", "123-45", "9b8457", "Анна"):
        assert not any(value in (t or "") for t in texts.values())


def test_surrogates_stay_distinct_in_a_narrow_space(spark):
    # 40 invented three-letter names leave few free surrogates of their make-up.
    names = [a + b + "n" for a in "BDFGHJKL" for b in "aeiou"]
    values = spark.createDataFrame([("name", n.lower()) for n in names], "kind string, normal string")
    rows = surrogates.surrogate_table(values, "k").collect()
    drawn = {r.surrogate for r in rows}
    assert len(rows) == len(drawn) == len(names) and drawn.isdisjoint(n.lower() for n in names)


def test_surrogates_follow_a_name_through_its_document(spark):
    # Invented people.
    texts = {
        1: "Mr John Smith came. Later Smith left, and Mr Smith's wife called SMITH; John-Smith stays. Dr. O'Brien met Prof. Weber.",
        2: "Dear Tom,\nmy name is Zoë Miller. Yours, Zoë", 3: "Yesterday Mary Jones sang. Jones smiled.", 4: "Smith and Jones, Dear Sir, are trades here.",
    }
    rows = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "k").collect()}
    one = re.fullmatch(r"Mr (\w+) (\w+) came\. Later (\w+) left, and Mr (\w+)'s wife called (\w+); (\w+)-(\w+) stays\. Dr\. (\w'\w+) met Prof\. (\w+)\.", rows[1])
    assert one and one[2] == one[3] == one[4] == one[7] != "Smith" and one[5] == one[2].upper() and one[1] == one[6] != "John"
    assert one[8] != "O'Brien" and one[9] != "Weber"
    two = re.fullmatch(r"Dear (\w+),\nmy name is (\w+) (\w+)\. Yours, (\w+)", rows[2])
    assert two and two[1] != "Tom" and two[2] == two[4] not in ("Zoë", "Zoe") and two[3] != "Miller"
    three = re.fullmatch(r"Yesterday (\w+) (\w+) sang\. (\w+) smiled\.", rows[3])
    assert three and three[2] == three[3] != "Jones" and three[1] != "Mary"
    assert rows[4] == texts[4]


def test_surrogates_are_found_where_few_or_none_are_free(spark):
    # Invented: two-letter names, letters of other alphabets, and numbers that differ in their country code alone.
    names = ["an", "in", "on", "en", "un", "šu", "արամ", "ա"]
    phones = ["+15550100", "+75550100"]
    values = spark.createDataFrame([("name", n) for n in names] + [("phone", p) for p in phones], "kind string, normal string")
    rows = surrogates.surrogate_table(values, "k").collect()
    drawn = {(r.kind, r.surrogate) for r in rows}
    assert len(rows) == len(drawn) == len(names) + len(phones)
    assert drawn.isdisjoint([("name", n) for n in names] + [("phone", p) for p in phones])
    assert all(r.surrogate[:2] == r.normal[:2] for r in rows if r.kind == "phone")
    assert all(re.fullmatch("[ՠ-ֈ]+", r.surrogate) for r in rows if r.normal == "արամ")


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("<nav><a href=/>Home</a></nav>", ""),
        ("<html><body><header>Site</header><article><h1>T</h1><p><b>One,\n two.<br><p>A &amp; B</article><footer>F, g.</footer>", "T\n\nOne, two.\n\nA & B"),
        ('<body><div id="top-menu">x, y</div><div class="post"><h2>T</h2><p>One, two.<p>See <a href=x>this</a>.</div><div class="comments"><p>Nice, long, kind words.</div>', "T\n\nOne, two.\n\nSee this."),
        ('<article><header class="entry-header"><h1 class="header">T</h1></header><p>One, two.</article><div class="header">Site</div>', "T\n\nOne, two."),
        ("<html><head><title>Tab</title><meta charset=utf-8><body><p>One, two.", "One, two."),
        ("<head><title>Tab</title><style>p{}</style><p>One, two.", "One, two."),
        ("<head><title>Tab</title>One, two.", "One, two."),
        ('<article><script>var t="</p>";</script><p>x</p></article><div class="ad">Buy, buy, buy now.</div>', "x"),
    ],
)
def test_main_text(html, text):
    assert tag_paths.main_text(html) == text


# Made-up sentences for the pages below.
LONG = "The river rose in the night, and by morning, when the bells rang, the lower town stood under water; nobody had expected it. "


@pytest.mark.parametrize("card", ["article", "div"])
def test_main_text_without_teaser_cards(card):
    cards = "".join(f'<{card} class="card"><h3>Story {i}</h3><p>Read more, now.</p></{card}>' for i in range(6))
    page = f'<body><div class="wrap"><div class="text"><h1>Flood</h1><p>{LONG * 2}</p><p>Why?</p><p>{LONG * 3}</p></div>{cards}</div>'
    assert tag_paths.main_text(page) == "\n\n".join(["Flood", (LONG * 2).strip(), "Why?", (LONG * 3).strip()])


def test_main_text_of_several_articles():
    page = f'<body><article class="one"><h2>A</h2><p>{LONG * 3}</p></article><article class="two"><h2>B</h2><p>{LONG * 2}</p><ul><li>x</ul></article>'
    assert tag_paths.main_text(page) == "\n\n".join(["A", (LONG * 3).strip(), "B", (LONG * 2).strip(), "x"])


@pytest.mark.parametrize("inner", ["div", "article"])
@pytest.mark.parametrize("wrapper", ['div class="with-sidebar"', 'div class="no-sidebar wide"', 'div class="has-header"', "form", 'div class="page-header-area"'])
def test_main_text_inside_misleading_wrappers(wrapper, inner):
    page = f'<body><{wrapper}><nav><a>Home</a></nav><{inner}><h1>Flood</h1><p>{LONG * 2}</p><p>{LONG * 3}</p></{inner}><div class="sidebar"><p>{LONG}</p></div></{wrapper.split()[0]}><div id="comments"><p>{LONG * 9}</p></div>'
    assert tag_paths.main_text(page) == "\n\n".join(["Flood", (LONG * 2).strip(), (LONG * 3).strip()])


def test_deep_nesting_takes_linear_time():
    started = time.process_time()
    tag_paths.main_text("<body>" + f"<div class=a><p>{LONG}</i></section>" * 8000)
    assert time.process_time() - started < 3


def test_page_rows(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, "<p>é 😀</p>")], "page_id long, url string, html string")
    assert [tuple(r) for r in tag_paths.extract_main_text(pages).orderBy("page_id").collect()] == [(1, "u", "", 0), (2, None, "é 😀", 3)]


def test_embedding_shares_coordinates_like_sets():
    left, right = np.arange(1000, dtype=np.uint64) * np.uint64(2654435761), np.arange(100, 1100, dtype=np.uint64) * np.uint64(2654435761)
    from parcelflow.llm.text_arrays import mix

    shared = [(chosen_path.embed(mix(left + np.uint64(k << 40))) == chosen_path.embed(mix(right + np.uint64(k << 40)))).mean() for k in range(60)]
    assert abs(np.mean(shared) - 900 / 1100) < 0.03
