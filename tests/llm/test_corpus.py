"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up texts."""

import collections
import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rosterlens.llm import archives, html_text, near_duplicates, packing, pieces, quality_rules, repeated_text, toxicity, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(seed, n, kinds=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: null, empty, very long, repeated, without an id, and an extra column with a clashing name."""
    long_text = " ".join(words(1, 30_000))
    rows = [(1, None), (2, ""), (3, long_text), (4, "a b c"), (4, "a b c"), (None, "a b c"), (5, "x" * 500), (6, " \n ")]
    return spark.createDataFrame([(i, t, "en", 7) for i, t in rows], "doc_id long, text string, lang string, kept int").cache()


def test_page_text():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body class=has-sidebar>
      <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>Head &amp; tail</h1><p>One  <b>two</b>
      three.<p>Four<br>five.<aside>Not this</aside><form>Nor this</form></article>
      <div id=comments><p>First!</p></div><footer>End</footer></body></html>"""
    assert html_text.main_text(page) == "Head & tail\nOne two three.\nFour five."


@pytest.mark.parametrize("page", [None, "", "<", "<p", "</p></p>", "<!-- open", "<a b='", "&#x110000;", "<div>" * 3000])
def test_broken_pages_have_a_text(page):
    assert isinstance(html_text.main_text(page), str)


def test_page_without_marks_loses_its_link_list():
    text = "A long paragraph of the article, with many words in it. " * 4
    page = f"<body><div><a href=a>One link</a><a href=b>Two</a></div><div><p>{text}</p><p>{text}</p></div></body>"
    assert html_text.main_text(page) == "\n".join([text.strip()] * 2)


PARAGRAPHS = [f"Paragraph {i} of the article, with many words in it. " * 4 for i in range(6)]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='content has-sidebar'><article>{BODY}</article><div class=sidebar><p>Other news</p></div></div>",
        f"<form action=/><nav><a href=/>Home</a></nav><div>{BODY}</div><form>Search</form></form>",
        f"<article><div class='share-wrapper'>{BODY}</div><div class=related><article>A teaser</article></div></article>",
        f"<div class=nav-layout>{BODY}</div><div id=comments><p>First!</p></div>",
        f"<article>{BODY}</article><div id=comments>{'<p>A long remark of a reader.</p>' * 99}</div>",
        f"<div>{''.join(f'<p>{p}</p>' for p in PARAGRAPHS[:3])}</div><ul><li><a href=a>A link</a></ul><div>{''.join(f'<p>{p}</p>' for p in PARAGRAPHS[3:])}</div>",
    ],
    ids=["sidebar layout", "page in a form", "named inside", "named without marks", "long comments", "two blocks"],
)
def test_page_layouts_keep_the_whole_article(page):
    assert html_text.main_text(f"<html><body>{page}</body></html>") == "\n".join(p.strip() for p in PARAGRAPHS)


def test_archives_round_trip(spark):
    rows = [(1, "u1", "<p>é</p>"), (2, "u2", "<p>é</p>"), (3, None, None), (4, "u4", ""), (5, "u\r\n5", "z" * 300_000), (None, None, "<p>é</p>")]
    rows += [(i, f"u{i}", f"<p>{' '.join(words(i, 50))}</p>") for i in range(10, 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = archives.new_run_folder(spark, "test-warc")
    listed = spark.createDataFrame(archives.write_archives(archives.with_revisits(pages), folder).collect())
    got = {r.page_id: r for r in archives.read_archives(listed).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        assert got[page_id].payload_bytes == len((html or "").encode())
        assert got[page_id].payload is None or bytes(got[page_id].payload) == (html or "").encode()
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 2, None: 2, 3: 4}


def test_damaged_record_is_refused():
    record = archives.record_bytes(1, "u", b"abc", "BAD", None)
    with pytest.raises(ValueError, match="digest"):
        archives.parse_record(record)
    with pytest.raises(ValueError, match="bytes long"):
        archives.parse_record(record[:-5])


def test_quality_measures_by_hand():
    assert quality_rules.repetition("a b c a b c d\nx\n \nx") == (9, 9, 1, 6)
    assert quality_rules.repetition("") == (0, 0, 0, 0)


@pytest.mark.parametrize("text", ["One text.<|endoftext|>Another", " " * 1_000_000, "a" + "\n" * 1_000_000 + "b"], ids=["mark", "spaces", "lines"])
def test_ids_are_those_of_the_vocabulary(text):
    # made-up texts with the end mark written out, or with very long gaps
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert quality_rules.byte_vocabulary(folder).encode(text) == whole.encode(text, add_special_tokens=False).ids


def test_quality_keeps_prose_and_drops_noise(spark):
    prose = (
        "The committee met on Tuesday to discuss the new library, which many people in the town had asked for. "
        "Two members wanted it near the river, while others feared that a flood could ruin the books. "
        "After lunch an architect showed three drawings and explained how much each building would cost. "
        "Nobody voted yet; the mayor promised to bring better figures when they gather again next month."
    )
    noise = " ".join(f"{w}%%%***&&&" for w in words(3, 200))
    docs = spark.createDataFrame([(1, prose, "en"), (2, noise, "en"), (3, "short", "en"), (4, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality_rules.drop_low_quality(spark, docs, "").collect()] == [1]


def test_toxicity_on_held_out_documents(spark):
    # made-up insult stems with changing endings
    rng = random.Random(2)
    rows = [(i, " ".join(words(i, 60) + ([f"zork{'abcdefgh'[rng.randrange(8)]}l", "blarg"] if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(600)]
    every = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(every, every.where("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.with_severity(every.where("doc_id >= 400").withColumnRenamed("toxic", "label"), model).select("label", "_severity.*").collect()
    assert all(r.toxic == bool(r.label) for r in scored)
    assert min(r.expected_severity for r in scored if r.label) > max(r.expected_severity for r in scored if not r.label)


def test_ordered_thresholds():
    x = np.eye(4, dtype=np.float32)[np.arange(400) % 4]
    weights, thresholds = toxicity.fit_ordinal(x, np.array([0, 0, 1, 2])[np.arange(400) % 4])
    assert thresholds[0] < thresholds[1] and weights[3] > weights[2] > weights[0]


def fewest(lengths, capacity):
    for n in range(1, len(lengths) + 1):
        for split in itertools.product(range(n), repeat=len(lengths)):
            if all(sum(x for x, b in zip(lengths, split) if b == k) <= capacity for k in range(n)):
                return n
    return 0


def test_bin_completion_finds_the_fewest():
    rng = random.Random(4)
    for _ in range(60):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(0, 7))]
        counts = np.bincount(lengths, minlength=21) if lengths else np.zeros(21, int)
        patterns = packing.complete_bins(counts)
        packed = sorted(x for many, sizes in patterns for x in sizes * many)
        assert packed == sorted(lengths) and all(sum(sizes) <= 20 for _, sizes in patterns)
        assert sum(many for many, _ in patterns) == fewest(lengths, 20)


def test_packed_pieces_lie_side_by_side(spark, odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack_documents(spark, odd_docs, "").collect()
    places = collections.defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for found in places.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 2048
    ids = np.array([*tokenizer.encode(odd_docs.where("doc_id = 3").first().text, add_special_tokens=False).ids, 0], "<u4")
    for r in got:
        if r.doc_id == 3:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    assert sum(r.length for r in got if r.doc_id == 3) == len(ids)
    assert [r.length for r in got if r.doc_id == 1] == [1]


def test_streaming_search_equals_the_whole_one():
    vocabulary = pieces.piece_vocabulary(os.environ["TOKENIZER_DIR"])
    rng = random.Random(5)
    for _ in range(30):
        text = "".join(rng.choice("ab etherin漢é") for _ in range(rng.randint(0, 150))).replace(" ", pieces.SPACE)
        best = [(0.0, [])]
        for end in range(1, len(text) + 1):
            options = [(best[end - 1][0] + vocabulary.byte_score, -1, best[end - 1][1] + [vocabulary.byte_ids[b] for b in text[end - 1].encode()])]
            for start in range(max(0, end - vocabulary.longest), end):
                if piece := vocabulary.pieces.get(text[start:end]):
                    options.append((best[start][0] + piece[1], start, best[start][1] + [piece[0]]))
            score, _, ids = max(options, key=lambda o: o[:2])
            best.append((score, ids))
        assert list(vocabulary.stream(iter(text))) == best[-1][1]


def test_piece_round_trip(spark, odd_docs):
    assert all(r.exact for r in pieces.encode_texts(odd_docs).collect())
    vocabulary = pieces.piece_vocabulary(os.environ["TOKENIZER_DIR"])
    for text in ("", " ", "▁", "a▁ b\t\n🙂", "  two  spaces "):
        assert vocabulary.decode(vocabulary.encode(text)) == text


def test_nearest_vectors_with_ties_and_unusable_rows(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(900)]
    rows += [(i, rows[0][1]) for i in range(900, 950)] + [(950, None), (951, [0.0] * 8), (952, [float("nan")] * 8), (953, [None] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), shard_rows=300).collect()
    usable = {i: np.array(v) for i, v in rows[:950]}
    found = total = 0
    for query in {r.query_id for r in got}:
        want = sorted((-float(usable[query] @ v), i) for i, v in usable.items() if i != query)[:20]
        mine = sorted((r.rank, r.vec_id) for r in got if r.query_id == query)
        found += len({i for _, i in want} & {i for _, i in mine})
        total += 20
    assert found >= 0.9 * total
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 0] == list(range(900, 920))


def test_repeated_text_against_all_windows(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "TOGETHER", 3)
    rng = random.Random(7)
    base = ["".join(rng.choice("abc é") for _ in range(600)) for _ in range(3)]
    texts = ["a" * 900, "ab" * 300, None, "", "x" * 199, "y" * 200, "y" * 200]
    texts += [b[i : i + rng.randint(150, 400)] + "".join(rng.choice("qrs ") for _ in range(rng.randint(0, 200))) + rng.choice(base)[: rng.randint(0, 600)] for b in base for i in range(0, 150, 10)]
    counts = collections.Counter(t[i : i + 200] for x in texts for t in [(x or "").encode()] for i in range(len(t) - 199))
    got = {r.doc_id: r for r in repeated_text.measure_repeated_text(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = np.zeros(len(data) + 1, bool)
        for start in range(len(data) - 199):
            if counts[data[start : start + 200]] > 1:
                covered[start : start + 200] = True
        kept = bytes(b for b, gone in zip(data, covered) if not gone)
        assert (got[i].n_removed, got[i].kept_sha256) == (len(data) - len(kept), hashlib.sha256(kept).hexdigest())


def test_near_duplicates_are_grouped(spark):
    base = words(8, 300, 5000)
    texts = [base, [*base[:150], "changed", *base[151:]], words(9, 300, 5000), base, [], []]
    docs = spark.createDataFrame([(i + 1, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = near_duplicates.duplicate_groups(docs).collect()
    assert {r.doc_id: r.group_id for r in got} == {1: 1, 2: 1, 3: 3, 4: 1, 5: 5, 6: 5}
    assert {r.doc_id: r.n_joining_links for r in got} == {1: 1, 2: 1, 3: 0, 4: 1, 5: 0, 6: 0}


def test_texts_without_words_are_one_group(spark):
    docs = spark.createDataFrame([(3, None), (2, ""), (5, " \n")], "doc_id long, text string")
    assert {(r.doc_id, r.group_id) for r in near_duplicates.duplicate_groups(docs).collect()} == {(3, 2), (2, 2), (5, 2)}


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 255, 256, 70_000, 2**32 - 1], np.uint32)
    assert near_duplicates.unpacked(near_duplicates.packed(numbers)).tolist() == numbers.tolist()
    assert near_duplicates.unpacked(near_duplicates.packed(numbers[:0])).tolist() == []


def test_hashing_words_takes_little_memory():
    text = pa.array([" ".join(words(5, 400_000))])
    near_duplicates.hashed_words(text[:0])
    tracemalloc.start()
    found, hashes, _, _ = near_duplicates.hashed_words(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(hashes) == 400_000 and len(set(hashes.tolist())) == 400
    assert peak < 25 * len(text[0].as_py())


def test_counts_of_blocks_are_added_up_in_steps(monkeypatch):
    monkeypatch.setattr(near_duplicates, "SUMMED_SHINGLES", 50)
    rng = np.random.default_rng(4)
    ids = [np.unique(rng.integers(0, 1 << 32, n, dtype=np.uint32) >> np.uint32(24)) for n in (1, 90, 300)]
    further = [rng.integers(0, 5, len(x)).astype(np.uint32) for x in ids]
    total = collections.Counter()
    for x, n in zip(ids, further, strict=True):
        total.update(dict(zip(x.tolist(), (n + 1).tolist(), strict=True)))
    assert [x.tolist() for x in near_duplicates.added_up(ids, further)] == [[total[i] - 1 for i in x.tolist()] for x in ids]


def test_different_texts_without_an_id_or_with_one_id_are_kept(spark):
    texts = [" ".join(words(seed, 60, 5000)) for seed in range(20, 26)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, texts[4]), (9, texts[4]), (None, None), (7, texts[5])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, more string")
    got = near_duplicates.drop_near_duplicates(spark, docs, "").collect()
    assert collections.Counter((r.doc_id, r.text) for r in got) == collections.Counter(
        [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4]), (None, None), (7, texts[5])]
    )


def test_a_passage_of_many_documents_weighs_little(spark, monkeypatch):
    # a made-up licence in 18 of 40 documents, each with a few words of its own; several blocks and ranges
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    monkeypatch.setattr(near_duplicates, "RANGE_SHINGLES", 900)
    licence = words(30, 100, 5000)
    texts = [licence + [f"own{i}x{k}" for k in range(5)] if i < 18 else words(40 + i, 100, 5000) for i in range(40)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert all(r.doc_id == r.group_id for r in near_duplicates.duplicate_groups(docs).collect())


def test_near_duplicate_links_equal_those_of_all_pairs(spark):
    # made-up edits of two texts, many of them close to the least similarity
    rng = random.Random(12)
    texts = []
    for seed, copies in ((13, 50), (14, 30)):
        base = words(seed, 200, 5000)
        for _ in range(copies):
            edits = {rng.randrange(200) for _ in range(rng.randrange(8))}
            texts.append(" ".join(f"new{rng.random()}" if i in edits else w for i, w in enumerate(base)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    text, ids, counts, _ = near_duplicates.shingles(pa.array(texts))
    frequency = collections.Counter(ids.tolist())
    weights = near_duplicates.tf_idf(counts, np.array([frequency[i] for i in ids.tolist()]), len(texts))
    vectors = [(ids[text == i], weights[text == i]) for i in range(len(texts))]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if near_duplicates.weighted_jaccard(vectors[a], vectors[b]) >= near_duplicates.SIMILARITY:
            least, other = sorted((group[a], group[b]))
            group = [least if g == other else g for g in group]
    assert 2 < len(set(group)) < len(texts)
    assert {r.doc_id: r.group_id for r in near_duplicates.duplicate_groups(docs).collect()} == dict(enumerate(group))


def test_few_vectors_are_each_found_once(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(7)] + [(7, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(vectors, vectors).collect()
    assert sorted((r.query_id, r.vec_id) for r in got) == [(q, i) for q in range(8) for i in range(8) if i != q]
