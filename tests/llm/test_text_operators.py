"""The training-data operators on small rows, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from quarry.llm import bpe, classlm, contamination, language, lines, neardup, pages, quality, repeats, tokencount
from quarry.llm.components import components

SCHEMA = "doc_id bigint, text string, lang string, score string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def prose(rnd, n, words="alpha beta gamma delta omega river stone cloud ember frost".split()):
    return " ".join(rnd.choice(words) + str(rnd.randint(0, 9)) * (rnd.random() < 0.3) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    shared = prose(rnd, 60)
    found = [prose(rnd, rnd.randint(1, 120)) for _ in range(30)]
    found += [found[0], found[1] + " more", prose(rnd, 20) + "\n" + shared, shared + "  " + prose(rnd, 9), "same " * 80]
    return [*found, None, "", " \n\t ", "x", "ÀÉ ß 日本 \U0001f600", found[2].upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows included: null, empty and wordless texts, a null id, a repeated row, a clashing column."""
    rows = [(i, t, "en", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "null id", None, None), rows[3]], SCHEMA).repartition(3)


def operators(spark):
    """Each operator as a function from documents to a result with a row for each document."""
    benchmark = spark.createDataFrame([(1, "what is the sum of 3 and 4")], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    return {
        "language": lambda d: language.predict(d, language.learn(d)),
        "near duplicates": neardup.near_duplicates,
        "repeats": repeats.remove_repeats,
        "contamination": lambda d: contamination.find_contamination(d, benchmark),
        "rules": lambda d: lines.judge(d, lines.train(d, labels)),
        "quality": lambda d: quality.with_scores(quality.with_stats(d), None),
        "class model": lambda d: classlm.score_texts(d.selectExpr("doc_id", "text", "doc_id % 3 = 0 held_out")),
    }


@pytest.mark.parametrize("name", ["language", "near duplicates", "repeats", "contamination", "rules", "quality", "class model"])
def test_odd_rows_and_empty_tables(spark, docs, name):
    operator = operators(spark)[name]
    assert operator(docs).count() == docs.count()
    assert operator(docs.limit(0)).count() == 0


def words(text):
    return (text or "").split()


def test_repeats_equal_a_count_of_all_windows(spark, texts):
    size = 7
    seen = Counter(tuple(w[i : i + size]) for w in map(words, texts) for i in range(len(w) - size + 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, window=size).collect()}
    for i, text in enumerate(texts):
        w = words(text)
        gone = {j for s in range(len(w) - size + 1) if seen[tuple(w[s : s + size])] > 1 for j in range(s, s + size)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert words(got[i].text) == [x for j, x in enumerate(w) if j not in gone]
        assert gone or got[i].text == text


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, texts, size):
    sets = []
    for text in texts:
        w = words(text.translate({c: c + 32 for c in range(65, 91)}) if text else text)
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs, size=size).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}
    kept = {r.doc_id for r in neardup.drop_near_duplicates(docs, size=size).collect()}
    assert kept == {i for i in range(len(texts)) if group[i] == i}


def test_a_group_larger_than_an_arena(spark, monkeypatch):
    monkeypatch.setattr(neardup, "ARENA", 8)
    rnd = random.Random(1)
    base = [f"w{i}" for i in range(80)]
    rows = []
    for i in range(40):
        own = list(base)
        own[rnd.randrange(80)] = f"x{i}"
        rows.append((i, " ".join(own)))
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), size=2).collect()
    assert {r.component_id for r in got} == {0}


def test_arenas_of_a_large_group_grow_with_its_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(neardup, "ARENA", 8)
    plain, log = neardup.linked, tmp_path / "arenas"

    def noted(sets, signatures, similarity):
        with log.open("a") as file:
            file.write(f"{len(sets)}\n")
        return plain(sets, signatures, similarity)

    monkeypatch.setattr(neardup, "linked", noted)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*base[: i % 120], f"x{i}", *base[i % 120 + 1 :]])) for i in range(400)]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), size=2).collect()
    assert {r.component_id for r in got} == {0}
    sizes = [int(x) for x in log.read_text().splitlines()]
    # All pairs of 400 sets in blocks of 8 would bring 20,000 sets into arenas.
    assert max(sizes) < 40 and sum(sizes) < 10_000


def test_groups_in_one_bucket_stay_apart_or_meet(spark, monkeypatch):
    monkeypatch.setattr(neardup, "ARENA", 4)
    base = [f"w{i}" for i in range(100)]
    # Neighbours differ in 8 of 100 words and are linked; texts further apart are not.
    rows = [(i, " ".join([f"x{j}" if j < 4 * i else w for j, w in enumerate(base)])) for i in range(12)]
    rows += [(100 + i, " ".join([*(f"y{i}-{j}" for j in range(14)), *base[14:]])) for i in range(12)]
    sets = {i: {tuple(t.split()[j : j + 2]) for j in range(99)} for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), size=2).collect()
    assert {r.doc_id: r.component_id for r in got} == group and len(set(group.values())) > 1


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(51)} | {(100, 100), (101, 100)}


def test_bpe_equals_the_library(spark, docs):
    path = os.path.join(TOKENIZERS, bpe.RANK_FILE)
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    rnd = random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "\t ", "'s", "é", "½", "\x1c", "\x85", "　", "日本", "<|endoftext|>", "!?"]
    known = bpe.codec(path)
    for text in ["".join(rnd.choices(parts, k=rnd.randint(0, 12))) for _ in range(3000)] + ["".join(rnd.choices("abcé", k=30000))]:
        ids = known.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert known.decode(ids) == text.encode()
    back = bpe.decode_column(bpe.encode_column(docs, path), path)
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in back.collect())


def test_token_counts_encode_only_new_texts(spark, docs, tmp_path):
    path = os.path.join(TOKENIZERS, tokencount.TOKENIZER_FILE)
    cache = str(tmp_path / "cache")
    first = tokencount.count_tokens(docs.where("doc_id < 20"), path, cache)
    assert first.count() == docs.where("doc_id < 20").count()
    stored = spark.read.parquet(cache).count()
    got = tokencount.count_tokens(docs, path, cache).collect()
    count = tokencount.counter(path)
    assert all(r.n_tokens == count([r.text or ""])[0] for r in got) and len(got) == docs.count()
    cached = spark.read.parquet(cache)
    assert stored < cached.count() == cached.select("digest").distinct().count()


def test_language_on_texts_held_out(spark):
    rnd = random.Random(3)
    kinds = {"aa": "lo ra mi tu sel".split(), "bb": "schun grat welk forn ist".split()}
    rows = [(i, " ".join("".join(rnd.choices(kinds[k], k=2)) for _ in range(12)), k) for i in range(80) for k in kinds]
    docs = spark.createDataFrame([*rows, (900, "12 ?!", None), (901, None, None)], "doc_id bigint, text string, lang string")
    got = language.predict(docs.where("doc_id >= 40"), language.learn(docs.where("doc_id < 40"))).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in got)


def test_documents_stay_if_none_has_a_language(spark):
    docs = spark.createDataFrame([(0, "some words", None), (1, "12 ?!", None), (2, None, None)], "doc_id bigint, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [0]


def test_code_lengths_are_probabilities():
    counts = np.zeros((128,) * 3)
    rnd = np.random.default_rng(0)
    np.add.at(counts, tuple(rnd.integers(0, 40, (3, 5000))), 1)
    assert np.allclose(np.exp(language.code_lengths(counts).astype(float)).reshape(-1, 128).sum(1), 1, atol=1e-4)


def test_reparameterised_questions_are_found(spark):
    item = "A train leaves Boston at 9 km per hour and meets 4 friends of Maria after 9 hours; how far is the town?"
    changed = "A train leaves Denver at 7 km per hour and meets 5 friends of Clara after 7 hours; how far is the town?"
    mixed = "A train leaves Denver at 7 km per hour and meets 7 friends of Clara after 8 hours; how far is the town?"
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "too short")], "item_id bigint, text string")
    around = "Some words stand before it. {} And some behind, too short to matter."
    docs = spark.createDataFrame([(i, around.format(t)) for i, t in enumerate([item, changed, mixed, "nothing"])], "doc_id bigint, text string")
    got = {r.doc_id: r.benchmark_items for r in contamination.find_contamination(docs, benchmark).collect()}
    assert got == {0: [5], 1: [5], 2: [], 3: []}


def items_in(texts, items):
    """The items that each text holds."""
    texts, items = ([t.encode() for t in x] for x in (texts, items))
    index = contamination.build_index(items)
    return contamination.find_items(texts, index, contamination.build_index(items, names=True), contamination.build_exact(items, index))


def test_names_that_begin_a_sentence():
    item = "Tom has 5 apples and buys 3 more at the shop. Tom then gives 2 to a friend. How many apples are left?"
    other = item.replace("Tom then", "Eve then")
    assert items_in([item, item.replace("Tom", "Anna"), "So " + item.replace("Tom", "Anna"), other], [item]) == [[0], [0], [0], []]


def test_items_that_repeat_a_window():
    item = ("In the first school there are 30 students in the choir and some of them also play chess. "
            "In the other school there are 45 students in the choir but none of them ever played chess.")
    longer = item.replace("first school", "first big old school")
    assert items_in([item, "Now. " + item + " " + item, longer, item[:90]], [item]) == [[0], [0], [0], []]


def test_items_without_a_window():
    items = ["Compute 12 + 7 * 3 - 4", "What is pi?", "?!"]
    texts = ["Now compute 12 + 7 * 3 - 4 by hand.", "Compute 12 - 7 * 3 + 4", "Question: what is  pi? It is a number", "what is pi",
             "I know what is pi here", "", "Compute 12 + 7 * 3"]
    assert items_in(texts, items) == [[0], [], [1], [1], [], [], []]


def test_quality_and_rules_learn_marked_texts(spark):
    rnd = random.Random(6)
    good = [prose(rnd, 40) + ".\n" + prose(rnd, 40) for _ in range(150)]
    poor = ["\n".join(" | ".join(prose(rnd, 1) for _ in range(12)) + " ###" for _ in range(5)) for _ in range(150)]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + poor)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    stats = quality.with_stats(docs)
    model = quality.train(stats.where("doc_id % 2 = 0").selectExpr("stats", "double(quality) label"))
    held = quality.with_scores(stats.where("doc_id % 2 = 1"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in held]) > 0.97
    judged = lines.judge(docs, lines.train(docs.drop("quality"), docs.select("doc_id", "quality"))).collect()
    assert np.mean([r.kept == (r.quality == 1) for r in judged]) > 0.97


def test_isotonic_regression():
    assert quality.isotonic(np.array([1.0, 0, 0, 2]), np.array([1.0, 1, 0, 2])).tolist() == [0.5, 0.5, 0.75, 1.0]


def test_viterbi_equals_all_labellings():
    rnd = np.random.default_rng(5)
    chain = lines.Chain(rnd.normal(size=3), rnd.normal(size=(2, 2)))
    offsets = np.array([0, 4, 4, 5, 11])
    features = rnd.normal(size=(11, 3))
    got = lines.viterbi(chain, features, offsets)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        def value(labels, a=a):
            return sum(features[a + i] @ chain.weights * x for i, x in enumerate(labels)) + sum(
                chain.pairs[x, y] for x, y in zip(labels, labels[1:], strict=False))
        best = max(np.ndindex(*[2] * (b - a)), key=value)
        assert tuple(got[a:b].astype(int)) == tuple(best)


def test_class_model_beats_word_counts_on_held_out_texts(spark):
    rnd = random.Random(8)
    kinds = [[f"{c}{i}" for i in range(60)] for c in "abc"]
    rows = [(i, " ".join(kinds[j % 3][int(60 * rnd.random() ** 2)] for j in range(60)), i % 5 == 0) for i in range(300)]
    got = classlm.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean")).where("held_out").collect()
    assert len(got) == 60 and all(r.score > r.base_score and r.n_tokens == 61 for r in got)


def test_exchange_finds_the_likeliest_class_of_each_word(monkeypatch):
    monkeypatch.setattr(classlm, "BLOCK_COUNTS", 3)
    rnd = np.random.default_rng(3)
    follows = rnd.integers(0, 4, (9, classlm.CONTEXTS)) * (rnd.random((9, classlm.CONTEXTS)) < 0.02)
    follows[:, 0] += 1
    word, context = np.nonzero(follows)
    times = follows[word, context]
    kinds = rnd.integers(0, 5, 9)

    table = classlm.count_classes(kinds, word, context, times)
    got = classlm.exchange(kinds, word, context, times, table)
    usual = (table.sum(1) + 1) / (table.sum() + len(table))
    for w in range(9):
        others = table.copy()
        others[:, kinds[w]] -= follows[w]
        shares = (others + classlm.SMOOTHING * usual[:, None]) / (others.sum(0) + classlm.SMOOTHING)
        fit = follows[w] @ np.log(shares[:, : classlm.CLASSES])
        assert fit[got[w]] == pytest.approx(fit.max())


def test_all_recurring_words_are_clustered_by_what_they_follow(spark, monkeypatch):
    # With three frequent words only, nearly all words depend on the sweeps over the whole vocabulary.
    monkeypatch.setattr(classlm, "FREQUENT", 3)
    rnd = random.Random(2)
    texts = [" ".join(f"{'ab'[j % 2]}{rnd.randint(0, 40)}" for j in range(40)) for _ in range(300)] + ["once"]
    training = spark.createDataFrame([(x,) for x in texts], "text string")
    vocabulary = classlm.count_words(training, 3)
    totals, frequent = classlm.vocabulary_totals(vocabulary, len(texts))
    frequent = np.sort(frequent)
    kinds = {}
    for row in classlm.cluster(classlm.context_counts(training, vocabulary, frequent, 3), frequent).collect():
        kinds |= dict(zip(np.frombuffer(row["keys"], np.uint64).tolist(), row["kinds"], strict=True))
    of = lambda names: Counter(kinds[int(h)] for h in classlm.words_of([" ".join(names).encode()]).hashes)
    first, second = of([f"a{i}" for i in range(41)]), of([f"b{i}" for i in range(41)])
    assert len(kinds) == 83 and totals.distinct == 84 and set(of(["once"])) == {classlm.RARE}
    assert classlm.RARE not in first | second
    # Words of both kinds may share a context by hash, so a few can land among the others.
    assert sum((first & second).values()) <= 4


def test_word_counts_of_the_class_model(spark, texts):
    """Known words, training words and base scores against a plain count; ids are texts here."""
    rows = [(f"id {i}", x, i % 4 == 0) for i, x in enumerate(texts)]
    tokens = {i: [w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or "")) if w] + [None] for i, x, _ in rows}
    seen = Counter(w for i, _, out in rows if not out for w in tokens[i])
    size = sum(seen.values())
    got = {r.doc_id: r for r in classlm.score_texts(spark.createDataFrame(rows, "doc_id string, text string, held_out boolean")).collect()}
    assert len(got) == len(rows)
    for i, words in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in seen for w in words), size)
        assert got[i].base_score == pytest.approx(sum(np.log10((seen[w] + 1) / (size + len(seen) + 1)) for w in words), abs=1e-9)


# Made-up pages for the test.
PAGE = ("<html><head><title>T</title></head><body><div><a href='/a'>Home</a> <a href='/b'>News</a></div>{}"
        "<p>All rights stay with us</p></body></html>")


def test_pages_lose_what_their_site_repeats(spark):
    own = ["<p>First story &amp; more<br>text<p>Second part", "<div><h2>Other</h2> story</div>", "<article><header><h1>Head</h1></header>"
           "<p>Body</p><div class='comments'>Nice</div></article><p>outside</p>", "<script>var t='</p>'</script><p>Last</p>"]
    rows = [(i, f"https://site.example/{i}", PAGE.format(x)) for i, x in enumerate(own)]
    rows += [(10, "https://lone.example/", PAGE.format("<p>One</p>")), (11, None, None), (12, "https://site.example/x", "")]
    got = {r.page_id: r.main_text for r in pages.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {0: "First story & more text\n\nSecond part", 1: "Other\n\nstory", 2: "Head\n\nBody", 3: "Last",
                   10: "Home News\n\nOne\n\nAll rights stay with us", 11: "", 12: ""}


def test_templates_are_a_share_of_different_pages(spark):
    # Made-up pages for the test.
    own = ["<p>Copied</p>"] * 4 + [f"<p>Story {i}</p>" + "<p>A quote</p>" * (i < 3) for i in range(40)]
    own += [f"<article><p>Long report number {i}</p><p>Write to us</p></article>" for i in range(9)]
    own += [f"<article><p>The same report on many pages</p><p>Part {i}</p></article>" for i in range(9)]
    rows = [(i, f"https://site.example/{i}", PAGE.format(x)) for i, x in enumerate(own)]
    got = {r.page_id: r.main_text for r in pages.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [got[i] for i in (0, 4, 10, 44, 53)] == [
        "Copied", "Story 0\n\nA quote", "Story 6", "Long report number 0", "The same report on many pages\n\nPart 0"]


def test_digest_of_an_empty_text(spark):
    assert hashlib.sha256(bpe.Codec({bytes([i]): i for i in range(256)}).encode("")).hexdigest().startswith("e3b0c442")


def test_templates_that_are_joined_and_those_that_are_sent_agree(spark, monkeypatch):
    html = "<div class=x><p>Our site {0}</p></div><div><p>Story number {1} of this site, told at length.</p></div>"
    rows = [(i, f"http://h{i % 3}/p{i}", html.format(i % 3, i)) for i in range(30)] + [(30, None, None), (31, "http://h1/", "")]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    sent = sorted(map(tuple, found.select("page_id", "main_text").collect()))
    monkeypatch.setattr(pages, "MOST_SHARED", 0)
    found = pages.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert sent == sorted(map(tuple, found.select("page_id", "main_text").collect()))
    assert sent[4] == (4, "Story number 4 of this site, told at length.")
