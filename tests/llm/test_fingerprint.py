"""Fingerprints against whole shingle sets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import fingerprint as fp


def shingles(text, size=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(9)
    prose = lambda n: " ".join(f"w{rnd.randint(0, 400)}" for _ in range(n))
    base = prose(3000)
    words = base.split()
    return ["", " \n", "one two", "One  TWO", prose(6), base, " ".join(words[:1500]), " ".join(words[:2400]) + " " + prose(600),
            prose(40_000), "same " * 5000, "ß 日本 é", base + " " + prose(50)]


def test_estimates_are_close_to_the_sets(texts):
    prints = fp.fingerprints([x.encode() for x in texts])
    sets = [shingles(x) for x in texts]
    for a, s in zip(prints, sets, strict=True):
        assert fp.distinct_shingles(a) == pytest.approx(len(s), rel=0.3 if len(s) >= fp.KEPT else 0)
        for b, t in zip(prints, sets, strict=True):
            both, union = len(s & t), len(s | t)
            assert fp.resemblance(a, b) == pytest.approx(both / union if union else 1, abs=0.13)
            assert fp.containment(a, b) == pytest.approx(both / len(s) if s else 1, abs=0.2)
            assert fp.resemblance(a, b) == fp.resemblance(b, a)
    assert prints[2] == prints[3]


def test_parts_merge_into_the_whole(spark, texts):
    """The last words of a part begin the next one, so that no shingle is lost between them."""
    words = texts[8].split()
    parts = [("a", " ".join(words[i : i + 1004])) for i in range(0, len(words), 1000)]
    parts += [(None, "a null key of its own"), ("b", None), ("b", texts[4])]
    found = fp.merged_fingerprints(fp.with_fingerprints(spark.createDataFrame(parts, "source string, text string").repartition(5),
                                                        {"fingerprint": "text"}), "source")
    got = {r.source: r.fingerprint for r in found.collect()}
    assert got == dict(zip(["a", None, "b"], fp.fingerprints([x.encode() for x in (texts[8], parts[-3][1], texts[4])]), strict=True))


def test_odd_rows_clashing_columns_and_empty_tables(spark, texts):
    rows = [(i, x, "clash", {"k": 1}) for i, x in enumerate([*texts, None, texts[5]])]
    docs = spark.createDataFrame(rows, "id bigint, text string, Fingerprint string, more map<string,int>").withColumn("other", F.upper("text"))
    found = fp.with_fingerprints(docs, {"fingerprint": "text", "text": "other"}, drop=["other"])
    assert found.columns == ["id", "more", "fingerprint", "text"]
    got = {r.id: r for r in found.withColumn("near", fp.likeness("fingerprint", "text")).collect()}
    assert got[5].fingerprint == got[len(texts) + 1].fingerprint and got[len(texts)].fingerprint == "" and got[5].near == 1
    assert fp.with_fingerprints(docs.limit(0), {"f": "text"}).count() == 0
