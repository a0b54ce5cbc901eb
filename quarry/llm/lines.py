"""Quality rules by labelling lines as content or boilerplate.

A linear-chain conditional random field scores each line by its own measures and by the label of the
line before it; Viterbi decoding gives the best labels of a document.  A document stays if content
lines hold at least half of its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import map_texts, with_text_columns
from quarry.llm.textstats import CHARACTERS, DIGITS, MARKS, SYMBOLS, UPPER, Measures, measure, sums
from quarry.session import table_path

#: How many labelled documents the model is fitted on.
TRAINING_TEXTS = 3000
CONTENT_SHARE = 0.5
MIN_WORDS = 20
MAX_REPEATED = 30


def line_features(m: Measures) -> np.ndarray:
    """A row of measures for each line: shares of marks, capitals and repeats, and its length."""
    size = np.maximum(m.in_lines(CHARACTERS), 1)
    words = m.lines.words
    share = [m.in_lines(x) / size for x in (SYMBOLS, MARKS, UPPER, DIGITS)]
    word_at = np.searchsorted(m.words.start, np.append(m.lines.start, len(m.words.data)))
    repeated = sums(m.repeated, word_at) / np.maximum(words, 1)
    same = np.zeros(len(m.words.hashes), bool)
    same[1:] = m.words.hashes[1:] == m.words.hashes[:-1]
    return np.stack([np.ones(len(words)), *(np.minimum(5 * x, 1) for x in share), repeated,
                     sums(same, word_at) / np.maximum(words, 1), m.lines.again, np.log1p(words) / 5, words < 4,
                     np.minimum(size / np.maximum(words, 1) / 10, 2)], axis=1)


@dataclass
class Chain:
    """Weights of a line's measures for content (against boilerplate) and of each pair of labels in a row."""

    weights: np.ndarray
    pairs: np.ndarray


def steps(offsets: np.ndarray):
    """For each line number, the texts that have such a line (longest first) and where it is."""
    length = np.diff(offsets)
    order = np.argsort(-length, kind="stable")
    have = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
    for t, n in enumerate(have):
        yield order[:n], offsets[order[:n]] + t


def viterbi(chain: Chain, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The best labels (True: content) of the lines of each text."""
    local = np.stack([np.zeros(len(features)), features @ chain.weights], axis=1)
    came = np.zeros((len(features), 2), np.int8)
    best = np.zeros((len(offsets) - 1, 2))
    walk = list(steps(offsets))
    for t, (text, line) in enumerate(walk):
        if t:
            options = best[text][:, :, None] + chain.pairs
            came[line] = options.argmax(1)
            best[text] = options.max(1)
        best[text] += local[line]
    label = best.argmax(1)
    labels = np.zeros(len(features), bool)
    length = np.diff(offsets)
    for t in range(len(walk) - 1, -1, -1):
        text, line = walk[t]
        labels[line] = label[text] == 1
        label[text] = np.where(length[text] > t, came[line, label[text]], label[text]) if t else label[text]
    return labels


def expected(chain: Chain, features: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of content for each line and the expected number of each pair of labels."""
    local = np.stack([np.zeros(len(features)), features @ chain.weights], axis=1)
    ahead, behind = np.zeros_like(local), np.zeros_like(local)
    walk, state = list(steps(offsets)), np.zeros((len(offsets) - 1, 2))
    for t, (text, line) in enumerate(walk):
        if t:
            state[text] = np.logaddexp.reduce(state[text][:, :, None] + chain.pairs, axis=1)
        state[text] += local[line]
        ahead[line] = state[text]
    pairs = np.zeros((2, 2))
    total = np.logaddexp.reduce(state, axis=1)
    for t in range(len(walk) - 1, 0, -1):
        text, line = walk[t]
        after = (local[line] + behind[line])[:, None, :] + chain.pairs
        behind[line - 1] = np.logaddexp.reduce(after, axis=2)
        pairs += np.exp(ahead[line - 1][:, :, None] + after - total[text][:, None, None]).sum(0)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.exp(ahead[:, 1] + behind[:, 1] - total[owner]), pairs


def fit(features: np.ndarray, offsets: np.ndarray, good: np.ndarray, rounds: int = 3, moves: int = 60) -> Chain:
    """Fit a chain to texts of which only the quality as a whole is known.

    Lines begin with the label of their text.  After each round, the lines of poor texts that the
    model finds to be content are labelled so; a poor text keeps at least half of its lines.
    """
    chain = Chain(np.zeros(features.shape[1]), np.zeros((2, 2)))
    owner = np.repeat(np.arange(len(good)), np.diff(offsets))
    labels = good[owner].astype(float)
    inner = np.ones(len(features), bool)
    inner[offsets[:-1][np.diff(offsets) > 0]] = False
    at = np.flatnonzero(inner)
    for _ in range(rounds):
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[at - 1].astype(int), labels[at].astype(int)), 1)
        speed = [np.full_like(x, 1e-8) for x in (chain.weights, chain.pairs)]
        for _ in range(moves):
            content, pairs = expected(chain, features, offsets)
            slopes = (features.T @ (labels - content) / len(features) - 1e-4 * chain.weights,
                      (seen - pairs) / len(features) - 1e-3 * chain.pairs)
            for value, slope, sum_of_squares in zip((chain.weights, chain.pairs), slopes, speed, strict=True):
                sum_of_squares += slope**2
                value += 0.5 * slope / np.sqrt(sum_of_squares)
        content, _ = expected(chain, features, offsets)
        share = np.bincount(owner, content > 0.5, len(good)) / np.maximum(np.diff(offsets), 1)
        labels = np.where(good[owner], 1.0, (content > 0.5) & (share[owner] < 0.5)).astype(float)
    return chain


def train(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> Chain:
    """Fit the chain on at most `texts` labelled documents, chosen by the hash of their ids."""
    chosen = labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(texts)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def describe(parts):
        for batch, given in parts:
            m = measure(given)
            rows, offsets = line_features(m), np.searchsorted(m.lines.text, np.arange(len(given) + 1))
            yield (batch.column("quality"), [rows[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])

    rows = map_texts(known, "text", "quality int, rows binary", describe).collect()
    if not rows:
        return Chain(np.zeros(line_features(measure([b"a"])).shape[1]), np.zeros((2, 2)))
    features = [np.frombuffer(r.rows).reshape(-1, line_features(measure([b"a"])).shape[1]) for r in rows]
    return fit(np.concatenate(features), np.cumsum([0, *map(len, features)]), np.array([r.quality == 1 for r in rows]))


FIELDS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "base_failed boolean, kept boolean, content_share double")


def judge(docs: DataFrame, chain: Chain, column: str = "text") -> DataFrame:
    """docs with counts of each whole text, base_failed, content_share and kept.

    base_failed: fewer than 20 words, or over 30 % of them in eight-word windows that recur in the
    text.  Such a text is not kept; another is kept if content lines hold at least half of its
    words.  Null texts count as empty.  Columns of those names in docs are replaced.
    """

    def compute(texts):
        m = measure(texts)
        n = m.words.lengths()
        of_lines = np.searchsorted(m.lines.text, np.arange(len(texts) + 1))
        repeated = sums(m.repeated, m.words.offsets)
        failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED * n)
        content = viterbi(chain, line_features(m), of_lines)
        share = np.bincount(m.lines.text, m.lines.words * content, len(texts)) / np.maximum(n, 1)
        return (n, m.in_texts(CHARACTERS), m.in_texts(SYMBOLS), sums(m.lines.again, of_lines), repeated,
                failed, ~failed & (share >= CONTENT_SHARE), share)

    return with_text_columns(docs, column, FIELDS, lambda: compute)


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, rules and the verdict on every document."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    return judge(docs, train(docs, spark.read.parquet(table_path(sf_dir, "labels")))).drop("text")
