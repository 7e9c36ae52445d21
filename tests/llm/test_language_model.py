"""Test the Kneser-Ney model against a pure-Python implementation of the textbook formulas."""

import json
import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from aerolake.llm import ngram_counts, plans
from aerolake.llm.language_model import load_language_model, train_language_model
from aerolake.llm.text import select_id_and_text
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, tokenize_words


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.words = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        self.tokens = self.words.total()
        self.discounts = {n: self.estimate(counts) for n, counts in self.counts.items()}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    @staticmethod
    def estimate(counts):
        n = Counter(counts.values())
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text):
        tokens = ["start"] * (self.order - 1) + tokenize_words(text) + ["end"]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.chance(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        if not self.totals[context]:
            return backoff_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted_count + self.freed[context] * backoff_prob) / self.totals[
            context
        ]

    def scores(self, text):
        counts = [self.words[ngram[-1]] for ngram in self.grams(text)]
        smoothed_total = self.tokens + (len(self.words) + 1) / 2
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in counts)
        score = sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))
        return len(counts), sum(count > 0 for count in counts), base_score, score


def assert_scores(result, texts, reference_model):
    for row in result:
        actual = row.n_tokens, row.n_known, row.base_score, row.score
        assert actual == pytest.approx(
            reference_model.scores(texts[row.doc_id]), rel=1e-9
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


@pytest.mark.parametrize(("order", "passes"), [(2, 1), (3, 2), (5, 2)])
def test_scores_match_reference_model(spark, monkeypatch, tmp_path, order, passes):
    monkeypatch.setattr("aerolake.llm.parcels.FAN_OUT", 3 if order == 3 else 100)
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        "one",
        *(random_text(rng, 40, rng.choice([5, 30, 900])) for _ in range(90)),
    ]
    texts = [*train_texts[:20], "never seen", random_text(rng, 30_000, 40)]
    corpus = documents(spark, enumerate(train_texts))
    train_language_model(
        corpus, order, passes, shard_bytes=3000, folder=str(tmp_path / "a model")
    )
    model = load_language_model(spark, str(tmp_path / "a model"))
    result = model.score(documents(spark, [*enumerate(texts), (3, "one")])).collect()
    assert len(result) == len(texts) + 1
    assert_scores(result, texts, ReferenceModel(train_texts, order))


def test_singleton_trigrams_emit_no_context_records(spark):
    train_texts = ["a b c", "a b c", "a b d", "e f g h", "", None]
    rows = [(0, train_texts[0]), *enumerate(train_texts[1:])]
    model = train_language_model(documents(spark, rows), passes=1)
    texts = [*train_texts, "a b e", "b c a b", "f g c"]
    scores = model.score(documents(spark, enumerate(texts))).collect()
    assert_scores(scores, texts, ReferenceModel(train_texts, 3))

    batch = pa.record_batch({"text": [(text or "").encode() for text in train_texts]})
    map_output = pa.Table.from_batches(
        ngram_counts._count_partition_ngrams(model.tables, 0, [batch])
    )
    reduce_output = ngram_counts._reduce_shard(model.tables, 3, map_output)
    # Of the ten contexts, only "start start", "start a", "a b" and "b c" have a repeated trigram.
    assert reduce_output["records"].to_pylist() == [12, 4]


def test_saved_model_with_full_contexts_matches_reference(spark, tmp_path):
    texts = ["a b c", "a b c", "a b d", "e b c"]
    corpus = documents(spark, enumerate(texts))
    layout = {"folder": str(tmp_path), "order": 3, "passes": 1, "shards_per_pass": 1}
    tables = ngram_counts.NgramTables(**layout)
    ngram_counts.count_ngrams(select_id_and_text(corpus), tables)
    (tmp_path / "layout.json").write_text(json.dumps(layout))
    scores = load_language_model(spark, str(tmp_path)).score(corpus).collect()
    assert_scores(scores, texts, ReferenceModel(texts, 3))


def test_reference_probabilities_sum_to_one_for_any_context():
    reference_model = ReferenceModel(
        [random_text(random.Random(n), 50, 8) for n in range(9)], 3
    )
    for context in [
        ("start", "start"),
        (b"wa", b"wb"),
        (b"new", b"wb"),
        (b"wa", b"new"),
    ]:
        probs = [
            reference_model.chance((*context, word))
            for word in [*reference_model.words, b"unknown"]
        ]
        assert sum(probs) == pytest.approx(1)


def test_handles_empty_training_corpus(spark):
    model = train_language_model(documents(spark, []), passes=1)
    assert model.score(documents(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(documents(spark, [])).collect() == []


def test_plan_holds_out_one_fifth_of_documents(spark, sample_archive):
    rows = (
        plans.read_table(spark, sample_archive, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference_model = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3
    )
    result = plans.kneser_ney_scores(spark, sample_archive).collect()
    assert len(result) == len(rows)
    assert {row.doc_id for row in result if row.held_out} == held_out_ids
    assert {row.train_tokens for row in result} == {reference_model.tokens}
    assert_scores(result, dict(rows), reference_model)
