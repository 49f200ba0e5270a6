"""Tests that CRF marginals are exact and the tagger detects the toxic spans it was trained on.

The insults here are invented words.
"""

import random
import re
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest

from factatlas.llm import toxicity
from factatlas.llm.crf import fit, forward_backward
from factatlas.llm.span_tagger import STEM_LENGTHS, TokenizedTexts, label_tokens
from tests.llm.corpus import documents, generate_words, with_conflicting_columns
from tests.support.compare import assert_rows_equal, get_physical_plan, collect_rows

INSULTS = ["zurgwit", "qwaxface", "vyxbrain"]
NEUTRAL_WORDS = generate_words(random.Random(0), 300)


def generate_labelled_texts(count, seed=1):
    rng = random.Random(seed)
    for n in range(count):
        words = rng.choices(NEUTRAL_WORDS, k=rng.randint(5, 60))
        for _ in range(2 * (n % 4 == 0)):
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
        yield n, " ".join(words), int(n % 4 == 0)


def extract_toxic_spans(docs, tagger):
    scored_df = toxicity.score_toxicity(docs, tagger).select("text", "toxicity.spans")
    return {
        text: [text[s["start"] : s["end"]] for s in spans]
        for text, spans in collect_rows(scored_df)
    }


@pytest.fixture(scope="module")
def tagger(spark):
    edge_cases = [(400, None, 1), (401, "", 0), (402, INSULTS[0], None), (None, "", 1)]
    rows = [*generate_labelled_texts(400), *edge_cases]
    labelled_df = documents(spark, rows + rows[:5], ", label INT")
    labels_df = labelled_df.selectExpr("doc_id", "label AS toxic").union(
        spark.sql("VALUES (999, 1)")
    )
    return toxicity.train_on_documents(with_conflicting_columns(labelled_df), labels_df)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    emission_scores = rng.normal(-1, 3, 10)
    transition_scores = 4.0 * (np.arange(10) % 6 > 0)
    tag_sequences = np.array(list(product([0, 1], repeat=10)))
    tag_pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1)
    weights = np.exp(tag_sequences @ emission_scores + tag_pairs @ transition_scores)
    posterior = forward_backward(emission_scores, transition_scores)
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))
    assert posterior.marked == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.both_marked[1:] == pytest.approx(
        (weights @ tag_pairs / weights.sum())[1:]
    )


def test_fit_learns_transition_weight_from_consecutive_labels():
    labels = np.tile([True] * 5 + [False] * 20, 40)
    constant_features = np.zeros((1, len(labels)), int)
    weights, bias, transition_weight = fit(
        constant_features, labels, np.arange(len(labels)) > 0, 1e-3, 200
    )
    ones = np.ones(len(labels))
    posterior = forward_backward((bias + weights[0]) * ones, transition_weight * ones)
    assert posterior.marked.mean() == pytest.approx(0.2, abs=0.005)
    assert posterior.both_marked.mean() == pytest.approx(0.16, abs=0.005)


def test_labels_only_insults_despite_heavily_duplicated_text():
    duplicated_text = " ".join([*generate_words(random.Random(2), 30), INSULTS[0]])
    _, texts, labels = zip(
        *generate_labelled_texts(400), *[(0, duplicated_text, 1)] * 100
    )
    tokens = TokenizedTexts.of(pa.array(texts))
    toxic_tokens = tokens.vocabulary.take(
        tokens.ids[label_tokens(tokens, np.array(labels, bool))]
    )
    assert set(toxic_tokens.to_pylist()) == set(INSULTS)


def test_classifies_unseen_documents(spark, tagger):
    docs = documents(spark, generate_labelled_texts(300, seed=9), ", label INT")
    non_toxic_df = toxicity.drop_toxic(docs, tagger)
    assert_rows_equal(non_toxic_df, docs.where("label = 0"))
    assert "Exchange" not in get_physical_plan(non_toxic_df)


def reference_marginals(tagger, words):
    """Compute per-token marginals with the textbook forward-backward algorithm over two tags."""
    weight_tables = [
        dict(zip(values.to_pylist(), weights)) for values, weights in tagger.features
    ]
    emissions = []
    transitions = np.exp([[0, 0], [0, tagger.bond]])
    for prev_word, word, next_word in zip(["", *words], words, [*words[1:], ""]):
        features = [
            word,
            *(word[:length] for length in STEM_LENGTHS),
            len(word),
            prev_word,
            next_word,
        ]
        score = sum(
            table.get(feature, 0)
            for table, feature in zip(weight_tables, features, strict=True)
        )
        emissions.append(np.exp([0, tagger.bias + score]))

    def pass_messages(ordered_emissions):
        message = np.ones(2)
        for emission in ordered_emissions:
            yield message
            message = message * emission @ transitions
            message /= message.sum()

    factors = zip(
        pass_messages(emissions),
        emissions,
        reversed(list(pass_messages(emissions[::-1]))),
    )
    return [
        belief[1] / belief.sum()
        for belief in (alpha * emission * beta for alpha, emission, beta in factors)
    ]


def test_scores_and_spans_match_reference_marginals(spark, tagger):
    rng = random.Random(6)
    words = [*NEUTRAL_WORDS[:12], *INSULTS, "Zurgwits", "QWAXFACE", "7", "unseen"]
    separators = [" ", ", ", "_", " 😀\n"]
    texts = [
        "".join(
            word + rng.choice(separators)
            for word in rng.choices(words, k=rng.randint(0, 9))
        )
        for _ in range(300)
    ]
    scored_df = toxicity.score_toxicity(documents(spark, enumerate(texts)), tagger)
    rows = collect_rows(scored_df.select("text", "toxicity.score", "toxicity.spans"))
    assert len(rows) == len(texts) and 50 < sum(bool(spans) for *_, spans in rows) < 250
    for text, score, spans in rows:
        tokens = list(re.finditer(r"[^\W_]+", text))
        marginals = reference_marginals(tagger, [token[0].lower() for token in tokens])
        tag_groups = groupby(
            zip(tokens, marginals), key=lambda pair: pair[1] >= toxicity.THRESHOLD
        )
        toxic_runs = [
            [token for token, _ in run] for is_toxic, run in tag_groups if is_toxic
        ]
        assert score == pytest.approx(max(marginals, default=0))
        expected_offsets = [(run[0].start(), run[-1].end()) for run in toxic_runs]
        assert [(span["start"], span["end"]) for span in spans] == expected_offsets


def test_handles_edge_case_rows(spark, tagger):
    long_text = " ".join(random.Random(3).choices(NEUTRAL_WORDS, k=500_000))
    expected = {
        None: [],
        "": [],
        "?!": [],
        long_text: [],
        f"{long_text} vyxbrain": ["vyxbrain"],
    }
    expected[f"😀 é {NEUTRAL_WORDS[0]}, ZURGWIT! {NEUTRAL_WORDS[1]}"] = ["ZURGWIT"]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in [*expected, "", ""]])
    )
    assert extract_toxic_spans(docs, tagger) == expected
    scores = collect_rows(
        toxicity.score_toxicity(docs, tagger).select("text", "toxicity.score")
    )
    assert len(scores) == len(expected) + 2
    assert all(
        0 <= score <= 1 and (score >= 0.5) == bool(expected[text])
        for text, score in scores
    )
    assert {score for text, score in scores if not text} == {0.0}


def test_span_training_learns_toxic_phrases_of_neutral_words(spark):
    rng, rows = random.Random(4), []
    for n in range(300):
        prefix, suffix = (" ".join(rng.choices(NEUTRAL_WORDS, k=8)) for _ in range(2))
        phrase = ["soggy turnip", "soggy", "turnip"][n % 3]
        spans = [(len(prefix) + 1, len(prefix) + 1 + len(phrase))] * (n % 3 == 0)
        rows.append((n, f"{prefix} {phrase} {suffix}", spans))
    labelled_df = documents(spark, rows, ", spans ARRAY<STRUCT<start INT, end INT>>")
    phrase_tagger = toxicity.train_on_spans(labelled_df, labelled_df)
    first, last = NEUTRAL_WORDS[:2]
    expected = {
        f"{first} soggy turnip {last}": ["soggy turnip"],
        f"{first} turnip {last}": [],
    }
    assert (
        extract_toxic_spans(documents(spark, enumerate(expected)), phrase_tagger)
        == expected
    )


def test_training_respects_sample_limits(spark):
    labelled_df = documents(spark, generate_labelled_texts(400), ", toxic INT")
    tiny_limits = [toxicity.SampleLimits(docs=1), toxicity.SampleLimits(text_bytes=50)]
    assert not any(
        toxicity.train_on_documents(labelled_df, labelled_df, limit).features
        for limit in tiny_limits
    )


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_drops_nothing_when_training_data_lacks_a_class(spark, labels):
    docs = documents(
        spark, [(n, "zurgwit", label) for n, label in enumerate(labels)], ", toxic INT"
    )
    assert_rows_equal(
        toxicity.drop_toxic(docs, toxicity.train_on_documents(docs, docs)), docs
    )
