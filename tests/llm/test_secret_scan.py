"""Tests for rule-based and model-based secret detection. All secrets are fake."""

import base64
import math
import random
import re
import string
import unittest
from collections import Counter
from itertools import pairwise
from pydoc_data.topics import topics

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.llm.character_models import (
    ALPHABET,
    PROBABILITY_FLOOR_SHARE,
    CharacterModels,
    generate_training_samples,
    train_models,
)
from factatlas.llm.secret_scan import MIN_EVIDENCE, find_secrets, mask_secrets
from tests.llm import naive
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support.build import make_df
from tests.support.compare import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    collect_column,
)

SECRET_KEY = "q7Zk2VbX9wLr4TfJ0mHs8YcD"


@pytest.fixture(scope="module")
def models(spark):
    """Models trained on English prose that contains none of the test identifiers or keys."""
    paragraphs = [part for text in topics.values() for part in text.split("\n\n")]
    return train_models(
        generate_training_samples(documents(spark, enumerate(paragraphs)), 1000, 8)
    )


def detect_secret_spans(spark, texts, models):
    result_df = find_secrets(documents(spark, enumerate(texts)), models).orderBy(
        "doc_id"
    )
    return [
        [tuple(span.values()) for span in spans]
        for spans in collect_column(result_df, "spans")
    ]


def test_rules_match_naive_reference_on_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "AKIA",
        "AKIA7Q",
    ]
    fragments += [
        *"\"'=: =: \n😀é.",
        "abcdef0123456789",
        "0123456789",
        "A1B2C3",
        "token=",
        "secret: '",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(600)]
    actual = [
        [span[:3] for span in spans]
        for spans in detect_secret_spans(spark, texts, CharacterModels())
    ]
    assert actual == [naive.find_known_secrets(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def build_reference_model(samples):
    """Return a character-bigram log-probability function that uses a space as the boundary symbol."""
    bigram_counts = Counter(
        bigram for text in samples for bigram in pairwise(" " + text)
    )
    symbols = " " + ALPHABET

    def transition_prob(prev_char, char):
        char_count = sum(bigram_counts[symbol, char] for symbol in symbols)
        unigram_prob = (char_count + 1) / (bigram_counts.total() + len(symbols))
        next_counts = [bigram_counts[prev_char, symbol] for symbol in symbols]
        n_successors = max(sum(map(bool, next_counts)), 1)
        smoothed = (bigram_counts[prev_char, char] + n_successors * unigram_prob) / (
            sum(next_counts) + n_successors
        )
        return (1 - PROBABILITY_FLOOR_SHARE) * smoothed + PROBABILITY_FLOOR_SHARE / len(
            symbols
        )

    return lambda text: sum(
        math.log(transition_prob(*bigram)) for bigram in pairwise(" " + text)
    )


def test_model_spans_match_reference_markov_models(spark):
    rng = random.Random(2)

    def make_key():
        return "".join(rng.choices(ALPHABET, k=rng.randint(10, 30)))

    def make_identifier():
        return "_".join(
            rng.choices(["read", "Table", "row", "index2", "max"], k=rng.randint(2, 6))
        )

    keys = [make_key() for _ in range(200)]
    identifiers = [make_identifier() for _ in range(200)]
    samples = [
        *((text, True) for text in keys),
        *((text, False) for text in identifiers),
    ]
    samples += [(None, True), ("", False), ("unlabelled", None)]
    trained_models = train_models(
        make_df(spark, samples, "text STRING, is_random BOOLEAN")
    )
    key_log_prob = build_reference_model(keys)
    identifier_log_prob = build_reference_model(identifiers)

    texts = [
        f"😀 {make_key()} {make_identifier()}; {make_identifier()}{make_key()[:6]}."
        for _ in range(40)
    ]
    expected = [
        [
            ("random", *match.span(), pytest.approx(log_ratio, abs=1e-4))
            for match in re.finditer("[A-Za-z0-9+/_-]{16,}", text)
            if (log_ratio := key_log_prob(match[0]) - identifier_log_prob(match[0]))
            >= MIN_EVIDENCE
        ]
        for text in texts
    ]
    assert detect_secret_spans(spark, texts, trained_models) == expected and any(
        expected
    )


def test_flags_unseen_keys_but_not_real_identifiers(spark, models):
    rng = random.Random(3)
    keys = [
        base64.b64encode(rng.randbytes(rng.randint(18, 40))).decode()
        for _ in range(150)
    ]
    for alphabet in (
        string.ascii_letters,
        string.ascii_uppercase,
        string.ascii_lowercase,
    ):
        keys += [
            "".join(rng.choices(alphabet + string.digits, k=32)) for _ in range(50)
        ]
    identifiers = [
        name for obj in (F, DataFrame, unittest.TestCase, pytest) for name in dir(obj)
    ]
    identifiers = [name for name in identifiers if len(name) >= 16]
    flagged = list(map(bool, detect_secret_spans(spark, keys + identifiers, models)))
    assert len(identifiers) > 100
    assert sum(flagged[: len(keys)]) >= 0.97 * len(keys)
    assert sum(flagged[len(keys) :]) <= 0.01 * len(identifiers)


def test_secrets_are_masked_and_reported_once(spark, models):
    texts = [
        f"é send {SECRET_KEY}== to read_the_whole_table",
        f"Token = '{SECRET_KEY}'",
        "token=short",
        None,
    ]
    masked_df = mask_secrets(documents(spark, enumerate(texts)), models).orderBy(
        "doc_id"
    )
    assert collect_rows(masked_df.select("text", F.size("spans"))) == [
        ("é send [random] to read_the_whole_table", 1),
        ("[assign]'", 1),
        ("token=short", 0),
        (None, 0),
    ]


def test_handles_edge_case_rows(spark, models):
    long_texts = [
        "word " * 200_000 + SECRET_KEY,
        f"é {SECRET_KEY} " * 10_000,
        "a" * 500_000,
        "token" + " " * 10**6,
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, SECRET_KEY),
        *[(3, SECRET_KEY)] * 2,
        *enumerate(long_texts, 4),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = find_secrets(docs, models)
    assert result_df.columns == docs.columns
    expected_counts = [
        (1, 0),
        (2, 0),
        (None, 1),
        (3, 1),
        (3, 1),
        (4, 1),
        (5, 10_000),
        (6, 1),
        (7, 0),
    ]
    assert_rows_equal(result_df.select("doc_id", F.size("spans")), expected_counts)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(spark):
    rows = [(n, f"one two three four five {n}") for n in range(50)] + [
        (None, "a"),
        (60, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    samples_df = generate_training_samples(docs, documents=10, per_document=3)
    assert 0 < samples_df.count() <= 2 * 10 * 3
    assert_rows_equal(generate_training_samples(docs.repartition(5), 10, 3), samples_df)
    assert_rows_equal(
        generate_training_samples(docs.union(docs)), generate_training_samples(docs)
    )


def test_empty_input_returns_default_models_and_empty_output(spark):
    docs = documents(spark, [])
    assert train_models(generate_training_samples(docs)) == CharacterModels()
    assert find_secrets(docs, CharacterModels()).isEmpty()
