"""Tokenization, features and weak supervision (token labels from text labels) for the toxic-span tagger."""

import math
from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factatlas.llm.arrays import find_true_spans, mix64, is_run_start, concat_ranges
from factatlas.llm.batches import iter_text_slices
from factatlas.llm.crf import MAX_LOG_ODDS, fit, forward_backward
from factatlas.llm.texts import CodePoints, extract_substrings

# Prefix lengths used as features alongside the full word, so that inflected forms also match.
STEM_LENGTHS = (7, 6, 5, 4)
# Minimum fraction of the texts containing a cue that must be toxic.
MIN_CUE_PRECISION = 0.75
# Words whose evidence exceeds the chance threshold by this factor become cues without being ranked.
STRONG_EVIDENCE_FACTOR = 1.5
REGULARIZATION_STRENGTH = 0.03
# The optimizer warm-starts with many cheap iterations on excerpts within this radius of an
# informative token, then continues on all tokens.
EXCERPT_RADIUS = 5
WARM_START_ITERATIONS = 80
FULL_DATA_ITERATIONS = 12
# The full dataset has about a million features, so keep the optimizer history short.
FULL_DATA_HISTORY_SIZE = 2
# Features with a smaller absolute weight, nearly all rare words, are not shipped to the tasks.
WEIGHT_PRUNING_THRESHOLD = 0.01


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the raw tokens, the token count per text, and each token's start and end in its text."""
    characters = CodePoints.of(texts)
    spans = find_true_spans(characters.mapped(str.isalnum, bool), characters.borders)
    counts = np.diff(np.searchsorted(spans[0], characters.borders))
    text_starts = np.repeat(characters.borders[:-1], counts)
    raw_tokens = extract_substrings(
        characters.data, *(characters.byte_offsets[offsets] for offsets in spans)
    )
    return (
        raw_tokens,
        counts,
        *((offsets - text_starts).astype(np.int32) for offsets in spans),
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into lowercase alphanumeric tokens.

    Attributes:
        vocabulary: The distinct tokens.
        ids: Vocabulary index of each token.
        borders: Index of each text's first token, followed by the total token count.
        starts: Start offset of each token within its text, in code points.
        ends: End offset of each token.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize an Arrow array of strings."""
        chunks = [
            _tokenize(texts[text_slice]) for text_slice in iter_text_slices(texts)
        ]
        raw_tokens, counts, starts, ends = zip(*chunks or [_tokenize(texts)])
        encoded = pa.concat_arrays(raw_tokens).dictionary_encode()
        lowercased = pc.utf8_lower(encoded.dictionary).dictionary_encode()
        ids = lowercased.indices.take(encoded.indices).to_numpy()
        boundaries = np.concatenate([[0], *counts]).cumsum()
        return cls(
            lowercased.dictionary,
            ids,
            boundaries,
            np.concatenate(starts),
            np.concatenate(ends),
        )

    @property
    def texts(self) -> np.ndarray:
        """Index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.borders) - 1), np.diff(self.borders))

    @property
    def follows(self) -> np.ndarray:
        """Whether each token has a preceding token in the same text."""
        has_previous = np.ones(len(self.ids) + 1, bool)
        has_previous[self.borders] = False
        return has_previous[:-1]

    def forms(self) -> list[pa.Array]:
        """Return the vocabulary, followed by its stems for each of the ``STEM_LENGTHS``."""
        stems = (
            pc.utf8_slice_codeunits(self.vocabulary, 0, length)
            for length in STEM_LENGTHS
        )
        return [self.vocabulary, *stems]

    def templates(self) -> list[tuple[pa.Array, np.ndarray]]:
        """Return each feature template's values and every token's index into them.

        The templates are the token's forms, its length, and the previous and next tokens.
        """
        token_features = [*self.forms(), pc.utf8_length(self.vocabulary)]
        padded_vocab = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        has_previous = self.follows
        padding_id = len(self.vocabulary)
        prev_ids = np.where(has_previous, np.roll(self.ids, 1), padding_id)
        next_ids = np.where(
            np.roll(has_previous, -1), np.roll(self.ids, -1), padding_id
        )
        return [
            *((values, self.ids) for values in token_features),
            (padded_vocab, prev_ids),
            (padded_vocab, next_ids),
        ]


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _context_diversity(
    form_ids: np.ndarray, prev_ids: np.ndarray, next_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Estimate each form's effective number of contexts as the maximum of two measures.

    Near-duplicate texts inflate neither measure. The inverse Simpson index tolerates one fixed
    neighbor, and the summed novelty of occurrences tolerates one dominant context.
    """
    left = _pack_pairs(form_ids, prev_ids)
    right = _pack_pairs(form_ids, next_ids)
    sum_of_squares = np.bincount(
        form_ids, _occurrence_counts(mix64(left) + 3 * mix64(right)), vocab_size
    )
    novelty = np.bincount(
        form_ids, 1 / np.maximum(*map(_occurrence_counts, (left, right))), vocab_size
    )
    return np.maximum(
        np.bincount(form_ids, minlength=vocab_size) ** 2
        / np.maximum(sum_of_squares, 1),
        novelty,
    )


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute the one-sided log-likelihood ratio of each form's toxicity rate against the base rate."""
    rate = (toxic_counts / np.maximum(toxic_counts + clean_counts, 1)).clip(
        base_rate, 1 - 1e-9
    )
    return toxic_counts * np.log(rate / base_rate) + clean_counts * np.log(
        (1 - rate) / (1 - base_rate)
    )


def label_tokens(tokens: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Derive token labels from text labels, marking tokens that match a *cue* in a toxic text.

    A cue is a word or stem that is rare in clean texts and too frequent in toxic ones to be due to
    chance, after correcting for multiple comparisons. Cues are selected greedily: texts containing
    one count as explained, and only the remaining texts provide evidence for further cues. Words
    with strong evidence are selected first, so a stem is used only when its words are individually
    too rare. A form's support is capped by its context diversity, so benign words in a heavily
    duplicated toxic text do not become cues.
    """
    text_ids = tokens.texts
    labels = np.zeros(len(tokens.ids), bool)
    in_toxic_text = is_toxic[text_ids]
    vocab_size = len(tokens.vocabulary)
    prev_ids = np.roll(tokens.ids, 1)
    next_ids = np.roll(tokens.ids, -1)

    def count_texts(form_ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        pairs = np.sort(_pack_pairs(form_ids[mask], text_ids[mask]))
        return np.bincount(pairs[is_run_start(pairs)] >> 32, minlength=vocab_size)

    forms = [_dictionary_encode(values)[tokens.ids] for values in tokens.forms()]
    clean_counts = [count_texts(form_ids, ~in_toxic_text) for form_ids in forms]
    toxic_counts = [count_texts(form_ids, in_toxic_text) for form_ids in forms]
    chance_threshold = math.log(
        1 + sum(np.count_nonzero(counts > 1) for counts in toxic_counts)
    )
    is_candidate = in_toxic_text & (toxic_counts[0] > clean_counts[0])[tokens.ids]

    def score_forms(form_type: int, unexplained: np.ndarray) -> np.ndarray:
        form_ids = forms[form_type]
        base_rate = unexplained.sum() / (unexplained | ~is_toxic).sum()
        is_precise = toxic_counts[form_type] >= MIN_CUE_PRECISION * (
            toxic_counts[form_type] + clean_counts[form_type]
        )
        is_eligible = is_candidate & is_precise[form_ids] & unexplained[text_ids]
        diversity = _context_diversity(
            form_ids[is_eligible],
            prev_ids[is_eligible],
            next_ids[is_eligible],
            vocab_size,
        )
        support = np.minimum(count_texts(form_ids, is_eligible), diversity)
        return (support >= 2) * _log_likelihood_ratio(
            support, clean_counts[form_type], base_rate
        )

    unexplained = is_toxic.copy()
    while unexplained.any() and not is_toxic.all():
        is_cue = (
            score_forms(0, unexplained) > STRONG_EVIDENCE_FACTOR * chance_threshold
        )[forms[0]]
        if not is_cue.any():
            evidence = np.stack(
                [score_forms(form_type, unexplained) for form_type in range(len(forms))]
            )
            if evidence.max() <= chance_threshold:
                break
            form_type, best_form_id = np.unravel_index(
                evidence.argmax(), evidence.shape
            )
            is_cue = forms[form_type] == best_form_id
        labels |= is_candidate & is_cue
        unexplained[text_ids[labels]] = False
    return labels


def _select_excerpts(tokens: TokenizedTexts, labels: np.ndarray) -> np.ndarray:
    """Return the indices of tokens near any token that shares a form with a positively labeled one."""
    is_informative = np.zeros(len(tokens.vocabulary), bool)
    for form_ids in map(_dictionary_encode, tokens.forms()):
        is_informative |= np.isin(form_ids, form_ids[tokens.ids[labels]])
    centers = np.flatnonzero(is_informative[tokens.ids])
    excerpt_indices = concat_ranges(
        centers - EXCERPT_RADIUS, np.full(len(centers), 2 * EXCERPT_RADIUS + 1)
    )
    return np.unique(excerpt_indices.clip(0, len(labels) - 1))


def _fit_initial_weights(
    feature_ids: np.ndarray,
    tokens: TokenizedTexts,
    labels: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Fit on the excerpts and return the feature weights, followed by the bias and transition weight."""
    indices = _select_excerpts(tokens, labels)
    weights = np.zeros(num_features)
    has_previous = tokens.follows[indices] & (np.diff(indices, prepend=-2) == 1)
    seen_ids, remapped_ids = np.unique(feature_ids[:, indices], return_inverse=True)
    weights[seen_ids], bias, transition_weight = fit(
        remapped_ids,
        labels[indices],
        has_previous,
        REGULARIZATION_STRENGTH,
        WARM_START_ITERATIONS,
    )
    return np.append(weights, [bias, transition_weight])


@dataclass(frozen=True)
class SpanTagger:
    """A conditional random field (CRF) tagger. An untrained instance tags nothing.

    Attributes:
        features: The known values and their weights for each feature template.
    """

    features: list[tuple[pa.Array, np.ndarray]] = field(default_factory=list)
    bias: float = -MAX_LOG_ODDS
    bond: float = 0.0

    @classmethod
    def trained_on(cls, tokens: TokenizedTexts, labels: np.ndarray) -> Self:
        """Train the CRF on all the given labeled tokens."""
        if not labels.any():
            return cls()
        templates = [
            (values.dictionary_encode(), ids) for values, ids in tokens.templates()
        ]
        offsets = np.cumsum(
            [0, *(len(encoded.dictionary) for encoded, _ in templates)], dtype=np.int32
        )
        feature_ids = np.empty((len(templates), len(labels)), np.int32)
        for row, (encoded, ids), offset in zip(feature_ids, templates, offsets):
            row[:] = encoded.indices.to_numpy()[ids] + offset
        initial_weights = _fit_initial_weights(feature_ids, tokens, labels, offsets[-1])
        weights, bias, transition_weight = fit(
            feature_ids,
            labels,
            tokens.follows,
            REGULARIZATION_STRENGTH,
            FULL_DATA_ITERATIONS,
            initial_weights,
            FULL_DATA_HISTORY_SIZE,
        )
        features = []
        for (values, _), template_weights in zip(
            templates, np.split(weights, offsets[1:-1])
        ):
            keep_mask = np.abs(template_weights) >= WEIGHT_PRUNING_THRESHOLD
            features.append(
                (values.dictionary.filter(keep_mask), template_weights[keep_mask])
            )
        return cls(features, bias, transition_weight)

    def marginals(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return each token's marginal probability of being in a toxic span."""
        scores = np.full(len(tokens.ids), self.bias)
        for (values, ids), (known_values, weights) in zip(
            tokens.templates(), self.features
        ):
            weight_indices = (
                pc.index_in(values, known_values)
                .fill_null(len(known_values))
                .to_numpy()
            )
            scores += np.append(weights, 0.0)[weight_indices][ids]
        return forward_backward(scores, self.bond * tokens.follows).marked
