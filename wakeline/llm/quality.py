"""A document quality classifier trained on pairwise preferences.

Each text gets a *strength*, a weighted sum of its surface-level quality signals. Under the
Bradley-Terry model (1952), the probability that one text is preferred to another is the sigmoid of their
strength difference, so the weights are fitted with logistic loss on feature differences. Strengths are
only relative, so the decision threshold is set at a quantile of the strengths of the whole corpus.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.values import ColumnLike
from wakeline.llm.batches import make_text_udf, to_utf8_bytes
from wakeline.llm.columns import pack_row, unpack_rows
from wakeline.llm.words import TokenizedTexts, window_hashes
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import create_literal_df

MAX_PAIRS = 40_000
PAIRS_PER_DOC = 8
REG_PARAM = 1e-3
MIN_SPREAD = 0.01
NEWTON_STEPS = 30
PASS_SCORE = 0.3

# Histogram bins per unit of strength and the clipping limit, which together bound the histogram's size.
STEPS_PER_UNIT = 256
MAX_STRENGTH = 128

# Uppercase letters, digits, punctuation groups, and the UTF-8 lead bytes of most other symbols.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,",
    "!?",
    ":;-'\"()",
    "|/\\",
    "#$%&*+=@^_`~",
    "<>[]{}",
    "\xc2\xe2\xef\xf0",
)
CLASS_MEMBERS = np.array(
    [[chr(byte) in chars for chars in CHARACTER_CLASSES] for byte in range(256)], float
)
N_FEATURES = len(CHARACTER_CLASSES) + 8

# Smooth the ratios as if each text had this much extra plain prose, so very short texts avoid extreme values.
PADDING_BYTES, PADDING_WORDS = 18, 3


def signals(texts: Sequence[bytes]) -> np.ndarray:
    """Compute language-agnostic quality signals: one row of ratios in [0, 1] per text.

    The signals measure unusual characters, repeated words, trigrams and lines, and line, word and text length.
    """
    words = TokenizedTexts(texts)
    lines = [text.splitlines() for text in texts]
    n_bytes = np.array(list(map(len, texts))) + PADDING_BYTES
    n_words = words.counts + PADDING_WORDS
    hashes = words.hashes()
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    trigrams = words.window_starts(3)
    byte_counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    ]
    adjacent_repeats = text_idx[1:][
        (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    ]
    byte_stats = [
        np.array(byte_counts) @ CLASS_MEMBERS,
        [
            sum(map(len, text_lines)) - sum(map(len, set(text_lines)))
            for text_lines in lines
        ],
        n_words,
    ]
    word_stats = [
        np.bincount(adjacent_repeats, minlength=len(texts)),
        *_count_repeated_hashes(text_idx, hashes, len(texts)),
        _count_repeated_hashes(
            text_idx[trigrams], window_hashes(hashes, 3)[trigrams], len(texts)
        )[0],
        np.minimum(list(map(len, lines)), n_words),
        n_words - words.counts,
    ]
    return np.hstack(
        [
            np.column_stack(byte_stats) / n_bytes[:, None],
            np.column_stack(word_stats) / n_words[:, None],
        ]
    )


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model over the `signals` and their square roots."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        preferences_df: DataFrame,
        max_pairs: int = MAX_PAIRS,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> "Ranker":
        """Fit the weights on `preferences_df`, whose rows hold the ids of a `better` and a `worse` document.

        At most `max_pairs` pairs are sampled by hash. Pairs with an unknown or null id are skipped, and
        documents are deduplicated by id. If no pairs remain, all weights are zero.
        """
        pairs = (
            preferences_df.select("better", "worse")
            .orderBy(F.xxhash64("better", "worse"))
            .take(max_pairs)
        )
        id_type = docs.schema[id_column].dataType.simpleString()
        ids_df = create_literal_df(
            docs.sparkSession,
            list({(id_,) for pair in pairs for id_ in pair}),
            f"id {id_type}",
        )
        signals_udf = make_text_udf(
            lambda texts: signals(to_utf8_bytes(texts)).tolist(), "array<double>"
        )
        sample_df = (
            docs.select(id_column, text)
            .toDF("id", "text")
            .join(F.broadcast(ids_df), "id", "left_semi")
        )
        signals_df = (
            sample_df.select("id", signals_udf("text").alias("signals"))
            .groupBy("id")
            .agg(F.min("signals"))
        )
        by_id = dict(signals_df.collect())
        row_idx = {id_: i for i, id_ in enumerate(by_id)}
        idx_pairs = [
            (row_idx[better], row_idx[worse])
            for better, worse in pairs
            if better in by_id and worse in by_id
        ]
        better, worse = np.array(idx_pairs, int).reshape(-1, 2).T
        features = _features(list(by_id.values()))
        # Scale by the standard deviation among preferred texts, so a signal they never show needs little weight.
        scale = MIN_SPREAD + (features[better].std(axis=0) if idx_pairs else 0)
        return cls(
            _fit_bradley_terry((features[better] - features[worse]) / scale) / scale
        )

    def strength(self, text: ColumnLike) -> Column:
        """Compute a text's strength. The difference of two strengths is the log-odds that the first text is better."""

        def compute_strengths(texts: pa.Array) -> np.ndarray:
            # Unlike a matrix product, this rounds identically regardless of a text's position in the batch.
            return (_features(signals(to_utf8_bytes(texts))) * self.weights).sum(axis=1)

        return make_text_udf(compute_strengths, "double")(text)


@dataclass(frozen=True)
class StrengthCounts:
    """A strength histogram: document, good-label and bad-label counts per non-empty bin, in ascending order."""

    steps: np.ndarray
    n_docs: np.ndarray
    n_good: np.ndarray
    n_bad: np.ndarray

    @classmethod
    def of(cls, scored_df: DataFrame, labels_df: DataFrame) -> "StrengthCounts":
        """Bin all documents by `strength`, counting `is_good` labels where available."""
        bin_id = F.floor(
            F.greatest(F.least("strength", F.lit(MAX_STRENGTH)), F.lit(-MAX_STRENGTH))
            * STEPS_PER_UNIT
        )
        grouped = scored_df.join(labels_df, "id", "left").groupBy(bin_id)
        rows = grouped.agg(
            F.count("*"), F.count_if("is_good"), F.count_if(~F.col("is_good"))
        ).collect()
        return cls(*np.array(sorted(rows), int).reshape(-1, 4).T)

    def quantile(self, share: float) -> float:
        """Return the strength below which `share` of the documents fall, as closely as ties allow."""
        return float(self._cuts()[np.abs(self._shares() - share).argmin()])

    def best_share(self) -> float:
        """Return the rejection rate that minimizes misclassified labels, breaking ties by the widest margin."""
        if not self.n_bad.any():
            return 0.0
        errors = np.cumsum([self.n_bad.sum(), *(self.n_good - self.n_bad)])
        margins = np.diff(self.steps, prepend=self.steps[0], append=self.steps[-1])
        return float(self._shares()[np.lexsort((-margins, errors))[0]])

    def _cuts(self) -> np.ndarray:
        """Return candidate thresholds: below all bins, midway between consecutive bins, and above all bins."""
        centers = (
            (self.steps + 0.5) / STEPS_PER_UNIT if len(self.steps) else np.zeros(1)
        )
        return np.concatenate(
            [centers[:1] - 1, (centers[:-1] + centers[1:]) / 2, centers[-1:] + 1]
        )

    def _shares(self) -> np.ndarray:
        return np.cumsum([0, *self.n_docs]) / max(self.n_docs.sum(), 1)


@dataclass(frozen=True)
class QualityModel:
    """A ranker and its decision threshold, the minimum strength a text needs to pass."""

    ranker: Ranker
    threshold: float

    def outputs(self, strength: Column) -> dict[str, Column]:
        """Return the `strength` column with the `score` and `predicted` label derived from it."""
        score = PASS_SCORE / (
            PASS_SCORE + (1 - PASS_SCORE) * F.exp(self.threshold - strength)
        )
        return {
            "strength": strength,
            "score": score,
            "predicted": (score >= PASS_SCORE).cast("int"),
        }

    def passes(self, text: ColumnLike) -> Column:
        """Return whether a text is predicted to be good. Null is treated as an empty string."""
        return self.outputs(self.ranker.strength(text))["predicted"] == 1


def classify_quality(
    docs: DataFrame,
    labels_df: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
    keep: Sequence[str] | None = None,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> DataFrame:
    """Train a ranker on binary quality labels (1 is good, 0 is bad) and score every document.

    Returns the columns in `keep` (default: all) plus `strength`, a `score` in [0, 1] that increases with
    it, and `predicted`, which is 1 for scores of at least `PASS_SCORE`. That score corresponds to the
    `reject_share` quantile of all strengths, by default the quantile that best agrees with all labels.
    Only the weights are fitted on a sample, of at most `max_pairs` preference pairs.

    Null texts are scored as empty strings, and long texts are scored in full. Identical texts and duplicate
    rows get the same score. Labels that are null, conflicting or match no document are ignored. Unless both
    classes are present, all documents tie; if no label is 0, all pass. Empty input gives empty output.
    Output columns overwrite columns of the same name.
    """
    model, scored_df = _train_and_score(
        docs,
        labels_df.select(id_column, label),
        reject_share,
        max_pairs,
        keep,
        id_column,
        text,
    )
    return unpack_rows(scored_df, model.outputs(F.col("strength")))


def train_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train the same model as `classify_quality` and return it for scoring other documents."""
    return _train_and_score(
        docs,
        labels_df.select(id_column, label),
        reject_share,
        max_pairs,
        [id_column],
        id_column,
        text,
    )[0]


def _train_and_score(
    docs: DataFrame,
    labels_df: DataFrame,
    reject_share: float | None,
    max_pairs: int,
    keep: Sequence[str] | None,
    id_column: str,
    text: str,
) -> tuple[QualityModel, DataFrame]:
    """Return the trained model and each `row` with the `strength` already computed to select the threshold."""
    resolved_df = materialize(_resolve_labels(docs.select(id_column), labels_df))
    ranker = Ranker.fit(
        docs,
        _sample_preference_pairs(resolved_df, max_pairs),
        max_pairs,
        id_column,
        text,
    )
    scored_df = materialize(
        docs.select(pack_row(keep), id_column, ranker.strength(text)).toDF(
            "row", "id", "strength"
        )
    )
    hist = StrengthCounts.of(scored_df, resolved_df)
    return (
        QualityModel(
            ranker,
            hist.quantile(hist.best_share() if reject_share is None else reject_share),
        ),
        scored_df,
    )


def _resolve_labels(ids_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return `is_good` for each labelled document, dropping invalid, conflicting and unmatched labels."""
    valid_df = (
        labels_df.toDF("id", "label")
        .selectExpr("id", "int(label) AS label")
        .filter("label IN (0, 1)")
    )
    consistent_df = (
        valid_df.groupBy("id")
        .agg(F.avg("label").alias("mean"))
        .filter("mean IN (0, 1)")
    )
    return consistent_df.join(ids_df.toDF("id"), "id", "left_semi").selectExpr(
        "id", "mean = 1 AS is_good"
    )


def _sample_preference_pairs(labels_df: DataFrame, max_pairs: int) -> DataFrame:
    """Sample good and bad documents, pairing each one in the majority class with a few from the other class."""
    good_ids, bad_ids = (
        [
            row.id
            for row in labels_df.filter(cond)
            .orderBy(F.xxhash64("id"))
            .take(max(max_pairs // PAIRS_PER_DOC, 1))
        ]
        for cond in ("is_good", "NOT is_good")
    )
    pairs = {
        (good_ids[i % len(good_ids)], bad_ids[(i + offset) % len(bad_ids)])
        for i in range(max(len(good_ids), len(bad_ids)) if good_ids and bad_ids else 0)
        for offset in range(PAIRS_PER_DOC)
    }
    id_type = labels_df.schema["id"].dataType.simpleString()
    return create_literal_df(
        labels_df.sparkSession, list(pairs), f"better {id_type}, worse {id_type}"
    )


def _count_repeated_hashes(
    text_idx: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate hashes per text, excluding first occurrences: in total and for the most frequent hash."""
    keys, counts = np.unique(
        text_idx << 40 | (hashes >> 24).view(np.int64), return_counts=True
    )
    dup_text_idx = keys[counts > 1] >> 40
    repeats = counts[counts > 1] - 1
    max_repeats = np.zeros(n_texts, int)
    np.maximum.at(max_repeats, dup_text_idx, repeats)
    return np.bincount(dup_text_idx, repeats, n_texts), max_repeats


def _features(ratios: Sequence) -> np.ndarray:
    matrix = np.reshape(ratios, (-1, N_FEATURES))
    return np.hstack([matrix, np.sqrt(matrix)])


def _fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Minimize L2-regularized mean logistic loss on better-minus-worse feature rows using Newton's method."""
    weights = np.zeros(differences.shape[1])
    penalty = REG_PARAM * max(len(differences), 1)
    for _ in range(NEWTON_STEPS):
        error_prob = (1 - np.tanh(differences @ weights / 2)) / 2
        gradient = penalty * weights - error_prob @ differences
        hessian = (
            penalty * np.eye(len(weights))
            + differences.T * (error_prob * (1 - error_prob)) @ differences
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights
