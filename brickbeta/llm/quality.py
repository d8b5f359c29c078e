"""Score document quality line by line.

A linear-chain conditional random field (CRF) labels each line good or bad using its own features and those of the
adjacent lines. A document's score is the length-weighted mean of its lines' probabilities of being good.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, struct, xxhash64

from brickbeta.llm.arrays import to_binary_array, get_bytes_and_offsets, to_list_array
from brickbeta.llm.columns import sanitize_text, with_computed_columns
from brickbeta.llm.crf import LinearChains, minimise_bfgs
from brickbeta.llm.line_features import N_FEATURES, extract_line_features
from brickbeta.storage.scratch import checkpoint, repartition_for_write, scratch_scope

MIN_SCORE = 0.7

_LINE_BYTES = 4 * N_FEATURES
# Prior log-odds that a line is good, set so that a model with no training data rejects no non-blank text.
_PRIOR_LOG_ODDS = 2.0


@dataclass(frozen=True)
class QualityModel:
    """CRF weights for line and context features, and the transition weight for adjacent lines with the same label."""

    weights: tuple[float, ...]
    stickiness: float

    def score(self, texts: pa.Array) -> list:
        """Return each text's score and the probability that each of its lines is good."""
        lines = extract_line_features(texts)
        unary = _PRIOR_LOG_ODDS + _add_context_features(
            lines.features, lines.offsets
        ) @ np.array(self.weights)
        line_probs = LinearChains(lines.offsets).marginals(unary, self.stickiness)
        weighted_sum, total_length = np.add.reduceat(
            [line_probs * lines.lengths, lines.lengths], lines.offsets[:-1], axis=1
        )
        return [
            weighted_sum / np.maximum(total_length, 1),
            to_list_array(line_probs, lines.offsets),
        ]


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate the features and bias term of the current, previous and next lines, zero-padded at text edges."""
    current = np.column_stack([features, np.ones(len(features))])
    previous = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    previous[offsets[:-1]] = following[offsets[1:] - 1] = 0
    return np.hstack([current, previous, following])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 150_000,
    penalty: float = 1.0,
) -> QualityModel:
    """Train on documents whose ``quality`` in ``labels`` is 1 or 0. Each line inherits its document's label.

    Whole documents are sampled by id hash, up to ``max_documents`` documents and ``max_lines`` lines in total.
    Null labels, labels without an id and conflicting labels are dropped, and duplicate rows count once. With no
    training examples, every non-blank text scores 0.88.
    """
    sample = _sample_training_data(docs, labels, max_documents, max_lines)
    data, byte_offsets = get_bytes_and_offsets(sample["features"].combine_chunks())
    offsets = byte_offsets // _LINE_BYTES
    design_matrix = _add_context_features(
        np.frombuffer(data, np.float32).reshape(-1, N_FEATURES), offsets
    )
    targets = np.repeat(sample["quality"].to_numpy().astype(float), np.diff(offsets))
    # Labels are constant within a document, so chain documents in pairs to expose the model to label transitions.
    chains = LinearChains(np.append(offsets[:-1:2], offsets[-1]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, unary_grad, transition_grad = chains.loss(
            _PRIOR_LOG_ODDS + design_matrix @ params[:-1], params[-1], targets
        )
        gradient = np.append(unary_grad @ design_matrix, transition_grad)
        return loss + penalty * (params @ params) / 2, gradient + penalty * params

    *weights, transition_weight = minimise_bfgs(
        objective, design_matrix.shape[1] + 1, tolerance=1e-4
    ).tolist()
    return QualityModel(tuple(weights), transition_weight)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Sample labelled documents and return their ``quality`` and packed line ``features``."""
    labels_by_doc = labels.filter(
        col("doc_id").isNotNull() & col("quality").isin(0, 1)
    ).groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(avg("quality").alias("quality")).filter(
        col("quality").isin(0, 1)
    )
    sampled_labels = broadcast(
        consistent_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    with_features = with_computed_columns(
        texts, _extract_packed_features, [col("text")], "features binary"
    )
    n_lines = (octet_length("features") / _LINE_BYTES).alias("n_lines")
    examples = with_features.select(
        xxhash64("doc_id", "text").alias("draw"), "quality", "features", n_lines
    ).distinct()
    with scratch_scope():
        examples = checkpoint(repartition_for_write(examples)).filter(
            col("n_lines") <= max_lines
        )
        line_counts = (
            examples.select("draw", "n_lines").orderBy("draw").limit(max_documents)
        )
        running_totals = line_counts.select(
            "draw", F.sum("n_lines").over(Window.orderBy("draw")).alias("total")
        )
        selected_keys = broadcast(running_totals.filter(col("total") <= max_lines))
        return examples.join(selected_keys, "draw", "semi").toArrow().sort_by("draw")


def _extract_packed_features(texts: pa.Array) -> list:
    lines = extract_line_features(texts)
    return [to_binary_array(lines.features.tobytes(), lines.offsets * _LINE_BYTES)]


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (from 0 to 1) and ``line_scores`` (each line's probability of being good).

    Scores depend only on the full text, so identical texts get identical scores. Null, empty or blank texts score 0.
    """
    return with_computed_columns(
        docs,
        model.score,
        [sanitize_text(text_col)],
        "score double, line_scores array<double>",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score``, leaving their columns unchanged."""
    scored = score_quality(docs.select(struct("*").alias("row")), model, "row.text")
    return scored.filter(col("score") >= min_score).select("row.*")
