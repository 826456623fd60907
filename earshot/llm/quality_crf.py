"""Document quality from a linear-chain conditional random field over lines.

Every line gets the label good or bad.  A line's evidence comes from its own
measurements and those of the lines before and after it, and the chain carries
evidence further.  A document's score is the mean probability of its lines being
good, weighted by their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.text import ROWS_PER_BATCH, as_bytes, hash_words, map_batches, sample_by_hash

# Documents with a score from this value on count as good.
GOOD = 0.7

# Bounds of the training sample: documents, and lines per document.
MAX_TRAINING_DOCS = 6_000
MAX_TRAINING_LINES = 300

_SPACES = " \t\n\x0b\f\r"
_LETTER, _UPPER, _DIGIT, _SPACE, _STOP, _SYMBOL, _MARK = range(7)


def _character_classes() -> np.ndarray:
    """Class of every character below U+3000; later ones count as letters."""
    classes = np.full(0x3000, _SYMBOL, np.uint8)
    for code in range(0x3000):
        char = chr(code)
        if char.isupper():
            classes[code] = _UPPER
        elif char.isalpha():
            classes[code] = _LETTER
        elif char.isdigit():
            classes[code] = _DIGIT
        elif char.isspace():
            classes[code] = _SPACE
        elif char in ".,;:'\"-()":
            classes[code] = _STOP
        elif char in "!?":
            classes[code] = _MARK
    return classes


_CLASSES = _character_classes()
N_OWN = 10
N_FEATURES = 3 * N_OWN + 3


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line that has a word, and the lines' lengths.

    A line's own measurements are shares of character classes, mean word length,
    the share of distinct words, its length and whether an earlier line equals
    it.  The row also holds those of its neighbours, zero beyond the ends.
    """
    lines = [line for line in (text or "").split("\n") if line.strip(_SPACES)]
    if not lines:
        return np.empty((0, N_FEATURES), np.float32), np.empty(0)
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    line_of = np.repeat(np.arange(len(lines)), lengths)
    kinds = np.where(codes < len(_CLASSES), _CLASSES[np.minimum(codes, len(_CLASSES) - 1)], _LETTER)
    counts = np.bincount(line_of * 7 + kinds, minlength=7 * len(lines)).reshape(-1, 7)
    encoded = [as_bytes(line) for line in lines]
    hashes, starts = hash_words(b"\n".join(encoded))
    edges = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(lines)) + 1)
    word_line = np.searchsorted(edges, starts, "right")
    n_words = np.bincount(word_line, minlength=len(lines))
    order = np.lexsort((hashes, word_line))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (word_line[order][1:] != word_line[order][:-1])
    distinct = np.bincount(word_line[order], fresh, len(lines))
    seen: set[str] = set()
    repeated = [line in seen or seen.add(line) is not None for line in lines]
    own = np.empty((len(lines), N_OWN), np.float32)
    letters = counts[:, _LETTER] + counts[:, _UPPER]
    own[:, 0] = counts[:, _UPPER] / np.maximum(letters, 1)
    own[:, 1] = counts[:, _DIGIT] / lengths
    own[:, 2] = counts[:, _STOP] / n_words
    own[:, 3] = np.minimum(counts[:, _SYMBOL] / n_words, 3)
    own[:, 4] = np.minimum(counts[:, _MARK] / n_words, 3)
    own[:, 5] = np.log1p(lengths / n_words)
    own[:, 6] = distinct / n_words
    own[:, 7] = np.log1p(n_words)
    own[:, 8] = (n_words > 8) * (1 - distinct / n_words)
    own[:, 9] = repeated
    rows = np.zeros((len(lines), N_FEATURES), np.float32)
    rows[:, :N_OWN] = own
    rows[1:, N_OWN : 2 * N_OWN] = own[:-1]
    rows[:-1, 2 * N_OWN : 3 * N_OWN] = own[1:]
    rows[0, -3] = rows[-1, -2] = rows[:, -1] = 1
    return rows, lengths


@dataclass(frozen=True)
class LineModel:
    """Weights of the features for "good" and scores of moving between bad (0) and good (1)."""

    weights: np.ndarray
    moves: np.ndarray


def _chains(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row of every chain, longest chain first, and how many chains reach each step."""
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    return starts[order], active


def _messages(evidence: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of "good" for the rows of all chains at once."""
    starts, active = _chains(lengths)
    forward, backward = evidence.copy(), np.zeros_like(evidence)
    for step in range(1, len(active)):
        rows = starts[: active[step]] + step
        before = forward[rows - 1]
        forward[rows] += np.logaddexp(moves[1, 1] + before, moves[0, 1]) - np.logaddexp(moves[1, 0] + before, moves[0, 0])
    for step in range(len(active) - 1, 0, -1):
        rows = starts[: active[step]] + step
        after = evidence[rows] + backward[rows]
        backward[rows - 1] = np.logaddexp(moves[1, 1] + after, moves[1, 0]) - np.logaddexp(moves[0, 1] + after, moves[0, 0])
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def marginals(model: LineModel, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Probability of "good" for every line; ``lengths`` are the chains' line counts in row order."""
    forward, backward = _messages(features @ model.weights, model.moves, lengths)
    return _sigmoid(forward + backward)


def fit_lines(features: np.ndarray, lengths: np.ndarray, good: np.ndarray, steps: int = 400, rate: float = 0.05,
              decay: float = 1e-3) -> LineModel:
    """Fit by gradient steps on the conditional likelihood; every line has its document's label.

    Documents count alike whatever their number of lines.
    """
    scale = np.maximum(features.std(0), 1e-3)
    scaled = features / scale
    labels = np.repeat(good, lengths).astype(float)
    share = np.repeat(1 / lengths, lengths) / len(lengths)
    inner = np.ones(len(labels), bool)
    inner[np.cumsum(lengths) - 1] = False
    here = np.flatnonzero(inner)
    values = np.zeros(features.shape[1] + 4)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, moves = values[:-4], values[-4:].reshape(2, 2)
        evidence = scaled @ weights
        forward, backward = _messages(evidence, moves, lengths)
        gradient = np.empty_like(values)
        gradient[:-4] = scaled.T @ ((labels - _sigmoid(forward + backward)) * share)
        after = evidence[here + 1] + backward[here + 1]
        joint = np.stack([np.full(len(here), moves[0, 0]), moves[0, 1] + after,
                          moves[1, 0] + forward[here], moves[1, 1] + forward[here] + after])
        joint = np.exp(joint - joint.max(0, initial=-np.inf)) if len(here) else joint
        joint = joint / joint.sum(0) if len(here) else joint
        y, z = labels[here], labels[here + 1]
        gradient[-4:] = (np.stack([(1 - y) * (1 - z), (1 - y) * z, y * (1 - z), y * z]) - joint) @ share[here]
        gradient -= decay * values
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        values = values + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return LineModel(values[:-4] / scale, values[-4:].reshape(2, 2))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
        max_docs: int = MAX_TRAINING_DOCS) -> LineModel:
    """Fit on at most ``max_docs`` labelled documents, those whose texts have the smallest hashes.

    Labels are 0 and 1; rows without a label, without words or with more than
    ``MAX_TRAINING_LINES`` lines are left out.  Lines are measured on the
    executors and only the measurements are collected.  Without any labelled row
    every line is as likely good as bad.
    """
    usable = labelled.where(F.col(label_col).isin(0, 1) & F.col(text_col).rlike(r"\S")
                            & (F.size(F.split(text_col, "\n")) <= MAX_TRAINING_LINES))
    # Copies count once, as bad if any of them is.
    sample = (sample_by_hash(usable.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")),
                             "text", max_docs).groupBy("text").agg(F.min("label").alias("label")))

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [line_features(text)[0].tobytes() for text in batch.column(0).to_pylist()]
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["features", "label"])

    collected = sorted((bytes(r.features), r.label) for r in map_batches(sample, measure, "features binary, label int").collect())
    rows = [(np.frombuffer(f, np.float32).reshape(-1, N_FEATURES), label) for f, label in collected if f]
    if not rows:
        return LineModel(np.zeros(N_FEATURES), np.zeros((2, 2)))
    return fit_lines(np.concatenate([f for f, _ in rows]), np.array([len(f) for f, _ in rows]), np.array([y for _, y in rows]))


def score(docs: DataFrame, model: LineModel, text_col: str = "text", output_col: str = "score") -> DataFrame:
    """Add each document's quality score from 0 to 1.

    A text without words, null included, has no lines to judge and scores 0.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        measured = [line_features(t.as_py()) for t in texts]
        counts = np.array([len(f) for f, _ in measured], np.int64)
        good = marginals(model, np.concatenate([f for f, _ in measured]), counts)
        weights = np.concatenate([w for _, w in measured]).astype(float)
        doc = np.repeat(np.arange(len(counts)), counts)
        total = np.bincount(doc, weights, len(counts))
        return pa.array(np.bincount(doc, good * weights, len(counts)) / np.maximum(total, 1))

    return docs.withColumn(output_col, quality(F.col(text_col)))
