"""Sample distinct SentencePiece segmentations for subword regularisation, and decode piece ids.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k samples k of
them without replacement. An A* search finds the top k without enumerating the rest: each set of paths
is assigned the maximum perturbed score of its members, and one of its subsets inherits that score
(Maddison, Tarlow and Minka, 2014; Kool, van Hoof and Welling, 2019).
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from pyspark.sql.types import StructField, StructType

from airtally.llm.arrays import expand_indices, sizes_to_offsets, split_by_budget
from airtally.llm.inputs import use_small_batches, to_utf8_bytes
from airtally.llm.lattice import Lattice, Vocabulary, LatticePath

# Byte budget for the texts batched into one lattice.
LATTICE_BYTES = 1 << 20
_SAMPLE_SCHEMA = "rank int, ids array<int>, log_prob double, perturbed_log_prob double, log_inclusion double, round_trip boolean"


def sample_segmentations(
    docs: DataFrame,
    model: str | Path,
    samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each full text, or all of them if there are fewer.

    Returns one row per sample: the ``key``, a 1-based ``rank`` in sampling order, the piece ``ids``, their
    ``log_prob`` over all segmentations of the text, the ``perturbed_log_prob``, and ``log_inclusion``,
    the log inclusion probability given the best unsampled score. Weighting samples by
    ``exp(log_prob - log_inclusion)`` gives unbiased estimates. ``round_trip`` indicates whether the ids
    decode to exactly the input text, and is false only if the model's normaliser changes the text.

    A smaller ``alpha`` gives more varied and longer segmentations. The noise depends only on ``seed`` and
    the key, so retries and duplicate rows give the same samples; null is a valid key. A null or empty
    text has a single, empty segmentation. Does not shuffle.
    """
    if samples < 1:
        raise ValueError("At least one sample must be drawn.")
    use_small_batches(docs.sparkSession)
    vocabulary = Vocabulary(model, alpha)
    inputs = docs.select(
        col(key).alias("key"),
        xxhash64(lit(seed), key).alias("seed"),
        to_utf8_bytes(text).alias("text"),
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_budget(
                pc.binary_length(batch["text"]).to_numpy(), LATTICE_BYTES
            ):
                yield _sample_batch(batch[chunk], vocabulary, samples)

    schema = StructType(
        [
            StructField("key", inputs.schema["key"].dataType),
            *StructType.fromDDL(_SAMPLE_SCHEMA),
        ]
    )
    return inputs.mapInArrow(sample_partition, schema).withColumnRenamed("key", key)


def decode_pieces(df: DataFrame, model: str | Path, ids: str = "ids") -> DataFrame:
    """Decode each array of piece ids into a ``text`` column.

    Control pieces are skipped, null or out-of-vocabulary ids decode as the unknown piece, and invalid
    UTF-8 bytes become U+FFFD. A null array decodes to an empty string.
    """
    vocabulary = Vocabulary(model)

    @arrow_udf("string")
    def decode_ids(id_arrays: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(id_arrays.value_lengths().fill_null(0).to_numpy())
        texts = vocabulary.decode(id_arrays.flatten().fill_null(-1).to_numpy(), offsets)
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return df.withColumn("text", decode_ids(ids))


@dataclass(order=True)
class _Hypothesis:
    """The set of paths that start with ``prefix`` followed by one of ``edges``. The best score sorts first."""

    cost: float
    prefix: np.ndarray = field(compare=False)
    log_prob: float = field(compare=False)
    edges: list[int] = field(compare=False)


class _PerturbedAStarSearch:
    """Gumbel-perturbed A* search over the segmentations of one text.

    The lattice's sums are an exact heuristic, so once a hypothesis is popped from the priority queue, its
    best child stays at the front until the path is complete. That descent is a random walk, vectorised
    across many texts. Branches not taken are pushed onto the queue with lower scores.
    """

    def __init__(self, lattice: Lattice, seed: int, samples: int):
        self.rng = np.random.default_rng(seed % (1 << 64))
        self.found: list[tuple[np.ndarray, float, float]] = []
        self._lattice, self._samples = lattice, samples
        self._agenda = [_Hypothesis(-self.rng.gumbel(), np.empty(0, np.int64), 0.0, [])]

    def descend(self, walk: LatticePath) -> None:
        """Complete the best remaining hypothesis, if any, following ``walk`` from the next segment onwards."""
        if not self._agenda:
            return
        best = heapq.heappop(self._agenda)
        lattice = self._lattice
        path, n_fixed_edges = walk.edges, 0
        if best.edges:
            head = np.concatenate(
                (best.prefix, lattice.finish_segment(self._take_edge(best), self.rng))
            )
            segments_done = np.count_nonzero(lattice.target[head] == 0)
            path = np.concatenate((head, path[walk.segment_starts[segments_done] :]))
            n_fixed_edges = len(best.prefix) + 1

        prefix_log_probs = np.zeros(len(path) + 1)
        np.cumsum(lattice.log_prob[path], out=prefix_log_probs[1:])
        self.found.append((lattice.piece[path], prefix_log_probs[-1], -best.cost))

        scores = (
            prefix_log_probs[:-1]
            + lattice.log_prob_of_siblings[path]
            - np.log(self.rng.standard_exponential(len(path)))
        )
        scores[:n_fixed_edges] = -np.inf
        # At most one branch is needed per remaining sample, plus one for the threshold.
        for _ in range(min(self._samples - len(self.found) + 1, len(path))):
            step = scores.argmax()
            if scores[step] > -np.inf:
                self._push(
                    best,
                    scores[step],
                    path[:step],
                    prefix_log_probs[step],
                    lattice.siblings(path[step]),
                )
                scores[step] = -np.inf

    def threshold(self) -> float:
        """Return the highest perturbed score among the unsampled segmentations."""
        return -self._agenda[0].cost if self._agenda else -math.inf

    def _take_edge(self, parent: _Hypothesis) -> int:
        """Sample the edge that inherits the parent's score, and requeue the remaining edges."""
        remaining = list(parent.edges)
        log_prob = self._lattice.log_prob
        edge = remaining.pop(
            (log_prob[remaining] + self.rng.gumbel(size=len(remaining))).argmax()
        )
        if remaining:
            score = (
                parent.log_prob
                + np.logaddexp.reduce(log_prob[remaining])
                + self.rng.gumbel()
            )
            self._push(parent, score, parent.prefix, parent.log_prob, remaining)
        return edge

    def _push(
        self,
        parent: _Hypothesis,
        score: float,
        prefix: np.ndarray,
        log_prob: float,
        edges: list[int],
    ) -> None:
        truncated_cost = float(np.logaddexp(parent.cost, -score))
        heapq.heappush(
            self._agenda, _Hypothesis(truncated_cost, prefix, log_prob, edges)
        )


def _sample_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, samples: int
) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    normalized = [vocabulary.normalize(text.decode(errors="replace")) for text in texts]
    lattice = Lattice(vocabulary, normalized)
    searches = [
        _PerturbedAStarSearch(lattice, seed, samples)
        for seed in batch["seed"].to_pylist()
    ]
    for _ in range(samples):
        draws = np.concatenate(
            [search.rng.random(len(text)) for search, text in zip(searches, normalized)]
        )
        for search, walk in zip(searches, lattice.walk(draws)):
            search.descend(walk)

    row_indices, ranks = expand_indices(
        np.array([len(search.found) for search in searches])
    )
    paths, log_probs, scores = zip(
        *(sample for search in searches for sample in search.found)
    )
    ids = np.concatenate(paths)
    offsets = sizes_to_offsets(np.array([len(path) for path in paths]))
    margins = (
        np.array(log_probs)
        - np.array([search.threshold() for search in searches])[row_indices]
    )
    return pa.record_batch(
        {
            "key": batch["key"].take(row_indices),
            "rank": (ranks + 1).astype(np.int32),
            "ids": pa.ListArray.from_arrays(offsets, ids),
            "log_prob": np.array(log_probs),
            "perturbed_log_prob": np.array(scores),
            "log_inclusion": _gumbel_log_survival(margins),
            "round_trip": [
                decoded == texts[row]
                for decoded, row in zip(vocabulary.decode(ids, offsets), row_indices)
            ],
        }
    )


def _gumbel_log_survival(margins: np.ndarray) -> np.ndarray:
    """Compute log(1 - exp(-exp(margin))), falling back to the margin itself where exp would underflow."""
    return np.where(
        margins < -40, margins, np.log(-np.expm1(-np.exp(np.clip(margins, -40, 40))))
    )
