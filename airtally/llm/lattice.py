"""SentencePiece segmentation lattices for batches of texts, with a transition probability for each edge."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from airtally.llm.arrays import to_binary_array, flatten_binary_array, sizes_to_offsets

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"


class Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback, stored as a byte-level trie.

    ``weights`` are log-probabilities scaled by ``alpha``. Unigram models provide them directly. BPE models
    only rank their pieces, so probabilities are derived from the ranks using Zipf's law.
    """

    def __init__(self, model: str | Path, alpha: float = 1.0):
        self._processor = processor = SentencePieceProcessor(model_file=str(model))
        ids = range(processor.vocab_size())
        self.byte_pieces = np.array([i for i in ids if processor.is_byte(i)], np.int32)
        if len(self.byte_pieces) != 256:
            raise ValueError(
                "The model needs byte fallback, or some texts could not be spelled."
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        self.spellings = {
            i: processor.id_to_piece(i).replace(SPACE_MARK, " ").encode()
            for i in normal_ids
        }

        scores = np.array([processor.get_score(i) for i in normal_ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.weights = np.full(len(ids), alpha * scores.min())
        self.weights[normal_ids] = alpha * scores

        surfaces = self.spellings | {
            int(piece): bytes([byte]) for byte, piece in enumerate(self.byte_pieces)
        }
        self._surfaces = pa.array(
            [surfaces.get(i) or processor.decode([i]).encode() for i in ids],
            pa.large_binary(),
        )
        self._adds_space = self.normalize("a").startswith(b" ")
        self._opens_word = np.array(
            [self.spellings.get(i, b"").startswith(b" ") for i in ids]
        )
        self._build_trie()

    def normalize(self, text: str) -> bytes:
        """Apply the model's normalisation and return the UTF-8 bytes to tokenize."""
        return self._processor.normalize(text).replace(SPACE_MARK, " ").encode()

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode each id sequence delimited by ``offsets``. Out-of-vocabulary ids map to the unknown piece."""
        ids = np.where(
            (ids >= 0) & (ids < len(self.weights)), ids, self._processor.unk_id()
        )
        data, byte_offsets = flatten_binary_array(self._surfaces.take(ids))
        starts = byte_offsets[offsets[:-1]]
        stops = byte_offsets[offsets[1:]]
        if self._adds_space:
            non_empty = np.flatnonzero(stops > starts)
            first_ids = ids[
                np.searchsorted(byte_offsets, starts[non_empty], "right") - 1
            ]
            starts[non_empty] += self._opens_word[first_ids]
        return [data[start:stop].tobytes() for start, stop in zip(starts, stops)]

    def matches(
        self, heads: np.ndarray, tails: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return prefix matches as (string ids, piece ids, remaining suffix ids), shortest pieces first.

        String 0 is empty, and string ``n`` is the byte ``heads[n]`` followed by string ``tails[n]``.
        """
        char_sizes = np.uint8(1) + (heads >= 0xC0) + (heads >= 0xE0) + (heads >= 0xF0)
        needs_fallback = np.arange(len(heads)) > 0
        prefix_matches = []
        strings = suffixes = np.flatnonzero(needs_fallback & (heads & 0xC0 != 0x80))
        nodes = np.zeros(len(strings), np.int64)
        while len(strings):
            nodes = self._branches.get_indexer(nodes << 8 | heads[suffixes]) + 1
            suffixes = tails[suffixes]
            pieces = self._piece_at[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matched = strings[terminal]
            prefix_matches.append((matched, pieces[terminal], suffixes[terminal]))
            needs_fallback[matched] &= char_sizes[matched] != len(prefix_matches)
            active = np.flatnonzero((nodes > 0) & (suffixes > 0))
            strings = strings[active]
            nodes = nodes[active]
            suffixes = suffixes[active]
        strings = np.flatnonzero(needs_fallback)
        return [
            (strings, self.byte_pieces[heads[strings]], tails[strings]),
            *prefix_matches,
        ]

    def _build_trie(self) -> None:
        branches, piece_by_node = {}, {}
        # Whether two bytes can be adjacent within a piece or a UTF-8 character.
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, 0x80:0xC0] = True
        for piece, piece_bytes in self.spellings.items():
            node = 0
            for byte in piece_bytes:
                node = branches.setdefault(node << 8 | byte, len(branches) + 1)
            piece_by_node[node] = piece
            self.joins[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
        self._branches = pd.Index(list(branches))
        self._piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(branches) + 1)], np.int32
        )


@dataclass(frozen=True)
class LatticePath:
    """A path through one text's lattice. ``segment_starts`` holds each segment's offset into ``edges``."""

    edges: np.ndarray
    segment_starts: np.ndarray


class Lattice:
    """Segmentation lattices for a batch of normalised texts.

    Texts are split into segments (roughly words) at boundaries that no piece crosses. Each node represents
    a remaining suffix and is shared by all segments that end with it; node 0 is the empty suffix. The
    outgoing edges of node ``n`` range from ``first_edge[n]`` to ``first_edge[n + 1]``, exclusive.
    ``log_prob`` is the log-probability of an edge given its source node, marginalised over all continuations.
    """

    def __init__(self, vocabulary: Vocabulary, texts: Sequence[bytes]):
        data, offsets = flatten_binary_array(pa.array(texts, pa.large_binary()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joins.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        self._borders = np.flatnonzero(is_boundary)
        self._first_segment = np.searchsorted(self._borders, offsets)
        segments = to_binary_array(data, self._borders).dictionary_encode()
        self._entries = self._link(
            vocabulary, *flatten_binary_array(segments.dictionary)
        )[segments.indices.to_numpy()]

    def walk(self, draws: np.ndarray) -> list[LatticePath]:
        """Sample a path for each text, vectorised across segments. ``draws`` holds one uniform sample per byte."""
        segments = np.arange(len(self._entries))
        nodes = self._entries
        steps = []
        lengths = np.zeros(len(segments), np.int64)
        while len(segments):
            edges = self._choose(nodes, draws[len(steps) :][self._borders[segments]])
            steps.append((segments, edges))
            lengths[segments] = len(steps)
            nodes = self.target[edges]
            active = np.flatnonzero(nodes > 0)
            segments, nodes = segments[active], nodes[active]
        starts = sizes_to_offsets(lengths)
        path = np.empty(starts[-1], np.int64)
        for step, (segments, edges) in enumerate(steps):
            path[step:][starts[segments]] = edges
        segment_ranges = pairwise(self._first_segment.tolist())
        return [
            LatticePath(path[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
            for a, b in segment_ranges
        ]

    def finish_segment(self, edge: int, rng: np.random.Generator) -> list[int]:
        """Sample a path that starts with ``edge`` and continues to the end of its segment."""
        path = [edge]
        while node := self.target[path[-1]]:
            edge, draw = self.first_edge[node], rng.random()
            while self._cumulative[edge] <= draw:
                edge += 1
            path.append(edge)
        return path

    def siblings(self, edge: int) -> list[int]:
        """Return the other edges with the same source node."""
        node = self._source[edge]
        return [
            other
            for other in range(self.first_edge[node], self.first_edge[node + 1])
            if other != edge
        ]

    def _choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        edges = self.first_edge[nodes]
        pending = np.flatnonzero(self._cumulative[edges] <= draws)
        while len(pending):
            edges[pending] = next_edges = edges[pending] + 1
            pending = pending[self._cumulative[next_edges] <= draws[pending]]
        return edges

    def _link(
        self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Build the nodes and edges for the distinct segments and return each segment's start node."""
        # Nodes are numbered by suffix length, so an edge always leads to a lower level.
        sizes = np.diff(offsets)
        order = np.argsort(-sizes)
        ends = offsets[1:][order]
        start_nodes = np.zeros(len(sizes), np.int64)
        suffixes = [np.zeros(1, np.int64)]
        level_offsets = [0, 1]
        for size, count in enumerate(np.cumsum(np.bincount(sizes)[:0:-1])[::-1], 1):
            codes, uniques = pd.factorize(
                start_nodes[:count] << 8 | data[ends[:count] - size]
            )
            start_nodes[:count] = codes + level_offsets[-1]
            suffixes.append(uniques)
            level_offsets.append(level_offsets[-1] + len(uniques))
        suffixes = np.concatenate(suffixes)

        # Put longer pieces first because they are more likely to be sampled.
        matches = vocabulary.matches(suffixes.astype(np.uint8), suffixes >> 8)[::-1]
        degrees = np.bincount(
            np.concatenate([nodes for nodes, _, _ in matches]),
            minlength=level_offsets[-1],
        )
        self.first_edge = sizes_to_offsets(degrees)
        self._source = np.repeat(np.arange(len(degrees)), degrees)
        self.piece, self.target = np.empty(len(self._source), np.int32), np.empty(
            len(self._source), np.int64
        )
        next_slot = self.first_edge[:-1].copy()
        for nodes, pieces, targets in matches:
            edges = next_slot[nodes]
            self.piece[edges], self.target[edges], next_slot[nodes] = (
                pieces,
                targets,
                edges + 1,
            )
        self._weigh(vocabulary.weights[self.piece], level_offsets, degrees)
        start_nodes[order] = start_nodes.copy()
        return start_nodes

    def _weigh(
        self, scores: np.ndarray, level_offsets: list[int], degrees: np.ndarray
    ) -> None:
        """Run the backward pass: sum over all paths from each node to the end and normalise scores to probabilities."""
        backward_scores = np.zeros(level_offsets[-1])
        for low, high in pairwise(level_offsets[1:]):
            edges = slice(self.first_edge[low], self.first_edge[high])
            scores[edges] += backward_scores[self.target[edges]]
            backward_scores[low:high] = np.logaddexp.reduceat(
                scores[edges], self.first_edge[low:high] - edges.start
            )
        self.log_prob = scores - backward_scores[self._source]
        with np.errstate(divide="ignore"):
            self.log_prob_of_siblings = np.log(-np.expm1(self.log_prob))

        self._cumulative, nodes = np.exp(self.log_prob), np.arange(len(degrees))
        for edge_offset in range(1, degrees.max() - 1):
            nodes = nodes[degrees[nodes] > edge_offset + 1]
            edges = self.first_edge[nodes] + edge_offset
            self._cumulative[edges] += self._cumulative[edges - 1]
        self._cumulative[self.first_edge[2:] - 1] = 1
