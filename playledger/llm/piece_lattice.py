"""Sampling segmentations over a SentencePiece vocabulary (Kudo, "Subword Regularization").

The lattice of a text has a node after every byte and an edge for every piece that occurs in it. It
splits into independent *chunks* wherever a pair of adjacent bytes appears in no piece, mostly at
word boundaries. Forward filtering therefore runs once per distinct chunk, and only backward
sampling runs per occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from playledger.llm.arrays import (
    mix,
    sizes_to_offsets,
    offsets_to_group_ids,
    run_offsets,
)
from playledger.llm.texts import to_binary_array, byte_view, dictionary_encode

SPACE_MARK = "▁"
NO_PIECE = -1

# Byte pieces score this many nats below any other piece, so they are only used as a fallback.
_FALLBACK_PENALTY = 50.0
_PROBABILITY_SCALE = 1 << 30


@dataclass(frozen=True)
class Vocabulary:
    """Each piece's decoded bytes, log-probability and byte-fallback flag, indexed by piece id."""

    spellings: list[bytes]
    log_chances: np.ndarray
    is_byte: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Load a model with byte fallback. BPE scores are ranks, so use Zipf log-probabilities."""
        model = SentencePieceProcessor(model_file=model_file)
        ids = list(range(len(model)))
        is_byte = np.array(model.is_byte(ids))
        scores = np.array(model.get_score(ids))
        if is_byte.sum() != 256:
            raise ValueError("lossless encoding needs a model with byte fallback")
        if np.array_equal(scores, np.round(scores)):
            zipf = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf / zipf[~is_byte].sum())
        return cls([_spelling(model, piece_id) for piece_id in ids], scores, is_byte)


def _spelling(model: SentencePieceProcessor, piece_id: int) -> bytes:
    token = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(token[1:-1], 16)])
    if (
        model.is_control(piece_id)
        or model.is_unknown(piece_id)
        or model.is_unused(piece_id)
    ):
        return b""
    return token.replace(SPACE_MARK, " ").encode()


class Sampler:
    """Samples segmentations with probability proportional to likelihood ** `alpha`."""

    def __init__(self, vocabulary: Vocabulary, alpha: float) -> None:
        scores = alpha * vocabulary.log_chances
        self._scores = np.where(
            vocabulary.is_byte, scores.min() - _FALLBACK_PENALTY, scores
        )
        self._lengths = np.array(
            [len(piece_bytes) for piece_bytes in vocabulary.spellings], np.int32
        )
        self._joinable = np.zeros((256, 256), bool)
        # Build a trie of reversed pieces. A regular piece overrides an identical byte piece.
        transitions: dict[tuple[int, int], int] = {}
        piece_by_node: dict[int, int] = {}
        for piece_id in np.argsort(~vocabulary.is_byte, kind="stable").tolist():
            node, piece_bytes = 0, vocabulary.spellings[piece_id]
            for byte in reversed(piece_bytes):
                node = transitions.setdefault((node, byte), len(transitions) + 1)
            for pair in pairwise(piece_bytes):
                self._joinable[pair] = True
            piece_by_node[node] = piece_id
        self._moves = np.zeros(
            (len(transitions) + 1, 256), np.min_scalar_type(len(transitions))
        )
        self._moves[tuple(zip(*transitions))] = list(transitions.values())
        self._piece_at = np.full(len(transitions) + 1, NO_PIECE, np.int32)
        self._piece_at[list(piece_by_node)] = list(piece_by_node.values())

    def sample(
        self, data: np.ndarray, text_offsets: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Return the id of the sampled piece ending at each input byte, or `NO_PIECE`.

        Each random draw depends only on the text's seed and the position within that text, never
        on other texts in the batch.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunk_ids, distinct_chunks = dictionary_encode(
            to_binary_array(data, chunk_offsets)
        )
        distinct_data, distinct_offsets = byte_view(distinct_chunks)
        first_edge, edge_pieces, thresholds = self._filter_forward(
            distinct_data, distinct_offsets
        )

        sampled_ids = np.full(len(data), NO_PIECE, np.int32)
        text_seeds = mix(seeds).view(np.int64) - text_offsets[:-1]
        chunk_seeds = np.repeat(
            text_seeds, np.diff(np.searchsorted(chunk_offsets, text_offsets))
        )
        positions, nodes, remaining = (
            chunk_offsets[1:] - 1,
            distinct_offsets[1:][chunk_ids] - 1,
            np.diff(chunk_offsets),
        )
        while len(positions):
            draws = (mix(chunk_seeds + positions) % _PROBABILITY_SCALE).astype(np.int32)
            piece_ids = edge_pieces[_first_above(thresholds, first_edge[nodes], draws)]
            sampled_ids[positions] = piece_ids
            lengths = self._lengths[piece_ids]
            active = np.flatnonzero(remaining > lengths)
            positions, nodes, remaining = (
                (values - lengths)[active] for values in (positions, nodes, remaining)
            )
            chunk_seeds = chunk_seeds[active]
        return sampled_ids

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's first edge index, and each edge's piece id and cumulative probability.

        Nodes are sorted by depth within their chunk, so each step is vectorized across all chunks.
        """
        depths = np.arange(len(data)) - offsets[offsets_to_group_ids(offsets)] + 1
        nodes = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        node_indices, piece_ids = self._edges(data, nodes, depths[nodes])
        edge_offsets = run_offsets(node_indices)
        lengths = self._lengths[piece_ids]
        targets = nodes[node_indices]
        # The entry after the last node is a sentinel that stays 0 and represents every chunk start.
        sources = np.where(depths[targets] > lengths, targets - lengths, len(data))
        forward_scores = np.zeros(len(data) + 1)
        edge_probs = np.empty(len(piece_ids))
        for first, end in pairwise(run_offsets(depths[nodes]).tolist()):
            level = slice(edge_offsets[first], edge_offsets[end])
            starts = edge_offsets[first:end] - edge_offsets[first]
            local_indices = node_indices[level] - first
            path_scores = (
                forward_scores[sources[level]] + self._scores[piece_ids[level]]
            )
            max_scores = np.maximum.reduceat(path_scores, starts)
            weights = np.exp(path_scores - max_scores[local_indices])
            totals = np.add.reduceat(weights, starts)
            forward_scores[nodes[first:end]] = max_scores + np.log(totals)
            edge_probs[level] = weights / totals[local_indices]

        # Integer sums are exact, so a node's thresholds don't depend on the preceding nodes.
        cumulative = sizes_to_offsets(
            (edge_probs * _PROBABILITY_SCALE).astype(np.int64)
        )
        base_sums = cumulative[edge_offsets[:-1]]
        totals = np.diff(cumulative[edge_offsets])
        thresholds = (
            (cumulative[1:] - base_sums[node_indices])
            * _PROBABILITY_SCALE
            // totals[node_indices]
        )
        first_edge = np.empty(len(data), np.int32)
        first_edge[nodes] = edge_offsets[:-1]
        return first_edge, piece_ids, thresholds.astype(np.int32)

    def _edges(
        self, data: np.ndarray, nodes: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node index and piece id of each edge ending at `nodes`, in node order."""
        node_indices = np.arange(len(nodes))
        states = np.zeros(len(nodes), np.int64)
        matches = []
        while len(node_indices):
            states = self._moves[states, data[nodes[node_indices] - len(matches)]]
            piece_ids = self._piece_at[states]
            terminal = np.flatnonzero((states > 0) & (piece_ids != NO_PIECE))
            matches.append((node_indices[terminal], piece_ids[terminal]))
            active = np.flatnonzero(
                (states > 0) & (depths[node_indices] > len(matches))
            )
            node_indices = node_indices[active]
            states = states[active]
        node_indices, piece_ids = map(np.concatenate, zip(*reversed(matches)))
        order = np.argsort(node_indices, kind="stable")
        return node_indices[order], piece_ids[order]


def _first_above(
    thresholds: np.ndarray, edges: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Advance each index in `edges`, in place, to the first threshold that exceeds its draw."""
    pending = np.flatnonzero(thresholds[edges] <= draws)
    while len(pending):
        edges[pending] += 1
        pending = pending.compress(thresholds[edges[pending]] <= draws[pending])
    return edges
