"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh).

The vectors of the preceding symbols are mapped linearly to a prediction, and a symbol scores by its
inner product with that. A softmax over all symbols would be too slow to score a corpus, so it is
factored into three choices: a family, a class in it, and a symbol in that (Mnih and Hinton).
Training contrasts each with a draw from the unigram distribution. Scoring normalizes each exactly.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from playledger.llm.arrays import (
    sizes_to_offsets,
    offsets_to_group_ids,
    group_ids_at,
    run_offsets,
)

END = 0

_NOISE_SLOTS = 1 << 19
_TRAINING_BATCH_SIZE = 1024
_SCORING_BATCH_SIZE = 1024
_LEARNING_RATE = 0.6
_MATRIX_LEARNING_RATE = 0.3
_WARM_UP_VISITS = 30


def build_contexts(ids: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the `width` symbols preceding each symbol, left-padding each text with `END`."""
    padded = np.insert(ids, np.repeat(offsets[:-1], width), END)
    starts = np.arange(len(ids)) + offsets_to_group_ids(offsets) * width
    return np.column_stack([padded[starts + step] for step in range(width)])


class LogBilinear:
    """A log-bilinear model over symbols with the given counts. Weights are views of `parameters`.

    The output table has a row per family, class and symbol. Its last column is a bias added to
    the noise distribution's log-probability, so that an untrained model is a unigram model.
    """

    def __init__(
        self,
        counts: np.ndarray,
        context: int,
        dimensions: int,
        parameters: bytes | None = None,
    ) -> None:
        self.context = context
        slots = sizes_to_offsets(
            np.ceil((counts + 1) / (counts + 1).sum() * _NOISE_SLOTS).astype(int)
        )
        self._noise = offsets_to_group_ids(slots).astype(np.uint16)

        # Each level partitions the symbols into ranges. A path holds one output row per level.
        classes = _bin_by_mass(np.diff(slots), 2 / 3)
        families = classes[_bin_by_mass(np.diff(slots[classes]), 1 / 2)]
        levels = [
            np.array([0, len(counts)]),
            families,
            classes,
            np.arange(len(counts) + 1),
        ]
        paths = []
        siblings = []
        parent_slots = []
        masses = np.empty(0)
        for parent, level in pairwise(levels):
            parent_bounds = np.array([parent[:-1], parent[1:]])[
                :, group_ids_at(parent, level[:-1])
            ]
            paths.append(len(masses) + offsets_to_group_ids(level))
            siblings.append(len(masses) + np.searchsorted(level, parent_bounds))
            parent_slots.append(slots[parent_bounds])
            masses = np.append(masses, np.diff(slots[level]))
        self._paths = np.array(paths)
        self._siblings = np.hstack(siblings)
        self._parent_starts, parent_ends = np.hstack(parent_slots)
        self._parent_masses = parent_ends - self._parent_starts
        self._log_noise = np.log(masses / self._parent_masses).astype(np.float32)
        self._shares = masses / slots[-1]

        sizes = [len(counts), context * dimensions, len(masses)]
        if parameters is None:
            weights = np.random.default_rng(0).normal(0, 0.1, (sum(sizes), dimensions))
            weights[sizes[0] : -sizes[2]] = np.tile(
                np.eye(dimensions), (context, 1)
            ) / np.sqrt(context)
            weights[-sizes[2] :] = 0
            parameters = weights.astype(np.float32).tobytes()
        self.parameters = (
            np.frombuffer(parameters, np.float32).reshape(-1, dimensions).copy()
        )
        self._inputs, self._matrix, self._outputs = np.split(
            self.parameters, np.cumsum(sizes[:-1])
        )

    def train(self, ids: np.ndarray, offsets: np.ndarray, seen: int, seed: int) -> None:
        """Train for one shuffled epoch, resuming learning rate decay after `seen` symbols."""
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(ids))
        contexts = build_contexts(ids, offsets, self.context).take(order, axis=0)
        ids = ids[order]
        for step, start in enumerate(range(0, len(ids), _TRAINING_BATCH_SIZE)):
            if step % 32 == 0:
                # As in Adagrad, a row's learning rate decays with the square root of its visits.
                visits = (
                    self._shares * (seen + start + 32 * _TRAINING_BATCH_SIZE)
                    + _WARM_UP_VISITS
                )
                rates = (_LEARNING_RATE / np.sqrt(visits)).astype(np.float32)
            batch = slice(start, start + _TRAINING_BATCH_SIZE)
            self._step(contexts[batch].astype(np.intp), ids[batch], rates, rng)

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each symbol given its context."""
        classes = self._paths[-2].astype(np.uint16)[ids]
        order = np.argsort(classes, kind="stable")
        contexts, ids = (
            build_contexts(ids, offsets, self.context).take(order, axis=0),
            ids[order],
        )
        outputs = self._outputs.copy()
        outputs[:, -1] += self._log_noise
        log_probs = np.empty(len(ids))
        # Symbols in a class share their softmax candidates, so each level is one matrix product.
        for class_start, class_end in pairwise(run_offsets(classes[order]).tolist()):
            sibling_ranges = self._siblings[:, self._paths[:, ids[class_start]]].T
            for start in range(class_start, class_end, _SCORING_BATCH_SIZE):
                batch = slice(start, min(start + _SCORING_BATCH_SIZE, class_end))
                predicted = self._predict(contexts[batch])[1].T
                log_probs[order[batch]] = sum(
                    _log_softmax(
                        outputs[low:high] @ predicted, path.take(ids[batch]) - low
                    )
                    for path, (low, high) in zip(self._paths, sibling_ranges)
                )
        return log_probs

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embeddings = self._inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = embeddings @ self._matrix
        predicted[:, -1] = 1
        return embeddings, predicted

    def _step(
        self,
        contexts: np.ndarray,
        ids: np.ndarray,
        rates: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Take one NCE gradient ascent step, contrasting each target with a sampled sibling."""
        targets = self._paths.take(ids, axis=1)
        noise_offsets = (
            rng.random(targets.shape) * self._parent_masses[targets]
        ).astype(np.intp)
        negatives = self._noise[self._parent_starts[targets] + noise_offsets]
        rows = np.vstack(
            [targets, *(path.take(neg) for path, neg in zip(self._paths, negatives))]
        )

        embeddings, predicted = self._predict(contexts)
        outputs = self._outputs.take(rows, axis=0)
        errors = -0.5 - 0.5 * np.tanh(0.5 * np.einsum("kbd,bd->kb", outputs, predicted))
        errors[: len(targets)] += 1
        pred_grad = np.einsum("kb,kbd->bd", errors, outputs)
        pred_grad[:, -1] = 0
        input_grad = (pred_grad @ self._matrix.T).reshape(*contexts.shape, -1)
        _scatter_add_rows(
            self._outputs, rows, (errors * rates[rows])[..., None] * predicted
        )
        _scatter_add_rows(
            self._inputs, contexts, rates[contexts][..., None] * input_grad
        )
        self._matrix += (
            _MATRIX_LEARNING_RATE / _TRAINING_BATCH_SIZE * (embeddings.T @ pred_grad)
        )


def _bin_by_mass(masses: np.ndarray, power: float) -> np.ndarray:
    """Return offsets of bins balanced by `masses**power`, so likelier items get smaller bins."""
    weights = masses**power
    return run_offsets(
        (np.cumsum(weights) - weights) * len(masses) ** power // weights.sum()
    )


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Add `updates` to possibly repeated rows. Flat indexing of float pairs is fastest in NumPy."""
    n_pairs = table.shape[1] // 2
    indices = (rows.reshape(-1, 1) * n_pairs + np.arange(n_pairs)).ravel()
    np.add.at(
        table.view(np.complex64).ravel(), indices, updates.view(np.complex64).ravel()
    )


def _log_softmax(logits: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
    """Return the log-softmax of each column at its target row."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
