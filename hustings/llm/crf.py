"""A linear-chain conditional random field (CRF), vectorised over batches of word sequences.

Arrays have one row per label and one column per word. Sequence ``c`` spans the word positions
``chains[c]:chains[c + 1]``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

NO_FEATURE = 0
_LEAST_STEPS, _EPOCHS = 40, 3
_LEARNING_RATE, _DAMPING = 0.3, 1.0
_WALKERS_EVERY, _ROUNDING = 100, 1e-13


@dataclass(frozen=True)
class ObservedSequences:
    """Word sequences. Distinct word ``w`` has features ``slots[:, bounds[w]:bounds[w + 1]]``."""

    slots: np.ndarray
    bounds: np.ndarray
    # Index of the distinct word at each sequence position.
    index: np.ndarray
    chains: np.ndarray


@dataclass(frozen=True)
class ChainModel:
    """A CRF with an emission weight per label and feature, and a transition weight per label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[ObservedSequences, np.ndarray]],
        num_labels: int,
        num_features: int,
    ) -> "ChainModel":
        """Maximise the conditional likelihood of the batches' true labels with AdaGrad."""
        model = cls(
            np.zeros((num_labels, num_features), np.float32),
            np.zeros((num_labels, num_labels)),
        )
        params = (model.weights, model.transitions)
        accumulators = [np.full_like(param, _DAMPING) for param in params]
        for batch in islice(cycle(batches), max(_LEAST_STEPS, _EPOCHS * len(batches))):
            for param, accumulator, grad in zip(
                params, accumulators, model.gradient(*batch)
            ):
                accumulator += grad**2
                param += _LEARNING_RATE * grad / np.sqrt(accumulator)
        return model

    def posteriors(self, sequences: ObservedSequences) -> np.ndarray:
        """Return the marginal probability of each label for each word, given its whole sequence."""
        return _Lattice(
            self.scores(sequences), self.transitions, sequences
        ).posteriors()

    def scores(self, sequences: ObservedSequences) -> np.ndarray:
        """Compute emission scores by summing each distinct word's feature weights."""
        slot_scores = sum(self.weights.take(slots, axis=1) for slots in sequences.slots)
        return np.add.reduceat(slot_scores, sequences.bounds[:-1], axis=1).astype(
            np.float64
        )

    def gradient(
        self, sequences: ObservedSequences, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradient: observed minus expected feature and transition counts."""
        num_labels, num_features = self.weights.shape
        lattice = _Lattice(self.scores(sequences), self.transitions, sequences)
        residuals = (labels == np.arange(num_labels)[:, None]) - lattice.posteriors()
        sizes = np.diff(sequences.bounds)
        feature_grad = np.empty_like(self.weights)
        for label in range(num_labels):
            word_grad = np.bincount(sequences.index, residuals[label], len(sizes))
            slot_grad = np.tile(np.repeat(word_grad, sizes), len(sequences.slots))
            feature_grad[label] = np.bincount(
                sequences.slots.ravel(), slot_grad, num_features
            )
        feature_grad[:, NO_FEATURE] = 0

        target_positions = np.setdiff1d(np.arange(len(labels)), sequences.chains)
        transition_counts = np.bincount(
            labels[target_positions - 1] * num_labels + labels[target_positions],
            minlength=num_labels**2,
        )
        return feature_grad, transition_counts.reshape(
            num_labels, num_labels
        ) - lattice.expected_transitions(target_positions)


class _Lattice:
    """Forward-backward inference over whole sequences."""

    def __init__(
        self, scores: np.ndarray, transitions: np.ndarray, sequences: ObservedSequences
    ):
        self._moves = np.exp(transitions - transitions.max())
        self._chains = sequences.chains
        self._evidence = np.exp(scores - scores.max(0)).take(sequences.index, axis=1)
        self._forward = (
            _compute_forward_messages(self._evidence, self._moves.T, self._chains)
            * self._evidence
        )
        reversed_emissions = self._evidence[:, ::-1].copy()
        reversed_offsets = self._chains[-1] - self._chains
        self._backward = _compute_forward_messages(
            reversed_emissions, self._moves, reversed_offsets
        )[:, ::-1]

    def posteriors(self) -> np.ndarray:
        return _normalised(self._forward * self._backward)

    def expected_transitions(self, target_positions: np.ndarray) -> np.ndarray:
        forward = self._forward[:, target_positions - 1]
        backward = (self._evidence * self._backward)[:, target_positions]
        return (
            (forward / (forward * (self._moves @ backward)).sum(0))
            @ backward.T
            * self._moves
        )


def _compute_forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the forward message to each word from all earlier words in its sequence.

    A single scan of a long sequence would need one array operation per word. Instead, many scans
    run in parallel, each treating its start position as the start of a sequence. When a scan reaches
    positions written by another, it overwrites them until the messages agree within rounding
    tolerance, at which point the remaining messages are already correct.
    """
    num_labels, num_words = emissions.shape
    is_continuation = np.ones(num_words + 1, bool)
    is_continuation[offsets] = False
    positions = np.union1d(
        offsets[offsets < num_words], np.arange(0, num_words, _WALKERS_EVERY)
    )
    messages = np.zeros((num_labels, num_words + 1))
    current = np.ones((num_labels, len(positions)))
    messages[:, positions] = current
    while len(positions):
        current = _normalised(
            transitions @ (current * emissions.take(positions, axis=1))
        )
        positions = positions + 1
        changed = (
            np.abs(current - messages.take(positions, axis=1)) > _ROUNDING * current
        )
        active = np.flatnonzero(is_continuation[positions] & changed.any(0))
        positions = positions[active]
        current = current.take(active, axis=1)
        messages[:, positions] = current
    return messages[:, :-1]


def _normalised(values: np.ndarray) -> np.ndarray:
    values *= 1 / values.sum(0)
    return values
