"""A linear-chain conditional random field that labels a page's blocks as main text or not.

With two states only score differences matter, so each feature has one weight: its contribution to
the *main* state. There are three transition matrices: into a page's first block, between blocks in
different containers, and between blocks in the same container.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

from sensorlake.llm.arrays import RaggedArray
from sensorlake.llm.html_blocks import Block

_APART, _BESIDE, _FIRST = range(3)


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters. ``transitions[edge][prev_state][next_state]`` is a transition score."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def viterbi(self, blocks: Sequence[Block]) -> list[bool]:
        """Return the highest-scoring label sequence. Ties resolve to non-main text."""
        other_score = 0.0
        main_score = -np.inf
        backpointers = []
        for block, edge in zip(blocks, _edges(blocks)):
            from_other, from_main = self.transitions[edge]
            to_other = other_score + from_other[0], main_score + from_main[0]
            to_main = other_score + from_other[1], main_score + from_main[1]
            backpointers.append((to_other[1] > to_other[0], to_main[1] > to_main[0]))
            emission = sum(map(self.weights.get, block.features, repeat(0.0)))
            other_score = max(to_other)
            main_score = max(to_main) + emission
        state, labels = main_score > other_score, []
        for backpointer in reversed(backpointers):
            labels.append(state)
            state = backpointer[state]
        return labels[::-1]


def fit_crf(
    pages: Sequence[Sequence[Block]],
    steps: int = 150,
    learning_rate: float = 0.3,
    penalty: float = 0.05,
) -> ChainModel:
    """Maximize the labels' L2-regularized conditional likelihood with Adam.

    Features that occur on only one page are dropped.
    """
    pages = [page for page in pages if page]
    page_counts = Counter(chain.from_iterable(_feature_set(page) for page in pages))
    names = sorted(name for name, count in page_counts.items() if count > 1)
    batch = _SequenceBatch(pages, {name: index for index, name in enumerate(names)})

    parameters = np.zeros(len(names) + 12)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    weights = parameters[: len(names)]
    transitions = parameters[len(names) :].reshape(3, 2, 2)
    for step in range(1, steps + 1):
        gradient = batch.gradient(weights, transitions) - penalty * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        direction = first_moment / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-6)
        parameters += learning_rate * (1 - step / (steps + 1)) * direction
    return ChainModel(dict(zip(names, weights.tolist())), transitions.tolist())


def _feature_set(page: Sequence[Block]) -> set[str]:
    return {name for block in page for name in block.features}


def _edges(blocks: Sequence[Block]) -> list[int]:
    return [
        _FIRST,
        *[_BESIDE if block.beside_previous else _APART for block in blocks[1:]],
    ]


class _SequenceBatch:
    """The blocks of all labelled pages, concatenated to vectorize forward-backward across pages."""

    def __init__(self, pages: Sequence[Sequence[Block]], numbers: dict[str, int]):
        blocks = list(chain.from_iterable(pages))
        feature_ids = [
            sorted(numbers[name] for name in b.features if name in numbers)
            for b in blocks
        ]
        self._features = RaggedArray.of_lengths(
            np.fromiter(chain.from_iterable(feature_ids), np.intp),
            [len(row) for row in feature_ids],
        )
        self._edges = np.fromiter(chain.from_iterable(map(_edges, pages)), np.intp)
        self._labels = np.array([block.is_main for block in blocks], np.intp)
        positions = RaggedArray.of_lengths(
            self._edges, [len(page) for page in pages]
        ).places
        self._by_depth = np.split(
            positions.argsort(kind="stable"), np.bincount(positions).cumsum()[:-1]
        )
        prev_labels = np.where(self._edges == _FIRST, 0, np.roll(self._labels, 1))
        self._seen_steps = np.bincount(
            4 * self._edges + 2 * prev_labels + self._labels, minlength=12
        )

    def gradient(self, weights: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return observed minus expected feature and transition counts, using forward-backward."""
        scores = transitions[self._edges]
        scores[:, :, 1] += self._features.totals(weights)[:, None]

        # Messages are log odds of main: forward for the previous block given all earlier blocks,
        # and backward for the current block given all later ones.
        forward = np.full(len(scores), -np.inf)
        backward = np.zeros(len(scores))
        for indices in self._by_depth[1:]:
            step_scores = scores[indices - 1]
            log_alpha = np.logaddexp(
                step_scores[:, 0], step_scores[:, 1] + forward[indices - 1, None]
            )
            forward[indices] = log_alpha[:, 1] - log_alpha[:, 0]
        for indices in self._by_depth[:0:-1]:
            step_scores = scores[indices]
            log_beta = np.logaddexp(
                step_scores[:, :, 0], step_scores[:, :, 1] + backward[indices, None]
            )
            backward[indices - 1] = log_beta[:, 1] - log_beta[:, 0]

        scores[:, 1, :] += forward[:, None]
        scores[:, :, 1] += backward[:, None]
        scores = np.ascontiguousarray(scores.reshape(-1, 4).T)
        marginals = np.exp(scores - scores.max(axis=0))
        marginals /= marginals.sum(axis=0)
        residuals = np.repeat(
            self._labels - marginals[1] - marginals[3], self._features.lengths
        )
        expected_transitions = np.array(
            [np.bincount(self._edges, marginal, 3) for marginal in marginals]
        ).T.ravel()
        feature_gradient = np.bincount(self._features.values, residuals, len(weights))
        return np.concatenate(
            (feature_gradient, self._seen_steps - expected_transitions)
        )
