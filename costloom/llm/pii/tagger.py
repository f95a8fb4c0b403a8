"""Character-level PII tagger: training on labelled excerpts and sliding-window inference over full texts."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from costloom.llm.optimizer import minimize
from costloom.llm.pii.network import OUTSIDE_TAG, Network
from costloom.llm.pii.patterns import KINDS, Span
from costloom.llm.pii.variants import insert_synthetic_pii

Excerpt = tuple[str, list[Span]]

# Each ASCII character has its own symbol. Other characters map to a generic letter, digit, space or sign.
_LETTER, _SIGN = 128, 129
_CATEGORY_PLACEHOLDERS = {"L": _LETTER, "M": _LETTER, "N": ord("0"), "Z": ord(" ")}
_PADDING = ord("\n")

_TRAINING_WINDOW, _TRAINING_BATCH = 56, 40
_MAX_VARIANTS = 3
_WINDOWS_PER_BATCH = 720


@dataclass(frozen=True)
class Tagger:
    network: Network
    alphabet: np.ndarray

    @classmethod
    def fit(
        cls,
        excerpts: Sequence[Excerpt],
        steps: int,
        augment_prob: float,
        hidden_dim: int,
        embed_dim: int,
        seed: int,
    ) -> "Tagger":
        """Train on windows of the excerpts, inserting synthetic values with probability `augment_prob`."""
        tagger = cls(
            Network.initial(
                _build_family_lookup(), len(KINDS), hidden_dim, embed_dim, seed
            ),
            _build_symbol_lookup(),
        )
        rng = Random(seed)
        excerpts = excerpts or [("", [])]
        positives = [excerpt for excerpt in excerpts if excerpt[1]] or excerpts

        def sample_example() -> tuple[np.ndarray, np.ndarray]:
            if rng.random() >= augment_prob:
                return tagger._training_window(
                    *rng.choice(rng.choice((excerpts, positives))), rng
                )
            excerpt = rng.choice(excerpts)
            for _ in range(rng.randint(1, _MAX_VARIANTS)):
                excerpt = insert_synthetic_pii(*excerpt, rng)
            return tagger._training_window(*excerpt, rng)

        def compute_gradients() -> list[np.ndarray]:
            symbols, tags = (
                np.stack(arrays, axis=1)
                for arrays in zip(*(sample_example() for _ in range(_TRAINING_BATCH)))
            )
            _, grads = tagger.network.loss_and_gradient(symbols, tags)
            grad_norm = np.sqrt(sum(np.sum(grad * grad) for grad in grads))
            return [grad / max(grad_norm, _TRAINING_BATCH) for grad in grads]

        minimize(tagger.network, compute_gradients, steps, rate=0.025)
        return tagger

    def spans(
        self, texts: Sequence[str], stride: int = 384, margin: int = 32
    ) -> list[list[Span]]:
        """Predict the PII spans in each text.

        Texts are decoded in sliding windows that start `stride` apart, with `margin` extra characters on each
        side. Each character takes its tag from the window with the most context around it. Spans are extracted
        from the concatenated tags of the full text, so a span may cross any number of windows.
        """
        windows = [self._windows(text, stride, margin) for text in texts]
        symbols = np.concatenate(windows)
        tags = np.empty((len(symbols), stride), np.uint8)
        for start in range(0, len(symbols), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            tags[batch] = self.network.decode(symbols[batch].T)[
                margin : margin + stride
            ].T
        tags_per_text = np.split(
            tags, np.cumsum([len(text_windows) for text_windows in windows])[:-1]
        )
        return [
            tags_to_spans(text_tags.ravel()[: len(text)])
            for text, text_tags in zip(texts, tags_per_text)
        ]

    def _symbols(self, text: str, left_pad: int, length: int) -> np.ndarray:
        symbols = np.full(length, _PADDING, np.uint8)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbols[left_pad : left_pad + len(text)] = self.alphabet.take(
            code_points, mode="clip"
        )
        return symbols

    def _windows(self, text: str, stride: int, margin: int) -> np.ndarray:
        num_windows = max(-(-len(text) // stride), 1)
        symbols = self._symbols(text, margin, num_windows * stride + 2 * margin)
        return sliding_window_view(symbols, stride + 2 * margin)[::stride]

    def _training_window(
        self, text: str, spans: list[Span], rng: Random
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return symbols and tags for a window around the excerpt's last span, or a random window if it has none."""
        size = _TRAINING_WINDOW
        symbols = self._symbols(text, size, len(text) + 2 * size)
        tags = np.full(len(symbols), OUTSIDE_TAG, np.uint8)
        for kind, start, end in spans:
            if kind in KINDS:
                tags[size + start : size + end] = 2 * KINDS.index(kind) + 2
                tags[size + start] -= 1
        _, start, end = spans[-1] if spans else (None, *[rng.randint(0, len(text))] * 2)
        context_size = max(size - (end - start), 0)
        offset = (
            size
            + start
            - rng.randint(context_size // 4, context_size - context_size // 4)
        )
        return symbols[offset : offset + size], tags[offset : offset + size]


def tags_to_spans(tags: np.ndarray) -> list[Span]:
    """Convert a text's BIO tags to spans. If windows disagree on a span's kind, use a per-character majority vote."""
    positions = np.flatnonzero(tags)
    if not positions.size:
        return []
    is_span_start = (np.diff(positions) > 1) | (tags[positions[1:]] % 2 == 1)
    return [
        Span(
            KINDS[np.bincount((tags[run] - 1) // 2).argmax()],
            int(run[0]),
            int(run[-1]) + 1,
        )
        for run in np.split(positions, np.flatnonzero(is_span_start) + 1)
    ]


def _build_symbol_lookup() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to a symbol. Higher code points use the last entry, `_SIGN`."""
    non_ascii = (
        _CATEGORY_PLACEHOLDERS.get(unicodedata.category(chr(code))[0], _SIGN)
        for code in range(128, 1 << 16)
    )
    return np.array([*range(128), *non_ascii], np.uint8)


def _build_family_lookup() -> np.ndarray:
    families = np.arange(_SIGN + 1)
    for predicate, family in (
        (str.isalpha, _LETTER),
        (str.isdigit, ord("0")),
        (str.isspace, ord(" ")),
    ):
        families[[code for code in range(128) if predicate(chr(code))]] = family
    return families
