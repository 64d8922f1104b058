"""Character-level tagger that detects PII in formats the regex patterns do not cover.

The tagger is trained on labelled spans and their context. Half the time, a span is augmented with an alternative
format, such as a reformatted phone number or an obfuscated address, so the model generalises beyond its labels.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, forall

from cinelake.llm.arrays import lengths_to_offsets, segment_ids, ranges
from cinelake.llm.batches import Columns, map_batches, sanitized_text
from cinelake.llm.lstm_crf import decode, init_weights, loss_and_gradients
from cinelake.llm.pii_patterns import KINDS, Span, extract_digits
from cinelake.llm.training import Adam, Weights, deterministic_random, bottom_k_sample
from cinelake.llm.words import code_points
from cinelake.session import run_concurrently
from cinelake.sources.storage import stage

# Each window predicts tags for its core and uses a margin on both sides as context.
WINDOW_SIZE = 256
WINDOW_MARGIN = 24
_WINDOW_CORE_SIZE = WINDOW_SIZE - 2 * WINDOW_MARGIN
_WINDOWS_PER_BATCH = 1024

_EXAMPLE_LENGTH = 72
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.03

# Symbols are ASCII codes, with digits normalised to "0" and uppercase letters to "A". Non-ASCII code points map to 127.
_SYMBOL_LOOKUP = np.arange(128, dtype=np.uint8)
_SYMBOL_LOOKUP[ord("0") : ord("9") + 1] = ord("0")
_SYMBOL_LOOKUP[ord("A") : ord("Z") + 1] = ord("A")
_PADDING = "\n"

# Number formats that are not PII. The tagger sees every digit as 0.
_NON_PII_NUMBER_FORMATS = (
    "0000-00-00",
    "00/00/0000",
    "0000-00-00 00:00:00",
    "0.00.0",
    "0,000,000.00",
    "00.0%",
    "0000-0000",
)

# Maps each kind to its (left context, value, right context) tuples.
Examples = dict[str, list[tuple[str, str, str]]]


def _encode_symbols(codepoints: np.ndarray) -> np.ndarray:
    return _SYMBOL_LOOKUP.take(codepoints, mode="clip")


def merge_overlapping_spans(spans: Sequence[Span]) -> list[Span]:
    """Merge overlapping spans from a text's windows. A merged span takes the kind of its longest input span."""
    merged, max_length = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1:]):
        if merged and start < merged[-1].end:
            last = merged[-1]
            merged[-1] = Span(
                kind if end - start > max_length else last.kind,
                last.start,
                max(last.end, end),
            )
            max_length = max(max_length, end - start)
        else:
            merged.append(Span(kind, start, end))
            max_length = end - start
    return merged


@dataclass(frozen=True)
class PiiTagger:
    """Character-level PII tagger. Tag 0 is non-PII text, and tag ``n`` is ``KINDS[n - 1]``."""

    weights: Weights

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's PII spans by decoding the full text in overlapping windows and merging the results."""
        codepoints, lengths = code_points(texts)
        n_windows = np.maximum(-(-lengths // _WINDOW_CORE_SIZE), 1)
        offsets = lengths_to_offsets(n_windows * _WINDOW_CORE_SIZE + 2 * WINDOW_MARGIN)
        padded = np.full(offsets[-1], ord(_PADDING), np.uint8)
        for offset, symbols in zip(
            offsets + WINDOW_MARGIN,
            np.split(_encode_symbols(codepoints), np.cumsum(lengths)[:-1]),
        ):
            padded[offset : offset + len(symbols)] = symbols
        text_indices = segment_ids(n_windows)
        core_starts = ranges(0, n_windows) * _WINDOW_CORE_SIZE
        windows = sliding_window_view(padded, WINDOW_SIZE)[
            offsets[text_indices] + core_starts
        ]
        batches = np.array_split(windows, -(-len(windows) // _WINDOWS_PER_BATCH))
        tags = np.concatenate(
            [
                decode(self.weights, batch.T.astype(np.intp, order="C")).T
                for batch in batches
            ]
        )

        spans_by_text = [[] for _ in lengths]
        for window_idx in np.flatnonzero(tags.any(axis=1)):
            text_idx = text_indices[window_idx]
            shift = int(core_starts[window_idx]) - WINDOW_MARGIN
            boundaries = np.flatnonzero(
                np.diff(tags[window_idx], prepend=0, append=0)
            ).tolist()
            for left, right in zip(boundaries, boundaries[1:]):
                start = max(left + shift, 0)
                end = min(right + shift, int(lengths[text_idx]))
                if (
                    tags[window_idx, left]
                    and left < WINDOW_SIZE - WINDOW_MARGIN
                    and right > WINDOW_MARGIN
                    and start < end
                ):
                    spans_by_text[text_idx].append(
                        Span(KINDS[tags[window_idx, left] - 1], start, end)
                    )
        return [merge_overlapping_spans(spans) for spans in spans_by_text]


def _iter_examples(text: str, spans: list[Span]) -> Iterator[tuple[str, str, str, str]]:
    """Yield ``(kind, before, value, after)`` for each span, truncating the context at neighbouring spans.

    A text without spans yields a negative example centred on its first digit, or on its midpoint if it has no digits.
    """
    context_size = _EXAMPLE_LENGTH
    if not spans:
        digit_positions = [pos for pos in map(text.find, string.digits) if pos >= 0]
        pos = min(digit_positions, default=len(text) // 2)
        kind = "number" if digit_positions else "prose"
        yield kind, text[max(pos - context_size, 0) : pos], "", text[
            pos : pos + context_size
        ]
    sorted_spans = sorted((start, end, kind) for kind, start, end in spans)
    prev_end = 0
    for (start, end, kind), next_start in zip(
        sorted_spans, [*(span[0] for span in sorted_spans[1:]), len(text)]
    ):
        if kind in KINDS and prev_end <= start < end <= next_start:
            after = text[end : min(end + context_size, next_start)]
            yield kind, text[max(start - context_size, prev_end) : start], text[
                start : min(end, start + context_size)
            ], after
        prev_end = max(prev_end, end)


def extract_examples(
    df: DataFrame, get_spans: Callable[[pa.RecordBatch], Iterable[list[Span]]]
) -> DataFrame:
    """Extract training examples from the ``text`` column. ``get_spans`` returns the spans for each row of a batch."""

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            pairs = zip(batch["text"], get_spans(batch))
            examples = [
                example
                for text, spans in pairs
                for example in _iter_examples(text.as_py(), spans)
            ]
            if examples:
                yield list(zip(*examples))

    return map_batches(
        df, extract_partition, "kind string, before string, value string, after string"
    )


def labelled_examples(labelled_df: DataFrame) -> DataFrame:
    """Extract examples from ``text`` and ``spans``, an array of ``(kind, start, end)``. Other fields are ignored.

    A row is skipped as unlabelled if its array is null, or contains a null span or a span with a null field. Its text
    may contain PII at an unknown position, so it must not be used as non-PII training data.
    """

    def get_spans(batch: pa.RecordBatch) -> Iterable[list[Span]]:
        return (
            [Span(*map(span.get, Span._fields)) for span in spans]
            for spans in batch["spans"].to_pylist()
        )

    is_complete = forall(
        "spans",
        lambda span: span.kind.isNotNull()
        & span.start.isNotNull()
        & span.end.isNotNull(),
    )
    return extract_examples(
        labelled_df.select(sanitized_text(), "spans").filter(is_complete), get_spans
    )


def _sample_examples(examples: DataFrame, max_per_kind: int) -> Examples:
    staged_df = stage(
        examples.select("*", deterministic_random(*examples.columns)), "tagger-examples"
    )

    def sample_kind(kind: str, n_examples: int) -> list[tuple[str, str, str]]:
        sample = bottom_k_sample(
            staged_df.filter(col("kind") == kind), n_examples, max_per_kind
        ).to_pydict()
        return list(zip(sample["before"], sample["value"], sample["after"]))

    counts = dict(sorted(staged_df.groupBy("kind").count().collect()))
    return dict(
        zip(
            counts,
            run_concurrently(
                staged_df.sparkSession,
                [partial(sample_kind, *item) for item in counts.items()],
            ),
        )
    )


def _augment_value(kind: str, value: str, rng: random.Random) -> str:
    """Return a random variant of the value. The empty value of a negative example becomes a non-PII number."""
    digits = extract_digits(value)
    separator = rng.choice(" -.")
    if kind == "email":
        name, _, domain = value.partition("@")
        at, dot = rng.choice(
            [
                (" at ", " dot "),
                (" [at] ", " [dot] "),
                ("(at)", "."),
                ("[at]", "."),
                (" @ ", "."),
            ]
        )
        return name + at + domain.replace(".", dot)
    if kind == "ip":
        return value.replace(".", rng.choice(["[.]", "(.)", " dot "]))
    if kind == "card":
        return separator.join(re.findall(".{1,4}", digits))
    if kind == "phone":
        area = digits[-10:-7]
        exchange = digits[-7:-4]
        line = digits[-4:]
        return rng.choice(
            [
                f"({area}) {exchange}-{line}",
                separator.join([area, exchange, line]),
                f"+{digits}",
            ]
        )
    if kind == "secret":
        alphabet = (
            rng.choice([string.ascii_letters, string.ascii_uppercase, "abcdef"])
            + string.digits
        )
        return "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
    return f" {rng.choice([*_NON_PII_NUMBER_FORMATS, '00', '0000', '0' * rng.randint(1, 12)])} "


def _sample_training_window(
    examples: Examples, rng: random.Random
) -> tuple[np.ndarray, np.ndarray]:
    """Return symbols and tags for a random example at a random window offset, sometimes with its context swapped."""
    kind, context_kind = rng.choices(list(examples), k=2)
    before, value, after = rng.choice(examples[kind])
    if value and context_kind in KINDS and rng.random() < 0.5:
        before, _, after = rng.choice(examples[context_kind])
    if kind == "email" and rng.random() < 0.5:
        words = re.findall("[a-z]{2,10}", before + after) or ["mail"]
        value = re.sub(
            r"\w+",
            lambda match: rng.choice([match[0], *rng.choices(words, k=3)]),
            value,
        )
    if rng.random() < 0.5:
        value = _augment_value(kind, value, rng)
    value = value[:_EXAMPLE_LENGTH]
    start = rng.randint(0, _EXAMPLE_LENGTH - len(value))
    text = (
        before.rjust(_EXAMPLE_LENGTH, _PADDING)
        + value
        + after.ljust(_EXAMPLE_LENGTH, _PADDING)
    )
    window = text[_EXAMPLE_LENGTH - start : 2 * _EXAMPLE_LENGTH - start]
    tags = np.zeros(_EXAMPLE_LENGTH, np.uint8)
    tags[start : start + len(value)] = KINDS.index(kind) + 1 if kind in KINDS else 0
    return _encode_symbols(np.frombuffer(window.encode("utf-32-le"), np.uint32)), tags


def train_tagger(
    examples_df: DataFrame,
    examples_per_kind: int = 1_000,
    n_steps: int = 500,
    hidden_size: int = 12,
    seed: int = 0,
) -> PiiTagger | None:
    """Train a tagger on the output of :func:`labelled_examples` or ``pii.pattern_examples``.

    Training samples at most ``examples_per_kind`` short examples of each kind, and up to twice that many negative
    examples. Returns None if there are no labelled spans.
    """
    examples = _sample_examples(examples_df, examples_per_kind)
    if examples.keys().isdisjoint(KINDS):
        return None
    rng = random.Random(seed)
    weights = init_weights(
        len(_SYMBOL_LOOKUP), len(KINDS) + 1, hidden_size, 7, np.random.default_rng(seed)
    )
    optimiser = Adam(weights)
    for step in range(n_steps):
        windows = [
            _sample_training_window(examples, rng) for _ in range(_TRAINING_BATCH_SIZE)
        ]
        symbols, tags = (np.stack(arrays, axis=1) for arrays in zip(*windows))
        optimiser.step(
            loss_and_gradients(weights, symbols, tags)[1],
            _LEARNING_RATE * (1 - step / n_steps),
        )
    return PiiTagger(weights)
