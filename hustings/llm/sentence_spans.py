"""Extract and hash spans of consecutive sentences from a batch of texts.

A passage that begins and ends inside long sentences may contain no complete sentence run. Wherever
such a passage could occur, extra spans are selected by winnowing (Schleimer, Wilkerson and Aiken,
SIGMOD 2003). Selection depends only on the passage's words, so every copy yields the same spans.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from hustings.llm.batches import sizes_to_offsets
from hustings.llm.words import code_points

# Matches a period, exclamation or question mark followed by optional closing quotes or markup and
# whitespace; a newline; or CJK punctuation, which needs no space. Consumes trailing whitespace.
_SENTENCE_END = re.compile(
    r"[.!?\n。！？](?:(?<=[.!?])[^\w\s,;:]{0,8}+\s|(?<![.!?]))\s*"
)
# Unrelated sentences can share this many leading or trailing words by chance.
_CHANCE_WORDS = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Separate seeds keep a run and a winnowed span at the same position from matching as duplicates.
_RUN_SEED, _WINNOWED_SEED = 0, 1


@dataclass(frozen=True)
class SpanConfig:
    """Length thresholds for treating a repeated sentence run as a duplicate, not a coincidence.

    A span contains ``sentences`` sentences: more if they total less than ``min_chars``, and fewer
    if they reach ``ample_chars`` sooner.

    If ``passage_words`` is set, every longer passage contains a span. A passage without a complete
    run falls back to a span of two thirds that many words. Only these spans can split sentences.
    """

    sentences: int = 3
    min_chars: int = 120
    ample_chars: int = 180
    passage_words: int | None = None

    def __post_init__(self):
        too_short = (
            self.passage_words is not None and self.passage_words < 4 * _CHANCE_WORDS
        )
        if self.sentences < 1 or self.ample_chars < max(self.min_chars, 1) or too_short:
            raise ValueError(f"out of range: {self}")

    def runs(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ranges of the runs that start or end at each sentence."""
        count = self.sentences
        min_chars = self.min_chars
        ample_chars = self.ample_chars
        offsets = sizes_to_offsets(lengths)
        idx = np.arange(len(offsets))
        search = offsets.searchsorted
        stop = np.minimum(
            np.maximum(idx + count, search(offsets + min_chars)),
            search(offsets + ample_chars),
        )
        start = np.minimum(idx - count, search(offsets - min_chars, "right") - 1)
        start = np.maximum(start, search(offsets - ample_chars, "right") - 1)
        starts_run = stop < len(offsets)
        ends_run = (start >= 0) & (stop[start] != idx)
        return np.append(idx[starts_run], start[ends_run]), np.append(
            stop[starts_run], idx[ends_run]
        )


def extract_spans(
    texts: list[str], config: SpanConfig, first_row: int = 0
) -> pa.RecordBatch:
    """Return each span's ``row``, ``start``, ``end`` and 128-bit ``digest``, by row and start.

    Offsets are in code points. A span includes its trailing whitespace, which digests ignore.
    """
    tokenised = _TokenisedTexts(texts)
    starts, stops = tokenised.runs(config)
    digests = list(tokenised.digests(starts, stops, _RUN_SEED))
    if config.passage_words is not None:
        width = config.passage_words + 1
        winnowed = tokenised.winnowed(
            tokenised.windows_without(starts, stops, width), width
        )
        extra_starts, extra_stops, extra_digests = winnowed
        starts = np.append(starts, extra_starts)
        stops = np.append(stops, extra_stops)
        digests += extra_digests

    row = tokenised.text_of_word[starts]
    text_start = tokenised.origins[row]
    text_end = tokenised.origins[row + 1] - 1
    spans = {
        "row": row + first_row,
        "start": tokenised.offsets[starts] - text_start,
        "end": np.minimum(tokenised.offsets[stops], text_end) - text_start,
        "digest": pa.array(digests, pa.binary(16)),
    }
    return pa.record_batch(spans).take(np.argsort(starts, kind="stable"))


class _TokenisedTexts:
    """Concatenated texts with global word indices. Sentence boundaries are also word boundaries."""

    def __init__(self, texts: list[str]):
        joined = "\n".join(["", *texts, ""])
        codes = code_points(joined)
        is_non_space = ~np.char.isspace(codes.view("<U1"))
        sentence_ends = np.fromiter(
            map(re.Match.end, _SENTENCE_END.finditer(joined)), np.intp
        )
        is_boundary = np.zeros(len(codes) + 1, bool)
        is_boundary[1:-1] = is_non_space[1:] & ~is_non_space[:-1]
        is_boundary[sentence_ends] = True

        # Start offsets of each text and each word, followed by the end offset of the last one.
        self.origins = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.flatnonzero(is_boundary)
        word_counts = np.diff(self.offsets.searchsorted(self.origins))
        self.text_of_word = np.repeat(np.arange(len(texts)), word_counts)
        # Word ``i`` is ``_ink[_word_bounds[i]:_word_bounds[i + 1]]``; sentence bounds index words.
        self._ink = codes[is_non_space]
        self._word_bounds = np.flatnonzero(is_boundary[np.append(is_non_space, True)])
        self._sentence_bounds = self.offsets.searchsorted(sentence_ends)

    def runs(self, config: SpanConfig) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges of the sentence runs that lie within a single text."""
        bounds = self._sentence_bounds
        lengths_with_single_spaces = np.diff(self._word_bounds[bounds] + bounds) - 1
        starts, stops = (
            bounds[indices] for indices in config.runs(lengths_with_single_spaces)
        )
        in_same_text = self.text_of_word[starts] == self.text_of_word[stops - 1]
        return starts[in_same_text], stops[in_same_text]

    def digests(
        self, starts: np.ndarray, stops: np.ndarray, seed: int
    ) -> Iterator[bytes]:
        ranges = map(
            slice, self._word_bounds[starts].data, self._word_bounds[stops].data
        )
        return map(
            xxh3_128_digest, map(self._ink.data.__getitem__, ranges), repeat(seed)
        )

    def windows_without(
        self, starts: np.ndarray, stops: np.ndarray, width: int
    ) -> np.ndarray:
        """Return the first word index of each window within a text that strictly contains no run.

        A run that touches a window boundary does not count, because its outermost sentence may
        extend past the window in another text.
        """
        text_idx = self.text_of_word
        num_words = len(self.text_of_word)
        earliest_stop = np.full(num_words + 1, num_words)
        np.minimum.at(earliest_stop, starts, stops)
        earliest_stop = np.minimum.accumulate(earliest_stop[::-1])[::-1]
        num_windows = max(num_words - width + 1, 0)
        has_no_run = earliest_stop[1 : num_windows + 1] >= np.arange(
            width, width + num_windows
        )
        return np.flatnonzero(
            has_no_run & (text_idx[:num_windows] == text_idx[width - 1 :])
        )

    def winnowed(
        self, windows: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Return the range and digest of the span with the minimum first-word hash in each window.

        If a span extends only a few words into a sentence, those words are hashed but excluded from
        its range. Spans that overlap an identical span are dropped to prevent self-matches.
        """
        span_words = 2 * width // 3
        num_words = len(self.text_of_word)
        mixed = self._ink * _HASH_MULTIPLIER
        hashes = np.add.reduceat(
            mixed ^ mixed >> 15, self._word_bounds[:-1], dtype=np.uint32
        )
        sort_keys = hashes.astype(np.int64) * num_words + np.arange(num_words)
        min_keys = sort_keys[windows]
        for offset in range(1, width - span_words + 1):
            np.minimum(min_keys, sort_keys[offset:][windows], out=min_keys)
        selected = min_keys[np.diff(min_keys, prepend=-1) != 0] % max(num_words, 1)

        bounds = self._sentence_bounds
        first_bound = bounds[bounds.searchsorted(selected)]
        last_bound = bounds[bounds.searchsorted(selected + span_words, "right") - 1]
        starts = np.where(
            first_bound - selected <= _CHANCE_WORDS, first_bound, selected
        )
        stops = np.where(
            selected + span_words - last_bound <= _CHANCE_WORDS,
            last_bound,
            selected + span_words,
        )

        stop_by_digest, kept_digests = {}, {}
        spans = zip(
            selected.data,
            stops.data,
            self.digests(selected, selected + span_words, _WINNOWED_SEED),
        )
        for i, (start, stop, digest) in enumerate(spans):
            if start >= stop_by_digest.get(digest, 0):
                stop_by_digest[digest], kept_digests[i] = stop, digest
        kept_indices = np.fromiter(kept_digests, np.intp)
        return starts[kept_indices], stops[kept_indices], list(kept_digests.values())
