"""Counts that describe a text's form: words, symbols, repeated lines and repeated word windows."""

from __future__ import annotations

import numpy as np

from stakeline.llm import spans

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def base_measures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs without ASCII white space.  A line counts as repeated if it holds a word and equals an earlier
    line of its text.  A word counts as repeated if it lies in a window of three words that its text holds twice
    or more.
    """
    starts, ends, first = spans.words(data, offsets)
    hashes = spans.span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))

    characters = ((data & 0xC0) != 0x80) & ~spans.SPACE[data]

    line_starts, line_ends = spans.spans_where(data != 10, offsets)
    keep = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[keep], line_ends[keep]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    line_keys = spans.span_hashes(data, line_starts, line_ends) + spans.mix(line_text.astype(np.uint64) + np.uint64(1))
    dup_lines = spans.repeated(line_keys)[1]

    in_window = np.zeros(len(hashes) + 2, bool)
    if len(hashes) >= 3:
        whole = np.flatnonzero(text[2:] == text[:-2])
        keys = hashes[whole] * np.uint64(3) + hashes[whole + 1] * np.uint64(0x9E3779B97F4A7C15)
        keys = spans.mix(keys + spans.mix(hashes[whole + 2] + text[whole].astype(np.uint64)))
        at = whole[spans.repeated(keys)[0]]
        for k in range(3):
            in_window[at + k] = True
    return {
        "n_words": np.diff(first),
        "word_chars": spans.per_text(characters, offsets),
        "n_symbols": spans.per_text(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_text[dup_lines], minlength=len(offsets) - 1),
        "n_repeat_words": spans.per_text(in_window[: len(hashes)], first),
    }


STATISTICS = [
    "log_words", "word_length", "line_words", "upper_share", "digit_share", "symbol_share", "exclaim_share",
    "stop_share", "comma_share", "distinct_share", "window_share", "line_share",
]
_CLASSES = {
    "upper_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit_share": b"0123456789", "symbol_share": b"#*$%&|<>",
    "exclaim_share": b"!?", "stop_share": b".", "comma_share": b",;:",
}


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text, all of them finite; a text without words gives zeros."""
    base = base_measures(data, offsets)
    starts, ends, first = spans.words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first)).astype(np.uint64)
    seen = spans.repeated(spans.span_hashes(data, starts, ends) + spans.mix(text))[1]
    n = np.maximum(base["n_words"], 1)
    chars = np.maximum(base["word_chars"], 1)
    lines = spans.per_text(data == 10, offsets) + 1
    found = {
        "log_words": np.log1p(base["n_words"]),
        "word_length": np.log1p(base["word_chars"] / n),
        "line_words": np.log1p(base["n_words"] / lines),
        "distinct_share": (base["n_words"] - spans.per_text(seen, first)) / n,
        "window_share": base["n_repeat_words"] / n,
        "line_share": base["n_dup_lines"] / lines,
    }
    for name, members in _CLASSES.items():
        inside = np.zeros(256, bool)
        inside[list(members)] = True
        found[name] = spans.per_text(inside[data], offsets) / chars
    return np.column_stack([found[name] for name in STATISTICS]) * (base["n_words"] > 0)[:, None]
