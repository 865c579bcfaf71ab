"""Document quality rules as a short-circuit cascade, cheapest rejection first."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quotebars.llm.text import PLAIN_WORD, SPACED_WORD, Words, per_slice, text_bytes

#: Documents whose rule costs and rejections set the order of the rules.
SAMPLE = 500


def bytes_of(characters: str) -> np.ndarray:
    """A table that marks the bytes of some ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


SYMBOLS = bytes_of("#*$%&|<>")
CAPITALS = bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
SMALL = bytes_of("abcdefghijklmnopqrstuvwxyz")
SHOUTS = bytes_of("!")
CHARACTER_STARTS = np.arange(256) & 0xC0 != 0x80


def count(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """Bytes of each text that ``table`` marks."""
    data, offsets = text_bytes(column)
    return np.diff(np.append(0, np.cumsum(table[data], dtype=np.int64))[offsets])


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Words of each text that lie in a window of ``size`` words found twice or more in it."""
    windows, out = words.windows(size), np.zeros(len(words.bounds) - 1, np.int64)
    for k, (start, stop) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        if stop - start > size:
            own = windows[start : stop - size + 1]
            _, which, n = np.unique(own, return_inverse=True, return_counts=True)
            if len(n) < len(own):
                covered = np.zeros(stop - start, bool)
                again = np.flatnonzero(n[which] > 1)
                for place in range(size):
                    covered[again + place] = True
                out[k] = covered.sum()
    return out


def repeated_lines(column: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    out = []
    for text in column.cast(pa.binary()).to_pylist():
        lines = [x for x in (text or b"").split(b"\n") if x.strip()]
        out.append(len(lines) - len(set(lines)))
    return np.array(out, np.int64)


def few_symbols(column: pa.Array) -> np.ndarray:
    """At most one symbol of ``#*$%&|<>`` for ten words."""
    return 10 * count(column, SYMBOLS) <= np.diff(Words(column, SPACED_WORD).bounds)


def little_shouting(column: pa.Array) -> np.ndarray:
    """At most one exclamation mark for four words."""
    return 4 * count(column, SHOUTS) <= np.diff(Words(column, SPACED_WORD).bounds)


def mostly_small_letters(column: pa.Array) -> np.ndarray:
    """Capitals make up no more than 40 % of the ASCII letters."""
    capitals = count(column, CAPITALS)
    return 10 * capitals <= 4 * (capitals + count(column, SMALL))


def distinct_lines(column: pa.Array) -> np.ndarray:
    """No more than half of the lines repeat an earlier one."""
    lines = np.array([sum(bool(x.strip()) for x in (t or b"").split(b"\n")) for t in column.cast(pa.binary()).to_pylist()], np.int64)
    return 2 * repeated_lines(column) <= lines


def plain_words(column: pa.Array) -> np.ndarray:
    """Letters, digits and characters outside ASCII make up at least half of the text's words."""
    return 2 * count(column, PLAIN_WORD) >= count(column, SPACED_WORD)


#: Each rule says which texts pass; a text is kept when it passes all.
RULES: dict[str, Callable[[pa.Array], np.ndarray]] = {
    "few_symbols": few_symbols,
    "little_shouting": little_shouting,
    "mostly_small_letters": mostly_small_letters,
    "distinct_lines": distinct_lines,
    "plain_words": plain_words,
}


def rule_order(docs: DataFrame, rules: dict[str, Callable] = RULES, sample: int = SAMPLE) -> list[str]:
    """Names of ``rules`` by documents rejected for each second spent, measured on a few documents.

    The order changes how fast the cascade runs, never what it keeps.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for name, rule in rules.items():
                began = time.perf_counter()
                passed = rule(batch.column(0))
                rows.append((name, time.perf_counter() - began, int((~passed).sum())))
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["rule", "cost", "rejected"])

    some = docs.select("text").limit(sample).mapInArrow(measure, "rule string, cost double, rejected long")
    rows = some.groupBy("rule").agg(F.sum("cost").alias("cost"), F.sum("rejected").alias("rejected")).collect()
    worth = {r["rule"]: (r["rejected"] + 0.1) / max(r["cost"], 1e-9) for r in rows}
    return sorted(rules, key=lambda name: -worth.get(name, 0))


def cascade(column: pa.Array, rules: list[Callable[[pa.Array], np.ndarray]], alive: np.ndarray) -> np.ndarray:
    """Which texts of those ``alive`` pass all ``rules``; a rule sees only what passed the ones before."""
    alive = alive.copy()
    for rule in rules:
        if not alive.any():
            break
        alive[alive] = rule(column.filter(pa.array(alive)))
    return alive


def _failed(n_words: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Texts of fewer than 50 words, or with more than half of their words in repeated windows."""
    return (n_words < 50) | (100 * repeats > 50 * n_words)


def judge_quality(docs: DataFrame, rules: dict[str, Callable] = RULES) -> DataFrame:
    """Text statistics and verdict for each row of ``docs`` (``doc_id``, ``text``).

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``.  A text
    of fewer than 50 words, or with more than half of its words in repeated
    3-word windows, fails at once; the others run through the cascade.  A null
    text has no words and fails.
    """
    ordered = [rules[name] for name in rule_order(docs, rules)]
    key = docs.schema["doc_id"].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column("text")
        words = Words(column, SPACED_WORD, fold=False)
        n_words, repeats = np.diff(words.bounds), repeated_words(words)
        failed = _failed(n_words, repeats)
        columns = {
            "doc_id": batch.column("doc_id"),
            "n_words": n_words.astype(np.int64),
            "word_chars": count(column, SPACED_WORD & CHARACTER_STARTS),
            "n_symbols": count(column, SYMBOLS),
            "n_dup_lines": repeated_lines(column),
            "n_repeat_words": repeats,
            "base_failed": failed,
            "kept": cascade(column, ordered, ~failed),
        }
        return pa.record_batch([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns.values()], names=list(columns))

    return docs.select("doc_id", "text").mapInArrow(
        per_slice(work, "text"),
        f"doc_id {key}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean",
    )


def keep_good(docs: DataFrame, rules: dict[str, Callable] = RULES) -> DataFrame:
    """The rows of ``docs`` (``text`` and any others) that :func:`judge_quality` keeps."""
    ordered = [rules[name] for name in rule_order(docs, rules)]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch.column("text"), SPACED_WORD, fold=False)
        failed = _failed(np.diff(words.bounds), repeated_words(words))
        return batch.filter(pa.array(cascade(batch.column("text"), ordered, ~failed)))

    return docs.mapInArrow(per_slice(work, "text"), docs.schema)
