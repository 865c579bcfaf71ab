"""Language identification with string kernels.

The kernel of two texts counts the distinct byte n-grams (a blend of lengths)
that both hold, normalised by the sizes of their sets.  Landmark texts give
every text a vector of kernel values (Nystroem's approximation), on which one
kernel ridge regression for each language against the rest is solved.  A batch
of texts is scored by two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from quotebars.llm.text import per_slice, text_bytes

LENGTHS = (1, 2, 3, 4)
#: N-grams are told apart by this many hash values.
FEATURES = 1 << 14
LANDMARKS = 128
#: Labelled texts that a model is fitted on at most.
SAMPLE = 3000
RIDGE = 1e-3
#: Texts whose presence table is held at once.
TOGETHER = 256

#: A-Z in lower case; all that is no letter counts as one blank.
_SPELLING = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint64)


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row for each text: which hashed n-grams it holds, scaled to length 1."""
    n = len(offsets) - 1
    table = np.zeros((n, FEATURES), np.float32)
    symbols, flat = _SPELLING[data], table.reshape(-1)
    base = np.repeat(np.arange(n) * FEATURES, np.diff(offsets))
    ends = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))  # bytes to the end of the text
    code = np.zeros(len(data), np.uint64)
    for length in range(1, max(LENGTHS) + 1):
        code[: len(data) - length + 1] = code[: len(data) - length + 1] * np.uint64(256) + symbols[length - 1 :]
        if length in LENGTHS:
            hashed = (code * np.uint64(0x9E3779B97F4A7C15) + np.uint64(length << 32)) >> np.uint64(50)
            flat[(base + hashed.astype(np.int64))[ends >= length]] = 1
    return table / np.sqrt(np.maximum(table.sum(1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # features x landmarks
    weights: np.ndarray  # landmarks x languages

    def scores(self, table: np.ndarray) -> np.ndarray:
        return table @ self.landmarks @ self.weights


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """A model from labelled texts; the landmarks take turns among the languages."""
    parts = [presence(*text_bytes(pa.array(texts[k : k + TOGETHER]))) for k in range(0, len(texts), TOGETHER)]
    return fit_presence(np.concatenate(parts) if parts else np.zeros((0, FEATURES), np.float32), labels)


def fit_presence(table: np.ndarray, labels: list[str]) -> LanguageModel:
    """A model from the rows that :func:`presence` gives for labelled texts."""
    languages = sorted(set(labels))
    if not labels:
        return LanguageModel([], np.zeros((FEATURES, 1), np.float32), np.zeros((1, 0), np.float32))
    turns = sorted(range(len(labels)), key=lambda i: (labels[:i].count(labels[i]), labels[i]))[:LANDMARKS]
    landmarks = table[turns]
    # Nystroem: K ~ C W^+ C^T; the features C W^(-1/2) make it a ridge regression
    values, vectors = np.linalg.eigh(landmarks.astype(float) @ landmarks.T)
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    mapped = table @ landmarks.T @ root
    target = np.array([[1.0 if x == y else -1.0 for y in languages] for x in labels])
    share = np.array([1 / (len(languages) * labels.count(x)) for x in labels])[:, None]  # languages weigh alike
    solved = np.linalg.solve(mapped.T @ (share * mapped) + RIDGE * np.eye(len(root)), mapped.T @ (share * target))
    return LanguageModel(languages, landmarks.T.copy(), (root @ solved).astype(np.float32))


def fit_language_model(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on at most ``sample`` rows of ``labelled`` (``doc_id``, ``text``, ``lang``), as many of each language.

    The rows are those with the smallest hash of ``doc_id`` and the text, so a fit can be
    repeated.  Whole texts are read, in tasks; the driver gets which n-grams each holds, as
    bits.  Rows without text or language are passed over.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    each = max(1, sample // max(1, len(sizes)))
    if not sizes:
        return fit([], [])
    # few more than needed pass a limit on the hash, so that little is sorted
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, (1.2 * each + 50) / n))))
    place = F.xxhash64("doc_id")
    few = rows.where(place / 2.0**63 <= 2 * F.element_at(share, F.col("lang")) - 1)
    few = few.select("lang", "text", place.alias("place"), F.xxhash64("text").alias("print"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place", "print"))

    def held(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [presence(*text_bytes(batch.column("text").slice(k, TOGETHER))) > 0 for k in range(0, batch.num_rows, TOGETHER)]
        bits = [row.tobytes() for part in parts for row in np.packbits(part, axis=1)]
        return pa.record_batch([batch.column("lang"), batch.column("nth"), pa.array(bits, pa.binary())], names=["lang", "nth", "bits"])

    chosen = few.withColumn("nth", nth).where(F.col("nth") <= each).select("lang", "nth", "text")
    found = sorted(chosen.mapInArrow(per_slice(held, "text"), "lang string, nth int, bits binary").collect(), key=lambda r: (r["lang"], r["nth"]))
    table = np.unpackbits(np.frombuffer(b"".join(r["bits"] for r in found), np.uint8).reshape(len(found), -1), axis=1).astype(np.float32)
    return fit_presence(table / np.sqrt(np.maximum(table.sum(1, keepdims=True), 1)), [r["lang"] for r in found])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ...) as ``(doc_id, lang_pred, score)``.

    ``score`` rises from 0 to 1 with the model's certainty.  A null text, or
    one without a letter, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    key = docs.schema["doc_id"].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, names, scores = shared.value, [], []
        for at in range(0, batch.num_rows, TOGETHER):
            column = batch.column("text").slice(at, TOGETHER)
            values = model.scores(presence(*text_bytes(column)))
            for text, row in zip(column.to_pylist(), values):
                if not text or not len(row) or not (text.isalpha() or any(map(str.isalpha, text))):
                    names.append("und")
                    scores.append(0.0)
                else:
                    best = int(row.argmax())
                    names.append(model.languages[best])
                    scores.append(float(np.clip((row[best] + 1) / 2, 0, 1)))
        return pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(per_slice(work, "text"), f"doc_id {key}, lang_pred string, score double")
