"""Toxicity scores from a factorization machine over hashed terms.

The model adds a weight for each term of a text and a learned interaction for each pair of
terms, so that two words which are harmless alone can count together. Terms are the words
(runs of letters and digits, any case) and their first bytes, which carry over to
inflected forms not seen in training. A text's terms count once, whatever its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm import words

STEMS = (4, 5, 6)  # leading bytes of a word that are terms of their own
SAMPLE = 12_000  # labelled rows the model is fitted on at most
TERMS = 8_192  # terms that tell the labels apart alone, at most
PAIRED = 2_048  # most frequent terms that are tried in pairs
FACTORS = 4


def text_terms(part: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """``(row, term)`` for every word and stem of a slice, repeats included; terms are 32-bit hashes."""
    row = np.repeat(np.arange(len(part)), np.diff(part.bounds))
    rows, terms = [row], [part.hashes]
    for n in STEMS:
        longer = part.ends - part.starts > n
        rows.append(row[longer])
        terms.append(words.prefix_hashes(part, n)[longer])
    return np.concatenate(rows), (np.concatenate(terms) >> np.uint64(32)).astype(np.uint32)


@dataclass
class Model:
    """``terms`` is sorted; ``weights`` and ``factors`` follow it."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, row: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of ``n`` texts from their distinct ``(row, place in terms)`` pairs, and the factor sums."""
        sums = np.stack([np.bincount(row, f[at], n) for f in self.factors.T], 1)
        squares = np.bincount(row, (self.factors ** 2).sum(1)[at], n)
        return self.bias + np.bincount(row, self.weights[at], n) + ((sums ** 2).sum(1) - squares) / 2, sums

    def score(self, part: words.Words) -> np.ndarray:
        """The probability of label 1 for each text of a slice."""
        n = len(part)
        if not len(self.terms):
            return np.full(n, 1 / (1 + np.exp(-self.bias)))
        row, term = text_terms(part)
        near = np.zeros(1 << 16, bool)
        near[self.terms >> 16] = True
        maybe = near[term >> 16]
        row, term = row[maybe], term[maybe]
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        found = self.terms[at] == term
        pairs = np.unique(row[found] * len(self.terms) + at[found])
        return 1 / (1 + np.exp(-np.clip(self.raw(pairs // len(self.terms), pairs % len(self.terms), n)[0], -30, 30)))


def paired_terms(row: np.ndarray, at: np.ndarray, label: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Those of the ``frequent`` terms that tell the labels apart only together with another one.

    Among the texts that hold one term, the share with the other must differ between the labels
    by half or more, and by six standard errors, as there are millions of pairs.
    """
    column = np.full(int(at.max()) + 1, -1, np.int32)
    column[frequent] = np.arange(len(frequent))
    kept = np.flatnonzero(column[at] >= 0)
    row, at = row[kept], column[at[kept]]
    together = np.zeros((2, len(frequent), len(frequent)), np.float32)
    for first in range(0, len(label), 2_048):
        inside = (row >= first) & (row < first + 2_048)
        held = np.zeros((min(2_048, len(label) - first), len(frequent)), np.float32)
        held[row[inside] - first, at[inside]] = 1
        for value in (0, 1):
            some = held[label[first:first + len(held)] == value]
            together[value] += some.T @ some
    alone = np.maximum(np.diagonal(together, axis1=1, axis2=2), 1)[:, :, None]
    rate = together.sum(0) / alone.sum(0)
    error = np.sqrt(rate * (1 - rate) * (1 / alone).sum(0)) + 1e-6
    apart = np.abs(together[1] / alone[1] - together[0] / alone[0])
    clear = (apart >= 0.5) & (apart >= 6 * error) & (together.max(0) >= 10) & (alone.min(0) >= 10)
    return frequent[clear.any(0) | clear.any(1)]


def fit(row: np.ndarray, term: np.ndarray, label: np.ndarray, steps: int = 300) -> Model:
    """Fit a model on distinct ``(row, term)`` pairs of the labelled texts ``0 .. len(label) - 1``.

    Terms are kept where their share differs clearly between the labels (at least four
    standard errors), or where it does so among the texts with another term. Without both
    labels, the score is the smoothed share of label 1.
    """
    n, positive = len(label), float(label.sum())
    share = (positive + 0.5) / (n + 1)
    model = Model(float(np.log(share / (1 - share))), np.zeros(0, np.uint32), np.zeros(0), np.zeros((0, FACTORS)))
    if not 0 < positive < n:
        return model
    known = np.unique(term)
    # In parts and 32 bits: these are the largest arrays that the driver holds.
    at = np.concatenate([np.searchsorted(known, part).astype(np.int32) for part in np.array_split(term, 64)])
    in_all = np.bincount(at, minlength=len(known))
    in_toxic = np.bincount(at, label[row], len(known))
    rate = in_all / n
    error = np.sqrt(rate * (1 - rate) * (1 / positive + 1 / (n - positive))) + 1e-9
    clear = np.abs(in_toxic / positive - (in_all - in_toxic) / (n - positive)) / error
    chosen = np.sort(np.argsort(-clear, kind="stable")[:TERMS])
    chosen = chosen[(clear[chosen] >= 4) & (in_all[chosen] >= 5)]
    frequent = np.argsort(-in_all, kind="stable")[:PAIRED]
    chosen = np.union1d(chosen, paired_terms(row, at, label, frequent))
    if not len(chosen):
        return model
    place = np.full(len(known), -1)
    place[chosen] = np.arange(len(chosen))
    kept = np.flatnonzero(place[at] >= 0)
    row, at = row[kept].astype(np.int64), place[at[kept]]
    model = Model(model.bias, known[chosen], np.zeros(len(chosen)),
                  np.random.default_rng(7).normal(0, 0.01, (len(chosen), FACTORS)))
    first = [0.0, np.zeros(len(chosen)), np.zeros((len(chosen), FACTORS))]
    second = [0.0, np.zeros(len(chosen)), np.zeros((len(chosen), FACTORS))]
    for step in range(1, steps + 1):  # Adam on all rows at once
        raw, sums = model.raw(row, at, n)
        off = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label) / n
        pull = np.stack([np.bincount(at, off[row] * s[row], len(chosen)) for s in sums.T], 1)
        weight = np.bincount(at, off[row], len(chosen))
        slopes = [off.sum(), weight + 1e-5 * model.weights,
                  pull - weight[:, None] * model.factors + 1e-4 * model.factors]
        values = [model.bias, model.weights, model.factors]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope ** 2
            values[i] = values[i] - 0.05 * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
        model.bias, model.weights, model.factors = float(values[0]), values[1], values[2]
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` rows of ``labels (doc_id, label)``, spread by a hash of the id.

    Only that bounded sample's terms reach the driver. Null labels and labels without a
    document are left out.
    """
    def terms(batches):
        for batch in batches:
            for part in words.split(batch.column("text"), separators=words.PUNCTUATION):
                row, term = text_terms(part)
                pairs = np.unique(row.astype(np.uint64) << np.uint64(32) | term)
                cuts = np.searchsorted(pairs >> np.uint64(32), np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("label")[part.first_row:part.first_row + len(part)],
                    pa.ListArray.from_arrays(cuts, pairs.astype(np.uint32).view(np.int32))],
                    ["label", "terms"])

    chosen = (labels.select(F.col("doc_id").cast("bigint"), F.col("label").cast("int")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    rows = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .join(F.broadcast(chosen), "doc_id").select("label", "text")
            .mapInArrow(terms, "label int, terms array<int>")).toArrow()
    lists = rows["terms"].combine_chunks()
    return fit(np.repeat(np.arange(len(rows), dtype=np.int32), lists.value_lengths().to_numpy(zero_copy_only=False)),
               lists.flatten().to_numpy().view(np.uint32), rows["label"].to_numpy().astype(float))


def score(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 for each whole ``text``; null counts as empty."""
    schema = docs.withColumn(name, F.lit(0.0)).schema

    def add(batches):
        for batch in batches:
            found = [model.score(p) for p in words.split(batch.column("text"), separators=words.PUNCTUATION)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in schema.names[:-1]], pa.array(np.concatenate(found or [np.zeros(0)]))],
                schema.names)

    return docs.mapInArrow(add, schema)
