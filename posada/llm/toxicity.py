"""A toxicity classifier over subword bags.

A text is a bag of the hashed character n-grams of its words, whose embeddings
are averaged and fed to a linear softmax. A long text is read in passages, each
a bag of its own, and is as toxic as its worst passage, or a few insults would
vanish in its average. Embeddings and softmax are trained together in numpy on
the labels of whole texts. Words that were never seen, such as misspelt insults,
still share most n-grams with known ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.llm.words import with_results

GRAM_BYTES = (3, 4, 5, 6)
BUCKET_BITS = 20
# Texts are divided evenly into passages of about so many words.
PASSAGE_WORDS = 150
# Texts are processed in blocks of about so many bytes.
BLOCK_BYTES = 1 << 19
# Bytes between words: everything in ASCII but letters and digits.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Bags:
    """The words of some texts as bags: buckets of their n-grams, the first
    n-gram of each word, and the number of the text that the word belongs to."""

    grams: np.ndarray
    starts: np.ndarray
    text: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.starts, len(self.grams)))


def _blocks(texts: Iterable[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Groups of consecutive texts with the number of the first; a longer text
    than a block is cut at blanks and comes back under the same number."""
    first, block, size = 0, [], 0
    for k, text in enumerate(texts):
        content = text or b""
        if block and size + len(content) > BLOCK_BYTES:
            yield first, block
            first, block, size = k, [], 0
        while len(content) > BLOCK_BYTES:
            cut = content.rfind(b" ", 1, BLOCK_BYTES) + 1 or BLOCK_BYTES
            yield k, [content[:cut]]
            content = content[cut:]
        block.append(content)
        size += len(content)
    if block:
        yield first, block


def bags_of(texts: list[bytes]) -> Bags:
    """Hash the n-grams of every word of the texts, in lower case. An n-gram lies
    within a word, or starts or ends with the character beside it, which counts
    as a blank. Words of one or two bytes have a single n-gram."""
    data = np.frombuffer(b" " + b" ".join(texts).lower() + b" " * 8, np.uint8)
    between = _BETWEEN[data]
    data = np.where(between, np.uint8(32), data)
    size = len(data) - 8
    word_starts = np.nonzero(between[:size - 1] & ~between[1:size])[0] if size > 1 else np.zeros(0, np.int64)
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    packed, inside = data[:size].astype(np.uint64), np.ones(size, bool)
    grams = np.full((size, len(GRAM_BYTES)), -1, np.int32)
    for n in range(2, max(GRAM_BYTES) + 1):
        packed |= data[n - 1:size + n - 1].astype(np.uint64) << np.uint64(8 * (n - 1))
        if n > 2:
            inside &= ~between[n - 2:size + n - 2]
        if n in GRAM_BYTES:
            mixed = (packed + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)
            grams[:, GRAM_BYTES.index(n)] = np.where(inside, mixed.astype(np.int32), -1)
    # Between words only the position before a word starts n-grams.
    grams[:, 0][between[:size] & between[1:size + 1]] = -1
    grams = grams.ravel()
    real = grams >= 0
    starts = np.concatenate(([0], np.cumsum(real)))[word_starts * len(GRAM_BYTES)]
    return Bags(grams[real], starts, np.searchsorted(text_starts, word_starts, "right") - 1)


def passages_of(texts: list[bytes]) -> Bags:
    """The passages of the texts as bags. A text without a word has none."""
    words = bags_of(texts)
    total = np.bincount(words.text, minlength=len(texts))
    place = np.arange(len(words.text)) - (np.cumsum(total) - total)[words.text]
    passages = np.maximum(1, np.round(total / PASSAGE_WORDS).astype(np.int64))[words.text]
    part = place * passages // total[words.text]
    first = (place == 0) | (part != np.roll(part, 1))
    return Bags(words.grams, words.starts[first], words.text[first])


@dataclass
class SubwordClassifier:
    """Embeddings of n-gram buckets, the softmax weights and its bias."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def __post_init__(self):
        # The softmax of two classes needs only the difference of their logits.
        self.margin = (self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float32)

    def score(self, texts: Iterable[bytes | None]) -> np.ndarray:
        """Probability that each whole text is toxic; without a word, 0."""
        texts = list(texts)
        worst = np.full(len(texts), -np.inf)
        for first, block in _blocks(texts):
            bags = passages_of(block)
            if len(bags.starts):
                mean = np.add.reduceat(self.margin[bags.grams], bags.starts) / bags.sizes
                np.maximum.at(worst, first + bags.text, mean)
        return 1 / (1 + np.exp(-np.clip(worst + self.bias[1] - self.bias[0], -700, 700)))


def train(texts: list[bytes], toxic: np.ndarray, epochs: int = 40, dimensions: int = 4, rate: float = 10_000.0,
          batch: int = 128, seed: int = 7) -> SubwordClassifier:
    """Fit embeddings and softmax to the labels of whole texts by gradient
    descent, in which both classes weigh the same. The worst passage of a text
    answers for its label. An n-gram gets only its small share of a passage's
    gradient, so the ``rate`` is large. Without a toxic text no text is toxic."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.01, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    weights, bias = rng.normal(0, 1, (dimensions, 2)), np.zeros(2)
    if not toxic.any():
        return SubwordClassifier(np.zeros_like(embeddings), weights, np.array([5.0, -5.0]))
    share = len(toxic) / 2 / np.maximum(np.bincount(toxic, minlength=2), 1)
    order, batches = rng.permutation(len(texts)), []
    for at in range(0, len(order), batch):
        chosen = order[at:at + batch]
        bags = passages_of([texts[k] for k in chosen])
        if len(bags.starts):
            buckets, where = np.unique(bags.grams, return_inverse=True)
            batches.append((buckets, Bags(where.astype(np.int32), bags.starts, bags.text), toxic[chosen]))
    for _ in range(epochs):
        for k in rng.permutation(len(batches)):
            buckets, bags, target = batches[k]
            # All embeddings move along the difference of the weights, so one number for each n-gram is enough.
            known, toward = embeddings[buckets], weights[:, 1] - weights[:, 0]
            mean = np.add.reduceat((known @ toward)[bags.grams], bags.starts) / bags.sizes
            worst = np.full(len(target), -np.inf)
            np.maximum.at(worst, bags.text, mean)
            odds = 1 / (1 + np.exp(-np.clip(worst + bias[1] - bias[0], -50, 50)))
            error = np.where(np.isfinite(worst), (odds - target) * share[target] / len(target), 0.0)
            each = error[bags.text] * (mean == worst[bags.text]) / bags.sizes
            step = np.bincount(bags.grams, np.repeat(each, bags.sizes), minlength=len(buckets))
            embeddings[buckets] -= rate * np.outer(step, toward)
            weights -= 0.1 * np.outer(step @ known, [-1, 1])
            bias -= 0.5 * error.sum() * np.array([-1, 1])
    return SubwordClassifier(embeddings, weights, bias)


def training_sample(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    label: str = "toxic", per_class: int = 1500, longest: int = 30_000) -> tuple[list[bytes], np.ndarray]:
    """The texts of at most ``per_class`` labelled ids of either class, chosen by a
    hash of the id, without those that ``docs`` lacks or that have over ``longest``
    characters. The ids are chosen from ``labels`` alone, so no other text moves.
    Of repeated ids the least text counts."""
    marked = labels.groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("label")).filter("id IS NOT NULL AND label IN (0, 1)")
    chosen = [tuple(r) for k in (0, 1) for r in marked.filter(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(per_class).collect()]
    few = docs.sparkSession.createDataFrame(chosen, marked.schema)
    known = docs.filter(F.length(text) <= longest).select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("content")).join(
        F.broadcast(few), "id")
    rows = known.groupBy("id", "label").agg(F.min("content").alias("content")).orderBy("id").collect()
    return [bytes(r.content) for r in rows], np.array([r.label for r in rows], np.int64)


def score_toxicity(docs: DataFrame, model: SubwordClassifier, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with toxicity, the probability (0 to 1) that its
    whole text is toxic. NULL and empty texts score 0; repeated rows score
    alike; an empty table gives no rows."""
    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts))

    scored = docs.select(F.struct("*").alias("row"), toxicity(F.col(text).cast("binary")).alias("toxicity"))
    return with_results(scored, ["toxicity"])
