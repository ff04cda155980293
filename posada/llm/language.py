"""Language identification by a small recurrent network over bytes.

A gated recurrent layer reads a stretch of text forwards and another backwards;
from both states a softmax labels every byte. The probabilities of all bytes of
a document are averaged. The network is trained in numpy by backpropagation
through time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.llm.words import with_results

# Texts are read in stretches of so many bytes, so many stretches at a time.
STRETCH = 64
TOGETHER = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(data: np.ndarray, inputs: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each byte of the stretches in ``data`` (time first), and what
    the backward pass needs. The parts of ``inputs`` (a row per byte value) and
    ``states`` are those of the update gate, the reset gate and the candidate."""
    size = states.shape[0]
    state, all_states, trace = np.zeros((data.shape[1], size), np.float32), [], []
    for row in data:
        given = inputs[row]
        gates = _sigmoid(given[:, :2 * size] + state @ states[:, :2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        candidate = np.tanh(given[:, 2 * size:] + (reset * state) @ states[:, 2 * size:])
        trace.append((state, update, reset, candidate))
        state = state + update * (candidate - state)
        all_states.append(state)
    return np.stack(all_states), trace


def _run_back(data: np.ndarray, states: np.ndarray, trace: list, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of inputs and states from the errors of each step's state."""
    size = states.shape[0]
    for_inputs, for_states = np.zeros((256, 3 * size), np.float32), np.zeros_like(states)
    later = np.zeros_like(errors[0])
    for t in range(len(data) - 1, -1, -1):
        state, update, reset, candidate = trace[t]
        error = errors[t] + later
        at_candidate = error * update * (1 - candidate ** 2)
        at_held = at_candidate @ states[:, 2 * size:].T
        at_gates = np.concatenate((error * (candidate - state) * update * (1 - update),
                                   at_held * state * reset * (1 - reset)), axis=1)
        later = error * (1 - update) + at_held * reset + at_gates @ states[:, :2 * size].T
        np.add.at(for_inputs, data[t], np.concatenate((at_gates, at_candidate), axis=1))
        for_states[:, :2 * size] += state.T @ at_gates
        for_states[:, 2 * size:] += (reset * state).T @ at_candidate
    return for_inputs, for_states


@dataclass
class ByteLanguageModel:
    """weights: inputs and states of the forward and of the backward layer, then
    the softmax weights and its bias."""

    languages: list[str]
    weights: list[np.ndarray]

    def label(self, data: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte of the stretches (time first)."""
        onward = _run(data, *self.weights[:2])[0]
        back = _run(data[::-1], *self.weights[2:4])[0][::-1]
        logits = np.concatenate((onward, back), axis=2) @ self.weights[4] + self.weights[5]
        odds = np.exp(logits - logits.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True)

    def predict(self, texts: Iterable[bytes | None]) -> np.ndarray:
        """Mean probabilities over all bytes of each whole text; zero without any."""
        texts = [t or b"" for t in texts]
        totals = np.zeros((len(texts), len(self.languages)))
        waiting: list[tuple[int, bytes]] = []
        for k, text in enumerate(texts):
            for at in range(0, len(text), STRETCH):
                waiting.append((k, text[at:at + STRETCH]))
                if len(waiting) == TOGETHER:
                    self._add(waiting, totals)
                    waiting = []
        if waiting:
            self._add(waiting, totals)
        return totals / np.maximum([len(t) for t in texts], 1)[:, None]

    def _add(self, stretches: list[tuple[int, bytes]], totals: np.ndarray) -> None:
        owners = np.array([k for k, _ in stretches])
        data = stretch_matrix([s for _, s in stretches])
        real = np.arange(STRETCH)[:, None] < np.array([len(s) for _, s in stretches])
        np.add.at(totals, owners, (self.label(data) * real[:, :, None]).sum(axis=0))


def stretch_matrix(stretches: list[bytes]) -> np.ndarray:
    """Stretches as columns; shorter ones are filled up with blanks."""
    joined = b"".join(s.ljust(STRETCH) for s in stretches)
    return np.ascontiguousarray(np.frombuffer(joined, np.uint8).reshape(-1, STRETCH).T)


def train(texts: list[bytes], languages: list[str], units: int = 8, steps: int = 120, batch: int = 256,
          rate: float = 0.02, seed: int = 5) -> ByteLanguageModel:
    """Fit the network to texts of known languages: every byte of random stretches
    is labelled with the language of its text, and languages come equally often."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    by_language = [[t for t, name in zip(texts, languages) if name == each and t] for each in names]
    names, by_language = [n for n, t in zip(names, by_language) if t], [t for t in by_language if t]
    shapes = [(256, 3 * units), (units, 3 * units)] * 2 + [(2 * units, len(names)), (len(names),)]
    weights = [rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes]
    model = ByteLanguageModel(names, weights)
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if len(names) > 1 else 1):
        target = rng.integers(0, len(names), batch)
        stretches = []
        for language in target:
            text = by_language[language][rng.integers(len(by_language[language]))]
            at = int(rng.integers(max(1, len(text) - STRETCH + 1)))
            stretches.append(text[at:at + STRETCH])
        data = stretch_matrix(stretches)
        onward, trace = _run(data, *weights[:2])
        back, back_trace = _run(data[::-1], *weights[2:4])
        both = np.concatenate((onward, back[::-1]), axis=2)
        logits = both @ weights[4] + weights[5]
        odds = np.exp(logits - logits.max(axis=2, keepdims=True))
        error = odds / odds.sum(axis=2, keepdims=True)
        error[:, np.arange(batch), target] -= 1
        error /= error.shape[0] * batch
        into = error @ weights[4].T
        gradients = [*_run_back(data, weights[1], trace, into[:, :, :units]),
                     *_run_back(data[::-1], weights[3], back_trace, into[::-1, :, units:]),
                     np.einsum("tbh,tbl->hl", both, error), error.sum(axis=(0, 1))]
        for weight, gradient, mean, square in zip(weights, gradients, means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def training_sample(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 300,
                    longest: int = 20_000) -> tuple[list[bytes], list[str]]:
    """About ``per_language`` texts of each non-NULL language, or all where there
    are fewer, chosen by text hash among texts with a letter and up to
    ``longest`` characters."""
    known = (docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
             .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= longest)))
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    chosen = known.join(counts, "lang").filter(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * per_language / F.col("texts"))
    rows = chosen.select("text", "lang").sort(F.xxhash64("text")).collect()
    return [r[0].encode() for r in rows], [r[1] for r in rows]


def identify_languages(docs: DataFrame, model: ByteLanguageModel, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with lang_pred, the likeliest of the model's languages
    for its whole text, and lang_score, its mean probability. A text that is NULL
    or has no letter is ``und`` with score 0; an empty table gives no rows."""
    @F.pandas_udf("lang_pred string, lang_score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            shares = model.predict(texts)
            yield pd.DataFrame({"lang_pred": [model.languages[k] for k in shares.argmax(axis=1)],
                                "lang_score": np.clip(shares.max(axis=1), 0, 1).astype(float)})

    found = docs.select(F.struct("*").alias("row"), identified(F.col(text).cast("binary")).alias("found"))
    lettered = F.coalesce(F.col(f"row.{text}").rlike(r"\p{L}"), F.lit(False))
    return with_results(found.select(
        "row", F.when(lettered, F.col("found.lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(lettered, F.col("found.lang_score")).otherwise(0.0).alias("lang_score")), ["lang_pred", "lang_score"])
