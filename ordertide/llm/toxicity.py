"""Classifier chain over text categories, used to find toxic documents.

Categories are predicted one after another. Each linear model sees the words
of a text, the beginnings of its words, which inflected languages share, and
the probabilities of the categories before it; in training those come from
models that had not seen the text.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.hashing import WHITE_SPACE, SpanHasher, text_chunks, word_spans
from ordertide.llm.staging import staged

MIN_DEVIATION = 5  # standard deviations between a word's count in a class and the one expected
FOLDS = 5
BEGINNINGS = (4, 5)  # bytes
_SEPARATORS = WHITE_SPACE + string.punctuation.encode()


def _look_up(known: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``words`` in sorted ``known``, and which of the words it holds."""
    if len(known) == 0:
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return at, known[at] == words


def _distinct_words(column: pa.Array, known: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per run of texts: first and end row, and pairs of row and distinct word.

    With sorted ``known`` words, only those are returned, as their numbers.
    """
    for first, end, data, offsets in text_chunks(column):
        starts, ends = word_spans(data, offsets, _SEPARATORS)
        hasher = SpanHasher(data, fold_case=True)
        rows = np.tile(np.searchsorted(offsets, starts, side="right") - 1, 1 + len(BEGINNINGS))
        words = np.concatenate([hasher.spans(starts, ends), *(hasher.spans(starts, np.minimum(ends, starts + n)) for n in BEGINNINGS)])
        if known is not None:
            at, hit = _look_up(known, words)
            pairs = np.unique(rows[hit] * len(known) + at[hit])
            yield first, end, pairs // max(len(known), 1), pairs % max(len(known), 1)
        else:
            order = np.lexsort((words, rows))
            rows, words = rows[order], words[order]
            new = np.r_[True, (words[1:] != words[:-1]) | (rows[1:] != rows[:-1])][:len(words)]
            yield first, end, rows[new], words[new]


@dataclass
class LinearModel:
    """Logistic regression on the presence of words and on earlier probabilities."""

    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, rows: np.ndarray, words: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """``words`` are numbers in ``self.words``; ``earlier`` has a row per text."""
        margin = np.bincount(rows, self.weights[words], len(earlier)) + earlier @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _summing(groups: np.ndarray, items: np.ndarray, size: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that sums the values of each group's items, for groups 0 to ``size`` - 1."""
    order = np.argsort(groups, kind="stable")
    items = items[order]
    present, starts = np.unique(groups[order], return_index=True)

    def sums(values: np.ndarray) -> np.ndarray:
        total = np.zeros(size)
        if len(starts):
            total[present] = np.add.reduceat(values.take(items, mode="clip"), starts)
        return total

    return sums


def _fit(
    rows: np.ndarray, words: np.ndarray, vocabulary: np.ndarray, earlier: np.ndarray, truth: np.ndarray, steps: int = 1000
) -> LinearModel:
    """Fit on all words whose presence differs clearly between the classes.

    ``words`` are numbers in ``vocabulary``, each once per row.
    """
    positives = truth.sum()
    seen = np.bincount(words, minlength=len(vocabulary))
    with_class = np.bincount(words, truth[rows], len(vocabulary))
    expected = seen * positives / max(len(truth), 1)
    strength = np.abs(with_class - expected) / np.sqrt(expected + 1)
    chosen = np.flatnonzero(strength >= MIN_DEVIATION)
    number = np.full(len(vocabulary), -1)
    number[chosen] = np.arange(len(chosen))
    used = number[words] >= 0
    rows, columns = rows[used].astype(np.int64), number[words[used]]
    size, extra = len(chosen), earlier.shape[1]
    values, mean, spread = np.zeros(size + extra + 1), np.zeros(size + extra + 1), np.zeros(size + extra + 1)
    rare = np.where(truth > 0, len(truth) / max(2 * positives, 1), len(truth) / max(2 * (len(truth) - positives), 1)) ** 0.5
    of_text, of_word = _summing(rows, columns, len(truth)), _summing(columns, rows, size)
    for step in range(1, steps + 1):
        margin = of_text(values) + earlier @ values[size:-1] + values[-1]
        error = rare * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - truth) / len(truth)
        slope = np.r_[of_word(error), earlier.T @ error, error.sum()]
        slope[:-1] += 1e-4 * values[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        values -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return LinearModel(vocabulary[chosen], values[:size], values[size:-1], float(values[-1]))


def _apply(model: LinearModel, rows: np.ndarray, words: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    at, hit = _look_up(model.words, words)
    return model.probability(rows[hit], at[hit], earlier)


def _word_sets(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``words``, the hashes of its distinct words."""
    others = [f for f in texts.schema.fields if f.name != "text"]

    def collect_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, rows, words in _distinct_words(batch.column("text")):
                offsets = pa.array(np.searchsorted(rows, np.arange(end - first + 1)).astype(np.int32))
                own = batch.slice(first, end - first)
                yield pa.RecordBatch.from_pydict({
                    **{f.name: own.column(f.name) for f in others},
                    "words": pa.ListArray.from_arrays(offsets, pa.array(words.view(np.int64))),
                })

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return texts.mapInArrow(collect_words, f"{schema}, words array<bigint>")


def _numbered_words(texts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Turn ``words`` into numbers in ``vocabulary``, leaving out those it lacks."""

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words")
            at, hit = _look_up(vocabulary, words.flatten().to_numpy().view(np.uint64))
            rows = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))[hit]
            offsets = pa.array(np.searchsorted(rows, np.arange(len(words) + 1)).astype(np.int32))
            numbers = pa.ListArray.from_arrays(offsets, pa.array(at[hit].astype(np.int32)))
            yield batch.set_column(batch.schema.get_field_index("words"), "words", numbers)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields if f.name != "words")
    return texts.mapInArrow(number_words, f"{schema}, words array<int>")


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], training_rows: int = 10_000) -> list[LinearModel]:
    """One model per category of ``labels`` (``doc_id`` and 0/1 columns), in the order given.

    Trains on at most ``training_rows`` labelled documents, chosen by a hash of
    their id. Rows with a null label are left out. A category without examples
    of both kinds gets a model that follows its base rate.
    """
    known = labels.select("doc_id", *(F.col(c).cast("double").alias(c) for c in categories)).dropna()
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    texts = staged(_word_sets(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")), "training-words")
    # A word of fewer texts cannot deviate enough for any model to choose it.
    common = texts.select(F.explode("words").alias("word")).groupBy("word").count().where(F.col("count") >= MIN_DEVIATION)
    vocabulary = np.sort(common.select("word").toArrow().column("word").to_numpy().view(np.uint64))
    table = _numbered_words(texts, vocabulary).orderBy("doc_id").toArrow()
    sets = table.column("words").combine_chunks()
    words = sets.flatten().to_numpy()
    rows = np.repeat(np.arange(len(sets), dtype=np.int32), np.diff(sets.offsets.to_numpy()))
    fold = np.arange(len(sets)) % FOLDS
    earlier, models = np.zeros((len(sets), 0)), []
    for category in categories:
        truth = table.column(category).to_numpy()
        unseen = np.zeros(len(sets))
        for part in range(FOLDS):
            other = fold != part
            place = np.cumsum(other) - 1
            use = other[rows]
            model = _fit(place[rows[use]], words[use], vocabulary, earlier[other], truth[other])
            unseen[~other] = _apply(model, rows[~use], vocabulary[words[~use]], earlier)[~other]
        models.append(_fit(rows, words, vocabulary, earlier, truth))
        earlier = np.column_stack([earlier, unseen])
    return models


def predict_chain(docs: DataFrame, models: list[LinearModel], categories: list[str]) -> DataFrame:
    """``doc_id`` and the probability of each category for every whole text.

    Null and empty texts have no words and get each model's base probability.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unique(np.concatenate([m.words for m in models]))
        for batch in batches:
            chances = np.zeros((batch.num_rows, len(models)))
            for first, end, rows, numbers in _distinct_words(batch.column("text"), known):
                for k, model in enumerate(models):
                    chances[first:end, k] = _apply(model, rows, known[numbers], chances[first:end, :k])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(chances[:, k]) for k in range(len(models)))], names=["doc_id", *categories]
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, " + ", ".join(f"`{c}` double" for c in categories))


def toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, training_rows: int = 10_000) -> DataFrame:
    """``doc_id, low_quality, toxic_probability, toxic`` for every document.

    ``labels`` has ``doc_id, quality, toxic``. Poor quality is predicted first
    and informs the toxicity model. A document is toxic from ``threshold`` on.
    The models learn from at most ``training_rows`` labelled documents and judge all.
    """
    categories = ["low_quality", "toxic"]
    models = fit_chain(docs, labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"), categories, training_rows)
    return predict_chain(docs, models, categories).select(
        "doc_id", "low_quality", F.col("toxic").alias("toxic_probability"), (F.col("toxic") >= threshold).alias("toxic")
    )
