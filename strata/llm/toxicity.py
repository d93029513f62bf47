"""Toxicity scores from subword embeddings, trained and applied with numpy.

Words are bags of character n-grams (word ends included).  The n-gram vectors
of a text's few worst words, each different word counting once, are averaged
and go through a linear softmax.  So insults in a long text are not averaged
away, and one odd word does not condemn a text either.  Vectors and softmax
weights are trained together.  Words are never looked up as wholes: a misspelt or
inflected insult shares most n-grams, and so most of its score, with known ones.

Training starts from single words (each predicts the label of the texts that
hold it) and then repeats on the worst words of every text, which are what
decides a text's score.

Null and empty texts have no words and score as the softmax's bias alone.
Without both labels in the training rows every text scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import Texts, Words, slices, text_batches

SIZES = (3, 4, 5, 8)
TRAIN_ROWS = 750


@dataclass(frozen=True)
class ToxicityModel:
    """The trained model: vectors and softmax weights multiplied into one number per n-gram."""

    grams: np.ndarray
    bias: float
    worst_words: int


def _grams(words: Words, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket at every byte, and whether an n-gram of one word starts there.

    The array has one blank before each byte offset's text start, so a word's
    n-grams with its ends start between the byte before it and its last byte.
    """
    data, n = words.texts.bytes, len(words.texts.bytes)
    lower = np.arange(256, dtype=np.uint32)
    lower[65:91] += 32
    lower[[9, 10, 11, 12, 13]] = 32
    letters = np.full(n + 2 + max(SIZES), 32, np.uint32)
    letters[1:n + 1] = lower[data]
    word = letters != 32
    for size in SIZES:
        code = np.zeros(n + 1, np.uint32)
        whole = np.ones(n + 1, bool)
        for k in range(size):
            code = (code + letters[k:k + n + 1] + np.uint32(1)) * np.uint32(0x01000193 + 2 * size)
            if 0 < k < size - 1:
                whole &= word[k:k + n + 1]
        code ^= code >> np.uint32(15)
        yield (code * np.uint32(0x85EBCA6B)) >> np.uint32(32 - buckets.bit_length() + 1), whole


def _word_scores(words: Words, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of n-gram scores and number of n-grams of every word."""
    total, count = np.zeros(len(words.starts)), np.zeros(len(words.starts), np.int64)
    for size, (bucket, whole) in zip(SIZES, _grams(words, len(grams))):
        sums = np.zeros(len(bucket) + 1)
        np.cumsum(np.where(whole, grams[bucket], 0), out=sums[1:])
        counts = np.zeros(len(bucket) + 1, np.int64)
        np.cumsum(whole, out=counts[1:])
        last = np.maximum(words.ends + 3 - size, words.starts)  # the last n-gram ends one past the word
        total += sums[last] - sums[words.starts]
        count += counts[last] - counts[words.starts]
    return total, count


def _worst(score: np.ndarray, text: np.ndarray, number: int) -> np.ndarray:
    """Positions of the ``number`` highest scores of every text, text by text."""
    order = np.lexsort((-score, text))
    first = np.searchsorted(text[order], text[order])
    return order[np.arange(len(order)) - first < number]


def score_texts(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The score (0 to 1) of every text of an Arrow column."""
    words = Words(Texts(column))
    logit = np.full(len(column), model.bias)
    if len(words.starts):
        total, count = _word_scores(words, model.grams)
        count = np.maximum(1, count)
        score = np.round(total / count, 6)  # equal words score alike wherever they stand
        text = np.repeat(np.arange(len(column)), np.diff(words.offsets))
        order = np.lexsort((score, text))
        new = np.append(True, (np.diff(score[order]) != 0) | (np.diff(text[order]) != 0))
        different = order[new]
        worst = different[_worst(score[different], text[different], model.worst_words)]
        held = np.bincount(text[worst], count[worst], len(column))
        logit += np.bincount(text[worst], total[worst], len(column)) / np.maximum(1, held)
    return 1 / (1 + np.exp(-logit))


class _Trainer:
    """Adagrad on n-gram vectors and a two-class softmax over their average."""

    def __init__(self, buckets: int, dim: int, rate: float, seed: int):
        random = np.random.default_rng(seed)
        self.vectors = random.normal(0, 0.1, (buckets, dim))
        self.weights = random.normal(0, 0.1, (dim, 2))
        self.bias = np.zeros(2)
        self.rate = rate
        self.seen = [np.full(buckets, 1e-12), np.full((dim, 2), 1e-12), np.full(2, 1e-12)]

    def fit(self, bag: tuple[np.ndarray, np.ndarray], target: np.ndarray, weight: np.ndarray, steps: int) -> None:
        """Steps over bags of n-grams: ``bag`` holds the n-grams and the number of the bag each is in."""
        used, grams = np.unique(bag[0], return_inverse=True)
        vectors, seen, owner = self.vectors[used], self.seen[0][used], bag[1]
        sizes = np.bincount(owner, minlength=len(target))[:, None]
        weight = (weight / weight.sum())[:, None]
        for _ in range(steps):
            mean = np.stack([np.bincount(owner, side[grams], len(target)) for side in vectors.T], axis=1) / sizes
            raw = mean @ self.weights + self.bias
            odds = np.exp(raw - raw.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - np.stack([1 - target, target], axis=1)) * weight
            back = error @ self.weights.T / sizes
            slope = np.stack([np.bincount(grams, side[owner], len(used)) for side in back.T], axis=1)
            seen += (slope ** 2).mean(axis=1)
            vectors -= self.rate * slope / np.sqrt(seen)[:, None]
            for values, slopes, past in ((self.weights, mean.T @ error, self.seen[1]),
                                         (self.bias, error.sum(axis=0), self.seen[2])):
                past += slopes ** 2
                values -= self.rate * slopes / np.sqrt(past)
        self.vectors[used], self.seen[0][used] = vectors, seen

    def model(self, worst_words: int) -> ToxicityModel:
        way = self.weights[:, 1] - self.weights[:, 0]
        return ToxicityModel((self.vectors @ way).astype(np.float32), float(self.bias[1] - self.bias[0]), worst_words)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one range after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)


class _Vocabulary:
    """The distinct words of the training texts with the n-grams of each."""

    def __init__(self, words: Words, buckets: int):
        _, first, self.of_word = np.unique(words.hashes(), return_index=True, return_inverse=True)
        data = words.texts.bytes
        spelt = [data[a:b].tobytes() for a, b in zip(words.starts[first], words.ends[first])]
        own = Words(Texts(pa.array(spelt, pa.large_binary())))
        grams, owner = [], []
        for size, (bucket, whole) in zip(SIZES, _grams(own, buckets)):
            length = np.maximum(own.ends + 3 - size - own.starts, 0)
            at = _ranges(own.starts, length)
            grams.append(bucket[at[whole[at]]])
            owner.append(np.repeat(np.arange(len(spelt)), length)[whole[at]])
        grams, owner = np.concatenate(grams), np.concatenate(owner)
        self.grams = grams[np.argsort(owner, kind="stable")]
        self.sizes = np.bincount(owner, minlength=len(spelt))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def bags(self, ids: np.ndarray, bag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of the words ``ids`` and the bag that each falls into."""
        sizes = self.sizes[ids]
        return self.grams[_ranges(self.starts[ids], sizes)], np.repeat(bag, sizes)


def fit_toxicity(texts: list[str | None], toxic: list[int], *, dim: int = 8, buckets: int = 1 << 18,
                 worst_words: int = 3, rounds: int = 5, rate: float = 0.2, seed: int = 7,
                 prior: float | None = None) -> ToxicityModel | None:
    """Train on labelled texts; None when they do not hold both labels and at least one word.

    ``prior`` is the share of toxic texts to expect where the training texts have another one.
    """
    target = np.asarray(toxic, float)
    words = Words(Texts(pa.array(texts, pa.large_string())))
    if len(set(toxic)) < 2 or not len(words.starts):
        return None
    trainer = _Trainer(buckets, dim, rate, seed)
    vocabulary = _Vocabulary(words, buckets)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.offsets))

    # Words first: the share of toxic texts among those that hold a word, both labels weighing alike.
    held = np.unique(vocabulary.of_word * len(texts) + text_of)
    word, label = held // len(texts), target[held % len(texts)]
    n, bad = np.bincount(word), np.bincount(word, label) * (len(target) / target.sum() - 1)
    frequent = np.flatnonzero(n >= min(4, n.max()))  # a word of very few texts says little
    clean = (n - np.bincount(word, label))[frequent]
    bag = vocabulary.bags(frequent, np.arange(len(frequent)))
    trainer.fit(bag, bad[frequent] / (bad[frequent] + clean), bad[frequent] + clean, 2 * rounds)

    # Then the words that decide each text's score.
    text = held % len(texts)
    for _ in range(rounds):
        grams = trainer.model(worst_words).grams
        score = np.add.reduceat(grams[vocabulary.grams], vocabulary.starts) / vocabulary.sizes
        worst = _worst(score[word], text, worst_words)
        known, owner = np.unique(text[worst], return_inverse=True)
        trainer.fit(vocabulary.bags(word[worst], owner), target[known], np.ones(len(known)), 40)
    model = trainer.model(worst_words)
    if prior is None:
        return model
    shift = np.log(prior / (1 - prior)) - np.log(target.mean() / (1 - target.mean()))
    return replace(model, bias=model.bias + float(shift))


def train_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_ROWS) -> ToxicityModel | None:
    """Train on at most ``limit`` labelled documents of each label, picked by a hash of their id.

    Two thirds of the ids may teach; those whose CRC-32 leaves remainder 1 when
    divided by 3 are held out for measuring.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    share = usable.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return None
    toxic, clean = (usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(limit)
                    for label in (1, 0))
    rows = (docs.select("doc_id", "text").join(F.broadcast(toxic.union(clean)), "doc_id")
            .orderBy("doc_id", "toxic", F.xxhash64("text")).limit(2 * limit).select("text", "toxic"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            toxic += batch.column("toxic").to_pylist()
        model = fit_toxicity(texts, toxic, prior=share) if texts else None
        if model is not None:
            yield pa.RecordBatch.from_pydict({"grams": [model.grams.tobytes()], "bias": [model.bias],
                                              "worst_words": pa.array([model.worst_words], pa.int32())})

    # in a task: only the finished weights come to the driver
    trained = rows.coalesce(1).mapInArrow(fit, "grams binary, bias double, worst_words int").first()
    if trained is None:
        return None
    return ToxicityModel(np.frombuffer(trained["grams"], np.float32), trained["bias"], trained["worst_words"])


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """The toxicity score of a text column, computed on Arrow batches."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [score_texts(part.column("text"), model) for part in slices(iter([batch]))]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` with a toxicity ``score`` and ``predicted`` (1 from ``threshold`` on).

    Columns of those names that ``docs`` already has are replaced.
    """
    model = train_toxicity(docs, labels)
    scored = text_batches(docs).withColumn("score", toxicity_score(F.col("text"), model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
