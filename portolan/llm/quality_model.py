"""A text classifier on subword embeddings.

Words and character n-grams are hashed to learnt vectors; a document is the average of the
vectors of all it holds, and a softmax layer turns that into the chance of each class.  Vectors
and layer are trained together by stochastic gradient descent on a bounded sample of labelled
documents.  As the layer is linear, the average of vectors can be scored as an average of one
number per feature, which is how whole corpora are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from portolan.llm.text import IS_SPACE, RangeHasher, owners, runs, slices, utf8

BUCKETS = 1 << 18
DIMENSIONS = 16
NGRAMS = (3, 5)
SAMPLE_PER_CLASS = 1000  # labelled documents that training uses, of each class
EPOCHS = 12
RATE = 2.0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts and the text each belongs to."""
    data, offsets = utf8(texts)
    starts, ends = runs(~IS_SPACE[data], offsets)
    found = [RangeHasher.of_bytes(data)(starts, ends)]
    of = [owners(starts, offsets)]
    letters = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    borders = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    document = np.repeat(np.arange(len(texts)), np.diff(borders))
    for n in NGRAMS:
        if len(letters) < n:
            continue
        whole = document[n - 1:] == document[: len(document) - n + 1]
        gram = np.full(len(letters) - n + 1, n, np.uint64)
        for k in range(n):
            gram = gram * np.uint64(0x100000001B3) + letters[k: len(letters) - n + 1 + k]
        found.append(gram[whole] * np.uint64(0x9E3779B97F4A7C15))
        of.append(document[n - 1:][whole])
    codes = np.concatenate(found)
    return ((codes ^ (codes >> np.uint64(32))) & np.uint64(BUCKETS - 1)).astype(np.int32), np.concatenate(of)


@dataclass
class TextModel:
    """``weight``: what each feature adds to the log odds of class 1; ``bias``: odds of no text."""

    weight: np.ndarray
    bias: float

    def score(self, text: str | Column) -> Column:
        """Chance of class 1; a null or empty text gets that of a text without features."""
        weight, bias = self.weight, self.bias

        @F.arrow_udf(DoubleType())
        def score(texts: pa.Array) -> pa.Array:
            out = [np.empty(0)]
            for part in slices(texts):
                codes, of = features(part)
                total = np.bincount(of, weights=weight[codes], minlength=len(part))
                count = np.maximum(np.bincount(of, minlength=len(part)), 1)
                out.append(1 / (1 + np.exp(-np.clip(total / count + bias, -30, 30))))
            return pa.array(np.concatenate(out))

        return score(text)


def fit(texts: list[str], labels: np.ndarray, epochs: int = EPOCHS, rate: float = RATE, seed: int = 0) -> TextModel:
    """Train on texts with labels 0 and 1.  Without both classes, every score is the share of 1."""
    random = np.random.default_rng(seed)
    if len(set(labels.tolist())) < 2:
        share = min(max(float(labels.mean()) if len(labels) else 0.5, 0.01), 0.99)
        return TextModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    bags = []
    for text in texts:
        codes, counts = np.unique(features(pa.array([text], pa.string()))[0], return_counts=True)
        bags.append((codes, (counts / max(counts.sum(), 1)).astype(np.float32)))
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in random.permutation(len(bags)):
            step = np.float32(rate * (1 - done / steps))
            done += 1
            codes, share = bags[i]
            rows = vectors[codes]
            mean = share @ rows
            odds = mean @ layer + bias
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            vectors[codes] = rows - np.outer(share * (step * min(len(codes), 100)), layer @ error)
            layer -= step * np.outer(mean, error)
            bias -= np.float32(0.05) * step * error
    return TextModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labelled: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
          per_class: int = SAMPLE_PER_CLASS) -> TextModel:
    """Fit a model on at most ``per_class`` documents of each class, chosen by a hash of their id.

    ``labelled`` has ids and labels; rows with other labels than 0 and 1, and null ids, are left out.
    """
    label = F.col(label_col).cast("int")
    chosen = (labelled.filter(label.isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("chosen"), label.alias("label")).distinct()
              .withColumn("n", F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("chosen", F.lit(5)), "chosen")))
              .filter(F.col("n") <= per_class))
    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = (texts.join(F.broadcast(chosen), F.col("doc") == F.col("chosen"))  # at most 2 * per_class rows
            .select("chosen", "label", "text").dropDuplicates(["chosen"]).toPandas().sort_values("chosen"))
    return fit(rows["text"].tolist(), rows["label"].to_numpy(np.int64))
