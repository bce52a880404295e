"""Toxicity scores from embeddings of subwords.

Every word is a bag of its character sequences of three to five characters, word
ends included. Each sequence has a vector (by hash, in a table of fixed size). The
vectors of a text are averaged, rare sequences counting more, and a linear softmax
turns the average into a probability. Vectors and softmax are trained together, so
a misspelt word that no training text has still shares most of its sequences, and
so its vector, with the right spelling.

The model is fitted on a bounded sample of labelled texts; scores read nothing but
the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from tablecast.llm.common import map_texts, slices, texts
from tablecast.sources.tables import read_table

SAMPLE_PER_LABEL = 3000
LENGTHS = (3, 4, 5)

_BUCKETS = 1 << 15
_CHARACTERS = 1 << 20
_ROWS = 64
_DRAWS = 1 << 40
_SPACE = ord(" ")


def _sequences(characters: np.ndarray, starts: int) -> Iterator[np.ndarray]:
    """For each length: where in the first ``starts`` characters a sequence begins, and its bucket."""
    hashed, broken = characters, np.zeros(len(characters), bool)
    for length in range(2, max(LENGTHS) + 1):
        if len(hashed) < 2:
            return
        # A space inside would join two words; at either end it marks the end of a word.
        broken = broken[:-1] | (characters[length - 2 : -1] == _SPACE if length > 2 else False)
        hashed = hashed[:-1] * np.uint32(0x9E3779B1) + characters[length - 1 :]
        if length in LENGTHS:
            at = np.flatnonzero(~broken[:starts])
            bucket = hashed[at] ^ (hashed[at] >> np.uint32(15))
            yield at, (bucket * np.uint32(0x2C1B3C6D)) >> np.uint32(17)


def sequence_counts(parts: list[bytes]) -> np.ndarray:
    """How often each bucket occurs in each text; long texts are counted piece by piece."""
    spaced = [f" {' '.join(t.decode().lower().split())} " for t in parts]
    owner = np.repeat(np.arange(len(parts)), list(map(len, spaced)))
    characters = np.frombuffer("".join(spaced).encode("utf-32-le"), np.uint32)
    counts = np.zeros(len(parts) * _BUCKETS)
    for start in range(0, len(characters), _CHARACTERS):
        piece = characters[start : start + _CHARACTERS + max(LENGTHS) - 1]
        for at, bucket in _sequences(piece, _CHARACTERS):
            first, last = owner[start], owner[start + len(piece) - 1]
            found = np.bincount((owner[start + at] - first) * _BUCKETS + bucket, minlength=(last - first + 1) * _BUCKETS)
            counts[first * _BUCKETS : (last + 1) * _BUCKETS] += found
    return counts.reshape(len(parts), _BUCKETS)


class ToxicityModel:
    """Subword embeddings and a softmax over their weighted average, fitted together."""

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, size: int = 8, steps: int = 900):
        """``texts`` holds the buckets of each text and how often each occurs."""
        seen = np.bincount(np.concatenate([b for b, _ in texts]), minlength=_BUCKETS)
        self.rarity = np.log((1 + len(texts)) / (1 + seen)).astype(np.float32)
        rows = [(buckets, self._weighted(buckets, numbers)) for buckets, numbers in texts]
        make = np.random.default_rng(0)
        embeddings = 0.05 * make.standard_normal((_BUCKETS, size)).astype(np.float32)
        softmax = 0.3 * make.standard_normal((size, 2)).astype(np.float32)
        bias = np.zeros(2, np.float32)
        step = _Adam([embeddings, softmax, bias])
        # Toxic texts are few; together they count half as much as all others.
        weight = np.where(toxic, max(1.0, 0.5 * np.sum(~toxic) / max(1, toxic.sum())), 1.0)
        batches = -(-len(texts) // 128)
        for _ in range(-(-steps // batches)):
            for chosen in np.array_split(make.permutation(len(texts)), batches):
                batch = np.zeros((len(chosen), _BUCKETS), np.float32)
                for row, i in zip(batch, chosen):
                    row[rows[i][0]] = rows[i][1]
                average = batch @ embeddings
                score = average @ softmax + bias
                error = np.exp(score - score.max(axis=1, keepdims=True))
                error /= error.sum(axis=1, keepdims=True)
                error[np.arange(len(chosen)), toxic[chosen].astype(int)] -= 1
                error *= weight[chosen, None] / len(chosen)
                step([batch.T @ (error @ softmax.T) + 1e-4 * embeddings, average.T @ error, error.sum(axis=0)])
        # A sequence moves the score by its vector's projection alone, so one number each is enough.
        self.weights = embeddings @ (softmax[:, 1] - softmax[:, 0])
        self.bias = float(bias[1] - bias[0])

    def _weighted(self, buckets: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Weights of a text's sequences in its average, scaled to length one."""
        weights = numbers * self.rarity[buckets]
        return weights / max(np.linalg.norm(weights), 1e-9)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic."""
        length = np.sqrt(counts**2 @ self.rarity.astype(np.float64) ** 2)
        margin = counts @ (self.rarity * self.weights).astype(np.float64) / np.maximum(length, 1e-9)
        return 1 / (1 + np.exp(-margin - self.bias))


class _Adam:
    """Gradient steps whose size adapts to each weight (Adam), applied in place."""

    def __init__(self, weights: list[np.ndarray], rate: float = 0.02):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean, self.square = ([np.zeros_like(w) for w in weights] for _ in range(2))

    def __call__(self, slopes: list[np.ndarray]) -> None:
        self.steps += 1
        for weight, mean, square, slope in zip(self.weights, self.mean, self.square, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            scale = np.sqrt(square / (1 - 0.999**self.steps)) + 1e-8
            weight -= self.rate * mean / (1 - 0.9**self.steps) / scale


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel | None:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks as toxic (1) or not.

    At most ``per_label`` documents of each kind are drawn, by a hash of their id; the
    driver holds up to 200 KB for each. Labels that are NULL or have no document teach
    nothing. Returns None if nothing is left.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select(
        "doc_id", (F.col("toxic") == 1).alias("is_toxic"), F.pmod(F.xxhash64("doc_id"), F.lit(_DRAWS)).alias("draw")
    )
    # A few more are drawn than needed, and the surplus is dropped.
    share = {row.is_toxic: min(1.0, 1.2 * per_label / row["count"]) for row in known.groupBy("is_toxic").count().collect()}
    limit = F.when(F.col("is_toxic"), share.get(True, 0.0)).otherwise(share.get(False, 0.0)) * _DRAWS
    order = Window.partitionBy("is_toxic").orderBy("draw", "doc_id")
    sample = known.where(F.col("draw") < limit).withColumn("rank", F.row_number().over(order))
    sample = sample.where(F.col("rank") <= per_label).select("doc_id", "is_toxic")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _pieces(batches):
            buckets, numbers = [], []
            for counts in sequence_counts(texts(part)):
                found = np.flatnonzero(counts)
                buckets.append(found.astype(np.uint16).tobytes())
                numbers.append(counts[found].astype(np.float32).tobytes())
            columns = [part.column("doc_id"), part.column("is_toxic"), pa.array(buckets), pa.array(numbers)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "is_toxic", "buckets", "numbers"])

    drawn = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    schema = T.StructType([drawn.schema["doc_id"], *T._parse_datatype_string("is_toxic boolean, buckets binary, numbers binary")])
    found = map_texts(drawn, run, schema).toArrow().to_pylist()
    if not found:
        return None
    found.sort(key=lambda row: (row["doc_id"], row["buckets"], row["numbers"]))
    rows = [(np.frombuffer(r["buckets"], np.uint16), np.frombuffer(r["numbers"], np.float32)) for r in found]
    return ToxicityModel(rows, np.array([r["is_toxic"] for r in found]))


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few texts, as each takes a row of counts."""
    for part in slices(batches):
        for start in range(0, part.num_rows, _ROWS):
            yield part.slice(start, _ROWS)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text), from 0 to 1, the higher the likelier toxic.

    NULL and blank texts have the score of a text that says nothing. Without a model every score is 0.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _pieces(batches):
            scores = model.scores(sequence_counts(texts(part))) if model else np.zeros(part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])
    return map_texts(docs.select("doc_id", "text"), run, schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(~held_out(F.col("doc_id")))
    found = score_toxicity(docs, fit_toxicity(docs, labels))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
