"""Language identification in two steps: the family, then the language in it.

Texts are described by how often each three-byte sequence occurs, hashed to a
fixed number of features. One linear support vector machine per language family
tells the families apart; inside a family, one per pair of languages votes, so
that close relatives are separated by what differs between just those two.

The machines are fitted on a bounded sample of labelled texts. Prediction runs
over all texts and reads nothing but the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from tablecast.llm.common import map_texts, saved, slices, texts
from tablecast.sources.tables import read_table

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 500
SAMPLE_ROWS = 20_000

# Language families by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa sd si ur",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt ti",
}

_FEATURES = 2048
_ROWS = 1000
# Everything in ASCII but letters reads as a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def features(texts: list[bytes]) -> np.ndarray:
    """One row of unit length per text: square roots of the counts of its hashed three-byte sequences."""
    joined = b"   ".join(texts).lower().translate(_LETTERS) + b"   "
    codes = np.frombuffer(joined, np.uint8).astype(np.uint32)
    hashed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    hashed ^= hashed >> np.uint32(15)
    hashed = (hashed * np.uint32(0x2C1B3C6D)) >> np.uint32(21)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 3 for t in texts])[: len(hashed)]
    counts = np.bincount(owner * _FEATURES + hashed, minlength=len(texts) * _FEATURES)
    found = np.sqrt(counts.reshape(len(texts), _FEATURES)).astype(np.float32)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def fit_svm(rows: np.ndarray, positive: np.ndarray, cost: float = 10.0, passes: int = 20) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss), by dual coordinate descent."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)]).astype(np.float64)
    sign = np.where(positive, 1.0, -1.0)
    weights, alpha = np.zeros(rows.shape[1]), np.zeros(len(rows))
    curvature = (rows**2).sum(axis=1) + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slope = sign[i] * (rows[i] @ weights) - 1 + 0.5 * alpha[i] / cost
            step = max(alpha[i] - slope / curvature[i], 0.0) - alpha[i]
            if step:
                alpha[i] += step
                weights += step * sign[i] * rows[i]
    return weights.astype(np.float32)


class LanguageModel:
    """Machines that tell families apart, and pairs of languages within each family."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        self.languages = sorted(set(languages.tolist()))
        family = np.array([family_of(x) for x in languages.tolist()])
        self.families = sorted(set(family.tolist()))
        self.members = [[x for x in self.languages if family_of(x) == f] for f in self.families]
        self.family_weights = np.array([fit_svm(rows, family == f) for f in self.families])
        self.pair_weights = {}
        for a, b in (pair for members in self.members for pair in combinations(members, 2)):
            chosen = (languages == a) | (languages == b)
            self.pair_weights[a, b] = fit_svm(rows[chosen], languages[chosen] == a)

    def predict(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each row, and how sure the machines are (0 to 1)."""
        rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
        sure = lambda margin: 1 / (1 + np.exp(-4 * margin))
        margins = rows @ self.family_weights.T
        family = margins.argmax(axis=1)
        score = sure(margins.max(axis=1)) if len(self.families) > 1 else np.ones(len(rows))
        found = np.empty(len(rows), object)
        for number, members in enumerate(self.members):
            at = np.flatnonzero(family == number)
            votes = np.zeros((len(at), len(members)))
            for (i, a), (j, b) in combinations(enumerate(members), 2):
                for_a = sure(rows[at] @ self.pair_weights[a, b])
                votes[:, i] += for_a
                votes[:, j] += 1 - for_a
            best = votes.argmax(axis=1)
            found[at] = np.array(members, object)[best]
            if len(members) > 1:
                score[at] *= votes.max(axis=1) / (len(members) - 1)
        return found.tolist(), score


def fit_languages(
    labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, rows: int = SAMPLE_ROWS
) -> LanguageModel | None:
    """Fit on a sample of ``labelled`` (text, lang): at most ``per_language`` different texts of each language.

    With many languages each gets an equal share of ``rows``, but at least one text. Texts are
    drawn by a hash of their content. The table of languages is broadcast. Returns None where no
    text has a label.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = saved(labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("count")))
    share = max(1, min(per_language, rows // max(1, counts.count())))
    # More are drawn than needed, so that chance leaves no language short.
    wanted = share + 5 * math.isqrt(share) + 15
    drawn = F.pmod("draw", F.lit(1_000_000_000)) * F.col("count") < wanted * 1_000_000_000

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for start in range(0, part.num_rows, _ROWS):
                piece = part.slice(start, _ROWS)
                found = [row.tobytes() for row in features(texts(piece))]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("lang"), piece.column("draw"), pa.array(found, pa.binary())], ["lang", "draw", "row"]
                )

    hashed = labelled.select("text", "lang", F.xxhash64("text").alias("draw"))
    drawn_texts = hashed.join(F.broadcast(counts), "lang").where(drawn).select("text", "lang", "draw")
    found = map_texts(drawn_texts, run, "lang string, draw long, row binary").dropDuplicates(["lang", "draw"])
    by_draw = Window.partitionBy("lang").orderBy(F.pmod("draw", F.lit(1_000_000_000)), "draw")
    ranked = found.withColumn("rank", F.row_number().over(by_draw))
    sample = ranked.where(F.col("rank") <= share).select("lang", "row").toArrow()
    if not sample.num_rows:
        return None
    table = np.frombuffer(b"".join(sample["row"].to_pylist()), np.float32).reshape(-1, _FEATURES)
    order = np.lexsort((table[:, 1], table[:, 0], sample["lang"].to_numpy()))
    return LanguageModel(table[order], sample["lang"].to_numpy()[order])


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; NULL for NULL."""
    return text.rlike(r"\p{L}")


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` as column document, with lang_pred and score, from the text alone.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text
    where there was nothing to learn from.
    """
    rows = docs.select(
        F.struct("*").alias("document"), F.col("text"), has_letter(F.col("text")).alias("has_letter")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for start in range(0, part.num_rows, _ROWS):
                piece = part.slice(start, _ROWS)
                readable = piece.column("has_letter").fill_null(False).to_numpy(zero_copy_only=False)
                if model is None:
                    found, score = [UNKNOWN] * piece.num_rows, np.zeros(piece.num_rows)
                else:
                    found, score = model.predict(features(texts(piece)))
                    found = [x if ok else UNKNOWN for x, ok in zip(found, readable)]
                    score = np.where(readable, score, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("document"), pa.array(found, pa.string()), pa.array(score, pa.float64())],
                    ["document", "lang_pred", "score"],
                )

    schema = [rows.schema["document"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return map_texts(rows, run, T.StructType(schema))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model)
    doc_id = F.col("document.doc_id")
    return found.select(doc_id.alias("doc_id"), held_out(doc_id).alias("held_out"), "lang_pred", "score")
