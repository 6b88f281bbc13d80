"""Text quality by compression: good text compresses better with a dictionary of good text.

Two zstandard dictionaries hold excerpts of texts labelled good and bad. Every
text is compressed with both. The difference between the two sizes, and the
smaller size itself, each as a share of the text's bytes, become the probability
of the label "good" by a logistic curve that is fitted to other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.text_batches import flat_bytes, slices

# The model is fitted on at most so many different texts of each label. A
# dictionary takes the first characters of its texts; the curve is fitted on the
# sizes of whole texts.
DICTIONARY_TEXTS = 220
DICTIONARY_CHARS = 300
CURVE_TEXTS = 3000

LEVEL = 12

# Texts are compressed in blocks of so many bytes. In a long block, a text would
# find its phrases in itself rather than in the dictionary.
BLOCK = 1000

# What a compressed frame holds besides the text.
FRAME_BYTES = 7


@dataclass
class Model:
    """``share`` is that of good texts among the labelled; without texts of both labels there is no ``curve``."""

    share: float
    dictionaries: tuple[bytes, bytes] = (b"", b"")
    curve: np.ndarray | None = None


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
    shared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=shared)


def _with_sizes(rows: DataFrame, dictionaries: tuple[bytes, bytes]) -> DataFrame:
    """Replaces the column ``text`` by ``difference`` and ``least``, the compressed sizes as shares of the text's bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [_compressor(dictionary) for dictionary in dictionaries]
        for part in slices(batches):
            data, at = flat_bytes(part["text"])
            data = memoryview(data.tobytes())
            bad, good = (
                np.array([sum(len(c.compress(data[i : min(i + BLOCK, end)])) - FRAME_BYTES for i in range(start, end, BLOCK)) for start, end in zip(at[:-1], at[1:])])
                for c in compressors
            )
            size = np.maximum(np.diff(at), 1)
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in others), pa.array((bad - good) / size), pa.array(np.minimum(bad, good) / size)], [*others, "difference", "least"]
            )

    others = [c for c in rows.columns if c != "text"]
    types = dict(rows.dtypes)
    return rows.mapInArrow(run, ", ".join([f"`{c}` {types[c]}" for c in others] + ["difference double", "least double"]))


def _features(difference: np.ndarray, least: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(least)), difference, least])


def fit_curve(features: np.ndarray, good: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Coefficients of the logistic curve through weighted 0/1 labels, by Newton's method."""
    w = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (weight * (good - p)) - ridge * w
        bend = (features * (weight * p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Model:
    """Learns from the texts whose id has a label: 1 for good, 0 for bad.

    Other labels, null ids and rows without a text don't count, and a text that was
    copied many times is taken once for a label. Which texts are taken depends on
    their hashes only.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).where("good in (0, 1)").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text != ''").withColumn("key", F.xxhash64("text"))
    # Only ids and hashes are shuffled; the texts taken are then read again.
    keys = texts.select("id", "key").join(known, "id").groupBy("good", "key").agg(F.count(F.lit(1)).alias("rows"))
    rows = {r.good: r.n for r in keys.groupBy("good").agg(F.sum("rows").alias("n")).collect()}
    share = rows.get(1, 0) / sum(rows.values()) if rows else 0.5
    if len(rows) < 2:
        return Model(share)
    taken = [(r.key, r.good, i) for good in (0, 1) for i, r in enumerate(keys.where(F.col("good") == good).orderBy("key").limit(DICTIONARY_TEXTS + CURVE_TEXTS).collect())]
    # At most DICTIONARY_TEXTS + CURVE_TEXTS hashes for each label.
    chosen = F.broadcast(docs.sparkSession.createDataFrame(taken, "key long, good int, place int"))
    excerpts = texts.join(chosen.where(F.col("place") < DICTIONARY_TEXTS), "key").withColumn("text", F.substring("text", 1, DICTIONARY_CHARS))
    pieces: tuple[list[bytes], list[bytes]] = ([], [])
    for r in excerpts.groupBy("good", "place").agg(F.min("text").alias("text")).orderBy("place").collect():
        pieces[r.good].append(r.text.encode())
    dictionaries = (b"\n".join(pieces[0]), b"\n".join(pieces[1]))

    # Texts in a dictionary would compress too well; the curve takes them only if there are no others.
    measured = _with_sizes(texts.join(chosen, "key").select("good", "place", "text"), dictionaries).distinct().toPandas()
    others = measured[measured.place >= DICTIONARY_TEXTS]
    if others.good.nunique() == 2:
        measured = others
    good = measured.good.to_numpy()
    weight = np.where(good == 1, share / max(good.sum(), 1), (1 - share) / max((1 - good).sum(), 1)) * len(good)
    return Model(share, dictionaries, fit_curve(_features(measured.difference.to_numpy(), measured.least.to_numpy()), good, weight))


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the ``score`` of every whole text: how probable the label "good" is, 0 to 1.

    A null or empty text gets the share of good texts among the labelled, and so does
    every text if the labels were all alike (0.5 without any). Every input row gives
    one row, in no order; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), (F.coalesce(F.col(text_col), F.lit("")) == "").alias("empty"))
    if model.curve is None:
        return rows.select(F.col("id").alias(id_col), F.lit(float(model.share)).alias("score"))
    sizes = _with_sizes(rows, model.dictionaries)
    a, b, c = (float(x) for x in model.curve)
    curve = 1 / (1 + F.exp(-(F.lit(a) + b * F.col("difference") + c * F.col("least"))))
    return sizes.select(F.col("id").alias(id_col), F.when(F.col("empty"), model.share).otherwise(curve).alias("score"))
