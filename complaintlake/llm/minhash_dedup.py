"""Near-duplicate texts: MinHash finds families of similar texts, full shingle sets confirm the links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.components import connected_components
from complaintlake.llm.storage import stored
from complaintlake.llm.text_batches import mix, slices, word_hashes
from complaintlake.operators.keys import fits_broadcast

# 32 bands of 4 minima: texts with a similarity of 0.8 share no band once in
# twenty million pairs.
BANDS, ROWS = 32, 4

# A bucket's head takes those into its family whose signatures agree with its own
# this much. Members that agree less than CLOSE are also compared with each other:
# only what is linked to a close one is sure to be in the head's family too, as
# distances (one less the similarity) add up. Links are confirmed on full sets.
FAMILY_SIMILARITY, CLOSE = 0.5, 0.85

# Shingles and sets of a family that one task compares with as many others. Short
# texts reach the second first: a task holds a matrix of sets by sets.
BLOCK_SHINGLES = 400_000
BLOCK_SETS = 2000

# Rows of that matrix that are tested for links at once.
STRIP = 256


def shingles(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's set of n-word shingles as sorted 64-bit hashes; fewer words count as one shingle."""
    words, first = word_hashes(texts)
    rolled = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        rolled = mix(rolled + words[i : i + len(rolled)])
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= n:
            out.append(np.unique(rolled[a : b - n + 1]))
        elif b > a:
            short = np.zeros(1, np.uint64)
            for word in words[a:b]:
                short = mix(short + word)
            out.append(short + np.uint64(b - a))
        else:
            out.append(rolled[:0])
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """BANDS * ROWS minima of universal hashes for each set; sets must not be empty."""
    rng = np.random.default_rng(8)
    factors = rng.integers(0, 1 << 63, BANDS * ROWS, np.uint64) << np.uint64(1) | np.uint64(1)
    shifts = rng.integers(0, 1 << 63, BANDS * ROWS, np.uint64)
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat((flat * f + s) >> np.uint64(32), starts) for f, s in zip(factors, shifts, strict=True)], axis=1)


def set_key(shingle_set: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    folded = np.array([mix(shingle_set).sum(dtype=np.uint64) + np.uint64(len(shingle_set))])
    return int(mix(folded).view(np.int64)[0])


def _signed(docs: DataFrame, n: int) -> DataFrame:
    """For each row of (id, text): set size, set key, band keys, and the lowest byte of each minimum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingles(part["text"], n)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys, bands, sketches = [None] * len(sets), [None] * len(sets), [None] * len(sets)
            if full:
                minima = signatures([sets[i] for i in full])
                band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), BANDS)).copy()
                for row in range(ROWS):
                    band = mix(band + minima[:, row::ROWS])
                low = minima.astype(np.uint8)
                for k, i in enumerate(full):
                    keys[i], bands[i], sketches[i] = set_key(sets[i]), band[k].view(np.int64), low[k].tobytes()
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["id", "n_shingles", "key", "bands", "sketch"],
            )

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, key long, bands array<long>, sketch binary")


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of minima that signatures agree on, from their lowest bytes."""
    return (a == b).mean(axis=-1)


def _sketches(column: pa.Array | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_list() if isinstance(column, pd.Series) else column.to_pylist()), np.uint8).reshape(len(column), -1)


def _families(signed: DataFrame) -> DataFrame:
    """Families of different sets that share bands: ``key`` and ``family``.

    Every set is compared with the head of each of its buckets, the smallest
    key, so a bucket of any size gives one row for each member. The few members
    that aren't close to the head are then compared with each other, in blocks.
    Equal sets collapse first.
    """
    banded = signed.where("key is not null").select("key", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("key").alias("head"), F.max("key").alias("last")).where("head <> last").select("band", "head")
    pairs = banded.join(stored(buckets, "buckets"), "band").where("key <> head").groupBy("key", "head").agg(F.collect_set("band").alias("bands"))
    pairs = stored(pairs, "candidates")
    used = pairs.select("key").unionByName(pairs.select(F.col("head").alias("key"))).distinct()
    sketches = stored(signed.select("key", "sketch").join(used, "key", "left_semi").groupBy("key").agg(F.min("sketch").alias("sketch")), "sketches")
    both = pairs.join(sketches, "key").join(sketches.select(F.col("key").alias("head"), F.col("sketch").alias("other")), "head").select("key", "head", "bands", "sketch", "other")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.select(["key", "head", "bands"]).append_column("agreement", pa.array(_agreement(_sketches(batch["sketch"]), _sketches(batch["other"]))))

    judged = stored(both.mapInArrow(judge, "key long, head long, bands array<long>, agreement double"), "judged-candidates")
    apart = judged.where(F.col("agreement") < CLOSE).select("key", F.explode("bands").alias("family"))
    several = stored(apart.groupBy("family").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("family"), "open-buckets")
    rest = apart.join(several, "family").join(sketches, "key").select("family", "key", F.lit(1).alias("n_shingles"), F.col("sketch").alias("shingles"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = _sketches(group["shingles"])
        left, right = _sides(group["side"].to_numpy())
        links = joining_links(group["key"].to_numpy(), left, right, (_agreement(found[i], found[right]) >= FAMILY_SIMILARITY for i in left))
        return pd.DataFrame(links, columns=["key", "head"], dtype="int64")

    among_rest = paired_blocks(rest).groupBy("family", "i", "j").applyInPandas(compare, "key long, head long")
    alike = judged.where(F.col("agreement") >= FAMILY_SIMILARITY).select("key", "head").unionByName(among_rest)
    return connected_components(alike, "key", "head").select(F.col("node").alias("key"), F.col("root").alias("family"))


def _sides(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows to compare with which others: side 0 with side 1, or all with all if there is one side."""
    left = np.flatnonzero(sides == 0)
    return left, np.flatnonzero(sides == 1) if (sides == 1).any() else left


def joining_links(keys: np.ndarray, left: np.ndarray, right: np.ndarray, linked: Iterable[np.ndarray]) -> list[tuple[int, int]]:
    """Enough links to join up what is connected; ``linked`` tells for each of ``left`` which of ``right`` it is linked with."""
    group = np.arange(len(keys))
    found = []
    for i, line in zip(left, linked, strict=True):
        others = right[line]
        # One link to each group that this set is not yet in.
        others = others[group[others] != group[i]]
        joined, first = np.unique(group[others], return_index=True)
        if len(joined):
            found += [(int(keys[i]), int(keys[j])) for j in others[first]]
            group[np.isin(group, joined)] = group[i]
    return found


def confirmed_links(keys: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join up all sets connected within these.

    Compares sets of side 0 with those of side 1 (all with all if there is one
    side) by multiplying 0/1 matrices of some columns at a time.
    """
    sizes = np.array([len(s) for s in sets])
    names, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    # A shingle of one set is in no intersection.
    shared = counts[columns] > 1
    rows, columns = rows[shared], (np.cumsum(counts > 1) - 1)[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    left, right = _sides(sides)
    both = np.zeros((len(left), len(right)), np.float32)
    step = 4096
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, step):
        a, b = np.searchsorted(columns, [at, at + step])
        held = np.zeros((len(sets), step), np.float32)
        held[rows[a:b], columns[a:b] - at] = 1
        both += held[left] @ held[right].T

    def linked() -> Iterator[np.ndarray]:
        for at in range(0, len(left), STRIP):
            common = both[at : at + STRIP].astype(np.float64)
            yield from 100 * common >= percent * (sizes[left[at : at + STRIP]][:, None] + sizes[right] - common)

    return joining_links(keys, left, right, linked())


def paired_blocks(sets: DataFrame) -> DataFrame:
    """Each family dealt into blocks of bounded size, with a group (family, i, j) for each pair of blocks, so no task holds a whole family."""
    sizes = sets.groupBy("family").agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_SETS)).cast("int").alias("blocks"))
    dealt = sets.join(sizes, "family").withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    others = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return others.select(
        "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side"), "key", "shingles"
    )


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between the sets of each family, enough of them to connect what is connected."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        return pd.DataFrame(confirmed_links(group["key"].to_numpy(), group["side"].to_numpy(), sets, percent), columns=["a", "b"], dtype="int64")

    return paired_blocks(sets).groupBy("family", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups texts whose sets of ``words``-word shingles overlap by at least ``percent`` of their union, and what such links connect.

    Words are ``[^\\x20\\x09-\\x0D]+`` with A-Z lower-cased. Returns one row per
    input row: ``id_col``, ``n_shingles`` (size of the set), ``component_id``
    (smallest id in the group) and ``kept`` (whether that is this row's id).

    A text of fewer words than a shingle has its whole word sequence as its
    only shingle. A null or blank text has an empty set and is linked with
    nothing. Rows without an id are linked with nothing and kept. Rows that
    share an id and a text share their fate.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(_signed(texts, words), "signatures")
    known = signed.where("id is not null")
    families = stored(_families(known), "families")

    # One row for each different set of a family reads its text again.
    wanted = known.join(families, "key").groupBy("key", "family").agg(F.min("id").alias("id"))
    wanted = stored(wanted, "family-texts")
    ids = wanted.select("id").distinct()
    chosen = texts.join(F.broadcast(ids) if fits_broadcast(ids) else ids, "id", "left_semi")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [s for s in shingles(part["text"], words) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_key(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["key", "n_shingles", "shingles"],
            )

    sets = chosen.select("text").mapInArrow(full_sets, "key long, n_shingles long, shingles binary")
    members = sets.join(wanted.select("key", "family"), "key").dropDuplicates(["key"])
    groups = connected_components(_links(members, percent)).select(F.col("node").alias("key"), F.col("root").alias("group"))
    grouped = known.select("id", "key").join(groups, "key", "left").select("key", F.coalesce("group", "key").alias("group"), "id")
    least = grouped.groupBy("group").agg(F.min("id").alias("least"))
    of_key = grouped.select("key", "group").distinct().join(least, "group").select("key", "least")
    return signed.join(of_key, "key", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("least", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("least", "id"), F.lit(True)).alias("kept"),
    )
