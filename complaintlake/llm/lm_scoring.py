"""Language-model scores from a probabilistic suffix tree, and unigram word scores to compare with.

The tree spells texts byte by byte: lower-cased words with a gap behind each, and
an end. It keeps the contexts (last few bytes) after which the next one is
distributed differently than after the shorter context; a byte is scored in the
longest context kept. The tree is a table, so it grows with the training texts. A
token's probability mixes how often it occurs with how the tree spells it. Everything is counted over all training texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.storage import Steps, stored
from complaintlake.llm.text_batches import LOWER, flat_bytes, slices, word_hashes, word_spans

# Symbols are bytes. Spelled words have no blanks, so these stand for what comes
# before a text, behind a word and at a text's end.
START, GAP, END = 9, 32, 10

# All bytes but capitals and blanks, the gap and the end.
SYMBOLS = 256 - 26 - 6 + 2

# Longest context in bytes. With the next byte it must fit into 63 bits.
DEPTH = 6

# Logarithm of how seldom a context may be kept by chance. Each context is tested
# on its own counts, so a rare one is kept as soon as they are clear.
CHANCE = math.log(1e4)

# Weight of the shorter context's distribution in a context's own, in symbols.
PRIOR = 8.0

# As many of the most frequent words as tasks look up in a broadcast table. Rarer
# words are joined.
COMMON = 1_000_000

# The same for strings of DEPTH + 1 symbols.
COMMON_STRINGS = 4_000_000

# Share of a token's probability that comes from how often it occurs; the rest
# comes from how the tree spells it after what stands before.
WHOLE = 0.2

# Counts that a task holds before it passes them on.
HELD_COUNTS = 2_000_000

# Text that a task scores at once. Each byte takes some hundred bytes of memory.
SCORED_BYTES = 1 << 20

END_OF_TEXT = -1


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key and the sum of its counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


class Counter:
    """Sums up counts of 64-bit keys and hands them out when it holds many."""

    def __init__(self, kind: int):
        self.kind, self.keys, self.counts, self.size = kind, [], [], 0

    def add(self, keys: np.ndarray, counted: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        """Adds one for each key; for keys that aren't ``counted`` (of 63 bits at most) it only notes that they occur."""
        if counted is None:
            found, counts = np.unique(keys, return_counts=True)
        else:
            # Sorting keys with their mark in the lowest bit is faster than sorting their places.
            found, counts = np.unique(keys << 1 | counted, return_counts=True)
            counts *= found & 1
            found >>= 1
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
            found, counts = found[first], np.add.reduceat(counts, first) if len(first) else counts
        self.keys.append(found)
        self.counts.append(counts)
        self.size += len(found)
        if self.size > HELD_COUNTS:
            self._merge()
            if self.size > HELD_COUNTS // 2:
                yield from self.flush()

    def _merge(self) -> None:
        if len(self.keys) > 1:
            keys, counts = _summed(np.concatenate(self.keys), np.concatenate(self.counts))
            self.keys, self.counts, self.size = [keys], [counts], len(keys)

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.keys:
            self._merge()
            yield pa.RecordBatch.from_pydict({"kind": np.full(self.size, self.kind, np.int32), "key": self.keys[0].view(np.int64), "n": self.counts[0]})
        self.keys, self.counts, self.size = [], [], 0


def spell(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts as symbols: each word's lower-cased bytes and a gap, then the text's end. Also where each token starts."""
    data, at = flat_bytes(texts)
    starts, ends, first = word_spans(data, at)
    sizes = ends - starts
    of_word = np.repeat(np.arange(len(at) - 1), np.diff(first))
    # One gap for each word and one end for each text so far.
    begins = np.cumsum(sizes + 1) - (sizes + 1) + of_word
    closing = np.append(0, np.cumsum(sizes + 1))[first[1:]] + np.arange(len(at) - 1)
    out = np.full(int(sizes.sum()) + len(sizes) + len(at) - 1, GAP, np.uint8)
    out[closing] = END
    where = np.arange(int(sizes.sum()))
    letters = np.cumsum(sizes) - sizes
    out[where + np.repeat(begins - letters, sizes)] = LOWER[data[where + np.repeat(starts - letters, sizes)]]
    return out, np.sort(np.concatenate([begins, closing]))


def strings(spelled: np.ndarray) -> np.ndarray:
    """Each symbol (in the lowest byte) with the DEPTH symbols before it, the latest lowest; START beyond the text's start."""
    # Each text gets its own START symbols in front; then a string is the big-endian number that ends with its last symbol.
    texts = np.cumsum(np.append(0, spelled == END)[: len(spelled)])
    at = np.arange(len(spelled)) + 8 * (texts + 1)
    spaced = np.full(len(spelled) + 8 * (int(texts[-1]) + 1 if len(texts) else 1), START, np.uint8)
    spaced[at] = spelled
    numbers = np.ndarray(len(spaced) - 7, ">u8", spaced, strides=(1,))
    return numbers[at - 7].astype(np.int64) & ((1 << 8 * (DEPTH + 1)) - 1)


def _most_frequent(counts: DataFrame, n: str, most: int) -> DataFrame:
    """The rows with the largest ``n``, ``most`` of them at most; rows with about the same ``n`` are taken or left together."""
    size = F.floor(8 * F.log2(F.col(n) + 1))
    taken, least = 0, None
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        taken += row[1]
        if taken > most:
            break
        least = row[0]
    return counts.where(size >= least if least is not None else F.lit(False))


def _counted(docs: DataFrame, text_col: str, count) -> DataFrame:
    """Sums of the (kind, key, n) rows that ``count`` makes of all texts."""
    rows = docs.select(docs[text_col].alias("text")).mapInArrow(count, "kind int, key long, n long")
    return rows.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def string_chances(docs: DataFrame, learn: Column, text_col: str = "text") -> DataFrame:
    """The suffix tree's answer for every string of DEPTH + 1 symbols in ``docs``, learned from the rows that meet ``learn``.

    Returns ``string``, ``n`` (how often the training texts have it) and ``chance``, the
    probability of its last symbol after the longest context kept.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(0)
        for part in slices(batches):
            spelled, _ = spell(part["text"])
            # A text's symbols end with the one for its end.
            sizes = np.diff(np.append(-1, np.flatnonzero(spelled == END)))
            yield from counter.add(strings(spelled), np.repeat(part["learn"].to_numpy(zero_copy_only=False), sizes))
        yield from counter.flush()

    seen = docs.select(docs[text_col].alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(count, "kind int, key long, n long")
    steps = Steps()
    levels = [steps.stored(seen.groupBy("key").agg(F.sum("n").alias("n")), "symbol-strings")]
    for depth in range(DEPTH - 1, -1, -1):
        ending = F.col("key").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1))
        levels.append(steps.stored(levels[-1].groupBy(ending.alias("key")).agg(F.sum("n").alias("n")), "symbol-strings"))
    total = levels[-1].agg(F.sum("n")).first()[0] or 0
    made_of = levels.pop()
    chances = made_of.select("key", "n", ((F.col("n") + 1) / F.lit(float(total + SYMBOLS))).alias("chance"))
    for depth in range(1, DEPTH + 1):
        # At most 256 strings end in the same shorter string, and as many share a context.
        shorter = chances.select(F.col("key").alias("short"), F.col("chance").alias("prior"))
        counts = levels.pop()
        level = counts.withColumn("short", F.col("key").bitwiseAND(F.lit((1 << 8 * depth) - 1)))
        level = steps.stored(level.join(shorter, "short").select("key", "n", "prior", F.shiftright("key", 8).alias("context")), "strings-with-priors")
        steps.remove(counts, made_of)
        tested = level.where("n > 0").groupBy("context").agg(
            F.sum("n").alias("total"), F.count(F.lit(1)).alias("next"), F.sum(F.col("n") * F.log(F.col("n") / F.col("prior"))).alias("own")
        )
        # Twice the gain is distributed as chi-squared if the context makes no difference; this is a bound on its tail.
        gain = F.col("own") - F.col("total") * F.log("total")
        kept = tested.where(2 * gain >= F.col("next") + 2 * F.sqrt(F.col("next") * CHANCE) + 2 * CHANCE).select("context", "total")
        mixed = (F.col("n") + PRIOR * F.col("prior")) / (F.col("total") + PRIOR)
        chances = steps.stored(level.join(kept, "context", "left").select("key", "n", F.coalesce(mixed, "prior").alias("chance")), "string-chances")
        made_of = chances
        steps.remove(level)
    return chances.withColumnRenamed("key", "string")


def _rows(uid: np.ndarray, token: np.ndarray, **columns) -> pa.RecordBatch:
    """Rows of texts (token -1), of tokens not scored yet, or of their strings to look up; columns not given are null."""
    kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "word": pa.int64(), "own": pa.float64(), "string": pa.int64(), "score": pa.float64()}
    made = pa.RecordBatch.from_pydict({"uid": uid, "token": token, "id": columns["id"]} | {c: columns.get(c, pa.nulls(len(uid), kind)) for c, kind in kinds.items()})
    return made.cast(pa.schema({"uid": pa.int64(), "token": pa.int64(), "id": columns["id"].type} | kinds))


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every whole text by a suffix tree and by single words, both learned from all texts that meet ``learn``.

    Tokens are the words ``[^\\x20\\x09-\\x0D]+`` with A-Z lower-cased, then one
    end. Returns ``id_col``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (sum of log10((c + 1) / (N + V + 1)) with a
    token's count c, all tokens N and distinct tokens V) and ``score`` (log10 of
    the text's probability by the model; all different texts' probabilities sum to
    at most 1). Words are told apart by 64-bit hashes.

    A null text counts as empty: its only token is the end. Without training
    texts every token is unknown and every symbol equally likely. Repeated rows
    and ids are scored row by row.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, texts = Counter(0), 0
        for part in slices(batches):
            found, _ = word_hashes(part["text"])
            yield from words.add(found)
            texts += part.num_rows
        yield from words.flush()
        yield pa.RecordBatch.from_pydict({"kind": [2], "key": [END_OF_TEXT], "n": [texts]}).cast(pa.schema([("kind", pa.int32()), ("key", pa.int64()), ("n", pa.int64())]))

    counts = stored(_counted(docs.where(learn), text_col, count_words), "word-counts")
    chances = string_chances(docs, learn, text_col)
    words = counts.where("kind = 0").select("key", F.col("n").alias("known"))
    texts = (counts.where("kind = 2").first() or [0, 0, 0])[2]
    summed = words.agg(F.coalesce(F.sum("known"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = summed[0] + texts, summed[1] + bool(texts)
    unit = float(total + distinct + 1)
    common = _most_frequent(words, "known", COMMON).orderBy("key").toArrow()
    frequent = _most_frequent(chances, "n", COMMON_STRINGS).select("string", F.log10("chance").cast("float").alias("log")).toArrow()
    strings_known = frequent["string"].to_numpy()
    order = np.argsort(strings_known)
    shared = docs.sparkSession.sparkContext.broadcast((strings_known[order], frequent["log"].to_numpy()[order], common["key"].to_numpy(), common["known"].to_numpy()))
    del frequent, strings_known, order

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, frequent_logs, keys, known = shared.value
        logs = np.append(np.log10((known + 1) / unit), np.log10((texts + 1) / unit))
        for part in slices(batches, most=SCORED_BYTES):
            hashes, first = word_hashes(part["text"])
            hashes = hashes.view(np.int64)
            lines, uid = part.num_rows, part["uid"].to_numpy()
            # Each text's words are followed by its end.
            sizes = np.diff(first) + 1
            row = np.repeat(np.arange(lines), sizes)
            ends = np.cumsum(sizes) - 1
            is_end = np.zeros(len(row), bool)
            is_end[ends] = True
            word = np.zeros(len(row), np.int64)
            word[~is_end] = hashes
            at = np.minimum(np.searchsorted(keys, word), max(0, len(keys) - 1))
            is_common = (keys[at] == word if len(keys) else np.zeros(len(row), bool)) & ~is_end
            own = np.where(is_end, logs[-1], np.where(is_common, logs[at], np.nan))
            is_common |= is_end

            spelled, starts = spell(part["text"])
            found, back = np.unique(strings(spelled), return_inverse=True)
            at = np.minimum(np.searchsorted(frequent, found), max(0, len(frequent) - 1))
            is_frequent = frequent[at] == found if len(frequent) else np.zeros(len(found), bool)
            found_logs = np.zeros(len(found))
            found_logs[is_frequent] = frequent_logs[at[is_frequent]]
            spelling = np.add.reduceat(found_logs[back], starts)
            left = np.flatnonzero(~is_frequent[back])
            of_token = np.searchsorted(starts, left, side="right") - 1
            done = is_common.copy()
            done[of_token] = False

            mixed = np.log10(WHOLE * 10 ** own[done] + (1 - WHOLE) * 10 ** spelling[done])
            n_known = np.bincount(row[is_common], minlength=lines) - (texts == 0)
            yield _rows(uid, np.full(lines, -1), id=part["id"], n_tokens=sizes, n_known=n_known, base_score=np.bincount(row[is_common], own[is_common], lines), score=np.bincount(row[done], mixed, lines))
            rest = np.flatnonzero(~done)
            yield _rows(uid[row[rest]], rest, id=pa.nulls(len(rest), part["id"].type), word=pa.array(word[rest], mask=is_common[rest]), own=pa.array(own[rest], mask=~is_common[rest]), score=spelling[rest])
            yield _rows(uid[row[of_token]], of_token, id=pa.nulls(len(left), part["id"].type), string=found[back[left]])

    rows = docs.select(F.monotonically_increasing_id().alias("uid"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    parts = rows.mapInArrow(score, f"uid long, token long, id {kind}, n_tokens long, n_known long, base_score double, word long, own double, string long, score double")
    # Rows without a string or word to look up are spread by their text's number.
    parts = parts.withColumn("sought", F.coalesce("string", "uid"))
    spelled = parts.join(chances.select(F.col("string").alias("found"), "chance"), F.col("string").isNotNull() & (F.col("sought") == F.col("found")), "left")
    tokens = spelled.groupBy("uid", "token").agg(
        *[F.max(c).alias(c) for c in ("id", "n_tokens", "n_known", "base_score", "word", "own")], F.sum(F.coalesce(F.log10("chance"), "score")).alias("score")
    )
    tokens = tokens.withColumn("sought", F.coalesce("word", "uid"))
    joined = tokens.join(words, F.col("word").isNotNull() & (F.col("sought") == F.col("key")), "left")
    is_word = F.col("word").isNotNull()
    chance = F.when(is_word, (F.coalesce("known", F.lit(0)) + 1) / F.lit(unit)).otherwise(F.pow(F.lit(10.0), F.col("own")))
    spelling = F.pow(F.lit(10.0), F.col("score"))
    # All unseen words together have the chance of one; how each is spelled says what share of it is its own.
    mixed = F.log10(WHOLE * F.when(is_word & F.col("known").isNull(), chance * spelling).otherwise(chance) + (1 - WHOLE) * spelling)
    return (
        joined.groupBy("uid")
        .agg(
            F.max("id").alias(id_col),
            F.max("n_tokens").alias("n_tokens"),
            F.sum(F.when(is_word & F.col("known").isNotNull(), 1).otherwise(F.coalesce("n_known", F.lit(0)))).alias("n_known"),
            F.sum(F.when(is_word, F.log10(chance)).otherwise(F.coalesce("base_score", F.lit(0.0)))).alias("base_score"),
            F.sum(F.when(F.col("token") < 0, F.col("score")).otherwise(mixed)).alias("score"),
        )
        .select(id_col, "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score")
    )
