"""Language identification by cross-parsing against text of known language.

A suffix automaton of labelled text accepts every substring of it. A text is
parsed greedily into the longest phrases that a language's automaton accepts:
text in that language needs few, long phrases. The language that needs the
fewest phrases for the text's length wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlake.llm.text_batches import flat_bytes, slices

UNDETERMINED = "und"

# Labelled text that a language's automaton is built from: at most so many rows
# and bytes. Whole rows are taken, those of ordinary length first.
ROWS_PER_LANGUAGE = 60
BYTES_PER_LANGUAGE = 24_000
ORDINARY_CHARS = (200, 3000)

# Texts are parsed in blocks of so many bytes, all blocks of a slice at once. A
# phrase ends with its block; that adds at most one phrase to a block.
BLOCK = 256

PAD, UNSEEN, GAP = 0, 1, 2


def _simplify() -> np.ndarray:
    """Bytes to what counts of them: ASCII characters other than a-z are one gap."""
    out = np.arange(256)
    out[[b for b in range(128) if not 97 <= b <= 122]] = 32
    return out


@dataclass
class Model:
    """``table`` holds, for each state and symbol, twice the next state's row plus one if a phrase ends there."""

    languages: list[str]
    symbols: np.ndarray
    roots: np.ndarray
    table: np.ndarray


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in text:
        state = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            to = moves[at][symbol]
            if longest[to] == longest[at] + 1:
                link[state] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                longest.append(longest[at] + 1)
                link.append(link[to])
                while at >= 0 and moves[at].get(symbol) == to:
                    moves[at][symbol] = copy
                    at = link[at]
                link[to] = link[state] = copy
        last = state
    return moves


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Builds the automata from a bounded sample of ``labelled``.

    Rows without a label or text don't count. A text that was copied many
    times is sampled once. Which rows are taken depends on their hashes only.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.lower(text_col).alias("text")).where("lang is not null and text rlike '\\\\p{L}'")
    keyed = rows.select("lang", F.xxhash64("text").alias("key"), F.char_length("text").between(*ORDINARY_CHARS).alias("ordinary"))
    order = Window.partitionBy("lang").orderBy(F.col("ordinary").desc(), "key")
    chosen = keyed.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= ROWS_PER_LANGUAGE)
    # At most ROWS_PER_LANGUAGE texts of each language.
    texts = rows.withColumn("key", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "key"]).groupBy("lang", "place").agg(F.min("text").alias("text"))
    sample: dict[str, bytes] = {}
    for row in texts.orderBy("lang", "place").toLocalIterator():
        so_far = sample.get(row.lang, b"")
        if len(so_far) < BYTES_PER_LANGUAGE:
            sample[row.lang] = (so_far + b" " + row.text.encode())[:BYTES_PER_LANGUAGE]

    simplify = _simplify()
    used = np.unique(np.concatenate([simplify[np.frombuffer(text, np.uint8)] for text in sample.values()])) if sample else np.zeros(0, int)
    codes = np.full(256, UNSEEN)
    codes[used[used != 32]] = np.arange(GAP + 1, GAP + 1 + np.count_nonzero(used != 32))
    codes[32] = GAP
    symbols = codes[simplify].astype(np.uint8)
    width = int(symbols.max()) + 1
    tables, roots, first = [], [], 0
    for text in sample.values():
        moves = suffix_automaton(symbols[np.frombuffer(text, np.uint8)].tolist())
        # Where no phrase goes on, the next one starts with this symbol.
        start = np.full(width, first * width * 2 + 1)
        for symbol, to in moves[0].items():
            start[symbol] = (first + to) * width * 2 + 1
        table = np.tile(start, (len(moves), 1))
        states = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
        table[states, [s for m in moves for s in m]] = (np.array([to for m in moves for to in m.values()]) + first) * width * 2
        table[:, PAD] = first * width * 2
        tables.append(table.ravel())
        roots.append(first * width)
        first += len(moves)
    table = np.concatenate(tables).astype(np.int32 if first * width < 1 << 30 else np.int64) if tables else np.zeros(0, np.int32)
    return Model(list(sample), symbols, np.array(roots, table.dtype), table)


def phrases(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each text needs in each language, and the texts' sizes in bytes."""
    data, at = flat_bytes(texts)
    sizes = np.diff(at)
    blocks = np.maximum(1, -(-sizes // BLOCK))
    first = np.cumsum(blocks) - blocks
    starts = np.repeat(at[:-1], blocks) + (np.arange(blocks.sum()) - np.repeat(first, blocks)) * BLOCK
    ends = np.minimum(starts + BLOCK, np.repeat(at[1:], blocks))
    symbols = np.append(model.symbols[data], np.uint8(PAD))
    state = np.repeat(model.roots[:, None], len(starts), axis=1)
    count = np.ones(state.shape, np.int32)
    for step in range(int((ends - starts).max(initial=0))):
        where = starts + step
        symbol = symbols[np.where(where < ends, where, len(data))]
        found = model.table[state + symbol]
        count += found & 1
        state = found >> 1
    return np.add.reduceat(count, first, axis=1), sizes


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Adds the language of every whole text to the rows of ``docs``.

    Returns ``row`` (the input row), ``lang_pred`` and ``score``: by how much
    the winner needs fewer phrases than the next language, 0 to 1 (with one
    language: than one phrase a byte). A text that is null or has no letter is
    ``und`` with score 0, and so is every text if no language was learned.
    Equal counts go to the language first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in slices(batches):
            text = part["text"]
            if not model.languages:
                best, score = np.zeros(len(text), int), np.zeros(len(text))
            else:
                needed, sizes = phrases(model, text)
                ranked = np.sort(np.vstack([needed, np.maximum(sizes, 1)]) if len(needed) == 1 else needed, axis=0)
                best, score = needed.argmin(axis=0), np.clip(1 - ranked[0] / ranked[1], 0, 1)
            named = pa.array([*model.languages, UNDETERMINED]).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([part["row"], named, pa.array(score)], ["row", "lang_pred", "score"])

    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.lower(docs[text_col]).alias("text"))
    made = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")
    spoken = has_letter(F.col("row").getField(text_col))
    return made.select("row", F.when(spoken, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"), F.when(spoken, F.col("score")).otherwise(0.0).alias("score"))
