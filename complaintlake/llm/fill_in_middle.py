"""Fill-in-the-middle examples: a text's middle moves behind its prefix and suffix.

Cuts fall between words or between characters, while texts are cut as UTF-8
bytes. Most characters are one byte long, so only the others are recorded: where
each one lies and by how many bytes it exceeds one. Between two of them, a
position in characters and one in bytes differ by a constant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.text_batches import flat_bytes, slices, word_spans

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class CharacterIndex:
    """Converts positions in UTF-8 bytes to positions in characters and back, by the characters of more than one byte alone."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        first = data[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))])
        self.characters = self.bytes - self.excess[:-1]

    def to_characters(self, at: np.ndarray) -> np.ndarray:
        return at - self.excess[np.searchsorted(self.bytes, at)]

    def to_bytes(self, at: np.ndarray) -> np.ndarray:
        return at + self.excess[np.searchsorted(self.characters, at)]


def word_cuts(data: np.ndarray, at: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens in each text, and the byte where it is cut for each draw.

    A token is a word with the blanks before it; blanks at the text's end are one more.
    """
    _, ends, first = word_spans(data, at)
    words = np.diff(first)
    blank_end = np.diff(at) > 0
    blank_end[words > 0] &= ends[first[1:][words > 0] - 1] < at[1:][words > 0]
    n = words + blank_end
    cut = draws % (n + 1)
    inside = (cut > 0) & (cut <= words)
    where = np.where(cut == 0, at[:-1], at[1:])
    where[inside] = ends[(first[:-1] + cut - 1)[inside]]
    return n, where


def character_cuts(index: CharacterIndex, at: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of characters in each text, and the byte where it is cut for each draw."""
    edges = index.to_characters(at)
    n = np.diff(edges)
    return n, index.to_bytes(edges[:-1] + draws % (n + 1))


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    unit: str = "word",
    percent: int = 50,
    suffix_first_percent: int = 80,
    seed: int = 42,
) -> DataFrame:
    """Rearranges ``percent`` of the texts as prefix, suffix and middle, each after its marker.

    Returns the id, ``n`` (tokens, or characters with ``unit="character"``), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``. The form is ``spm`` where the
    suffix comes first, ``psm`` where the prefix does, and ``plain`` for texts left as
    they are: those not drawn, empty ones and those that hold a marker. A null text is
    empty; lengths are null for plain texts. Draws depend on the id and the seed only,
    so reruns agree, rows with equal ids are cut by the same draws and all rows without
    an id count as one id. Every input row gives one row; other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_col].cast("string"), F.lit(""))), 256)
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), digest.alias("digest"))
    draw = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    has_marker = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (
        F.when((F.col("text") == "") | has_marker | (draw[2] % 100 >= percent), "plain")
        .when(draw[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    drawn = rows.select("id", "text", draw[0].alias("draw1"), draw[1].alias("draw2"), form.alias("form"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
        for part in slices(batches):
            data, at = flat_bytes(part["text"])
            index = CharacterIndex(data)
            cuts = []
            for draws in (part["draw1"].to_numpy(), part["draw2"].to_numpy()):
                n, cut = word_cuts(data, at, draws) if unit == "word" else character_cuts(index, at, draws)
                cuts.append(cut)
            low, high = np.minimum(*cuts), np.maximum(*cuts)
            forms = part["form"].to_pylist()
            output = []
            for kind, start, a, b, end in zip(forms, at[:-1], low, high, at[1:]):
                prefix, middle, suffix = (data[i:j].tobytes() for i, j in ((start, a), (a, b), (b, end)))
                if kind == "plain":
                    output.append(data[start:end].tobytes())
                elif kind == "psm":
                    output.append(b"".join((p, prefix, s, suffix, m, middle)))
                else:
                    output.append(b"".join((s, suffix, p, prefix, m, middle)))
            start, a, b = (index.to_characters(cut) for cut in (at[:-1], low, high))
            plain = np.array(forms) == "plain"
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(n), part["form"], pa.array(a - start, mask=plain), pa.array(b - a, mask=plain), pa.array(output, pa.binary()).cast(pa.string())],
                ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    schema = f"id {drawn.schema['id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string"
    return drawn.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an output of ``fill_in_middle``.

    Texts that hold a marker are never rearranged, so the markers split an output exactly.
    """
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
