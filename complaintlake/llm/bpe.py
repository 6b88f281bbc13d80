"""Byte-level BPE: texts to token ids by recursive queries, and ids back to bytes.

A text is cut into chunks that start at each blank before another character.
The split pattern always starts a new piece there, so chunks can be encoded on
their own, and a chunk that comes back is looked up. New chunks are cut into
pieces by the split pattern, and a recursive DuckDB query contracts all new
pieces at once.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator
from string import punctuation

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from complaintlake.llm.text_batches import slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Entries in each of the two generations of a worker's lookup of chunks.
MAX_CHUNKS = 125_000

# Bytes of text that a worker takes at a time, and pieces in one query.
SLICE_BYTES, PIECES = 1 << 20, 40_000

# Longer pieces (text without any break) are contracted in Python with a heap:
# the query takes as many rounds as a piece has merges.
LONG_PIECE = 400

# Rows of "spot" hold the piece in the upper half and the position in it in the
# lower half. Each round contracts the pair of lowest rank in every piece, the
# leftmost of several; pieces without such a pair are done.
CONTRACT = """
with recursive parts(spot, token, done) as (
  select spot, token, false from piece_bytes
  union all
  select * from (
    with paired as (
      select spot, token, lead(token) over place as next_token, lead(spot) over place as next_spot, lag(spot) over place as last_spot
      from parts where not done window place as (order by spot)),
    ranked as (
      select paired.spot, paired.token, last_spot, merged
      from paired left join merges on first = token and second = next_token and (next_spot >> 32) = (paired.spot >> 32)),
    best as (
      select spot >> 32 as piece, min((merged::bigint << 32) + (spot & 4294967295)) as pick
      from ranked where merged is not null group by all)
    select spot, case when (spot & 4294967295) = (pick & 4294967295) then (pick >> 32)::int else token end, pick is null
    from ranked left join best on piece = spot >> 32
    where pick is null or last_spot is null or last_spot <> ((piece << 32) | (pick & 4294967295))))
select spot >> 32 as piece, token from parts where done order by spot
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ChunkLookup:
    """Encodes texts chunk by chunk and keeps the ids of chunks seen.

    ``encode_new`` gets a list of chunks and returns each one's ids as bytes.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]]):
        self.encode_new = encode_new
        self.known = RecentValues(MAX_CHUNKS)  # False for a chunk: may be cut wrongly

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        # The usual text has single blanks between words, so each is cut at its blanks first.
        texts = [text or "" for text in texts]
        out = self._find([text.split(" ") for text in texts])
        odd = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(odd, self._find([BEFORE_WORD.split(texts[i]) for i in odd], sure=True), strict=True):
            out[i] = ids
        return out

    def _find(self, chunked: list[list[str]], sure: bool = False) -> list[bytes | None]:
        """Each text's ids; None if it has white space behind a blank, where a cut may be wrong."""
        for chunks in chunked:
            chunks[0] = FIRST + chunks[0]

        def ids_of(new: list[str]) -> list[bytes | bool]:
            odd = set() if sure else {chunk for chunk in new if not chunk or chunk[0].isspace() and WHITE.match(chunk)}
            ids = iter(self._encode([chunk for chunk in new if chunk not in odd] if odd else new))
            return [False if chunk in odd else next(ids) for chunk in new]

        out = []
        for ids in self.known.look_up(chunked, ids_of):
            try:
                out.append(b"".join(ids))
            except TypeError:
                out.append(None)
        return out

    def _encode(self, new: list[str]) -> list[bytes]:
        """A new piece starts at punctuation behind a letter, so words are looked up without it."""
        words = [chunk.rstrip(punctuation) for chunk in new]
        cut = [i for i, (word, chunk) in enumerate(zip(words, new, strict=True)) if len(word) < len(chunk) and word[-1:] < "\u0100" and word[-1:].isalpha()]
        tails = [FIRST + new[i][len(words[i]) :] for i in cut]
        rest = new.copy()
        for i in cut:
            rest[i] = words[i]
        ids, ends = self.known.look_up([rest, tails], self.encode_new)
        for i, end in zip(cut, ends, strict=True):
            ids[i] += end
        return ids


class RecentValues:
    """Keeps the values of keys seen lately.

    A full generation becomes the old one, and the old one goes. Old values that
    are asked for again move to the new generation, so common keys stay.
    """

    def __init__(self, most: int):
        self.most = most
        self.recent: dict = {}
        self.old: dict = {}

    def look_up(self, rows: list[list], make: Callable[[list], list]) -> list[list]:
        """Each item's value; ``make`` gets the unknown items of all rows at once."""
        if len(self.recent) > self.most:
            self.old, self.recent = self.recent, {}
        known = self.recent
        found = [list(map(known.get, items)) for items in rows]
        open_places = [(i, [k for k, value in enumerate(values) if value is None]) for i, values in enumerate(found) if None in values]
        missing = {rows[i][k] for i, places in open_places for k in places}
        known.update((item, self.old[item]) for item in missing & self.old.keys())
        if new := [item for item in missing if item not in known]:
            known.update(zip(new, make(new), strict=True))
        for i, places in open_places:
            for k in places:
                found[i][k] = known[rows[i][k]]
        return found


#: Marks a chunk that begins a text and so has no blank before it; texts can't hold a lone surrogate.
FIRST = "\ud800"
BEFORE_WORD = regex.compile(r" (?=\S)")
WHITE = regex.compile(r"\s")


def chunk_text(chunk: str) -> str:
    return chunk[1:] if chunk[0:1] == FIRST else " " + chunk


class RankCoder:
    """Encodes and decodes by a table of byte strings and ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pieces = regex.compile(SPLIT)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self._table("merges", dict(zip(("first", "second", "merged"), np.array(merges, np.int32).reshape(-1, 3).T, strict=True)))
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lookup = ChunkLookup(self._encode_chunks)

    def _table(self, name: str, columns: dict) -> None:
        rows = pa.table(columns)
        self.db.register("given", rows)
        self.db.execute(f"create or replace temp table {name} as select * from given")
        self.db.unregister("given")

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return self.lookup.encode(texts)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        split = [self.pieces.findall(chunk_text(chunk)) for chunk in chunks]
        pieces = list(set().union(*split))
        ids = dict(zip(pieces, self._contract([p.encode() for p in pieces]), strict=True))
        return [b"".join(map(ids.__getitem__, found)) for found in split]

    def _contract(self, pieces: list[bytes]) -> list[bytes]:
        out = [np.uint32(self.ranks[p]).tobytes() if p in self.ranks else b"" for p in pieces]
        out = [contract_long(p, self.ranks) if not ids and len(p) > LONG_PIECE else ids for p, ids in zip(pieces, out, strict=True)]
        rest = [i for i, ids in enumerate(out) if not ids]
        for at in range(0, len(rest), PIECES):
            some = rest[at : at + PIECES]
            sizes = np.array([len(pieces[i]) for i in some])
            first = np.cumsum(sizes) - sizes
            spots = (np.repeat(np.arange(len(some)), sizes) << 32) + np.arange(sizes.sum()) - np.repeat(first, sizes)
            tokens = self.single[np.frombuffer(b"".join(pieces[i] for i in some), np.uint8)]
            self._table("piece_bytes", {"spot": spots, "token": tokens})
            found = self.db.sql(CONTRACT).to_arrow_table()
            piece, ids = found["piece"].to_numpy(), found["token"].to_numpy().astype("<u4")
            ends = np.searchsorted(piece, np.arange(len(some) + 1)) * 4
            raw = ids.tobytes()
            for k, i in enumerate(some):
                out[i] = raw[ends[k] : ends[k + 1]]
        return out

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        return [b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in encoded]


def contract_long(piece: bytes, ranks: dict[bytes, int]) -> bytes:
    """Contracts one long piece: the leftmost pair of lowest rank first, from a heap of pairs."""
    ends = list(range(1, len(piece) + 1))  # where the token that starts at i ends; 0 once it is merged away
    before = list(range(-1, len(piece) - 1))

    def pair(i: int) -> None:
        if ends[i] < len(piece) and (rank := ranks.get(piece[i : ends[ends[i]]])) is not None:
            heapq.heappush(heap, (rank, i, ends[ends[i]]))

    heap: list[tuple[int, int, int]] = []
    for i in range(len(piece)):
        pair(i)
    while heap:
        _, i, end = heapq.heappop(heap)
        if not ends[i] or ends[i] >= len(piece) or ends[ends[i]] != end:
            continue
        second, ends[i] = ends[i], end
        ends[second] = 0
        if end < len(piece):
            before[end] = i
        pair(i)
        if before[i] >= 0:
            pair(before[i])
    found, i = [], 0
    while i < len(piece):
        found.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return np.array(found, "<u4").tobytes()


def encode_and_decode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every text, decodes the ids again and returns both.

    Returns ``id_col``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers), ``ids_sha256``, ``decoded`` (bytes) and ``decoded_sha256``. A
    null text counts as empty and has no ids. Nothing is shuffled. The file of
    ranks must be readable under ``ranks_path`` on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made for each task: a worker lives on after it, and would keep the lookups while other jobs need the memory.
        tokens = RankCoder(read_ranks(ranks_path))
        for part in slices(batches, most=SLICE_BYTES):
            ids = tokens.encode(part["text"].to_pylist())
            decoded = tokens.decode(ids)
            yield pa.RecordBatch.from_arrays(
                [
                    part["id"],
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                    pa.array(decoded, pa.binary()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in decoded]),
                ],
                ["id", "n_tokens", "ids", "ids_sha256", "decoded", "decoded_sha256"],
            )

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    made = rows.mapInArrow(run, f"id {kind}, n_tokens long, ids binary, ids_sha256 string, decoded binary, decoded_sha256 string")
    return made.withColumnRenamed("id", id_col)
