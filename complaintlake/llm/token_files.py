"""Token-id files: texts as one long array of ids with compressed document boundaries.

A shard is two files. ``<n>.ids`` holds the ids of its documents one after the
other, as little-endian unsigned integers of 16 bits (32 if the vocabulary is
larger), ready to be memory-mapped. ``<n>.index`` holds the id width, the number
of documents without an id, and two Elias-Fano sequences: where each document
ends in the array, and the document ids.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from complaintlake.llm.bpe import FIRST, ChunkLookup, chunk_text
from complaintlake.llm.elias_fano import EliasFano
from complaintlake.llm.text_batches import slices

INDEX_HEADER = "<8sBQ"
MAGIC = b"TOKENIDX"

# Bytes of text encoded at once, and words that the tokenizer gets as one text.
ENCODED_BYTES, JOINED_WORDS = 8 << 20, 20_000

# Ids read and checked at once when a shard is read back.
READ_IDS = 4 << 20


class TokenizerCoder:
    """Encodes texts with a tokenizer file of the tokenizers library, which gets each different word of a batch once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        vocabulary = self.tokenizer.get_vocab()
        self.starts_chunk = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_chunk[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # how a blank is written
        self.lookup = ChunkLookup(self._encode_chunks)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as bytes. Null is empty."""
        texts = pc.fill_null(texts, "")
        words = pc.split_pattern(texts, " ")
        at = words.offsets.to_numpy()
        coded = words.values.dictionary_encode()
        different, index = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        # Behind a blank, white space may belong to the same token as the blank, so such texts aren't cut at every blank.
        space = pc.or_(pc.equal(pc.binary_length(different), 0), pc.utf8_is_space(pc.utf8_slice_codeunits(different, 0, 1))).to_numpy(zero_copy_only=False)
        first, later = at[:-1], np.ones(len(index), bool)
        later[first] = False
        whole = np.diff(np.append(0, np.cumsum(space[index] & later))[at]) > 0
        used = (np.bincount(index[later], minlength=len(different)) > 0) & ~space
        # A text's first word has no blank before it.
        begins = pa.array([ids.tobytes() for ids in self._ids(words.values.take(pa.array(first)).to_pylist())], pa.large_binary())
        index = np.where(used, np.cumsum(used) - 1 + len(texts), 0)[index]
        index[first] = np.arange(len(texts))
        joined = pa.concat_arrays([begins, self._encode_words(different.filter(pa.array(used)))]).take(pa.array(index))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[at].tolist()
        raw = joined.buffers()[2].to_pybytes() if ends[-1] else b""
        out = [raw[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        odd = np.flatnonzero(whole)
        for i, ids in zip(odd.tolist(), self.lookup.encode(texts.take(pa.array(odd)).to_pylist()), strict=True):
            out[i] = ids
        return out

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word with a blank before it. One token of each starts with a blank, so many are encoded as one text and told apart."""
        bounds = pa.array([*range(0, len(words), JOINED_WORDS), len(words)], pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(bounds, words), " ")
        ids = np.concatenate([np.zeros(0, f"<u{self.width}"), *(self._ids([f" {text}"])[0] for text in texts.to_pylist())])
        ends = np.append(np.flatnonzero(self.starts_chunk[ids]), len(ids)) * self.width
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids.tobytes())])

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, f"<u{self.width}") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        # A chunk with one blank, at its start, has one token that starts with a
        # blank, so many such chunks are encoded as one text and told apart.
        plain = [i for i, chunk in enumerate(chunks) if chunk[0] != FIRST and " " not in chunk]
        others = sorted({*range(len(chunks))} - {*plain})
        out = [b""] * len(chunks)
        for i, ids in zip(others, self._ids([chunk_text(chunks[i]) for i in others]), strict=True):
            out[i] = ids.tobytes()
        for at in range(0, len(plain), 20_000):
            some = plain[at : at + 20_000]
            (ids,) = self._ids([" " + " ".join([chunks[i] for i in some])])
            raw, starts = ids.tobytes(), (np.flatnonzero(self.starts_chunk[ids]) * self.width).tolist()
            for i, start, end in zip(some, starts, [*starts[1:], len(raw)], strict=True):
                out[i] = raw[start:end]
        return out


@cache
def tokenizer_coder(path: str) -> TokenizerCoder:
    return TokenizerCoder(path)


def _write_file(store: fs.FileSystem, path: str, chunks: Iterator[bytes]) -> None:
    """Writes under a name of its own and renames, so that a second attempt of a task never mixes with the first."""
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        for chunk in chunks:
            out.write(chunk)
    store.move(part, path)


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if ":" in uri else (fs.LocalFileSystem(), uri)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes all texts' token ids in ascending order of ``id_col``; returns the list of shards.

    ``folder`` is a path or URI that driver and executors share. Each text is
    encoded whole and followed by ``end_id``. Rows are range-partitioned by id,
    one shard to a partition, so order holds across shards and a task holds one
    slice of texts and one number for each document. A task that runs again
    writes the same files again.

    Returns one row per shard in order: ``shard``, ``start`` (ids in earlier
    shards), ``n_docs``, ``n_tokens``. A null text has the end id only. Rows
    without an id come first; rows that repeat an id are ordered by a hash of the text. An
    empty table has no shards.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    # The hash deals rows that repeat an id to ranges, so ranges are found without sampling whole texts.
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"), "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, shard = tokenizer_coder(tokenizer_path), TaskContext.get().partitionId()
        end = np.array([end_id], f"<u{coder.width}").tobytes()
        sizes, names, unnamed = [], [], 0

        def ids() -> Iterator[bytes]:
            nonlocal unnamed
            for part in slices(batches, most=ENCODED_BYTES):
                unnamed += part["id"].null_count
                names.append(part["id"].drop_null().to_numpy())
                encoded = coder.encode(part["text"])
                sizes.append(np.array([len(x) // coder.width + 1 for x in encoded]))
                yield end.join([*encoded, b""])

        stream = ids()
        first = next(stream, None)
        if first is None:
            return
        store, path = _folder(folder)
        store.create_dir(path)
        _write_file(store, f"{path}/{shard:06d}.ids", (x for part in ((first,), stream) for x in part))
        ends = np.cumsum(np.concatenate(sizes))
        index = struct.pack(INDEX_HEADER, MAGIC, coder.width, unnamed) + EliasFano.encode(ends).to_bytes() + EliasFano.encode(np.concatenate(names)).to_bytes()
        _write_file(store, f"{path}/{shard:06d}.index", iter([index]))
        yield pa.RecordBatch.from_pydict({"shard": [shard], "n_docs": [len(ends)], "n_tokens": [int(ends[-1])]})

    # One row per shard.
    shards = sorted(ordered.mapInArrow(write, "shard long, n_docs long, n_tokens long").collect())
    starts = np.cumsum([0, *(s.n_tokens for s in shards)]).tolist()
    listed = [(s.shard, start, s.n_docs, s.n_tokens) for s, start in zip(shards, starts, strict=False)]
    return docs.sparkSession.createDataFrame(listed, "shard long, start long, n_docs long, n_tokens long")


def read_token_files(spark: SparkSession, folder: str, shards: DataFrame) -> DataFrame:
    """Reads shards back: one row per document in order of the ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32``, the checksum of the document's ids as
    little-endian unsigned 32-bit integers. A task reads a bounded stretch of
    ids at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _folder(folder)
        for batch in batches:
            for shard, start in zip(batch["shard"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with store.open_input_stream(f"{path}/{shard:06d}.index") as file:
                    data = file.read()
                magic, width, unnamed = struct.unpack_from(INDEX_HEADER, data)
                if magic != MAGIC:
                    raise ValueError(f"{path}/{shard:06d}.index is no index of token ids")
                bounds, at = EliasFano.from_bytes(data, struct.calcsize(INDEX_HEADER))
                names, _ = EliasFano.from_bytes(data, at)
                ends, ids = bounds.values(), names.values()
                starts = np.concatenate([[0], ends[:-1]])
                with store.open_input_file(f"{path}/{shard:06d}.ids") as file:
                    doc = 0
                    while doc < len(ends):
                        to = max(doc + 1, int(np.searchsorted(ends, starts[doc] + READ_IDS, side="right")))
                        raw = np.frombuffer(file.read_at(int(ends[to - 1] - starts[doc]) * width, int(starts[doc]) * width), f"<u{width}").astype("<u4")
                        cut = (ends[doc:to] - starts[doc]).tolist()
                        crcs = [zlib.crc32(raw[a:b]) for a, b in zip([0, *cut], cut, strict=False)]
                        id_of = pa.array([None] * max(0, min(to, unnamed) - doc) + ids[max(0, doc - unnamed) : max(0, to - unnamed)].tolist(), pa.int64())
                        yield pa.RecordBatch.from_arrays(
                            [id_of, pa.array(starts[doc:to] + start), pa.array(ends[doc:to] - starts[doc:to]), pa.array(crcs, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )
                        doc = to

    spread = shards.select("shard", "start").repartition(max(1, shards.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
