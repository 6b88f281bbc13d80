"""Substring dedup: bytes covered by a long string that an earlier document also holds are removed.

Every string of ``length`` bytes is filed under the smallest hash of the short
strings in it, so equal strings are filed alike wherever they stand. Neighbouring
strings mostly share that hash and form one run. A run that an earlier document
holds as a whole is settled by one comparison of digests; only runs that differ
from others filed alike are compared string by string.

Texts are dealt out in groups of a few megabytes. A group settles what its own
documents tell, and sends the rest as lists, one for each share of the hashes, so
that a row holds hundreds of runs. Of each run a group sends its earliest document
only, so a passage that every document holds is no burden to one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlake.llm.storage import Steps, stored
from complaintlake.llm.text_batches import flat_bytes, prefix_hash, slices, span_hash

# Bytes of text in one group, bytes of text whose runs are compared in one share, and strings compared in one share.
GROUP_BYTES, SHARE_BYTES, SHARE_STRINGS = 4 << 20, 16 << 20, 1 << 20


def _smallest_within(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbours, by doubling."""
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (size - span)], values[size - span :]) if size > span else values


def _runs(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """For each run: text, start, number of strings, filing hash, digest."""
    data, at = flat_bytes(texts)
    short = (length + 1) // 2
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    prefix = prefix_hash(data)
    places = np.arange(len(data) - short + 1)
    filed = _smallest_within(span_hash(prefix, places, places + short), length - short + 1)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(filed)]
    # Strings that run over the end of their text aren't any text's.
    inside = np.flatnonzero(np.arange(len(filed)) + length <= at[1:][text])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    new = np.append(True, (np.diff(inside) != 1) | (filed[inside[1:]] != filed[inside[:-1]]) | (text[inside[1:]] != text[inside[:-1]]))
    first = np.flatnonzero(new)
    starts, counts = inside[first], np.diff(np.append(first, len(inside)))
    return text[starts], starts - at[:-1][text[starts]], counts, filed[starts], span_hash(prefix, starts, starts + counts + length - 1)


def _least_and_most(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry the smallest and the largest value among entries with its key."""
    by = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[by[1:]] != keys[by[:-1]]
    starts, of = np.flatnonzero(new), np.empty(len(keys), np.int64)
    of[by] = np.cumsum(new) - 1
    return np.minimum.reduceat(values[by], starts)[of], np.maximum.reduceat(values[by], starts)[of]


def _joined(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order, with those that touch or overlap made one."""
    by = np.argsort(starts)
    starts, ends = starts[by], np.maximum.accumulate(ends[by])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > ends[:-1]
    return starts[new], ends[np.append(new[1:], True)[: len(ends)]]


def _lists(name: str, values: np.ndarray, columns: dict[str, pa.Array | np.ndarray]) -> dict[str, pa.Array]:
    """A row for each value, which holds the entries of the columns as lists."""
    by = np.argsort(values.astype(np.min_scalar_type(int(values.max(initial=0)))), kind="stable")
    ordered = values[by]
    new = np.ones(len(by), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = np.flatnonzero(new)
    offsets = pa.array(np.append(first, len(by)), pa.int32())
    taken = {c: x.take(pa.array(by)) if isinstance(x, pa.Array) else pa.array(x[by]) for c, x in columns.items()}
    return {name: pa.array(ordered[first], pa.int32())} | {c: pa.ListArray.from_arrays(offsets, x) for c, x in taken.items()}


def _flat(column: pa.ChunkedArray) -> pa.Array:
    """The entries of all lists."""
    return pc.list_flatten(column.combine_chunks())


def _to_compare(id_type: pa.DataType) -> pa.Schema:
    lists = {"ids": id_type, "keys": pa.int64(), "filed": pa.int32(), "starts": pa.int32(), "sizes": pa.int32()}
    return pa.schema([("group", pa.int32()), ("share", pa.int32()), *((c, pa.list_(x)) for c, x in lists.items())])


COMPARED = pa.schema([("group", pa.int32()), ("differ", pa.bool_()), ("starts", pa.list_(pa.int32())), ("sizes", pa.list_(pa.int32()))])


class _Group:
    """The texts of one group, always in the same order: by id, rows without one last."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.rows, self.number = rows, rows["group"][0].as_py()
        self.ids, self.texts = (pa.concat_arrays(rows[c].chunks) for c in ("id", "text"))
        self.at = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(self.texts), 0).to_numpy(), dtype=np.int64))

    def shares(self, n: int, text: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray, filed: np.ndarray) -> pa.Table:
        """What to compare with other groups; the strings that documents of this group have settled go along without ids."""
        schema = _to_compare(self.ids.type)
        if not len(keys):
            return schema.empty_table()
        order = pc.rank(self.ids, "ascending", tiebreaker="dense").to_numpy().astype(np.int64)[text]
        late = order > _least_and_most(keys, order)[0]
        done = _joined(starts[late], starts[late] + sizes[late])
        left = ~late
        columns = {
            "ids": self.ids.take(pa.array(text[left])),
            "keys": keys[left].view(np.int64),
            "filed": (filed[left] // np.uint64(n)).astype(np.uint32).view(np.int32),
            "starts": starts[left].astype(np.int32),
            "sizes": sizes[left].astype(np.int32),
        }
        open_rows = _lists("share", (filed[left] % np.uint64(n)).astype(np.int64), columns)
        open_rows["group"] = pa.array(np.full(len(open_rows["share"]), self.number), pa.int32())
        settled = {"group": [self.number], "share": [self.number % n], "starts": [done[0]], "sizes": [done[1] - done[0]]}
        settled |= {c: [None] for c in ("ids", "keys", "filed")}
        return pa.concat_tables([pa.table([open_rows[f.name] for f in schema], schema=schema), pa.table([pa.array(settled[f.name], f.type) for f in schema], schema=schema)])


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Removes every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Texts are UTF-8 bytes; strings never cross documents, may overlap, and are
    judged on the input. Returns ``id_col``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes).

    A null text is empty. Rows without an id keep all their bytes and don't
    count as holders. Rows that share an id don't count as earlier than one
    another. Strings are compared by 64-bit hashes.
    """
    n_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("group", F.pmod(F.xxhash64("id", "text"), F.lit(n_bytes // GROUP_BYTES + 1)).cast("int"))
    kind = texts.schema["id"].dataType.simpleString()
    n_shares = n_bytes // SHARE_BYTES + 1

    to_compare = f"group int, share int, ids array<{kind}>, keys array<bigint>, filed array<int>, starts array<int>, sizes array<int>"
    compared = "group int, differ boolean, starts array<int>, sizes array<int>"

    def find_runs(rows: pa.Table) -> pa.Table:
        group, found, row = _Group(rows), [], 0
        for part in slices(group.rows.slice(0, len(group.ids) - group.ids.null_count).to_batches()):
            text, start, *rest = _runs(part["text"], length)
            found.append((text + row, start + group.at[text + row], *rest))
            row += len(part)
        if not found:
            return _to_compare(rows["id"].type).empty_table()
        text, start, count, filed, digest = map(np.concatenate, zip(*found, strict=True))
        return group.shares(n_shares, text, digest, start, count, filed)

    def compare(rows: pa.Table) -> pa.Table:
        """Which strings an earlier document holds, and which runs differ from others filed alike."""
        settled = rows.filter(pc.is_null(rows["ids"]))
        out = [pa.table([settled["group"], pa.array(np.zeros(len(settled), bool)), settled["starts"], settled["sizes"]], schema=COMPARED)]
        rows = rows.filter(pc.is_valid(rows["ids"]))
        if not len(rows):
            return out[0]
        group = np.repeat(rows["group"].to_numpy(), pc.list_value_length(rows["ids"]).to_numpy())
        order = pc.rank(_flat(rows["ids"]), "ascending", tiebreaker="dense").to_numpy().astype(np.int64)
        keys, filed, starts, sizes = (_flat(rows[c]).to_numpy() for c in ("keys", "filed", "starts", "sizes"))
        least, most = _least_and_most(filed, order)
        shared = np.flatnonzero(least < most)
        if len(shared):
            late = order[shared] > _least_and_most(keys[shared], order[shared])[0]
            first = shared[~late]
            least, most = _least_and_most(filed[first], order[first])
            for differ, chosen in ((False, shared[late]), (True, first[least < most])):
                made = _lists("group", group[chosen], {"starts": starts[chosen], "sizes": sizes[chosen]})
                out.append(pa.table([made["group"], pa.array(np.full(len(made["group"]), differ)), made["starts"], made["sizes"]], schema=COMPARED))
        return pa.concat_tables(out)

    steps = Steps()
    runs = steps.stored(texts.groupBy("group").applyInArrow(find_runs, to_compare).groupBy("share").applyInArrow(compare, compared), "compared-runs")
    differing = runs.where("differ")
    n_strings = differing.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size))).first()[0] or 0
    n_string_shares = n_strings // SHARE_STRINGS + 1

    def find_strings(rows: pa.Table, found: pa.Table) -> pa.Table:
        if not len(found):
            return _to_compare(rows["id"].type).empty_table()
        group = _Group(rows)
        begin, size = (_flat(found[c]).to_numpy().astype(np.int64) for c in ("starts", "sizes"))
        place = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        string = span_hash(prefix_hash(flat_bytes(group.texts)[0]), place, place + length)
        text = np.searchsorted(group.at, place, side="right") - 1
        return group.shares(n_string_shares, text, string, place, np.ones(len(place), np.int64), string)

    strings = texts.groupBy("group").cogroup(differing.groupBy("group")).applyInArrow(find_strings, to_compare).groupBy("share").applyInArrow(compare, compared)
    covered = stored(runs.where("not differ").unionByName(strings.where("not differ")).select("group", "starts", "sizes"), "covered-spans")
    steps.remove(runs)

    def remove(rows: pa.Table, spans: pa.Table) -> pa.Table:
        group = _Group(rows)
        data, at = flat_bytes(group.texts)
        change = np.zeros(len(data) + 1, np.int8)
        if len(spans):
            starts, sizes = (_flat(spans[c]).to_numpy().astype(np.int64) for c in ("starts", "sizes"))
            starts, ends = _joined(starts, starts + sizes + length - 1)
            change[starts], change[ends] = 1, -1
        gone = np.cumsum(change, dtype=np.int8)[:-1].astype(bool)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = at[:-1][at[:-1] < len(data)]
        begins[edges] = gone[edges]  # a span ends with its text
        removed, spans_before = (np.append(0, np.cumsum(x))[at] for x in (gone, begins))
        ends = (at - removed).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
        return pa.table({"id": group.ids, "n_bytes": np.diff(at), "n_removed": np.diff(removed), "n_spans": np.diff(spans_before), "kept": kept})

    left = texts.groupBy("group").cogroup(covered.groupBy("group")).applyInArrow(remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return left.withColumnRenamed("id", id_col)
