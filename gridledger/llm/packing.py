"""Packing token streams into sequences of fixed length with a bounded number of open windows.

Each task keeps a few open windows.  A piece goes into the window that it
fills best; when none has room for it, its front fills up the fullest window,
which is then complete, and the rest goes on.  What is still open at the end of the tasks is
packed again by ever fewer tasks, so that only the very last sequence is not full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.tokenizers import TokenizerFile
from gridledger.llm.word_columns import ColumnEncoder
from gridledger.session import materialize

OPEN_WINDOWS = 16
# Tasks whose open windows one task merges.
MERGED_TASKS = 64
# Windows numbered by one task in one round, and tasks numbered in one round.
TASK_WINDOWS, ROUND_TASKS = 1 << 36, 1 << 22


class Piece:
    """A stretch of one document's ids: where it starts in the document, which has ``total`` ids."""

    __slots__ = ("doc", "start", "ids", "total")

    def __init__(self, doc, start: int, ids: np.ndarray, total: int):
        self.doc, self.start, self.ids, self.total = doc, start, ids, total

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return Piece(self.doc, self.start, self.ids[:length], self.total), Piece(
            self.doc, self.start + length, self.ids[length:], self.total)


class Packer:
    """Places pieces in windows of ``length`` ids, of which at most ``most_open`` are unfinished."""

    def __init__(self, length: int, most_open: int):
        self.length, self.most_open = length, most_open
        self.open: list[tuple[int, list[Piece]]] = []  # (ids still missing, pieces)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; the windows that it completes."""
        while len(piece.ids):
            size = len(piece.ids)
            fitting = [at for at, (room, _) in enumerate(self.open) if room >= size]
            if fitting:
                at = min(fitting, key=lambda i: self.open[i][0])
            elif size < self.length and len(self.open) < self.most_open:
                self.open.append((self.length, []))
                at = len(self.open) - 1
            elif size >= self.length:
                whole, piece = piece.cut(self.length)
                yield [whole]
                continue
            else:
                at = min(range(len(self.open)), key=lambda i: self.open[i][0])
            room, pieces = self.open[at]
            front, piece = piece.cut(min(room, size))
            self.open[at] = room - len(front.ids), [*pieces, front]
            if room == len(front.ids):
                yield self.open.pop(at)[1]

    def rest(self, merged: bool) -> Iterator[list[Piece]]:
        """The windows left open; ``merged`` pours them into as few as they fill, which leaves one at most unfinished."""
        left = [pieces for _, pieces in self.open]
        self.open = []
        if merged:
            self.most_open = 1
            for pieces in left:
                for piece in pieces:
                    yield from self.add(piece)
            left = [pieces for _, pieces in self.open]
        yield from left


def _rows(windows: list[list[Piece]], first: int, task: int, is_open: bool, schema: pa.Schema) -> pa.RecordBatch:
    """One row for each piece of ``windows``, which are numbered from ``first``."""
    pieces = [(piece, number, offset) for number, window in enumerate(windows, first)
              for piece, offset in zip(window, np.cumsum([0, *(len(p.ids) for p in window)]).tolist(), strict=False)]
    columns = [[p.doc for p, _, _ in pieces], [p.start for p, _, _ in pieces], [p.ids.tobytes() for p, _, _ in pieces],
               [p.total for p, _, _ in pieces], [n for _, n, _ in pieces], [o for _, _, o in pieces],
               [is_open] * len(pieces), [task] * len(pieces)]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """All token ids of ``docs(doc_id, text)`` in sequences of at most ``length``, as one row per piece.

    A document is the ids of its text without added special tokens, then
    ``end_id``; a NULL or empty text has that one only.  A row holds ``doc_id,
    start, token_ids, doc_tokens, sequence_id, offset``: the ids from ``start`` on (unsigned
    32-bit numbers, little-endian), how many the whole document has, and where they stand
    in their sequence.  All sequences but one are full.  Repeated rows are
    packed as documents of their own, an empty table gives no rows, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TokenizerFile.read(tokenizer_path))
    kind = docs.schema["doc_id"].dataType.simpleString()
    returned = f"doc_id {kind}, start long, token_ids binary, doc_tokens long, sequence_id long, offset long, open boolean, task long"

    def schema(doc_type: pa.DataType) -> pa.Schema:
        return pa.schema([("doc_id", doc_type), ("start", pa.int64()), ("token_ids", pa.binary()), ("doc_tokens", pa.int64()),
                          ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_()), ("task", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encoder, task, number = Packer(length, open_windows), ColumnEncoder(shared.value), None, 0
        for batch in batches:
            task = batch.column(2)[0].as_py()
            for part, ids, counts in encoder.encode(batch.column(1)):
                ends = np.cumsum(counts)
                full = []
                for doc, end, count in zip(batch.column(0)[part].to_pylist(), ends.tolist(), counts.tolist(), strict=True):
                    own = np.append(ids[end - count:end], np.uint32(end_id))
                    full += packer.add(Piece(doc, 0, own, count + 1))
                yield _rows(full, task * TASK_WINDOWS + number, task, False, schema(batch.schema.field(0).type))
                number += len(full)
        if task is not None:
            yield _rows(list(packer.rest(merged=False)), task * TASK_WINDOWS + number, task, True, schema(batch.schema.field(0).type))

    def merge(merged_tasks: int, first: int, last: bool) -> Callable[[pa.Table], pa.Table]:
        def merge_tasks(left: pa.Table) -> pa.Table:
            packer, full = Packer(length, open_windows), []
            for row in left.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
                full += packer.add(Piece(row["doc_id"], row["start"], np.frombuffer(row["token_ids"], dtype="<u4"), row["doc_tokens"]))
            task = left["task"][0].as_py() // merged_tasks
            still, to = list(packer.rest(merged=last)), schema(left.schema.field("doc_id").type)
            number = (first + task) * TASK_WINDOWS
            return pa.Table.from_batches([_rows(full, number, task, False, to), _rows(still, number + len(full), task, not last, to)])

        return merge_tasks

    found = materialize(docs.select("doc_id", "text", F.spark_partition_id().cast("long").alias("task")).mapInArrow(pack, returned))
    rounds = [found]
    tasks = found.agg(F.max("task")).first()[0]
    while tasks is not None:
        first, last = len(rounds) * ROUND_TASKS, tasks < MERGED_TASKS
        left = rounds[-1].where("open").groupBy(F.floor(F.col("task") / MERGED_TASKS))
        rounds.append(materialize(left.applyInArrow(merge(MERGED_TASKS, first, last), returned)))
        tasks = None if last else tasks // MERGED_TASKS
    return reduce(DataFrame.unionAll, [r.where("not open") for r in rounds]).drop("open", "task")
