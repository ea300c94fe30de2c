"""Token ids as flat binary files that a trainer maps into memory.

A data set is a folder of parts.  Each part is three files with no header:

* ``*.u16`` or ``*.u32``: the ids of its documents, one after the other, as little-endian unsigned
  integers; 16 bits are used where they hold every id
* ``*.idx``: 64-bit offsets into the ids, one per document and one for the end
* ``*.doc``: 64-bit document ids (the smallest number stands for NULL)

Documents are in ascending order of their id, over all parts.  A table of parts
names the files that belong to the data set, with the ids and documents before
each: the running sums of the parts' own counts.  A task that is tried again writes new files,
and only those of the attempt that succeeded are in the table.
"""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path, table_path
from ..sources.files import file_system
from .bpe import read_vocabulary
from .piece_ids import PieceIds
from .sizes import one_task_per_row

END = 2

#: Ids after which a task begins a new file: 1 GB of the wider kind.
MAX_IDS = 1 << 28

_NO_ID = np.iinfo(np.int64).min


class Library:
    """Ids from the ``tokenizers`` library."""

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = id_type(self.tokenizer.get_vocab_size())
        self.pieces = PieceIds(self.encode, self.dtype)

    def encode(self, pieces: list[str]) -> Iterator[list[int]]:
        return (found.ids for found in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False))


def id_type(vocabulary_size: int) -> np.dtype:
    """The smallest of the two file types that holds every id."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, doc_id: str = "doc_id", text: str = "text", end: int = END, max_ids: int = MAX_IDS) -> DataFrame:
    """Encode every whole text, append ``end`` to each, and write the data set to a new ``folder``.

    A new file begins after the batch of documents with which one has reached ``max_ids``.

    Returns the table of parts: ``part``, ``path`` (without suffix), ``dtype``, ``n_docs``, ``n_ids``,
    ``docs_before`` and ``ids_before``.  NULL texts are empty.  Rows without an id come first;
    rows that share one are in the order of their texts' hashes.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value
        if "library" not in state:
            state["library"] = Library(state["vocabulary"])
        library = state["library"]
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        batches, more = iter(batches), True
        for number in itertools.count():
            # Parts of one task follow each other in order.
            part = (TaskContext.get().partitionId() << 32) + number
            name = f"part-{part:014x}-{uuid.uuid4().hex}"
            n_docs = n_ids = 0
            files = [store.open_output_stream(f"{root}/{name}.{suffix}") for suffix in (f"u{library.dtype.itemsize * 8}", "idx", "doc")]
            files[1].write(np.zeros(1, "<i8").tobytes())
            while n_ids < max_ids:
                batch = next(batches, None)
                if batch is None:
                    more = False
                    break
                numbers = batch.column("doc_id").fill_null(int(_NO_ID)).to_numpy(zero_copy_only=False)
                for ids, offsets in library.pieces.texts(batch.column("text")):
                    files[0].write(np.insert(ids, offsets[1:], end).tobytes())
                    ends = n_ids + offsets[1:] + np.arange(1, len(offsets))
                    files[1].write(ends.astype("<i8").tobytes())
                    n_ids, n_docs = int(ends[-1]), n_docs + len(ends)
                files[2].write(numbers.astype("<i8").tobytes())
            for file in files:
                file.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "path": [f"{folder.rstrip('/')}/{name}"], "dtype": [library.dtype.str], "n_docs": [n_docs], "n_ids": [n_ids]}
            )
            if not more:
                return

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    parts = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(write, "part bigint, path string, dtype string, n_docs bigint, n_ids bigint")
        .checkpoint()
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = {f"{what}_before": F.coalesce(F.sum(f"n_{what}").over(before), F.lit(0)) for what in ("docs", "ids")}
    return parts.withColumns(sums)


class _Remote:
    """Integers of a file elsewhere, of which only the slices asked for are read."""

    def __init__(self, file: Any, dtype: str) -> None:
        self.file, self.dtype = file, np.dtype(dtype)

    def __getitem__(self, part: slice) -> np.ndarray:
        size = self.dtype.itemsize
        return np.frombuffer(self.file.read_at(int(part.stop - part.start) * size, int(part.start) * size), self.dtype)


def _numbers(path: str, dtype: str) -> np.ndarray | _Remote:
    """A file's integers, mapped into memory if it is local."""
    store, name = file_system(path)
    size = store.get_file_info(name).size
    if not size:
        return np.zeros(0, dtype)
    return np.memmap(name, dtype, "r") if isinstance(store, fs.LocalFileSystem) else _Remote(store.open_input_file(name), dtype)


def read_token_files(parts: DataFrame, ids_per_batch: int = 1 << 20) -> DataFrame:
    """Read a data set back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``,
    packed as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            ids = _numbers(f"{part['path']}.u{np.dtype(part['dtype']).itemsize * 8}", part["dtype"])
            # Two numbers for each document are held, and the ids of a batch.
            offsets, numbers = (_numbers(f"{part['path']}.{suffix}", "<i8")[0 : part["n_docs"] + more] for suffix, more in (("idx", 1), ("doc", 0)))
            first = 0
            while first < part["n_docs"]:
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + ids_per_batch, "right")) - 1)
                starts, who = offsets[first : last + 1], numbers[first:last]
                packed = ids[starts[0] : starts[-1]].astype("<u4")
                values = pa.Array.from_buffers(
                    pa.binary(), last - first, [None, pa.py_buffer(((starts - starts[0]) * 4).astype(np.int32)), pa.py_buffer(packed)]
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(who, mask=who == _NO_ID), pa.array(starts[:-1] + part["ids_before"]), pa.array(np.diff(starts)), values],
                    ["doc_id", "start", "n_tokens", "ids"],
                )
                first = last

    return one_task_per_row(parts).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document of the ``documents`` table to token files and read their places and checksums back."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    parts = write_token_files(docs, scratch_path(spark, "tokens"), read_vocabulary())
    return read_token_files(parts).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
