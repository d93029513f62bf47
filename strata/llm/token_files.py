"""Token ids as Arrow files of equal-length sequences.

The ids of all documents, in ascending doc_id order, form one stream that is
cut into rows of a fixed-size-list column, with a mask beside it that is 0 on
padding and takes a bit per id.  Rows have one size, so a reader maps a file
and finds any sequence by arithmetic.  Every task writes its range of documents to a file of its own
under a name that no other attempt uses; the manifest lists the files that
count, so a task that is lost and run again leaves no trace in the result.  A
second file beside each holds the documents' ids and lengths.

Null texts have no ids but the end id.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.graphs import stored
from strata.llm.hashing import text_batches
from strata.llm.tokens import library_memory, read_definition, row_batches

ROWS_PER_BATCH = 256
MANIFEST = "part int, path string, n_docs long, n_tokens long"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that Spark names ``file:/...`` or by any other scheme."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri) if ":" in uri else (fs.LocalFileSystem(), uri)


def sequence_schema(length: int, dtype: str) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(np.dtype(dtype)), length)),
                      ("mask", pa.list_(pa.bool_(), length))])


def _sequences(ids: np.ndarray, schema: pa.Schema, length: int) -> pa.RecordBatch:
    """Whole sequences of ``ids``, the last one padded with id 0."""
    rows = -(-len(ids) // length)
    padded, mask = np.zeros(rows * length, ids.dtype), np.zeros(rows * length, bool)
    padded[:len(ids)], mask[:len(ids)] = ids, 1
    return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (padded, mask)],
                                      schema=schema)


def write_token_files(docs: DataFrame, folder: str, *, length: int = 2048, end_id: int = 2, dtype: str = "uint16",
                      tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> DataFrame:
    """Write every document's ids and return the manifest: one row per file, in the order of ``part``."""
    definition = read_definition(tokenizer_dir, name).decode()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = library_memory(definition, dtype)
        store, root = open_store(folder)
        store.create_dir(root)
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}"
        schema, end = sequence_schema(length, dtype), np.asarray([end_id], dtype).tobytes()
        full = ROWS_PER_BATCH * length * np.dtype(dtype).itemsize
        held, total, count = bytearray(), 0, 0
        own = f"{root}/{path.rsplit('/', 1)[1]}"
        with (store.open_output_stream(own + ".arrow") as file, pa.ipc.new_file(file, schema) as out,
              store.open_output_stream(own + ".docs.arrow") as index, pa.ipc.new_file(index, DOCUMENTS) as listed):
            def lengths():
                nonlocal total, count
                for doc_id, ids in memory.encoded(batches):
                    number = len(ids) + 1
                    held.extend(ids.tobytes() + end)
                    while len(held) >= full:
                        out.write_batch(_sequences(np.frombuffer(bytes(held[:full]), dtype), schema, length))
                        del held[:full]
                    total, count = total + number, count + 1
                    yield doc_id, number

            for batch in row_batches(lengths(), DOCUMENTS):
                listed.write_batch(batch)
            if held:
                out.write_batch(_sequences(np.frombuffer(bytes(held), dtype), schema, length))
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path],
                                          "n_docs": [count], "n_tokens": [total]})

    ordered = text_batches(docs).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files alone.

    ``start`` counts the ids of all documents before it.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for file in batch.to_pylist():
                    yield from _documents(file["path"], file["start"])

        return row_batches(rows(), schema)

    spread = files.repartition(F.col("path"))
    return spread.select("path", "start").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents(path: str, start: int) -> Iterator[tuple[int, int, int, int]]:
    folder, name = path.rsplit("/", 1)
    store, root = open_store(folder)
    with store.open_input_file(f"{root}/{name}.arrow") as file, store.open_input_file(f"{root}/{name}.docs.arrow") as index:
        sequences, documents = pa.ipc.open_file(file), pa.ipc.open_file(index)
        held, at = np.zeros(0, np.uint16), 0
        for number in range(documents.num_record_batches):
            for document in documents.get_batch(number).to_pylist():
                crc, left = 0, document["n_tokens"]
                while left:
                    if not len(held):
                        batch, at = sequences.get_batch(at), at + 1
                        ids, mask = (column.flatten().to_numpy(zero_copy_only=False) for column in batch.columns)
                        held = ids[mask]
                    crc = zlib.crc32(held[:left].astype("<u4").tobytes(), crc)
                    taken = min(left, len(held))
                    held, left = held[taken:], left - taken
                yield document["doc_id"], start, document["n_tokens"], crc
                start += document["n_tokens"]
