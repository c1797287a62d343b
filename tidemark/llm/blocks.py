"""Documents laid down in block files, for operators that read them several times.

Only the paths of the blocks go through Spark's shuffles; a task reads the file
it is given from the shared folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame

from tidemark.llm.words import byte_slices


class Block(NamedTuple):
    data: np.ndarray  # all texts, as UTF-8
    bounds: np.ndarray
    ids: np.ndarray  # -1 for documents without an id
    known: np.ndarray  # whether they have one
    table: pa.Table


def store_blocks(docs: DataFrame, folder: str, block_bytes: int) -> DataFrame:
    """Write ``docs`` (doc_id, text and other columns) below ``folder``, null texts as empty.

    Returns rows (path, bytes), one for each block that a finished task wrote. A
    block has ``block_bytes`` of text at most, or one longer document.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, place = pafs.FileSystem.from_uri(folder)
        held, size = [], 0

        def close() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.arrow"
            with fs.open_output_stream(f"{place}/{name}") as out, \
                    pa.ipc.new_stream(out, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                for part in held:
                    stream.write_batch(part)
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

        for batch in batches:
            text = batch["text"].cast(pa.large_string()).fill_null("")
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", text)
            for first, data, bounds in byte_slices(text, block_bytes // 2):
                # A copy, so that a slice doesn't hold on to its whole batch.
                held.append(batch.take(pa.array(np.arange(first, first + len(bounds) - 1))))
                size += len(data)
                if size >= block_bytes // 2:
                    yield close()
                    held, size = [], 0
        if held:
            yield close()

    fs, place = pafs.FileSystem.from_uri(folder)
    fs.create_dir(place, recursive=True)
    docs.mapInArrow(write, "path string, bytes long").write.parquet(f"{folder}/list")
    return docs.sparkSession.read.schema("path string, bytes long").parquet(f"{folder}/list")


def load_block(path: str) -> Block:
    fs, place = pafs.FileSystem.from_uri(path)
    with fs.open_input_stream(place) as source, pa.ipc.open_stream(source) as stream:
        table = stream.read_all()
    text = pa.concat_arrays(table["text"].chunks)
    [(_, data, bounds)] = byte_slices(text, 1 << 62)
    ids = table["doc_id"]
    return Block(data, bounds, ids.fill_null(-1).to_numpy(), ids.is_valid().to_numpy(), table)
