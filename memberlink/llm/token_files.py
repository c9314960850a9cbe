"""Token files: whole texts as equal-length sequences of ids in Arrow files.

Documents are written in ascending id order, one Arrow file per partition. A file
holds the ids of its documents joined and cut into sequences of one length, as
record batches of two fixed-size-list columns: ``ids`` and ``mask`` (false only
on the padding of a file's last sequence). All batches but a file's last have the
same number of sequences, so any token is found by division, and a mapped file is
read without copying. A second file beside it names each document's place.

Null texts have the end id alone; documents with a null id come first, and rows
that share an id keep a place each.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlink.llm.tables import map_in_arrow
from memberlink.llm.tokens import text_encoder
from memberlink.session import cut_lineage

#: Sequences in each record batch.
BATCH_SEQUENCES = 256


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    local = re.match(r"(?:file:)?/+(.*)", folder)
    return fs.FileSystem.from_uri(f"file:///{local[1]}" if local else folder)


class _SequenceWriter:
    """Cuts a stream of ids into fixed-length sequences and writes them batch by batch."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        self._length, self._dtype, self._rest = length, dtype, b""
        ids = pa.list_(pa.from_numpy_dtype(dtype), length)
        self._schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length))])
        self._writer = pa.ipc.new_file(sink, self._schema)

    def _write(self, ids: np.ndarray) -> None:
        padding = -len(ids) % self._length
        mask = np.arange(len(ids) + padding) < len(ids)
        ids = np.concatenate([ids, np.zeros(padding, self._dtype)])
        self._writer.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(column), self._length) for column in (ids, mask)],
            schema=self._schema))

    def add(self, documents: list[bytes]) -> None:
        ids = np.frombuffer(b"".join([self._rest, *documents]), self._dtype)
        step = BATCH_SEQUENCES * self._length
        full = len(ids) // step * step
        for at in range(0, full, step):
            self._write(ids[at:at + step])
        self._rest = ids[full:].tobytes()

    def close(self) -> None:
        if self._rest:
            self._write(np.frombuffer(self._rest, self._dtype))
        self._writer.close()


class TokenFile:
    """Random access to the tokens of one written file."""

    def __init__(self, folder: str, part: int):
        storage, path = _storage(folder)
        self._documents = pa.ipc.open_stream(storage.open_input_stream(f"{path}/documents-{part:06d}.arrow"))
        name = f"{path}/tokens-{part:06d}.arrow"
        local = isinstance(storage, fs.LocalFileSystem)
        self._file = pa.ipc.open_file(pa.memory_map(name) if local else storage.open_input_file(name))
        self._step = BATCH_SEQUENCES * self._file.schema.field("ids").type.list_size

    def documents(self) -> Iterator[pa.RecordBatch]:
        """Batches of ``id, start, n_tokens``, with starts counted within the file."""
        return iter(self._documents)

    def ids(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from place ``start`` of the file."""
        batches = range(start // self._step, (start + length - 1) // self._step + 1)
        parts = [self._file.get_batch(k).column("ids").values.to_numpy() for k in batches]
        ids = parts[0] if len(parts) == 1 else np.concatenate(parts)
        return ids[start - batches[0] * self._step:][:length]


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 1,
                      sequence_length: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write token files to ``folder``, on storage that every executor reaches; return one row per file.

    The rows are ``part, n_documents, n_tokens, start``: files in order, ``start``
    counting the ids in the files before. A file appears under its name only when
    complete, so a task that runs again replaces it by an equal one.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        encoder = text_encoder(tokenizer, "<u2" if _fits_two_bytes(tokenizer) else "<u4")
        dtype = encoder.dtype
        end = np.array([end_id], dtype).tobytes()
        storage, path = _storage(folder)
        storage.create_dir(path)
        names = [f"{path}/{kind}-{part:06d}.arrow" for kind in ("tokens", "documents")]
        sinks = [storage.open_output_stream(f"{name}.{attempt}") for name in names]
        sequences, index, n_documents, start = _SequenceWriter(sinks[0], sequence_length, dtype), None, 0, 0
        for batch in batches:
            encoded = [encoder.encode(text) + end for text in batch.column(1).to_pylist()]
            sequences.add(encoded)
            lengths = np.array([len(ids) // dtype.itemsize for ids in encoded], np.int64)
            places = pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(start + np.cumsum(lengths) - lengths), pa.array(lengths)],
                names=["id", "start", "n_tokens"])
            index = index or pa.ipc.new_stream(sinks[1], places.schema)
            index.write_batch(places)
            n_documents, start = n_documents + len(encoded), start + int(lengths.sum())
        sequences.close()
        if index:
            index.close()
        for name, sink in zip(names, sinks, strict=True):
            sink.close()
            if n_documents:
                storage.move(f"{name}.{attempt}", name)
            else:
                storage.delete_file(f"{name}.{attempt}")
        if n_documents:
            yield pa.RecordBatch.from_pydict({"part": [part], "n_documents": [n_documents], "n_tokens": [start]})

    ordered = documents.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    files = cut_lineage(map_in_arrow(ordered, write, "part long, n_documents long, n_tokens long"))
    # One row per file: the running total needs one small partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _fits_two_bytes(tokenizer: str) -> bool:
    return text_encoder(tokenizer, "<u2").largest_id < 1 << 16


def read_token_digests(files: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """Read token files back: ``id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before; the checksum is over the
    document's ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, start in (tuple(row.values()) for batch in batches for row in batch.to_pylist()):
            file = TokenFile(folder, part)
            for places in file.documents():
                at, lengths = places.column("start").to_numpy(), places.column("n_tokens").to_numpy()
                digests = [zlib.crc32(file.ids(a, n).astype("<u4").tobytes())
                           for a, n in zip(at.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [places.column("id"), pa.array(start + at), places.column("n_tokens"), pa.array(digests, pa.int64())],
                    names=["id", "start", "n_tokens", "ids_crc32"])

    count = max(1, files.count())
    return map_in_arrow(files.select("part", "start").repartition(count), read,
                        f"id {id_type}, start long, n_tokens long, ids_crc32 long")
