"""SentencePiece encoding through a table of distinct words, and decoding.

SentencePiece turns spaces into markers and puts one more before the text. Where no piece
of a vocabulary runs from a word into the marker after it, the ids of a text are those of
its marked words in order. Each Python worker therefore keeps a table of the distinct words
it has met, has the library segment each of them once, and joins their ids by
position. Texts of other models, and of those that rewrite texts first, are encoded whole.

A null text is empty and has no ids. Rows with equal or missing ids stay separate.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from memberlink.llm.tables import map_in_arrow

MARKER = "▁"
#: Words of up to 64 characters that a worker's table holds at most; bounds its memory to some 100 MB.
REMEMBERED_WORDS = 500_000

# A word with all the spaces before it; the first space is the marker that the library adds itself.
_MARKED_WORDS = re.compile(" +[^ ]*")


class WordTable(dict):
    """The id bytes of each distinct marked word met so far."""

    def __init__(self, path: str):
        super().__init__()
        self.library = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.library.serialized_model_proto())
        rules = model.normalizer_spec
        crosses = any(re.search(f"[^{MARKER}]{MARKER}", piece.piece) for piece in model.pieces)
        self.is_by_word = not (crosses or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                               or model.trainer_spec.treat_whitespace_as_suffix) and rules.add_dummy_prefix and rules.escape_whitespaces
        # A space at the very end is a marker of its own, which no text gives by itself.
        self[" "] = self._bytes(self.library.encode("a ")[len(self.library.encode("a")):])

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return array("i", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._bytes(self.library.encode(word[1:]))
        # Common words come early, so the first ones met are the ones to keep.
        if len(self) < REMEMBERED_WORDS and len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as 32-bit integers."""
        if not text:
            return b""
        if not self.is_by_word:
            return self._bytes(self.library.encode(text))
        return b"".join(map(self.__getitem__, _MARKED_WORDS.findall(" " + text.replace(MARKER, " "))))


@functools.lru_cache(maxsize=1)
def word_table(path: str) -> WordTable:
    """The worker's table for a model file, kept from task to task."""
    return WordTable(path)


def encode_texts(documents: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id and the ``ids`` of its whole text, without begin or end ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(model)
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                encoded = [table.encode(text.as_py()) for text in part.column(1)]
                ends = np.cumsum([0, *map(len, encoded)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=[id_column, "ids"])

    rows = documents.select(id_column, text_column)
    return map_in_arrow(rows, encode, rows.select(id_column).schema.add("ids", T.ArrayType(T.IntegerType())))


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """The rows of :func:`encode_texts` with the ``text`` that the library decodes from their ids; null ids give an empty one."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = word_table(model).library
        for batch in batches:
            texts = [library.decode(ids.values.to_numpy().tolist()) if ids.is_valid and len(ids) else "" for ids in batch.column("ids")]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return map_in_arrow(encoded, decode, T.StructType([*encoded.schema, T.StructField("text", T.StringType())]))
