"""Token counts: how many tokens a tokenizer makes of every text, without keeping the tokens."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tenantcut.llm.segments import WordEncoder

#: Bytes of text that are encoded together, which bounds the memory of a worker.
BATCH_BYTES = 1 << 20
#: Characters from which a text is cut at the next safe place.
PIECE_CHARS = 1 << 16
#: A single space between a visible character and a letter or digit.  Neither words nor
#: combining marks reach across it, so both sides are encoded as in the whole text.
#: (U+2581 stands for a space in some vocabularies.)
_SAFE = re.compile(r"(?<=[^\s▁]) (?=[^\W_])")


def _with_tokenizers(file: str) -> Callable[[list[str]], Sequence[int]]:
    encoder = WordEncoder(file, end_id=0)
    encoder.tokenizer.no_truncation()
    encoder.tokenizer.no_padding()
    return lambda texts: np.concatenate([sizes - 1 for _, sizes in encoder.encode(texts)])  # without the end


def _with_sentencepiece(file: str) -> Callable[[list[str]], Sequence[int]]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=file)
    return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]


@lru_cache(maxsize=1)
def text_counter(file: str) -> Callable[[list[str]], Sequence[int]]:
    """Token counts of a list of texts, by the library that the file is made for; kept by the worker."""
    return _with_sentencepiece(file) if file.endswith(".model") else _with_tokenizers(file)


def pieces(text: str, drop_space: bool, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at safe places, each the first one after ``size`` characters.

    ``drop_space`` leaves out the space of the cut, for vocabularies that put
    one before every text.  A text without a safe place stays whole.
    """
    at = 0
    while len(text) - at > size and (cut := _SAFE.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.end() if drop_space else cut.start()
    yield text[at:]


def text_lengths(texts: pa.Array, file: str) -> np.ndarray:
    """Token count of every text, encoded in batches of about :data:`BATCH_BYTES`."""
    count, drop_space = text_counter(file), file.endswith(".model")
    totals = np.zeros(len(texts), dtype=np.int64)
    batch: list[str] = []
    rows: list[int] = []
    size = 0
    for row, text in enumerate(texts):
        for piece in pieces(text.as_py(), drop_space):
            batch.append(piece)
            rows.append(row)
            size += len(piece.encode())
            if size >= BATCH_BYTES:
                np.add.at(totals, rows, count(batch))
                batch, rows, size = [], [], 0
    if batch:
        np.add.at(totals, rows, count(batch))
    return totals


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (of the text in UTF-8) and ``n_tokens`` instead of its text.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library or a
    ``.model`` file of sentencepiece, whose vocabulary must split texts at white
    space.  No begin, end or added tokens count, and nothing is truncated.
    Special strings within a text are read as the library does by default.

    Null and empty texts have no bytes and no tokens.  Every row is counted on
    its own, repeated ones too, and keeps its other columns, except that
    columns named like the two new ones give way to them.
    """
    kept = [c for c in docs.columns if c not in (text_col, "n_bytes", "n_tokens")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(*kept, F.octet_length(text).cast("long").alias("n_bytes"), text.alias("n_tokens"))
    schema = StructType([*rows.schema][:-1]).add("n_tokens", LongType())

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.array(text_lengths(batch.column(len(kept) + 1), tokenizer_file))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lengths], [*kept, "n_bytes", "n_tokens"])

    return rows.mapInArrow(each, schema)
