"""Fast, exact tokenisation: each distinct word of a task is encoded once."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

#: White space in a row belongs together in part, so such texts are cut with more care.
_RUN = re.compile(r"\s\s|\0")
#: Spaces, then everything up to the next space that follows a visible character.
_SEGMENT = re.compile(r" *[^ ]+(?:(?<=\s) +[^ ]+)*| +")

#: A word of common Latin letters is always one piece of its text, which the merge rules take as it is;
#: ASCII marks that end it are another piece together, unless an apostrophe is among them.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: Stand-ins that byte-level vocabularies use for bytes outside printable Latin-1, in ascending order.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_NAMES = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))

#: Distinct words that a worker remembers before it forgets those that came once.
REMEMBERED = 600_000
#: Words that are looked up together, which bounds the memory beside the remembered words.
TOGETHER = 200_000


def _single_spaced(text: str) -> bool:
    """Whether white space is only single spaces and line ends; a quick test that spares most texts the search for runs."""
    if any(pair in text for pair in ("  ", " \n", "\n ", "\n\n")):
        return False
    return text.replace("\n", "").isprintable()  # other white space and control characters are not


def segments(text: str) -> list[str]:
    """Cut a text before single spaces and around single line ends.

    Tokenizers that split at white space never join the two sides of such a
    cut, so the ids of the parts are those of the whole text.
    """
    if not _single_spaced(text) and _RUN.search(text):
        return _SEGMENT.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if text else []


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for, and lists the new ones."""

    def __init__(self, known: Iterable[str | None] = (None,)):  # None is the end of a text
        super().__init__(zip(known, count()))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class WordEncoder:
    """Ids of whole texts from a tokenizer file, with a bounded memory of words.

    ``end_id`` is appended to every text.  Suits tokenizers that split at white
    space; special tokens that contain a space are not recognised.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's own core is enough
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(tokenizer_file), end_id
        self.merge = self.tokenizer.model.tokenize
        # Whether a leading space belongs to the word and capitals count, as the vocabulary has it.
        sample = self.tokenizer.encode(" A", add_special_tokens=False).ids
        self.keeps_case = sample == [x.id for x in self.merge("\u0120A")]
        self.number, self.marks = _Numbers(), {"": []}
        self.ids, self.starts = array("i", [end_id]), array("q", [0, 1])
        self.uses = np.zeros(0, dtype=np.int64)  # of each word since the last time that some were forgotten

    def _forget(self) -> None:
        """Keep the words that came repeatedly, or none if they are too many."""
        again = self.uses > 1
        if again.sum() > REMEMBERED // 2:
            again[:] = False
        again[0] = True
        starts = np.array(self.starts)
        size = np.diff(starts)
        self.ids = array("i", np.array(self.ids)[np.repeat(again, size)].tobytes())
        self.starts = array("q", np.concatenate(([0], np.cumsum(size[again]))).astype(np.int64).tobytes())
        self.number, self.marks = _Numbers(compress(self.number, again.tolist())), {"": []}
        self.uses = np.zeros(0, dtype=np.int64)

    def _mark_ids(self, marks: str) -> list[int]:
        if marks not in self.marks:
            self.marks[marks] = self.tokenizer.encode(marks, add_special_tokens=False).ids
        return self.marks[marks]

    def _learn(self, words: list[str]) -> None:
        number, ids, starts = self.number, self.ids, self.starts
        # Where the letters of a plain word end; numbers, because many live objects would keep Python's collector busy.
        letters_end = [plain.end(1) if (plain := _PLAIN.fullmatch(word)) else 0 for word in words]
        others = [word for word, end in zip(words, letters_end, strict=True) if not end]
        whole = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        for word, end in zip(words, letters_end, strict=True):
            if not end:
                ids.extend(next(whole).ids)
                starts.append(len(ids))
                continue
            letters, marks = word[:end], word[end:]
            known = number.get(letters, len(starts)) if marks else len(starts)
            if known < len(starts) - 1:
                ids.extend(ids[starts[known] : starts[known + 1]])
            else:
                piece = letters if self.keeps_case else letters.lower().lstrip(" ")
                name = piece.replace(" ", "\u0120") if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_NAMES)
                ids.extend([x.id for x in self.merge(name)])
            if marks:
                ids.extend(self._mark_ids(marks))
            starts.append(len(ids))

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids of some texts one after another, and the number of ids of each of them."""
        words: list[str | None] = []
        ends: list[int] = []
        for text in texts:
            words += segments(text)
            words.append(None)
            ends.append(len(words))
            if len(words) >= TOGETHER:
                yield self._look_up(words, ends)
                words, ends = [], []
        if ends:
            yield self._look_up(words, ends)

    def _look_up(self, words: list[str | None], ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.number) > REMEMBERED:
            self._forget()
        numbers = np.fromiter(map(self.number.__getitem__, words), dtype=np.int64, count=len(words))
        if self.number.new:
            self._learn(self.number.new)
            self.number.new = []
        uses = np.bincount(numbers, minlength=len(self.number))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        starts = np.array(self.starts)
        first, size = starts[numbers], np.diff(starts)[numbers]
        total = np.cumsum(size)
        ids = np.array(self.ids)[np.repeat(first - total + size, size) + np.arange(total[-1])]
        return ids, np.diff(total[np.array(ends) - 1], prepend=0)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str, end_id: int) -> WordEncoder:
    """The encoder of this worker process, which keeps its words from one task to the next."""
    return WordEncoder(tokenizer_file, end_id)


#: What encoding adds to a row: the ids, the number of the task, and the ids that the task gave before the row.
ADDED = {"tokens": ArrayType(IntegerType()), "part": IntegerType(), "part_start": LongType()}


def encoded(batches: Iterator[pa.RecordBatch], text_col: str, tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Inside a task: the rows with the columns of :data:`ADDED` instead of the text."""
    encoder, part, given = word_encoder(tokenizer_file, end_id), TaskContext.get().partitionId(), 0
    for batch in batches:
        others, done = [c for c in batch.schema.names if c != text_col], 0
        for ids, sizes in encoder.encode(text.as_py() for text in batch.column(text_col)):
            rows, starts = batch.slice(done, len(sizes)), np.concatenate(([0], np.cumsum(sizes)))
            done += len(sizes)
            lists = pa.ListArray.from_arrays(starts.astype(np.int32), ids)
            where = pa.array(np.full(len(sizes), part, dtype=np.int32)), pa.array(given + starts[:-1])
            given += len(ids)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), lists, *where], [*others, *ADDED])


def token_ids(docs: DataFrame, text_col: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """``docs`` with the columns of :data:`ADDED` instead of its text.

    Null text gives the end id alone.  Rows keep their order and partition.
    """
    others = [c for c in docs.columns if c != text_col and c not in ADDED]
    schema = StructType([*docs.select(*others).schema, *(StructField(*x) for x in ADDED.items())])
    rows = docs.select(*others, F.coalesce(F.col(text_col), F.lit("")).alias(text_col))
    return rows.mapInArrow(lambda batches: encoded(batches, text_col, tokenizer_file, end_id), schema)


def crc32_of(lists: pa.ListArray) -> pa.Array:
    """CRC-32 of each list of ids, as little-endian 32-bit integers."""
    values, ends = lists.values.to_numpy(zero_copy_only=False).astype("<i4"), lists.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())


def with_crc32(rows: DataFrame) -> DataFrame:
    """``rows`` with the CRC-32 of each ``tokens`` list, as little-endian 32-bit integers, instead of the list."""
    others = [c for c in rows.columns if c not in ("tokens", "ids_crc32")]
    schema = StructType([*rows.select(*others).schema, StructField("ids_crc32", LongType())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*(batch.column(c) for c in others), crc32_of(batch.column("tokens"))]
            yield pa.RecordBatch.from_arrays(columns, [*others, "ids_crc32"])

    return rows.select(*others, "tokens").mapInArrow(each, schema)
