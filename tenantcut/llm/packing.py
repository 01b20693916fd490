"""Best-fit packing of tokenised documents into sequences of fixed length."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantcut.llm.segments import crc32_of, encoded
from tenantcut.llm.work import small, written


class LengthSums:
    """How many pieces of each length are left, and an index of the sums that pairs of them give."""

    def __init__(self, counts: np.ndarray):
        self.counts = np.zeros(len(counts), dtype=np.int64)
        self.pairs = np.zeros(2 * len(counts), dtype=np.int64)  # by sum: pairs of lengths that are left
        for length in np.flatnonzero(counts).tolist():
            self.change(length, int(counts[length]))

    def change(self, length: int, by: int) -> None:
        """Add or take pieces of one length."""
        had, has = self.counts[length], self.counts[length] + by
        self.counts[length] = 0
        if (had > 0) != (has > 0):
            self.pairs[np.flatnonzero(self.counts) + length] += 1 if has > 0 else -1
        self.pairs[2 * length] += int(has > 1) - int(had > 1)
        self.counts[length] = has

    def _pair(self, total: int) -> tuple[int, ...] | None:
        if not self.pairs[total]:
            return None
        a = np.arange((total + 1) // 2, total)
        fits = (self.counts[a] > (2 * a == total)) & (self.counts[total - a] > 0)
        longer = int(a[np.argmax(fits)])
        return longer, total - longer

    def _triple(self, total: int) -> tuple[int, ...] | None:
        a = np.arange((total + 2) // 3, total - 1)
        a = a[self.counts[a] > 0]
        third = total - 2 * a  # what completes a pair that uses the same length again
        again = (third > 0) & (self.counts[third] > 0) & (self.counts[a] == 1 + (third == a))
        fits = self.pairs[total - a] > again
        if not fits.any():
            return None
        first = int(a[np.argmax(fits)])
        self.change(first, -1)
        others = self._pair(total - first)
        self.change(first, 1)
        return (first, *others)

    def exactly(self, total: int, most: int) -> tuple[int, ...] | None:
        """Up to ``most`` (one to three) lengths that are left and sum to ``total``.

        Of several pairs or triples it takes an even one, because very short
        pieces are worth more later, when few lengths are left.
        """
        if self.counts[total]:
            return (total,)
        return (self._pair(total) if most > 1 else None) or (self._triple(total) if most > 2 else None)


def best_plan(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """The plan with the fewest sequences of those with exact complements of up to one, two and three lengths."""
    return min((plan_patterns(counts, capacity, most) for most in (3, 2, 1)), key=lambda plan: sum(n for _, n in plan))


def plan_patterns(counts: np.ndarray, capacity: int, most: int = 3) -> list[tuple[tuple[int, ...], int]]:
    """Decide which lengths share a sequence: ``(lengths, number of such sequences)``.

    ``counts[n]`` is the number of pieces of length n.  From the longest length
    down, the gap beside it is filled exactly by up to ``most`` other
    lengths as long as they are available.  What has no exact complement is
    placed best-fit.  Work and result depend on the capacity, not on the
    number of pieces, because equal sequences are planned together.
    """
    patterns, residual = [((capacity,), int(counts[capacity]))], np.zeros(capacity + 1, dtype=np.int64)
    left_over = LengthSums(np.r_[counts[:capacity], 0])
    for length in range(capacity - 1, 0, -1):
        while left := int(left_over.counts[length]):
            left_over.change(length, -1)
            rest = left_over.exactly(capacity - length, most)
            left_over.change(length, 1)
            if rest is None:
                residual[length] = left
                left_over.change(length, -left)
                break
            uses = Counter((length, *rest))
            times = min(int(left_over.counts[k]) // n for k, n in uses.items())
            for k, n in uses.items():
                left_over.change(k, -n * times)
            patterns.append(((length, *rest), times))

    open_by_gap: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    gaps: list[int] = []  # those with open sequences, ascending
    for length in range(capacity - 1, 0, -1):
        left = int(residual[length])
        while left:
            best = bisect_left(gaps, length)
            if best == len(gaps):
                held, free = (), left
                gap = capacity
            else:
                gap = gaps[best]
                held, free = open_by_gap[gap].popitem()
            times = min(left, free)
            if held and free > times:
                open_by_gap[gap][held] = free - times
            elif held and not open_by_gap[gap]:
                del gaps[best]
            if not held:  # as many as fit go together, as best fit would place them
                each = min(capacity // length, left)
                times = left // each
                held, left = (length,) * (each - 1), left - times * (each - 1)
                gap -= length * (each - 1)
            now = open_by_gap[gap - length]
            if not now:
                insort(gaps, gap - length)
            now[(*held, length)] = now.get((*held, length), 0) + times
            left -= times
    patterns += [x for group in open_by_gap.values() for x in group.items()]
    return [x for x in patterns if x[1]]


def _unevenness(stride: int, total: int) -> float:
    """How badly multiples of ``stride`` fill 0..total-1: the largest quotient of Euclid's algorithm, or infinity."""
    quotients = []
    while stride:
        quotients.append(total // stride)
        total, stride = stride, total % stride
    return max(quotients) if total == 1 else math.inf


def spread(numbers: np.ndarray, total: int) -> np.ndarray:
    """A permutation of 0..total-1 that deals out every run of neighbouring numbers evenly.

    Exact below 2^41 numbers.
    """
    near = round(total * 0.6180339887498949)  # the golden section is the most even one
    stride = min(range(max(1, near - 50), near + 51), key=lambda n: _unevenness(n, total))
    high, low = divmod(stride, 1 << 20)
    return (numbers * high % total * (1 << 20) + numbers * low) % total


def _runs(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """By length: rank from which a run of pieces begins, the sequence of its first piece, the offset there."""
    runs, used, sequence = defaultdict(list), Counter(), 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            runs[length].append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return {length: np.array(x, dtype=np.int64) for length, x in runs.items()}


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Encode every text and cut those longer than ``capacity`` ids; only a first piece may be shorter.

    Returns ``doc_id``, ``row_id`` (a number of its own for every row of
    ``docs``), ``piece``, ``start``, ``length``, ``tokens``, ``part`` and
    ``rank`` (earlier pieces of the same length in the same part).
    """
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    schema = "doc_id long, row_id long, piece int, start long, length int, tokens array<int>, part int, rank long"

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(capacity + 1, dtype=np.int64), TaskContext.get().partitionId() << 33
        for batch in encoded(batches, "text", tokenizer_file, end_id):
            lists = batch.column("tokens")
            ends = lists.offsets.to_numpy().astype(np.int64)
            size = np.diff(ends)
            pieces = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = size - (pieces - 1) * capacity
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[row], capacity)
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=capacity + 1)
            rank = np.empty(len(row), dtype=np.int64)
            rank[order] = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(seen, counts)
            seen += counts
            cuts = pa.ListArray.from_arrays(np.r_[ends[0], ends[0] + np.cumsum(length)].astype(np.int32), lists.values)
            columns = [
                batch.column("doc_id").take(pa.array(row)), pa.array(rows + row), pa.array(piece.astype(np.int32)), pa.array(start),
                pa.array(length.astype(np.int32)), cuts, batch.column("part").take(pa.array(row)), pa.array(rank),
            ]
            rows += len(size)
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_id", "piece", "start", "length", "tokens", "part", "rank"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text).mapInArrow(each, schema)


def pack(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text",
    with_tokens: bool = True,
) -> DataFrame:
    """Pack whole documents into as few sequences of at most ``capacity`` ids as exact complements allow.

    Returns one row per piece: ``doc_id``, ``row_id`` (tells rows apart that
    repeat an identifier), ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``sequence_id``, ``offset`` (its place in the
    sequence, without gaps) and ``tokens``, or without them ``ids_crc32``,
    their checksum.  Null and empty texts are a piece of the end id alone;
    rows that repeat an identifier are packed each on its own.

    Sequences are numbered from 0 in an order that is ready for training: long
    and short documents, and rows from all over ``docs``, alternate throughout.

    Only the number of pieces of each length, at most ``capacity`` numbers, is
    planned centrally.  Pieces find their place by their rank among those of
    the same length, which the encoding tasks count, so no length is gathered
    in one task.
    """
    pieces = written(cut_pieces(docs, tokenizer_file, end_id, capacity, id_col, text_col), "pieces")
    by_part = written(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = best_plan(counts, capacity)
    runs, sequences = _runs(plan), sum(times for _, times in plan)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    kept = ["doc_id", "row_id", "piece", "start", "length"]
    last, kind = ("tokens", "array<int>") if with_tokens else ("ids_crc32", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for n in np.unique(length):
                at, found = length == n, runs[int(n)]
                run = found[np.searchsorted(found[:, 0], rank[at], side="right") - 1]
                sequence[at], offset[at] = run[:, 1] + rank[at] - run[:, 0], run[:, 2]
            ids = batch.column("tokens") if with_tokens else crc32_of(batch.column("tokens"))
            columns = [*(batch.column(c) for c in kept), pa.array(spread(sequence, sequences)), pa.array(offset), ids]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "sequence_id", "offset", last])

    ranked = pieces.join(small(written(offsets, "offsets")), ["part", "length"])
    ranked = ranked.select(*kept, "tokens", (F.col("rank") + F.col("earlier")).alias("rank"))
    schema = f"doc_id long, row_id long, piece int, start long, length int, sequence_id long, offset long, {last} {kind}"
    return ranked.mapInArrow(place, schema)
