"""Language-model scores of texts from a log-frequency Bloom filter of n-gram counts."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantcut.llm.work import written

#: Tokens that are handled together, when counting and when scoring.
COUNT_TOKENS, SCORE_TOKENS = 1 << 22, 1 << 18
#: Most frequent tokens whose exact counts every task holds, at most.
FREQUENT = 1 << 19
#: Largest filter that is broadcast, in bits.  A larger one stays in its parts, and n-grams are sent there.
MAX_BITS = 1 << 30
#: Bits for each entry and probes for each.
ENTRY_BITS, PROBES = 9, 5
#: Least number of parts of a filter, and bits of a part from which there are more.
PARTS, PART_BITS = 64, 1 << 22
#: Share of the probability that comes from pairs of words.
PAIR_WEIGHT = 0.2

#: Stands for both ends of a text.
END = np.uint64(xxhash.xxh64_intdigest(b""))
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: About how often an n-gram occurs, by its highest level.
_COUNT_OF = np.array([0.0, 1.0, *(1.4 * 2.0 ** np.arange(1, 64))])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _tokens(text: bytes) -> np.ndarray:
    words = text.lower().split()  # for bytes: A-Z and ASCII white space only
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in (*words, b"")), dtype=np.uint64, count=len(words) + 1)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it; an end stands before the first token of every text."""
    before = np.concatenate(([END], tokens[:-1]))
    return _mixed(before * _MIX + tokens)


@dataclass
class CountFilter:
    """A Bloom filter that holds each n-gram once for every level of its count; a level doubles the count."""

    bits: np.ndarray  # a row of bytes for each part

    @staticmethod
    def part(keys: np.ndarray, n_parts: int) -> np.ndarray:
        return (keys >> np.uint64(32)) % np.uint64(n_parts)

    @staticmethod
    def places(keys: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
        h = _mixed(keys + np.uint64(level * int(_MIX) % (1 << 64)))
        return ((h >> np.uint64(32)) + np.uint64(probe) * ((h & np.uint64(0xFFFFFFFF)) | np.uint64(1))) % np.uint64(size)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Highest level of each n-gram, 0 without any: levels are probed from the lowest until one is missing."""
        found, left = np.zeros(len(keys), dtype=np.uint8), np.arange(len(keys))
        for level in range(1, len(_COUNT_OF)):
            for probe in range(PROBES):
                at = self.places(keys[left], level, probe, self.bits.shape[1] * 8)
                held = self.bits[self.part(keys[left], len(self.bits)), at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)
                left = left[(held & 1) > 0]
            if not len(left):
                break
            found[left] = level
        return found


def _each_chunk(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Token hashes of some texts at a time, with the number of the first one."""
    held, n, first = [], 0, 0
    for i, text in enumerate(batch.column("text")):
        held.append(_tokens(text.as_py()))
        n += len(held[-1])
        if n >= size or i == batch.num_rows - 1:
            yield first, held
            held, n, first = [], 0, i + 1


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``pair`` (whether of two tokens), ``gram`` (64-bit key) and ``n`` of all n-grams of ``text``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, tokens in _each_chunk(batch, SCORE_TOKENS):
                held.append(np.concatenate(tokens))
                if sum(map(len, held)) >= COUNT_TOKENS:
                    yield from counted(np.concatenate(held))
                    held = []
        if held:
            yield from counted(np.concatenate(held))

    def counted(tokens: np.ndarray) -> Iterator[pa.RecordBatch]:
        for pair in (False, True):
            keys, n = np.unique(_pairs(tokens) if pair else tokens, return_counts=True)
            for i in range(0, len(keys), SCORE_TOKENS):
                part = keys[i : i + SCORE_TOKENS].view(np.int64), n[i : i + SCORE_TOKENS].astype(np.int32)
                kind = np.full(len(part[0]), pair)
                yield pa.RecordBatch.from_arrays([pa.array(kind), *map(pa.array, part)], ["pair", "gram", "n"])

    return texts.mapInArrow(each, "pair boolean, gram long, n int").groupBy("pair", "gram").agg(F.sum("n").alias("n"))


def build_filter(counts: DataFrame) -> tuple[DataFrame, int, int]:
    """Put all counts into a filter that is as large as they need; each part is built by one task.

    Returns the written parts (``part`` and ``bits``; parts without any n-gram
    have no row), their number and the bytes of each.
    """
    level = (1 + F.floor(F.log2(F.col("n") + 0.5))).cast("int")
    rows = counts.select("gram", level.alias("level"))
    n_bits = max(1 << 12, rows.agg(F.coalesce(F.sum("level"), F.lit(0))).first()[0] * ENTRY_BITS)
    n_parts = max(PARTS, -(-n_bits // PART_BITS))
    size = n_bits // n_parts // 8 + 1
    part = F.pmod(F.shiftrightunsigned("gram", 32), F.lit(n_parts)).cast("int")

    def fill(table: pa.Table) -> pa.Table:
        keys, levels = table.column("gram").to_numpy().view(np.uint64), table.column("level").to_numpy()
        bits = np.zeros(size * 8, dtype=bool)
        for at in range(1, int(levels.max()) + 1):
            there = keys[levels >= at]
            for probe in range(PROBES):
                bits[CountFilter.places(there, at, probe, size * 8)] = True
        packed = np.packbits(bits, bitorder="little").tobytes()
        return pa.table({"part": pa.array([table.column("part")[0].as_py()], pa.int32()), "bits": pa.array([packed], pa.binary())})

    filled = rows.select("gram", "level", part.alias("part")).groupBy("part").applyInArrow(fill, "part int, bits binary")
    return written(filled, "filter"), n_parts, size


def _whole_filter(parts: DataFrame, n_parts: int, size: int) -> CountFilter:
    bits = np.zeros((n_parts, size), dtype=np.uint8)
    for r in parts.toLocalIterator():
        bits[r["part"]] = np.frombuffer(r["bits"], dtype=np.uint8)
    return CountFilter(bits)


def _sent_to_parts(asked: DataFrame, parts: DataFrame) -> DataFrame:
    """``chunk``, ``keys`` and their ``levels`` for rows of ``chunk``, ``part`` and ``keys``.

    Every part of the filter comes before the keys that are sent to it, so a
    task holds one part at a time and any number of keys can follow.
    """

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, filter_ = None, None
        for batch in batches:
            part = batch.column("part").to_numpy()
            borders = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)] if len(part) else []
            for a, b in itertools.pairwise(borders):
                if part[a] != held:
                    held, filter_ = part[a], None
                bits = batch.column("bits")[a].as_py()
                if bits is not None:
                    filter_, a = CountFilter(np.frombuffer(bits, dtype=np.uint8)[None]), a + 1
                sent = batch.column("keys").slice(a, b - a).to_pylist()
                keys = np.frombuffer(b"".join(sent), dtype=np.uint64)
                levels = np.zeros(len(keys), dtype=np.uint8) if filter_ is None else filter_.levels(keys)
                ends = np.cumsum([0, *(len(x) // 8 for x in sent)])
                found = [levels[i:j].tobytes() for i, j in itertools.pairwise(ends)]
                columns = [batch.column("chunk").slice(a, b - a), pa.array(sent, pa.binary()), pa.array(found, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "keys", "levels"])

    rows = parts.withColumn("chunk", F.lit(-1).cast("long")).unionByName(asked, allowMissingColumns=True)
    return rows.repartition("part").sortWithinPartitions("part", "chunk").mapInArrow(probe, "chunk long, keys binary, levels binary")


def _frequent(tokens: DataFrame) -> tuple[int, DataFrame]:
    """A count that at most :data:`FREQUENT` tokens reach, and those tokens."""
    eighths = tokens.groupBy(F.floor(F.log2("n") * 8).alias("bin")).count().orderBy(F.desc("bin")).collect()
    total, least = 0, None
    for r in eighths:
        total += r["count"]
        if total > FREQUENT:
            break
        least = r["bin"]
    limit = 1 << 62 if least is None else int(np.ceil(2 ** (least / 8) - 1e-9))
    return limit, tokens.where(F.col("n") >= limit)


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``learn_from`` holds.

    Tokens are the words, with A-Z in lower case, and one end.  All n-grams of
    one and two tokens are counted over the whole corpus; the counts go into a
    log-frequency Bloom filter that grows with them, and a text is scored by
    probing it.  Every task holds the filter up to :data:`MAX_BITS`; a larger
    one stays in parts, to which the n-grams of the texts are sent.  The probability of a token mixes its share after the token
    before it with its smoothed share overall.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    that occur in the training texts), ``train_tokens``, ``base_score`` (from
    exact single-token counts with one added to each) and ``score``.  A null
    text is an end alone.  Without training texts every token is unknown.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    counts = written(count_ngrams(docs.where(learn_from).select(text)), "ngrams")
    tokens = counts.where("NOT pair").select(F.col("gram").alias("token"), "n")
    n, v = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    limit, frequent = _frequent(tokens)
    top = frequent.toPandas()
    keys = top.token.to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    most = docs.sparkSession.sparkContext.broadcast((keys[order], top.n.to_numpy(dtype=np.int64)[order]))
    every = float(n + v + 1)

    def exact_counts(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the frequent tokens, 0 for others, and which ones are frequent."""
        frequent_keys, frequent_counts = most.value
        count, exact = np.zeros(len(tokens)), np.zeros(len(tokens), dtype=bool)
        if len(frequent_keys):
            at = np.minimum(np.searchsorted(frequent_keys, tokens), len(frequent_keys) - 1)
            exact = frequent_keys[at] == tokens
            count[exact] = frequent_counts[at[exact]]
        return count, exact

    def score(number: int, ids: pa.Array, tokens: np.ndarray, sizes: np.ndarray, levels: Callable) -> pa.RecordBatch:
        starts = np.cumsum(sizes) - sizes
        count, exact = exact_counts(tokens)
        base = np.add.reduceat(np.where(exact, np.log10(count + 1), 0.0), starts)
        known = np.add.reduceat(exact.astype(np.int64), starts)
        count[~exact] = _COUNT_OF[levels(tokens[~exact])]
        before = np.concatenate(([0.0], count[:-1]))
        before[starts] = count[starts + sizes - 1]  # an end stands before every text
        pairs = np.minimum(_COUNT_OF[levels(_pairs(tokens))], np.minimum(before, count))
        alone = (count + 1) / every
        after = np.divide(pairs, before, out=np.zeros_like(pairs), where=before > 0)
        total = np.add.reduceat(np.log10(PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * alone), starts)
        rare = tokens[~exact].view(np.int64)
        ends = np.concatenate(([0], np.cumsum(sizes - known))).astype(np.int32)
        columns = [
            pa.array(number + np.arange(len(sizes))), ids, pa.array(sizes),
            pa.array(known), pa.array(base), pa.array(total), pa.ListArray.from_arrays(ends, pa.array(rare)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "known", "base", "score", "rare"])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, texts in _each_chunk(batch, SCORE_TOKENS):
                ids = batch.column("doc_id").slice(first, len(texts))
                yield number, ids, np.concatenate(texts), np.array([len(x) for x in texts])
                number += len(texts)

    named = docs.select(F.col(id_col).alias("doc_id"), text)
    kind = named.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_tokens long, known long, base double, score double, rare array<long>"
    parts, n_parts, size = build_filter(counts)

    if n_parts * size * 8 <= MAX_BITS:
        model = docs.sparkSession.sparkContext.broadcast(_whole_filter(parts, n_parts, size))

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                yield score(*chunk, model.value.levels)

        scored = written(named.mapInArrow(each, schema), "scored")
    else:

        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for number, ids, tokens, sizes in chunks(batches):
                columns = [
                    pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    pa.array([tokens.tobytes()], pa.binary()), pa.array([sizes.astype(np.int64).tobytes()], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "ids", "tokens", "sizes"])

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, held in zip(batch.column("chunk").to_pylist(), batch.column("tokens"), strict=True):
                    tokens = np.frombuffer(held.as_py(), dtype=np.uint64)
                    keys = np.unique(np.concatenate((tokens[~exact_counts(tokens)[1]], _pairs(tokens))))
                    part = CountFilter.part(keys, n_parts).astype(np.int32)
                    order = np.argsort(part, kind="stable")
                    there, starts = np.unique(part[order], return_index=True)
                    sent = [x.tobytes() for x in np.split(keys[order], starts[1:])]
                    columns = [pa.array(np.full(len(there), number)), pa.array(there), pa.array(sent, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["chunk", "part", "keys"])

        def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, number in enumerate(batch.column("chunk").to_pylist()):
                    answers = batch.column("answers")[i].values
                    keys = np.frombuffer(b"".join(answers.field("keys").to_pylist()), dtype=np.uint64)
                    found = np.frombuffer(b"".join(answers.field("levels").to_pylist()), dtype=np.uint8)
                    order = np.argsort(keys)
                    keys, found = keys[order], found[order]
                    tokens = np.frombuffer(batch.column("tokens")[i].as_py(), dtype=np.uint64)
                    sizes = np.frombuffer(batch.column("sizes")[i].as_py(), dtype=np.int64)
                    yield score(number, batch.column("ids")[i].values, tokens, sizes, lambda x, k=keys, f=found: f[np.searchsorted(k, x)])

        texts = written(named.mapInArrow(hashed, f"chunk long, ids array<{kind}>, tokens binary, sizes binary"), "hashed")
        asked = texts.select("chunk", "tokens").mapInArrow(ask, "chunk long, part int, keys binary")
        answers = _sent_to_parts(asked, parts).groupBy("chunk").agg(F.collect_list(F.struct("keys", "levels")).alias("answers"))
        scored = written(texts.join(answers, "chunk").mapInArrow(answered, schema), "scored")

    # Only tokens below the limit, a small part of the text, have to meet their exact counts by shuffle.
    others = scored.select("row", F.explode("rare").alias("token")).join(tokens.where(F.col("n") < limit), "token")
    sums = others.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count(F.lit(1)).alias("more_known"))
    return scored.join(sums, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(n)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(np.log10(every)))).alias("base_score"),
        "score",
    )
