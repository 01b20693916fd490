"""Document fingerprints: SimHash of weighted terms, and a search within a Hamming radius."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantcut.llm.work import folded

#: Bits of a fingerprint, kept as two 64-bit words.
BITS = 128
#: Letters from which a word counts as a content word, which weighs more.
CONTENT_LETTERS = 4


def fingerprint_texts(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """``keys`` and ``fingerprint`` (32 hex digits) of every text; ``keys`` must tell the rows apart.

    Terms are pairs of neighbouring words, with A-Z in lower case; the last
    word also counts alone.  A pair weighs one, and one more for each content
    word in it.  Every term hash votes with its weight on each bit.  The votes
    are summed by aggregation before the shuffle, so a text of any length moves
    as one row of counts.  Null and empty texts have fingerprint zero.
    """
    words = F.split(folded(F.col(text_col)), r"[ \t\n\x0B\f\r]+")
    following = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    pairs = texts.select(*keys, F.inline(F.arrays_zip(words.alias("a"), following.alias("b"))).alias("a", "b"))
    weight = F.when(F.col("a") == "", 0).otherwise(
        1 + (F.char_length("a") >= CONTENT_LETTERS).cast("int") + F.coalesce((F.char_length("b") >= CONTENT_LETTERS).cast("int"), F.lit(0))
    )
    terms = pairs.select(*keys, weight.cast("long").alias("w"), F.xxhash64("a", "b").alias("h0"), F.xxhash64("b", F.lit(1), "a").alias("h1"))
    # Bits i and i + 32 of a hash share one sum: their counts lie in its lower and upper half.
    both = F.lit(0x0000000100000001)
    sums = {f"s{h}_{i}": F.sum(F.shiftrightunsigned(f"h{h}", i).bitwiseAND(both) * F.col("w")) for h in (0, 1) for i in range(32)}
    votes = terms.groupBy(*keys).agg(F.sum("w").alias("total"), *[s.alias(name) for name, s in sums.items()])

    def half(h: int, upper: bool) -> Column:
        bits = F.lit(0).cast("long")
        for i in range(32):
            held = F.col(f"s{h}_{i}")
            count = F.shiftrightunsigned(held, 32) if upper else held.bitwiseAND(F.lit(0xFFFFFFFF))
            bits = bits.bitwiseOR(F.when(count * 2 > F.col("total"), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
        return F.lower(F.lpad(F.hex(bits), 8, "0"))

    return votes.select(*keys, F.concat(half(0, True), half(0, False), half(1, True), half(1, False)).alias("fingerprint"))


def _words64(fingerprint: Column) -> list[Column]:
    """The fingerprint as four 32-bit numbers."""
    return [F.conv(F.substring(fingerprint, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(BITS // 32)]


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits of two fingerprints."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_words64(a), _words64(b), strict=True)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of common terms that two fingerprints suggest: 1 for equal ones, 0 where half of the bits differ."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(3.141592653589793 / BITS)))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All ``prints`` within ``radius`` bits of each query fingerprint.

    Both tables have a column ``fingerprint``.  The bits are cut into one block
    more than ``radius``, so two fingerprints within it agree in a whole block.
    There is one table for each block that comes first; equal first blocks are
    compared in full.  Returns the distinct pairs ``fingerprint``, ``found`` and
    their ``distance``.
    """
    if not 1 <= radius <= 4:
        raise ValueError("radius must be 1 to 4: blocks get too short to tell fingerprints apart beyond it")
    digits = BITS // 4
    cuts = [digits * i // (radius + 1) for i in range(radius + 2)]

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        blocks = [F.conv(F.substring("fingerprint", a + 1, b - a), 16, 10).cast("long") for a, b in zip(cuts, cuts[1:], strict=False)]
        return rows.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.posexplode(F.array(*blocks)).alias("block", "key"))

    pairs = keyed(queries, "fingerprint").join(keyed(prints, "found"), ["block", "key"]).select("fingerprint", "found")
    apart = distance(F.col("fingerprint"), F.col("found"))
    return pairs.where(apart <= radius).distinct().withColumn("distance", apart)


def count_near(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """How many rows of ``prints`` lie within ``radius`` bits of each query fingerprint, and the nearest other one.

    Returns ``fingerprint``, ``n_near`` (equal ones included) and ``nearest``
    (``distance`` and ``found``; null if all near ones are equal).  Pairs are
    counted as they are found, so a large family of near copies is never
    gathered in one row.
    """
    sizes = prints.groupBy(F.col("fingerprint").alias("found")).agg(F.count(F.lit(1)).alias("n"))
    pairs = within_radius(queries, prints, radius).join(sizes, "found")
    other = F.when(F.col("distance") > 0, F.struct("distance", "found"))
    return pairs.groupBy("fingerprint").agg(F.sum("n").alias("n_near"), F.min(other).alias("nearest"))
