"""Spelling variants: words one edit apart, found by sorting the rotations of all words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantcut.llm.work import folded, written

#: Marks the end of a word within its rotations; no word contains it.
END = "\0"


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts, for runs of Latin letters up to U+00FF.

    Only A-Z are put in lower case.  Words of fewer letters or occurrences are
    left out; null and empty texts have no words; rows that repeat an
    identifier all count.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"([A-Za-zÀ-ÿ]{{{min_letters},}})"))
    spelt = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return spelt.groupBy(folded(F.col("run")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _rotations(words: DataFrame) -> DataFrame:
    """Every rotation of each marked word, whole and without its last letter.

    ``rotation`` is what is left and ``skipped`` the letter left out, empty for
    a whole rotation.  Words that differ by a replaced letter share the
    rotation from which both skip it, and a word with a letter more skips it to
    share a whole rotation of the other.  In a run of equal letters any could
    be the one too many, so only the ``first`` counts for that.
    """
    word, at, size = F.col("word"), F.col("at"), F.char_length("word")
    places = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    before, letter = F.substring(word, F.lit(1), at), F.substring(word, at + 1, F.lit(1))
    whole = F.struct(F.concat(F.substring(word, at + 1, size), F.lit(END), before), F.lit(""), F.lit(True))
    rest = F.concat(F.substring(word, at + 2, size), F.lit(END), before)
    shortened = F.struct(rest, letter, (at == 0) | (letter != F.substring(word, at, F.lit(1))))
    both = F.array_compact(F.array(whole, F.when(at < size, shortened)))
    return places.select("n", F.inline(both).alias("rotation", "skipped", "first"))


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (words one inserted, deleted or replaced letter away) and ``best``, the most frequent of them.

    ``best`` is a struct of its negative count ``rank`` and ``word``; the first
    in code-point order wins a tie.  Words without neighbours are absent.

    The rotations are sorted and each group of equal ones is scanned.  A group
    has at most one row for each letter of the alphabet and a whole word, and
    gives one row for each of its members, never their pairs.
    """
    whole = F.col("skipped") == ""
    # Within a group the words sort as the letters that they skip.
    rank = F.struct((-F.col("n")).alias("rank"), "skipped")
    group = Window.partitionBy("rotation").orderBy(whole, "rank")
    group = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = _rotations(words).select("*", rank.alias("rank")).select(
        "rotation", "skipped", "first", "rank",
        F.count(F.when(~whole, 1)).over(group).alias("replaced"),
        F.first("rank").over(group).alias("leader"),
        F.nth_value("rank", 2).over(group).alias("second"),
        F.max(F.when(whole, F.col("rank"))).over(group).alias("shorter"),
        F.count(F.when(~whole & F.col("first"), 1)).over(group).alias("longer"),
        F.min(F.when(~whole & F.col("first"), F.col("rank"))).over(group).alias("longest"),
    )
    other = F.when(F.col("leader") == F.col("rank"), F.col("second")).otherwise(F.col("leader"))
    alike = F.when(F.col("replaced") > 1, other)
    has_shorter = F.col("first") & F.col("shorter").isNotNull()
    found = scanned.select(
        _word(F.col("skipped")).alias("word"),
        F.when(whole, F.col("longer")).otherwise(F.col("replaced") - 1 + has_shorter.cast("long")).alias("n_near"),
        F.when(whole, F.array("longest")).otherwise(F.array(alike, F.when(has_shorter, F.col("shorter")))).alias("candidates"),
        "rotation",
    ).where("n_near > 0")
    named = F.transform(F.array_compact("candidates"), lambda c: F.struct(c["rank"].alias("rank"), _word(c["skipped"]).alias("word")))
    best = found.select("word", "n_near", F.array_min(named).alias("best"))
    return best.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _word(letter: Column) -> Column:
    """The word that skips ``letter`` in the column ``rotation``."""
    return F.concat(F.substring_index("rotation", END, -1), letter, F.substring_index("rotation", END, 1))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow each ``word`` from ``root`` to ``root`` until no word has a further one.

    Every round doubles the steps taken, and each step leads to a word that is
    more frequent by a fixed factor, so a few rounds are enough.
    """
    forms = written(forms, "forms")
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        if moved.where("next IS NOT NULL").isEmpty():
            return forms
        forms = moved.drop("next")


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Lead every word to the usual spelling among words that differ by one letter.

    ``words`` has distinct, non-null words ``word`` and their counts ``n``.
    The ``form`` of a word is its most frequent neighbour, if that is at least
    ``ratio`` (above 1) times as frequent as the word; ties go to the first in
    code-point order.  ``root`` follows the forms to the last one, and is the
    word itself where there is none.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (neighbours, zero
    included) and ``form_n``.  A word of L letters is sorted as 2 L + 1
    rotations of that length.  An empty table gives an empty one.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, so that forms cannot lead in a circle")
    words = written(words.select("word", "n"), "words")
    usual = F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best"))
    near = words.join(neighbours(words), "word", "left").withColumn("usual", usual)
    near = written(
        near.select("word", F.col("usual.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("usual.rank")).alias("form_n")),
        "neighbours",
    )
    roots = _last_forms(near.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
