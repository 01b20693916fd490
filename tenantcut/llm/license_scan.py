"""Licence notices in texts: exact phrases, and an exact set-similarity join with notice templates."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantcut.llm.work import folded

#: Phrases that mark a licence wherever their words stand together, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Usual wordings of licence notices, and their labels.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "licensed under the gnu affero general public license": "agpl",
    "released under the mit license": "mit",
    "released under the bsd license": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
}
#: What names each licence.  Where a template has one of these names, a block must have one, too, word for word.
NAMES = {
    "apache-2.0": ("apache",),
    "cc-by-4.0": ("cc by 4", "cc by version 4", "cc by v4", "attribution 4", "attribution version 4"),
    "cc-by-sa-4.0": ("cc by sa 4", "cc by sa version 4", "cc by sa v4"),
    "cc-by-nc-4.0": ("cc by nc 4", "cc by nc version 4", "cc by nc v4"),
    "gpl-3.0": tuple(f"{a} general public license {b}" for a in ("gnu", "the") for b in ("version 3", "v3", "v 3", "3")),
    "gpl": ("gnu general public license", "the general public license"),
    "lgpl": ("lesser general public license",),
    "agpl": ("affero general public license",),
    "mit": ("mit",),
    "bsd": ("bsd",),
    "mpl-2.0": ("mozilla",),
}
#: Share of a template's words that a text block must contain.
CONTAINMENT = 0.8

#: Everything in ASCII but digits and lower-case letters separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _spaced(text: Column) -> Column:
    """The lower-cased words of a text, each with a space on both sides."""
    words = F.trim(F.regexp_replace(folded(text), _SEPARATORS, " "))
    return F.when(words == "", "").otherwise(F.concat(F.lit(" "), F.replace(words, F.lit(" "), F.lit("  ")), F.lit(" ")))


def _n_words(spaced: Column) -> Column:
    return ((F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" ")))) / 2).cast("long")


def _phrase_places(spaced: Column, n_words: Column, phrase: str) -> tuple[Column, Column, Column]:
    """Number of places of a phrase, and the first and last word at which it starts."""
    first, *rest = phrase.split()
    sought = "".join(f" {w} " for w in (first, *rest))
    ahead = f" {first} (?={''.join(f' {w} ' for w in rest)})"
    there = F.contains(spaced, F.lit(sought))
    after = _n_words(F.substring_index(spaced, sought, -1))
    return (
        F.when(there, F.regexp_count(spaced, F.lit(ahead)).cast("long")).otherwise(F.lit(0).cast("long")),
        F.when(there, _n_words(F.substring_index(spaced, sought, 1))),
        F.when(there, n_words - after - len(rest) - 1),
    )


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    containment: float = CONTAINMENT,
    names: Mapping[str, tuple[str, ...]] = NAMES,
) -> DataFrame:
    """Find licence phrases and text blocks that contain most words of a notice template and the licence's name.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in
    lower case.  A block is as wide as the template on either side of one of
    its words.  The join is exact and looks only where it must: a block with
    enough words of a template has at least one of the template's rarest words
    (prefix filter), rarity is counted over all texts, blocks that are too
    short or hold too few words after the match are left out (length and
    positional filters), and the others are compared in full.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places
    of phrases), ``first_word`` and ``last_word`` (where the first and last of
    them start, from 0), ``base_labels`` and ``labels`` (of phrases; of phrases
    and templates; distinct, sorted, joined by commas) and ``score``, the
    largest share of a phrase or template that was found.  Null text is empty
    and has no label.  Rows that repeat an identifier are told apart by text.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_code"), _spaced(F.col(text_col)).alias("spaced"))
    rows = named.withColumn("n_words", _n_words(F.col("spaced")))

    found = [(*_phrase_places(F.col("spaced"), F.col("n_words"), p), label) for p, label in phrases.items()]
    labels = F.array_compact(F.array(*[F.when(n > 0, F.lit(label)) for n, _, _, label in found]))
    base = rows.select(
        "doc_id", "text_code", "n_words",
        sum((n for n, *_ in found[1:]), found[0][0]).alias("n_base"),
        F.array_min(F.array(*[first for _, first, _, _ in found])).alias("first_word"),
        F.array_max(F.array(*[last for _, _, last, _ in found])).alias("last_word"),
        F.array_sort(F.array_distinct(labels)).alias("base"),
    )

    near = _template_matches(rows, templates, containment, names)
    matches = near.groupBy("doc_id", "text_code").agg(F.collect_set("label").alias("near"), F.max("share").alias("share"))
    keys = base["doc_id"].eqNullSafe(matches["doc_id"]) & base["text_code"].eqNullSafe(matches["text_code"])
    every = F.array_sort(F.array_union("base", F.coalesce("near", F.array().cast("array<string>"))))
    return base.join(matches, keys, "left").select(
        base["doc_id"], "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def _template_matches(
    rows: DataFrame, templates: Mapping[str, str], containment: float, names: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """``doc_id``, ``text_code``, ``label`` and ``share`` of every block with enough words of a template."""
    spark = rows.sparkSession
    wanted = {t: sorted(set(t.split())) for t in templates}
    vocabulary = sorted({w for ws in wanted.values() for w in ws})
    words = F.split(F.col("spaced"), " +")
    each_word = rows.select(F.explode(words).alias("word")).where(F.col("word").isin(vocabulary))
    counted = {r["word"]: r["count"] for r in each_word.groupBy("word").count().collect()}

    prefixes = []
    for text, label in templates.items():
        rarest = sorted(wanted[text], key=lambda w: (counted.get(w, 0), w))
        least = math.ceil(containment * len(rarest) - 1e-9)
        named = [f" {n} " for n in names.get(label, ())]
        named = named if any(n in f" {text} " for n in named) else []
        for place, word in enumerate(rarest[: len(rarest) - least + 1]):
            prefixes.append((word, place, label, rarest, named, len(rarest), least, len(text.split())))
    index = spark.createDataFrame(
        prefixes, "word string, place int, label string, wanted array<string>, names array<string>, size int, least int, width int"
    )
    rare = sorted({p[0] for p in prefixes if counted.get(p[0])})

    # Texts without any rare word end here.  Positions count from 1: the leading space gives an empty first part.
    has_rare = F.arrays_overlap(words, F.array(*[F.lit(w) for w in rare]).cast("array<string>"))
    candidates = rows.where(has_rare).select("doc_id", "text_code", words.alias("words"))
    at = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), F.struct(w.alias("word"), i.alias("at")))), lambda x: x.isNotNull())
    hits = candidates.select("doc_id", "text_code", F.explode(_with_blocks(at, max((p[-1] for p in prefixes), default=1))).alias("hit"))
    joined = hits.select("doc_id", "text_code", "hit.*").join(F.broadcast(index), "word")  # the index holds template words only
    block = F.slice("around", F.greatest(F.col("middle") - F.col("width"), F.lit(0)) + 1, 2 * F.col("width") + 1)
    common = F.size(F.array_intersect("wanted", block))
    possible = F.size("around") >= F.col("least")
    placed = F.col("size") - F.col("place") >= F.col("least")
    shares = joined.where(possible & placed).select("doc_id", "text_code", "label", "least", common.alias("common"), "size", "names", block.alias("block"))
    said = F.concat(F.lit(" "), F.array_join("block", " "), F.lit(" "))
    has_name = (F.size("names") == 0) | F.exists("names", lambda name: F.contains(said, name))
    return shares.where((F.col("common") >= F.col("least")) & has_name).select("doc_id", "text_code", "label", (F.col("common") / F.col("size")).alias("share"))


def _with_blocks(found: Column, width: int) -> Column:
    """Each found word with the words around it, ``width`` on either side, and its own place among them."""

    def block(hit: Column) -> Column:
        start = F.greatest(hit["at"] - width, F.lit(0))
        return F.struct(hit["word"].alias("word"), F.slice("words", start + 1, 2 * width + 1).alias("around"), (hit["at"] - start).alias("middle"))

    return F.transform(found, block)
