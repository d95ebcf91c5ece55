"""License detection using an exact set-similarity join between text blocks and notice templates.

A block matches a template if it contains a given fraction of the template's distinct words.
Candidates are generated with the prefix, length and positional filters of Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (2008), with words ordered by corpus frequency. The
filters produce no false negatives. Only DataFrame functions are used, and texts are scanned once.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm.frames import materialize
from tillhouse.operators.joins import lookup

# Maps phrases to license labels. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, text) pairs, where the text is the standard notice or the opening of the license itself.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("mpl-2.0", "Mozilla Public License 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Matches runs of digits, a-z and non-ASCII characters. Applied after lowercasing.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

Templates = Sequence[tuple[str, str]]


def match_templates(
    docs: DataFrame, templates: Templates = TEMPLATES, threshold: float = 0.9
) -> DataFrame:
    """Return one row per block-template match: doc_id, block_start, template, label, containment.

    Blocks have twice as many words as the longest template and overlap by half, so every notice is
    fully contained in a block. ``block_start`` is a zero-based word offset, and ``template`` is an
    index into ``templates``. Null and empty texts produce no matches; duplicate rows produce
    duplicate matches.
    """
    matches_df = _containment_join(_read(docs, templates, {}), templates, threshold)
    return matches_df.select(
        "key.doc_id", "block_start", "template", "label", "containment"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    threshold: float = 0.9,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return a license summary for each row of ``docs``, reading only ``doc_id`` and ``text``.

    ``n_base`` counts phrase matches, ``first_word`` and ``last_word`` are the word offsets of the
    first and last match (null if none), and ``base_labels`` lists their labels. ``labels`` also
    includes those of matching templates. ``score`` is the highest containment, with 1 for a phrase
    match and 0 for no match.
    Null texts are treated as empty, and long texts are not truncated. Rows with null or duplicate
    IDs are scanned independently. Empty input returns no rows.
    """
    tokenized_df = _read(docs, templates, phrases)
    matches_df = (
        _containment_join(tokenized_df, templates, threshold)
        .groupBy("key")
        .agg(
            collect_set("label").alias("matched"),
            F.max("containment").alias("containment"),
        )
    )
    positions = col("places.word")
    phrase_labels = col("places.label")
    return lookup(tokenized_df, matches_df, "key").select(
        "key.doc_id",
        "n_words",
        size(positions).cast("long").alias("n_base"),
        array_min(positions).cast("long").alias("first_word"),
        array_max(positions).cast("long").alias("last_word"),
        _format_labels(phrase_labels).alias("base_labels"),
        _format_labels(concat(phrase_labels, coalesce("matched", array()))).alias(
            "labels"
        ),
        greatest("containment", (size(positions) > 0).cast("double")).alias("score"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _word_array(words: Sequence[str]) -> Column:
    return split(lit(" ".join(words)), " ")


def _read(
    docs: DataFrame, templates: Templates, phrases: Mapping[str, str]
) -> DataFrame:
    """Tokenize each text, keeping its phrase matches and each block's template vocabulary words."""
    template_tokens = [_tokenize(text) for _, text in templates]
    if (
        not template_tokens
        or not all(template_tokens)
        or not all(map(_tokenize, phrases))
    ):
        raise ValueError(
            "a scan needs a template, and every template and phrase needs a word"
        )
    vocabulary = _word_array(sorted(set().union(*template_tokens)))
    stride = max(map(len, template_tokens))

    def build_block(start: Column) -> Column:
        tokens = array_intersect(vocabulary, F.slice("words", start + 1, 2 * stride))
        return struct(start.alias("block_start"), tokens.alias("tokens"))

    lowercase_text = translate(
        coalesce("text", lit("")), ascii_uppercase, ascii_lowercase
    )
    words_df = docs.select(
        struct("doc_id", xxhash64("text").alias("digest")).alias("key"),
        regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0).alias("words"),
    )
    starts = sequence(lit(0), greatest(size("words") - stride - 1, lit(0)), lit(stride))
    no_matches = array().cast("array<struct<word: int, label: string>>")
    phrase_matches = (
        coalesce(_phrase_positions(phrase, label), no_matches)
        for phrase, label in phrases.items()
    )
    return materialize(
        words_df.select(
            "key",
            size("words").cast("long").alias("n_words"),
            concat(no_matches, *phrase_matches).alias("places"),
            transform(starts, build_block).alias("blocks"),
        )
    )


def _phrase_positions(phrase: str, label: str) -> Column:
    """Return the phrase's labeled start offsets in ``words``, or null if its first word is absent."""
    tokens = _tokenize(phrase)
    starts = F.filter(
        sequence(lit(0), size("words") - 1),
        lambda start: F.slice("words", start + 1, len(tokens)) == _word_array(tokens),
    )
    label_col = lit(label).alias("label")
    matches = transform(starts, lambda start: struct(start.alias("word"), label_col))
    return when(array_contains("words", tokens[0]), matches)


def _containment_join(
    tokenized_df: DataFrame, templates: Templates, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    blocks_df = tokenized_df.select("key", inline("blocks"))
    template_tokens = [set(_tokenize(text)) for _, text in templates]
    # Safe to collect: there is at most one row per word in the template vocabulary.
    counts = dict(blocks_df.select(explode("tokens")).groupBy("col").count().collect())
    token_order = sorted(
        set().union(*template_tokens), key=lambda word: (counts.get(word, 0), word)
    )

    entries, prefixes, min_overlaps = [], set(), []
    for template_id, ((label, _), tokens) in enumerate(zip(templates, template_tokens)):
        sorted_tokens = [word for word in token_order if word in tokens]
        min_overlaps.append(math.ceil(Fraction(str(threshold)) * len(sorted_tokens)))
        prefix = sorted_tokens[: len(sorted_tokens) - min_overlaps[-1] + 1]
        prefixes.update(prefix)
        literals = map(lit, (template_id, label, min_overlaps[-1]))
        entries.append(
            struct(*literals, _word_array(sorted_tokens), _word_array(prefix))
        )
    index_df = (
        tokenized_df.sparkSession.range(1, numPartitions=1)
        .select(inline(array(*entries)))
        .toDF("template", "label", "needed", "notice", "prefix")
        .select("*", posexplode("prefix").alias("notice_position", "token"))
    )

    n_tokens = size("tokens")
    probes_df = (
        blocks_df.filter(
            (n_tokens >= min(min_overlaps))
            & arrays_overlap("tokens", _word_array([*prefixes]))
        )
        .withColumn("tokens", array_intersect(_word_array(token_order), "tokens"))
        .withColumn(
            "block_prefix", F.slice("tokens", 1, n_tokens - min(min_overlaps) + 1)
        )
        .select("*", posexplode("block_prefix").alias("position", "token"))
    )
    max_overlap = least(
        n_tokens - col("position"), size("notice") - col("notice_position")
    )
    shared_tokens = array_intersect("notice", "tokens")
    return (
        probes_df.join(broadcast(index_df), "token")
        .filter((n_tokens >= col("needed")) & (max_overlap >= col("needed")))
        # A pair can join on several tokens; deduplicate by keeping only the rarest shared token.
        .filter(
            (size(shared_tokens) >= col("needed"))
            & (get(shared_tokens, 0) == col("token"))
        )
        .withColumn("containment", size(shared_tokens) / size("notice"))
    )
