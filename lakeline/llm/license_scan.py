"""Find license notices in texts by voting on where a known notice would begin."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeline.llm.seeds import slot_filter, word_runs

RUN = 3
# Short phrases that settle the license by themselves: (label, phrase).
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Passages that only one license or family has, from headers and full texts: (label, words).  Edited
# copies are found as well.  Names that differ in one word stand alone, so that no share hides it.
NOTICES = [
    ("agpl-3", "gnu affero general public license"),
    ("all-rights-reserved", "all rights reserved"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("apache-2", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache-2", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("artistic-2", "artistic license 2 0"),
    ("boost-1", "any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd-3", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("cc-by", "creative commons attribution 4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-nd", "creative commons attribution noderivatives"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc0-1", "cc0 1 0 universal"),
    ("cc0-1", "waives abandons and surrenders all of affirmer s copyright and related rights and associated claims and causes of action"),
    ("cddl", "common development and distribution license"),
    ("epl-2", "eclipse public license v 2 0"),
    ("eupl", "european union public licence"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-2", "the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3", "gnu general public license version 3"),
    ("gpl-3", "the licenses for most software and other practical works are designed to take away your freedom to share and change the works"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2", "mozilla public license version 2 0"),
    ("ms-pl", "microsoft public license"),
    ("ofl-1", "to use study copy merge embed modify redistribute and sell modified and unmodified copies of the font software"),
    ("postgresql", "provided that the above copyright notice and this paragraph and the following two paragraphs appear in all copies"),
    ("psf-2", "python software foundation license version 2"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
]
_SPAN = (
    T.StructType()
    .add("label", T.StringType())
    .add("phrase", T.BooleanType())
    .add("first_word", T.LongType())
    .add("share", T.DoubleType())
)


@F.arrow_udf(T.ArrayType(_SPAN))
def _verified(diagonals: pa.Array) -> pa.Array:
    """Merge each template's neighbouring diagonals and measure the share of it that is there."""
    out = []
    for row in diagonals.to_pylist():
        spans, groups = [], []
        for d in sorted(row or (), key=lambda d: (d["template"], d["diagonal"])):
            offsets = {o + i for o in d["offsets"] for i in range(RUN)}
            last = groups[-1] if groups else None
            # A phrase must stand word for word; a notice may have words added or left out.
            if last and not d["phrase"] and last["template"] == d["template"] and d["diagonal"] - last["last"] <= RUN:
                last["covered"] |= offsets
                last["last"] = d["diagonal"]
            else:
                groups.append({**d, "covered": offsets, "last": d["diagonal"]})
        for g in groups:
            spans.append({"label": g["label"], "phrase": g["phrase"], "first_word": max(0, g["diagonal"]), "share": len(g["covered"]) / g["words"]})
        out.append(spans)
    kind = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()), ("share", pa.float64())])
    return pa.array(out, pa.list_(kind))


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """Places where a document holds license phrases or notices.

    Each three-word run of a document that also stands in a template votes for the word at which
    the whole template would begin (its diagonal).  Votes are counted per diagonal, neighbouring
    diagonals of a notice are merged, and the share of the template's words found there is
    measured.  Templates need three words or more.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``spans``, an array of (label,
    phrase, first_word, share); a share of 1 with ``phrase`` set is a phrase standing word for
    word.  A NULL or empty text has no words and no spans.
    """
    listed = [(i, label, text, i < len(phrases)) for i, (label, text) in enumerate([*phrases, *notices])]
    templates = docs.sparkSession.createDataFrame(listed, "template int, label string, text string, phrase boolean")
    runs = templates.select("template", "label", "phrase", word_runs(RUN).alias("found")).select(
        "template", "label", "phrase", F.col("found.n_words").alias("words"), F.inline("found.runs").alias("offset", "run", "slot")
    )
    # The templates are a short list held by the caller, so their runs go back into a local table.
    rows = [tuple(r) for r in runs.collect()]
    runs = docs.sparkSession.createDataFrame(
        rows, "template int, label string, phrase boolean, words long, offset long, run binary, slot long"
    )
    found = docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", word_runs(RUN, slot_filter(runs)).alias("found")
    )
    votes = found.select("row_id", "doc_id", "found.n_words", F.explode_outer("found.runs").alias("hit")).join(
        runs.drop("slot"), F.col("hit.run") == F.col("run"), "left"
    )
    diagonals = votes.groupBy(
        "row_id", "doc_id", "n_words", "template", "label", "phrase", "words",
        (F.col("hit.place") - F.col("offset")).alias("diagonal"),
    ).agg(F.collect_set("offset").alias("offsets"))
    diagonal = F.struct("template", "label", "phrase", "words", "diagonal", "offsets")
    return (
        diagonals.groupBy("row_id", "doc_id", "n_words")
        .agg(F.collect_list(F.when(F.col("template").isNotNull(), diagonal)).alias("diagonals"))
        .select("doc_id", "n_words", _verified("diagonals").alias("spans"))
    )
