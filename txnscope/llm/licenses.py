"""Finds known licence texts by the digest of their normal form.

Case, punctuation, white space, copyright lines and equivalent spellings do not
matter to what a licence says.  They are normalised away in the known texts and in
the documents, and whole texts are compared by SHA-256.  Compared are the document
as a whole and each of its lines and paragraphs, since a licence often stands at the end of
other text.  Known texts of several lines are looked for anywhere: where their first
words occur, as much text as they have is compared.  All of it runs as DataFrame expressions.
"""

from __future__ import annotations

import functools
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.text import broadcast_if_small, whole_text

# Spellings that mean the same, in normal form; the second replaces the first.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "non commercial": "noncommercial",
    "copyright owner": "copyright holder", "favour": "favor", "organisation": "organization", "cc by nc": "ccbync",
    "https": "http", "v2": "version 2", "v3": "version 3",
}

# Short statements that declare a licence, by SPDX identifier.  Full texts lie in
# the folder license_texts, each named by its identifier and, after an underscore, its
# variant.  Titles and appendices, which copies often lack or change, are left out.
STATEMENTS = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
)


OPENING_WORDS = 6
PARTS = "array<struct<unit:string,position:int,part:string>>"


def normal_lines(text: Column) -> Column:
    """Lower-case words parted by single blanks or line ends; copyright lines are left empty."""
    lines = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n(©]*+(?:\(?copyright\s*(?:\(c\)|©|\d)|(?:\(c\)|©)\s*\d{4}|all rights reserved).*$", "")
    return F.regexp_replace(lines, r"[^\p{L}\p{N}\n]++", " ")


def usual_words(lines: Column) -> Column:
    """Normal lines as one line in the usual spelling, with a blank at both ends."""
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(lines, r" *+\n[ \n]*+", " ")), F.lit(" "))
    for spelling, usual in EQUIVALENT_SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return words


def license_digest(lines: Column) -> Column:
    """SHA-256 of normal lines, wherever they are broken, in the usual spelling."""
    return F.sha2(usual_words(lines), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of the licences that come with the library, and of the tag that names each in source files."""
    texts = [(path.stem.split("_")[0], path.read_text()) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    known = [*STATEMENTS, *texts]
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in known})]
    return spark.createDataFrame([*known, *tags], "license string, text string")


def _passages(text: Column, known_texts: list[str]) -> Column:
    """Parts of normal lines that begin like a known text and are as long."""
    def beginning_like(words: Column, known: str) -> Column:
        opening = " ".join(known.split(" ")[:OPENING_WORDS + 1])
        between = F.split(words, opening)

        def part(i: Column) -> Column:
            start = F.length(F.array_join(F.slice(between, 1, i), opening))
            before = F.substring(words, F.lit(1), start)
            return F.struct(F.lit("passage").alias("unit"), (F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))).alias("position"),
                            F.substring(words, start + 1, F.lit(len(known))).alias("part"))

        parts = F.when(F.size(between) > 1, F.transform(F.sequence(F.lit(1), F.size(between) - 1), part))
        return F.filter(parts, lambda p: (F.length(p["part"]) == len(known)) & (F.length(words) > len(known)))

    # The longest word of each known text tells most other documents apart at little cost.
    spellings = {word for pair in EQUIVALENT_SPELLINGS.items() for phrase in pair for word in phrase.split()}
    telling = {max(set(known.split()) - spellings or {""}, key=lambda word: (len(word), word)) for known in known_texts}
    worth_it = functools.reduce(Column.__or__, [F.contains(text, F.lit(word)) for word in sorted(telling)], F.lit(False))
    found = F.transform(F.array(usual_words(text)), lambda words: F.concat(
        *[F.coalesce(beginning_like(words, known), F.array().cast(PARTS)) for known in known_texts], F.array().cast(PARTS)))
    return F.when(worth_it, found[0]).otherwise(F.array().cast(PARTS))


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """(doc_id, unit, position, license): every known licence text in the documents.

    ``unit`` is ``text`` for a document that is a licence as a whole, else
    ``paragraph`` (parted by empty lines) or ``line``; ``position`` counts these
    from 0.  Texts that are one line or paragraph are reported as the larger
    unit.  Licences of several lines inside other text are a ``passage``, with the
    number of words before it as ``position``.  ``licenses`` has ``license`` and ``text``.  Null and empty texts match
    nothing; repeated rows are each reported.  Reads ``doc_id`` and ``text``.
    """
    lines = normal_lines(F.col("text"))
    known = (licenses.where("license is not null").where(F.trim(F.replace(lines, F.lit("\n"), F.lit(""))) != "")
             .groupBy(usual_words(lines).alias("words"))
             .agg(F.min("license").alias("license"), F.max(F.trim("text", F.lit(" \r\n")).contains("\n")).alias("long")))
    long_texts = sorted(row.words for row in known.where("long").select("words").collect())
    known = known.select(F.sha2("words", 256).alias("digest"), "license", "long")

    def units(name: str, separator: str) -> Column:
        parts = F.split("text", separator)
        return F.when(F.size(parts) > 1, F.transform(
            parts, lambda part, i: F.struct(F.lit(name).alias("unit"), i.alias("position"), part.alias("part"))))

    whole = F.array(F.struct(F.lit("text").alias("unit"), F.lit(0).alias("position"), F.col("text").alias("part")))
    paragraphs = F.filter(units("paragraph", r"\n *\n[ \n]*"), lambda u: u["part"].contains("\n"))
    none = F.slice(whole, 1, 0)
    every = F.concat(whole, F.coalesce(paragraphs, none), F.coalesce(units("line", "\n"), none), _passages(F.col("text"), long_texts))
    return (docs.select("doc_id", normal_lines(whole_text("text")).alias("text")).select("doc_id", F.inline(every))
            .withColumn("digest", license_digest(F.col("part")))
            .join(broadcast_if_small(known), "digest")
            .where((F.col("unit") == "text") | (F.col("long") == (F.col("unit") == "passage")))
            .select("doc_id", "unit", "position", "license"))
