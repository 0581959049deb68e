"""Finding licence notices in documents, with DataFrame functions only.

How many documents hold each word of the licence templates is counted first. The two
rarest words of a template are its anchors: where both stand in a document at the right
distance, the template is laid over the text, its weight there summed, and its key
phrase and version compared word by word.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A licence's words; ``key`` and ``version`` are the parts that a notice must hold, each in its place."""

    label: str
    key: str
    rest: str = ""
    version: str = ""

    @property
    def words(self) -> list[str]:
        return f"{self.key} {self.rest} {self.version}".split()


# Short notices, and openings of the licences themselves.
NOTICES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)
TEXTS = (
    Template("gpl-3", "gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl-3", "gnu affero general public license version 3"),
    Template("mpl-2", "mozilla public license version 2"),
    # Headers of source files, which have the version further on or in front.
    *(Template(label, name, f"as published by the free software foundation{either}", version)
      for label, name, version in (("gpl-3", "gnu general public license", "version 3"),
                                   ("gpl-2", "gnu general public license", "version 2"),
                                   ("agpl-3", "gnu affero general public license", "version 3"))
      for either in (" either", "")),
    Template("gpl-3", "version 3 of the gnu general public license"),
    Template("gpl-2", "version 2 of the gnu general public license"),
    Template("agpl-3", "version 3 of the gnu affero general public license"),
    Template("mpl-2", "mozilla public license v 2"),
    Template("cc-by-sa", "cc by sa"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy",
             "of this software and associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms",
             "with or without modification are permitted provided that the following conditions are met"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             "with or without fee is hereby granted"),
)

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """Runs of digits, letters (lower-cased) and non-ASCII characters."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def template_rarity(docs: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency of every template word over all texts of ``docs``."""
    vocabulary = sorted({w for t in templates for w in t.words})
    found = F.array_intersect(_words("text"), F.array(*map(F.lit, vocabulary)))
    counts = dict(docs.select(F.explode(found).alias("word")).groupBy("word").count().collect())
    total = docs.count()
    return {w: log((total + 1) / (counts.get(w, 0) + 1)) + 0.01 for w in vocabulary}


def _posting(number: int, template: Template, rarity: dict[str, float], base: bool) -> tuple[str, Column]:
    """A template's rarest word, and where to look for the rest of it around that word."""
    words = template.words
    key = template.key.split()
    first, second = sorted(range(len(key)), key=lambda i: (-rarity[key[i]], i))[:2]
    total = sum(rarity[w] for w in words)
    return key[first], F.struct(
        F.lit(number).alias("template"), F.lit(template.label).alias("label"), F.lit(base).alias("base"),
        F.lit(first).alias("back"), F.lit(key[second]).alias("second"), F.lit(second).alias("second_at"),
        F.array(*map(F.lit, key)).alias("key"), F.array(*map(F.lit, words)).alias("words"),
        F.array(*map(F.lit, template.version.split())).cast("array<string>").alias("version"),
        F.array(*[F.lit(rarity[w] / total) for w in words]).alias("weights"))


def find_licenses(docs: DataFrame, notices: tuple[Template, ...] = NOTICES, texts: tuple[Template, ...] = TEXTS) -> DataFrame:
    """All columns of ``docs`` in ``document``, ``n_words`` of its ``text``, and the licences in ``places``.

    A place has the ``template`` (its number, notices first), ``label``, ``base`` (one of
    ``notices``), ``start`` (in words, from 0), ``verified`` (the key phrase and the version
    stand there in full) and ``share``, the weight of the template's words that stand in place there.
    Places where only the two rarest words of a key phrase fit are listed unverified.
    A null or empty text has no words and no places.
    """
    templates = notices + texts
    rarity = template_rarity(docs, templates)
    postings: dict[str, list[Column]] = {}
    for number, template in enumerate(templates):
        anchor, posting = _posting(number, template, rarity, number < len(notices))
        postings.setdefault(anchor, []).append(posting)
    index = F.create_map(*[x for anchor, found in postings.items() for x in (F.lit(anchor), F.array(*found))])

    read = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"), _words("text").alias("words"))
    anchors = F.filter(F.transform("words", lambda w, i: F.when(w.isin(*postings), F.struct(w.alias("word"), i.alias("at")))),
                       lambda hit: hit.isNotNull())
    found = read.select("document", "words", anchors.alias("anchors"))

    def laid(hit: Column, posting: Column) -> Column:
        start = hit["at"] - posting["back"]
        word = lambda at: F.get("words", at)
        stands = lambda part, at: F.slice("words", at + 1, F.size(part)) == part
        return F.when((start >= 0) & (word(start + posting["second_at"]) == posting["second"]), F.struct(
            posting["template"].alias("template"), posting["label"].alias("label"), posting["base"].alias("base"),
            start.alias("start"),
            (stands(posting["key"], start) & stands(posting["version"], start + F.size(posting["words"]) - F.size(posting["version"])))
            .alias("verified"),
            F.aggregate(F.transform(posting["words"], lambda w, i: F.when(word(start + i) == w, F.get(posting["weights"], i))
                                    .otherwise(0.0)), F.lit(0.0), lambda total, x: total + x).alias("share")))

    places = F.flatten(F.transform("anchors", lambda hit: F.filter(
        F.transform(F.element_at(index, hit["word"]), lambda posting: laid(hit, posting)), lambda place: place.isNotNull())))
    return found.select("document", F.size("words").cast("long").alias("n_words"), places.alias("places"))
