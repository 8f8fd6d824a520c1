"""Find licence statements in whole texts with a positional index of rare words.

Every template is a short licence text with one mandatory key phrase. The index keeps, for each
template, the two words of its phrase that the fewest documents hold. A document looks up only
those words: the rarer one proposes where the template would start, the other must stand at its
own distance from there, and then the whole key phrase is compared. So common words never cost a
lookup, and the result doesn't depend on which words are rare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuewise.llm.common import bind

#: Phrases that always count as licence statements, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label: (template text, mandatory key phrase in it). Words as the scan sees them.
TEMPLATES = {
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license version 2"),
    "mit": ("released under the mit license", "mit license"),
    "mit-text": ("permission is hereby granted free of charge to any person obtaining a copy",
                 "permission is hereby granted free of charge"),
    "gpl-3.0": ("licensed under the gnu general public license version 3", "general public license version 3"),
    "gpl-2.0": ("licensed under the gnu general public license version 2", "general public license version 2"),
    "lgpl": ("licensed under the gnu lesser general public license", "lesser general public license"),
    "agpl": ("licensed under the gnu affero general public license", "affero general public license"),
    "mpl": ("subject to the terms of the mozilla public license", "mozilla public license"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",
            "redistribution and use in source and binary forms"),
    "cc-by-nc": ("licensed under cc by nc", "cc by nc"),
    "cc-by-sa": ("licensed under cc by sa", "cc by sa"),
    "cc-by-nd": ("licensed under cc by nd", "cc by nd"),
    "creative-commons": ("licensed under a creative commons attribution", "creative commons attribution"),
    "cc0": ("creative commons cc0 1 0 universal", "cc0 1 0 universal"),
    "unlicense": ("this is free and unencumbered software released into the public domain",
                  "free and unencumbered software"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose",
            "use copy modify and or distribute this software"),
}


def words(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters, digits and all characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _templates() -> list[dict]:
    listed = [(label, phrase, phrase, True) for phrase, label in BASE_PHRASES.items()]
    listed += [(label, text, key, False) for label, (text, key) in TEMPLATES.items()]
    found = []
    for label, text, key, base in listed:
        text_words, key_words = text.split(), key.split()
        at = next(i for i in range(len(text_words)) if text_words[i : i + len(key_words)] == key_words)
        found.append({"label": label, "base": base, "text": text_words, "key": key_words, "key_at": at})
    return found


def document_frequency(tokenised: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How many documents hold each word of a small vocabulary."""
    held = F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary))))
    counted = tokenised.select(held.alias("word")).groupBy("word").count().collect()  # at most the vocabulary
    return dict.fromkeys(vocabulary, 0) | {row["word"]: row["count"] for row in counted}


def _matches(text_words: Column, templates: list[dict], frequency: dict[str, int]) -> Column:
    """Each place of a key phrase: label, base, start, length and the share of template words around it."""
    postings: dict[str, list[str]] = {}
    for one in templates:
        key = one["key"]
        rare, other = sorted(range(len(key)), key=lambda i: (frequency[key[i]], i))[:2]
        quoted = lambda values: "array(" + ", ".join(f"'{value}'" for value in values) + ")"
        postings.setdefault(key[rare], []).append(
            f"named_struct('label', '{one['label']}', 'base', {str(one['base']).lower()}, 'at', {rare}, "
            f"'other', '{key[other]}', 'other_at', {other}, 'key', {quoted(key)}, "
            f"'text', {quoted(one['text'])}, 'key_at', {one['key_at']})")
    index = F.expr("map(" + ", ".join(f"'{word}', array({', '.join(found)})" for word, found in postings.items()) + ")")
    rare_words = F.array(*map(F.lit, postings))

    def word_at(place: Column) -> Column:
        return F.when(place >= 0, F.get(text_words, place))

    def verified(place: Column, posting: Column) -> Column:
        start = place - posting["at"]
        around = F.size(F.filter(posting["text"], lambda word, i: word_at(start - posting["key_at"] + i) == word))
        return F.when(
            (word_at(start + posting["other_at"]) == posting["other"])
            & (F.slice(text_words, F.greatest(start, F.lit(0)) + 1, F.size(posting["key"])) == posting["key"]),
            F.struct(posting["label"].alias("label"), posting["base"].alias("base"), start.cast("long").alias("start"),
                     (around / F.size(posting["text"])).alias("share")))

    places = F.array_compact(F.transform(text_words, lambda word, i: F.when(F.array_contains(rare_words, word), i)))
    looked_up = F.flatten(F.transform(places, lambda place: F.transform(
        F.element_at(index, F.get(text_words, place)), lambda posting: verified(place, posting))))
    nothing = F.filter(looked_up, lambda _: F.lit(False))
    return F.when(F.arrays_overlap(text_words, rare_words), F.array_compact(looked_up)).otherwise(nothing)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with ``n_words`` and ``licenses``: every place of a licence phrase.

    A place has its label, whether the phrase is a base phrase, its first word's number from 0,
    and the share of the template's words that stand around it as in the template. Null and empty
    texts have no words and no places; repeated rows are each scanned.
    """
    templates = _templates()
    tokenised = docs.select(words(F.col("text")).alias("words"))
    frequency = document_frequency(tokenised, sorted({word for one in templates for word in one["key"]}))
    found = bind(words(F.col("text")), lambda text_words: F.struct(
        F.size(text_words).cast("long").alias("n"), _matches(text_words, templates, frequency).alias("places")))
    kept = [docs[name] for name in docs.columns if name not in ("n_words", "licenses", "_found")]
    return (docs.select(*kept, found.alias("_found"))
            .select(*[c for c in docs.columns if c not in ("n_words", "licenses", "_found")],
                    F.col("_found.n").alias("n_words"), F.col("_found.places").alias("licenses")))


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts and span of the base phrases, labels, and the best match's score."""
    scanned = scan_licenses(docs.select("doc_id", "text")).drop("text")
    base = scanned.withColumn("base", F.filter("licenses", lambda place: place["base"]))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return base.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform("base", lambda p: p["start"])).alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda p: p["share"])), F.lit(0.0)).alias("score"))
