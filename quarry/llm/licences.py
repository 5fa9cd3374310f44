"""Licences named or quoted in texts, by a positional index of rare words.

The rarest words of each template sentence (by document frequency over the whole
corpus) are indexed with their positions, and every text looks up its words in
that index. Where enough of them point to the same place of a template, all its
words are compared there and its mandatory phrase is verified.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.warehouse import read_table

# Short names of licences: where these words stand, the licence is named.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, mandatory phrase and a characteristic sentence of each licence's text or notice.
TEMPLATES = [
    ("gpl", "general public license",
     "licensed under the gnu general public license version"),
    ("gpl", "general public license",
     "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
     "free software foundation"),
    ("lgpl", "lesser general public license",
     "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "affero general public license",
     "under the terms of the gnu affero general public license as published by the free software foundation"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "creative commons attribution",
     "this work is licensed under a creative commons attribution 4 0 international license"),
    ("unlicense", "released into the public domain",
     "this is free and unencumbered software released into the public domain"),
    ("epl", "eclipse public license",
     "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("cc-by-sa", "attribution sharealike",
     "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("zlib", "without any express or implied warranty",
     "this software is provided as is without any express or implied warranty in no event will the authors be held liable "
     "for any damages arising from the use of this software"),
    ("boost", "any person or organization obtaining a copy",
     "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
     "accompanying documentation covered by this license"),
]
LEAST_MATCH = 0.8
RARE_WORDS = 12

# Bytes that end a word: everything but digits, letters and the bytes of non-ASCII characters.
_SPACED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(_SPACED).split()


def _places(words: list[bytes], phrase: list[bytes], of: dict[bytes, list[int]]) -> list[int]:
    return [i for i in of.get(phrase[0], ()) if words[i:i + len(phrase)] == phrase]


def template_words() -> set[bytes]:
    return {word for _, _, sentence in TEMPLATES for word in sentence.encode().split()} | {
        word for phrase in PHRASES for word in phrase.encode().split()}


def document_frequencies(docs: DataFrame) -> tuple[dict[bytes, int], int]:
    """In how many texts each template word stands, and the number of texts."""
    known = template_words()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter({b"": 0})
        for batch in batches:
            for text in batch["text"]:
                seen.update(known.intersection(split_words(text)))
                seen[b""] += 1
        yield pd.DataFrame({"word": [w.decode() for w in seen], "n": list(seen.values())})

    counts = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {row["word"].encode(): row["n"] for row in counts.collect()}
    return found, found.pop(b"", 0)


def index_templates(rarity: dict[bytes, float], templates: list[tuple[str, str, str]] = TEMPLATES) -> tuple[list, dict]:
    """The templates, and for each rare word the templates and positions where it stands.

    A template is its label, phrase, words, total weight and the least weight that its rarest words have in a match.
    """
    index, postings = [], defaultdict(list)
    for number, (label, phrase, sentence) in enumerate(templates):
        words = sentence.encode().split()
        weight = sum(map(rarity.get, words))
        rarest = sorted(enumerate(words), key=lambda entry: (-rarity[entry[1]], entry[0]))[:RARE_WORDS]
        for position, word in rarest:
            postings[word].append((number, position))
        # A match lacks so little weight that at least this much of it is on the rarest words.
        least = sum(rarity[word] for _, word in rarest) - (1 - LEAST_MATCH) * weight - 1e-9
        index.append((label, phrase.encode().split(), words, weight, least))
    return index, dict(postings)


def likely_places(of: dict[bytes, list[int]], rarity: dict[bytes, float], index: list, postings: dict) -> list[tuple[int, int]]:
    """Templates and the places where they would start, as far as enough of their rarest words agree on them."""
    held = defaultdict(float)
    for word in of:
        for number, _ in postings.get(word, ()):
            held[number] += rarity[word]
    agreeing = defaultdict(float)
    for word, places in of.items():
        for number, position in postings.get(word, ()):
            if held[number] >= index[number][4]:
                for place in places:
                    agreeing[number, place - position] += rarity[word]
    return [found for found, weight in agreeing.items() if weight >= index[found[0]][4]]


def scan_text(text: str | None, rarity: dict[bytes, float], index: list, postings: dict) -> tuple:
    """Words, base places (number, first, last), base labels, labels and score of one text."""
    words = split_words(text)
    of = defaultdict(list)
    for i, word in enumerate(words):
        if word in rarity:
            of[word].append(i)
    places, base = [], set()
    for phrase, label in PHRASES.items():
        if found := _places(words, phrase.encode().split(), of):
            places += found
            base.add(label)
    labels, score = set(base), 1.0 if base else 0.0
    for number, start in likely_places(of, rarity, index, postings):
        label, phrase, sentence, weight, _ = index[number]
        here = words[max(start, 0):start + len(sentence)]
        match = sum(rarity[w] for w, v in zip(sentence[max(-start, 0):], here) if w == v) / weight
        near = words[max(start, 0):start + len(sentence) + len(phrase)]
        if match >= LEAST_MATCH and any(near[i:i + len(phrase)] == phrase for i in range(len(near))):
            labels.add(label)
            score = max(score, min(match, 1.0))
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), score)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences in each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, the number of places that name a licence (n_base)
    with the first and last of them in words, base_labels, labels (with those of
    template sentences) and a score: 1 where a licence is named, else the share
    of the best template that matches, 0 without any. Null texts are empty.
    Repeated rows stay, other columns are left out, and no rows give none.
    """
    frequency, total = document_frequencies(docs)
    rarity = {word: math.log((total + 1) / (frequency.get(word, 0) + 1)) + 0.01 for word in template_words()}
    index, postings = index_templates(rarity)
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            found = pd.DataFrame([scan_text(text, rarity, index, postings) for text in batch["text"]], columns=names)
            found = found.astype({"first_word": "Int64", "last_word": "Int64"})
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences in all documents."""
    return scan_licences(read_table(spark, root, "documents"))
