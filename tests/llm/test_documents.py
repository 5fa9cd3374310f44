"""Operators on documents against plain Python versions, over rows that include odd ones."""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import licences, mixing, packing, quality, sharding, simhash
from tests.llm.rows import documents, no_documents, prose


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


def test_shards_hold_equally_many_rows_and_few_keys_move(spark, docs):
    keys = spark.range(3000).withColumnRenamed("id", "doc_id")
    before, after = (sharding.assign_shards(keys, "doc_id", n).toPandas().set_index("doc_id") for n in (10, 11))
    for placed, n in ((before, 10), (after, 11)):
        slots = placed.groupby("shard")["slot"].apply(sorted)
        assert len(placed) == 3000 and len(slots) == n
        assert all(s == list(range(len(s))) for s in slots)
        assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert (before["shard"] != after["shard"].reindex(before.index)).mean() < 0.3
    odd = sharding.assign_shards(docs, "doc_id", 4).toPandas()
    assert len(odd) == docs.count() and odd["shard"].value_counts().max() == -(-len(odd) // 4)
    assert sharding.assign_shards(no_documents(spark), "doc_id", 4).count() == 0


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_near_copies_equal_a_comparison_of_all_pairs(spark, docs):
    rows = [r for r in simhash.near_copy_groups(docs).collect() if r["doc_id"] is not None]
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    codes = {i: plain_fingerprint(texts[i]) for i in texts if i is not None}
    assert all(int(r["fingerprint"], 16) == codes[r["doc_id"]] for r in rows)
    group = {i: i for i in codes}
    for _ in codes:
        for a, b in itertools.combinations(codes, 2):
            if (codes[a] ^ codes[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(group.values()))
    assert simhash.near_copy_groups(no_documents(spark)).count() == 0


def test_links_in_a_dense_cluster_are_found_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "UNIT_ROWS", 20)
    codes = [sum(1 << b for b in bits) for bits in itertools.combinations(range(0, 64, 5), 2)] + [(1 << 40) - 1]
    found = simhash.near_links(spark.createDataFrame([(c,) for c in codes], "code long"), 2)
    group = simhash.connected_components(found).toPandas()
    assert len(group) == len(codes) - 2 and group["component"].nunique() == 1


def test_mix_comes_near_the_targets_and_repeats_itself(spark, docs):
    sized = spark.range(4000).selectExpr(
        "id doc_id", "if(id % 3 = 0, null, if(id % 10 = 1, 'rare', 'big')) source", "1 + id % 50 size", "1.0D weight")
    first, again = (mixing.mix(frame).toPandas().sort_values("doc_id").reset_index(drop=True)
                    for frame in (sized, sized.repartition(5)))
    assert first.equals(again) and first["copies"].between(0, 2).all()
    taken = (first["size"] * first["copies"]).groupby(first["target"]).sum()
    assert all(abs(words - target) <= 0.01 * target for target, words in taken.items())
    assert abs(sum(taken.index) - 1.5 * first["size"].sum()) < 1e-6 * first["size"].sum()
    assert len(mixing.mix(mixing.sized_documents(docs)).collect()) == docs.count()
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns and max(Counter(r["text"] for r in mixed.collect()).values()) <= 6
    assert mixing.take_mix(no_documents(spark)).count() == 0


def test_heavier_documents_are_drawn_more_often(spark):
    sized = spark.range(4000).selectExpr("id doc_id", "'a' source", "10 size", "if(id % 2 = 0, 1.0D, 0.1D) weight")
    taken = mixing.mix(sized, share=0.3).groupBy((F.col("doc_id") % 2).alias("light")).agg(F.sum("copies").alias("n"))
    drawn = {r["light"]: r["n"] for r in taken.collect()}
    assert drawn[0] > 4 * drawn[1]


def test_key_ranges_are_even_for_any_weight(spark):
    keys = spark.range(20_000).select((-F.log((F.col("id") + 0.5) / 20_000)).alias("key"))
    for weight in (1.0, 0.1, 0.01):
        ranges = keys.groupBy(mixing._key_range(F.col("key") / weight).alias("range")).count()
        assert ranges.agg(F.max("count")).first()[0] <= 20


def test_pieces_restore_the_tokens_and_fit(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts that hold the vocabulary's end mark.
    marked = docs.sparkSession.createDataFrame(
        [(900, "a <|endoftext|> b"), (901, "<|endoftext|><|endoftext|>x  "), (902, "<|endoftext")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").union(marked)
    packed = packing.pack_documents(docs, length=256).toPandas()
    pieces = packed.drop_duplicates(["doc_id", "piece"]).set_index(["doc_id", "piece"])
    for doc_id, text in docs.filter("doc_id is not null").dropDuplicates(["doc_id"]).collect():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        starts = [0, *range(len(ids) % 256 or 256, len(ids), 256)]
        expected = [(a, b - a, zlib.crc32(ids[a:b].tobytes())) for a, b in zip(starts, [*starts[1:], len(ids)])]
        found = pieces.loc[doc_id].sort_index()[["start", "length", "ids_crc32"]]
        assert list(found.itertuples(index=False, name=None)) == expected, doc_id
    ordered = packed.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (ordered["offset"] == ends - ordered["length"]).all() and ends.max() <= 256
    assert packed["sequence_id"].nunique() <= -(-packed["length"].sum() // 256) + 1
    assert packing.pack_documents(no_documents(spark)).count() == 0


def test_evolution_comes_close_from_a_poor_start():
    sizes = [6, 6, 6, 5, 5, 5, 4, 4, 4] * 3
    poor = [[i] for i in range(len(sizes))]
    best = packing.evolve(sizes, [poor, poor], 15, seed=1, generations=200)
    assert sorted(i for one in best for i in one) == list(range(len(sizes)))
    # Nine sequences would be full to the last token.
    assert len(best) <= 10 and all(sum(sizes[i] for i in one) <= 15 for one in best)


def test_licences_equal_a_plain_search(spark, docs):
    named = {100: "MIT License. Apache\nLicense, (CC) BY", 101: "the GNU General Public License gnu general public",
             102: prose(5, 9) + " Redistribution and use in source and binary forms, with or without modification, are "
                                "permitted provided that the following conditions are met:", 103: "permission is granted"}
    extra = spark.createDataFrame(list(named.items()), "doc_id long, text string")
    found = licences.scan_licences(docs.select("doc_id", "text").union(extra)).toPandas().set_index("doc_id")
    expected = {100: (3, 0, 4, "apache,cc-by,mit"), 101: (1, 1, 1, "gpl"), 102: (0, None, None, ""), 103: (0, None, None, "")}
    for doc_id, (places, first, last, labels) in expected.items():
        row = found.loc[doc_id]
        assert (row["n_base"], row["base_labels"]) == (places, labels)
        assert places == 0 or (row["first_word"], row["last_word"]) == (first, last)
    assert found.loc[102, "labels"] == "bsd" and found.loc[103, "labels"] == ""
    assert found["score"].between(0, 1).all() and len(found) == docs.count() + 4
    assert licences.scan_licences(no_documents(spark)).count() == 0


def test_a_text_that_quotes_all_licences_gets_all_labels():
    rarity = {word: 1.0 + len(word) for word in licences.template_words()}
    quotes = " and also ".join(f"{sentence} {phrase}" for _, phrase, sentence in licences.TEMPLATES)
    found = licences.scan_text(quotes, rarity, *licences.index_templates(rarity))
    assert found[5].split(",") == sorted({label for label, _, _ in licences.TEMPLATES} | {"gpl", "apache"})


# The wording that the licences themselves, or the notices they ask for, are published with; one for each template.
PUBLISHED = [
    ("gpl", "This program is licensed under the GNU General Public License, version 2."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation; either version 2.1"),
    ("agpl", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation,"),
    ("apache", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without'),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met:"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software."),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
              "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display"),
]


def test_word_and_place_counts_equal_a_search_by_pattern(spark, docs):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    found = {row["doc_id"]: row for row in licences.scan_licences(docs.filter("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    for row in docs.filter("doc_id is not null").dropDuplicates(["doc_id"]).collect():
        text = words.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in row["text"] or ""))
        places = [i for phrase in licences.PHRASES for i in range(len(text)) if text[i:i + len(phrase.split())] == phrase.split()]
        got = found[row["doc_id"]]
        assert (got["n_words"], got["n_base"]) == (len(text), len(places))
        assert (got["first_word"], got["last_word"]) == (min(places, default=None), max(places, default=None))


def test_templates_match_the_published_wording():
    assert [label for label, _ in PUBLISHED] == [label for label, _, _ in licences.TEMPLATES]
    rarity = dict.fromkeys(licences.template_words(), 1.0)
    for (label, text), template in zip(PUBLISHED, licences.TEMPLATES):
        found = licences.scan_text(text, rarity, *licences.index_templates(rarity, [template]))
        assert label in found[5].split(",") and found[6] == 1
        words = licences.split_words(text)
        sentence = template[2].encode().split()
        assert any(words[i:i + len(sentence)] == sentence for i in range(len(words)))


def test_quality_of_held_out_texts(spark, docs):
    # Made-up good and bad texts: bad ones carry symbols after every word.
    rows = [(i, prose(i, 60) if i % 3 else prose(i, 60).replace(" ", "### "), int(i % 3 > 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    texts, labels = labelled.drop("quality"), labelled.drop("text")
    scores = quality.score_quality(texts, labels.filter("doc_id < 200")).toPandas().set_index("doc_id")["score"]
    assert all((scores[i] >= 0.7) == bool(good) for i, _, good in rows if i >= 200)
    odd = quality.score_quality(docs, labels.limit(0)).toPandas()
    assert len(odd) == docs.count() and (odd["score"] == 0.5).all()
    kept = quality.keep_good(docs, labels.limit(0), least=0.5)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert quality.keep_good(no_documents(spark), labels).count() == 0


def test_quality_tells_wordings_of_one_form_apart(spark):
    # Made-up texts: good and bad ones have words of equal length and no symbols, but mostly different ones.
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(160)]
    rows = [(i, " ".join(rng.choice(words[:100] if i % 2 else words[60:], 60)), i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = quality.score_quality(labelled.drop("quality"), labelled.drop("text").filter("doc_id < 300")).collect()
    assert np.mean([(row["score"] >= 0.5) == row["doc_id"] % 2 for row in scores if row["doc_id"] >= 300]) > 0.95


def test_quality_learns_one_text_of_each_labelled_id(spark):
    texts = spark.createDataFrame([(i % 3, prose(i, 20)) for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    assert sorted(quality.learn(texts, labels)[3]) == [0, 1]


def test_pipeline_keeps_columns_until_the_last_stage(spark, data_dir):
    import corpus_pipeline

    root = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, defaultdict(int)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "test")
        counts[name] = docs.count()
        assert docs.columns == columns and counts[name] > 0
    assert counts["near copies"] < counts["quality"]
