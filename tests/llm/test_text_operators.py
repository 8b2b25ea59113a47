"""Each text operator against a plain version of itself, on small tables with odd rows."""

import os
import re
import textwrap
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from screenframe.llm import (
    chat_format, decontamination, labelled, licences, packing, quality, sharding, simhash, token_counts, toxicity,
    vector_search,
)

# Texts made up for these tests.
LINE = "one two three four five six seven eight nine ten eleven twelve"
ODD = [None, "", " \n ", "x", "Él  dijo: “no” 漢字 it's", "a" * 5000, LINE, LINE, LINE + " more", "Wörter. " * 900]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s" if i % 2 else None, 1.0) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark, docs, nothing):
    from tokenizers import Tokenizer
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    count = token_counts.count_tokens(F.col("text"), path)
    got = {r[0]: r[1] for r in docs.select("doc_id", count).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD)}
    assert nothing.select(count).count() == 0
    with open(path, encoding="utf-8") as f:
        transducer = token_counts.Transducer(f.read())
    rng = np.random.default_rng(0)
    for _ in range(500):  # chunks of a few bytes compose to the same count as the whole
        text = "".join(rng.choice(list("aabest'  \n\t.,!relmv0é 漢🙂"), rng.integers(1, 50)))
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert transducer.count(text.encode()) == transducer.count(text.encode(), 7) == expected


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([("b", LINE), ("a", "FIVE six"), ("c", None), ("d", "- -")], "item_id string, text string")
    for block in (decontamination.BLOCK_CHARS, 60):  # one automaton, and one for each pattern
        found = decontamination.find_passages(spark, items, F.col("text"), block_chars=block)
        got = {r[0]: r[1] for r in docs.select("doc_id", found).collect()}
        assert (got[8].n_words, got[8].n_hit, got[8]["items"]) == (13, 12, ["a", "b"])
        assert [ODD[8][s.start:s.end] for s in got[8].spans] == [LINE]
        assert all(got[i].n_hit == 0 for i in (0, 1, 2, 3, 4, 5, 9))
    nobody = decontamination.find_passages(spark, items.where("false"), F.col("text"))
    assert docs.where(nobody["n_hit"] > 0).count() == 0


def test_benchmark_passages_against_every_window(spark):
    # Made-up texts of few words, so that windows of three words often meet.
    rng = np.random.default_rng(8)
    words = ["a", "B", "é", "漢", "x1", "-", "İ", "b\x00c", "_"]
    texts = [" ".join(rng.choice(words, rng.integers(0, 30))) for _ in range(150)]
    items = {f"i{i}": " ".join(rng.choice(words, rng.integers(0, 7))) for i in range(25)}

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))

    expected = {}
    for i, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for name, item in items.items():
            asked = split(item)
            for w in [asked[k:k + 3] for k in range(max(1, len(asked) - 2))] if asked else []:
                for k in range(len(own) - len(w) + 1):
                    if own[k:k + len(w)] == w:
                        hit |= set(range(k, k + len(w)))
                        found.add(name)
        expected[i] = (len(own), len(hit), sorted(found))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    asked = spark.createDataFrame(list(items.items()) * 2, "item_id string, text string")
    for block in (10_000, 100):  # one automaton, and several
        found = decontamination.find_passages(spark, asked, F.col("text"), window=3, block_chars=block)
        got = {r[0]: (r[1].n_words, r[1].n_hit, r[1]["items"]) for r in docs.select("doc_id", found).collect()}
        assert got == expected


def test_licences_by_ordered_sentences(spark):
    s = licences.SENTENCES
    bsd = ["bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty"]
    texts = ["\n".join(s[i] for i in bsd), "\n".join(s[i] for i in reversed(bsd)),
             "Some words | and a table\nReleased under the MIT license.", s["bsd-grant"].replace(" ", "\n", 3), "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.sentences, r.licences) for r in licences.scan_licences(rows).collect()}
    assert got[0] == (bsd, ["BSD-2-Clause"]) and got[1] == (bsd[::-1], [])
    assert got[2] == (["mit-notice"], ["MIT"]) and got[3] == (["bsd-grant"], []) and got[4] == got[5] == ([], [])


def test_whole_licence_files(spark):
    # The owners are made up for this test.
    s = licences.SENTENCES
    mit = ["MIT License", "Copyright (c) 2024 Jane Doe", s["mit-grant"], s["mit-condition"]]
    bsd = ["BSD 3-Clause License", "Copyright (c) 2024, Jane Doe", s["bsd-grant"], "1. " + s["bsd-source"],
           "2. " + s["bsd-binary"], "3. " + s["bsd-endorsement"], s["bsd-warranty"].upper()]
    texts = [between.join(start + textwrap.fill(p, 78).replace("\n", "\n" + start) for p in paragraphs)
             for paragraphs in (mit, bsd) for start, between in (("", "\n\n"), ("", "\n"), (" * ", "\n *\n"), ("", "\r\n"))]
    texts += [" ".join(mit), " ".join(bsd), "Nobody said it was released under the MIT License."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.scan_licences(rows).collect()}
    assert [got[i] for i in range(len(texts))] == [["MIT"]] * 4 + [["BSD-3-Clause"]] * 4 + [["MIT"], ["BSD-3-Clause"], []]


def test_common_licences_and_notices(spark):
    # Notices, headers and beginnings of full texts; owners and programs are made up for this test.
    expected = {
        "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nCopyright (C) 1989": "GPL-2.0",
        "# Foo is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public\n"
        "# License as published by the Free Software Foundation; either\n# version 2 of the License, or (at your option) "
        "any later version.": "GPL-2.0",
        "modify it under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation; either version 2.1 of the License, or any later version.": "LGPL-2.1",
        "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n": "AGPL-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": "MPL-2.0",
        "Copyright Jane Doe\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or "
        "without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in "
        "all copies.\n": "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
        "granted.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\" AND": "0BSD",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.\n\nAnyone": "Unlicense",
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": "MIT",
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main;": "GPL-2.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "This project is not licensed under the MIT License.": None,
    }
    rows = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.scan_licences(rows).collect()}
    assert [got[i] for i in range(len(got))] == [[x] if x else [] for x in expected.values()]


def test_notices_that_name_several_licences(spark):
    # Notices made up for this test.
    expected = {
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main() {}": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: (BSD-3-Clause AND MIT) OR ISC": ["BSD-3-Clause", "ISC", "MIT"],
        "/* SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 */": ["GPL-2.0"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "This crate is dual-licensed under the MIT License\nand the Apache License 2.0.": ["Apache-2.0", "MIT"],
        "It is licensed under the MIT license and comes without support.": ["MIT"],
        "or MIT\nor the MIT License": [],
        "Sold to nobody and MIT": [],
    }
    rows = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.scan_licences(rows).collect()}
    assert [got[i] for i in range(len(got))] == list(expected.values())


def test_sentences_of_one_licence_with_others_between(spark):
    bsd2 = ["bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty"]
    bsd3 = [*bsd2[:3], "bsd-endorsement", bsd2[3]]
    bsd4 = [*bsd2[:3], "bsd-advertising", *bsd3[3:]]
    expected = [
        (bsd2[:2] + ["mit-named"] + bsd2[2:], ["BSD-2-Clause", "MIT"]),
        (bsd3[:4] + ["isc-named", "x"] + bsd3[4:], ["BSD-3-Clause", "ISC"]),
        (bsd4, ["BSD-4-Clause"]), (bsd3 + bsd2, ["BSD-2-Clause", "BSD-3-Clause"]),
        (["bsd-grant"] * 3 + bsd2 * 2, ["BSD-2-Clause"]), (bsd2[1:] + bsd2[:1], []),
        (["bsd-grant"] + ["x"] * 20_000 + bsd2[1:], ["BSD-2-Clause"]), ([], []),
    ]
    rows = spark.createDataFrame([(i, ids) for i, (ids, _) in enumerate(expected)], "i int, ids array<string>")
    got = dict(rows.select("i", licences.licences(F.col("ids"))).collect())
    assert [got[i] for i in range(len(got))] == [names for _, names in expected]


@pytest.mark.parametrize("n", [1, 2, 7, 100, 1000])
def test_permutation_is_one_to_one(spark, n):
    places = [r[0] for r in spark.range(n).select(sharding.permute(F.col("id"), n)).collect()]
    assert sorted(places) == list(range(n))


def test_shards_are_equal_and_reproducible(docs, nothing):
    first = sorted(sharding.shard_rows(docs, 4).collect())
    assert first == sorted(sharding.shard_rows(docs.repartition(5), 4).collect())
    assert sorted((r.shard, r.slot) for r in first) == sorted((i % 4, i // 4) for i in range(len(ODD)))
    assert [r.text_crc32 for r in first] == [zlib.crc32((t or "").encode()) for t in ODD]
    assert sharding.shard_rows(nothing, 4).count() == 0
    own = sharding.number_rows(docs.withColumn("row_number", F.lit("own")))
    assert sorted(r.row_number for r in own.collect()) == list(range(len(ODD)))


def test_near_duplicates_against_all_pairs(spark, docs, nothing):
    rng = np.random.default_rng(1)
    words = rng.choice([f"w{i}" for i in range(400)], 300).tolist()
    texts = ODD + [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in range(0, 300, 5)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_duplicates(rows, tile=7).collect()}

    def fingerprint(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3)
                     for i in range(len(texts))]
    assert [got[i].component_id for i in range(len(texts))] == component
    assert simhash.near_duplicates(nothing).count() == 0


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    def near_pair(seed):  # made-up texts whose fingerprints differ, but in few bits
        words = np.random.default_rng(seed).choice([f"w{i}" for i in range(400)], 300).tolist()
        texts = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in range(0, 300, 5)]
        prints = [simhash._fingerprint(t.encode(), 3) for t in texts]
        return next((texts[i], texts[j]) for i in range(60) for j in range(i)
                    if 1 <= ((prints[i] ^ prints[j]) % (1 << 64)).bit_count() <= 3)

    (a, near_a), (b, near_b), (c, near_c) = map(near_pair, (1, 2, 3))
    rows = [(5, near_a), (7, a), (7, b), (9, near_b), (3, c), (None, near_c)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id or 0, r.component_id) for r in found.collect())
    assert got == [(0, 3), (3, 3), (5, 5), (7, 5), (7, 7), (9, 7)]


def test_packing_is_whole_and_tight(docs, nothing):
    from tokenizers import Tokenizer
    path, size = tokenizer("word_bpe_49k.json"), 64
    pieces = docs.select("doc_id", F.inline(packing.token_pieces(F.col("text"), path, size)))
    packed = packing.pack(pieces, size, partition_pieces=4).collect()
    library = Tokenizer.from_file(path)
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        expected = [(s, len(ids[s:s + size]), zlib.crc32(np.array(ids[s:s + size], "<u4").tobytes()))
                    for s in range(0, len(ids), size)]
        assert sorted((r.start, r.length, r.ids_crc32) for r in packed if r.doc_id == i) == expected
    ends = {}
    for r in sorted(packed, key=lambda r: r.offset):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= size
    assert len(ends) <= -(-sum(ends.values()) // size) + 1
    own = pieces.withColumn("offset", F.lit("own")).withColumn("sequence_id", F.lit("own"))
    assert sorted(r.offset for r in packing.pack(own, size, partition_pieces=4).collect()) == sorted(r.offset for r in packed)
    assert packing.pack(nothing.select("doc_id", F.lit(1).alias("length"))).count() == 0


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(2)
    for _ in range(200):
        lengths = rng.integers(1, 100, rng.integers(1, 60))
        bins, _ = packing.best_fit_decreasing(lengths, 100)
        assert -(-lengths.sum() // 100) <= packing.lower_bound(lengths, 100) <= bins.max() + 1
    assert packing.lower_bound(np.full(9, 51), 100) == 9


def test_classifiers_on_held_out_texts(spark, docs, nothing):
    rng = np.random.default_rng(3)
    plain = [" ".join(rng.choice(["red", "green", "blue", "sky", "tree"], 20)) for _ in range(400)]
    rows = [(i, t + (" awfulword" if i % 4 == 0 else "") if i % 3 else t.upper() + "!!!" * 20, "s", "en")
            for i, t in enumerate(plain)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    marks = corpus.select("doc_id", F.contains("text", F.lit("awfulword")).cast("int").alias("toxic"),
                          (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    tested = marks.where(labelled.held_out(F.col("doc_id")))
    model = toxicity.fit_toxicity(corpus, marks)
    scored = corpus.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("p")).join(tested, "doc_id")
    assert scored.where((F.col("p") >= 0.5).cast("int") != F.col("toxic")).count() == 0
    weights = quality.fit_quality(corpus, marks)
    good = quality.score_quality(corpus, weights, F.col("source"), F.col("lang")).join(tested, "doc_id")
    assert good.where((F.col("score") >= 0.5).cast("int") != F.col("quality")).count() == 0
    assert docs.where(toxicity.toxicity(model, F.col("text")).between(0, 1)).count() == len(ODD)
    assert quality.score_quality(docs, weights, F.col("source"), F.col("source")).count() == len(ODD)
    unlabelled = toxicity.fit_toxicity(nothing, marks.where("false"))
    assert docs.where(toxicity.toxicity(unlabelled, F.col("text")) < 0.5).count() == len(ODD)


def test_toxicity_learns_a_large_vocabulary(spark):
    # Made-up words: each toxic text holds one of 600 insults, which share no beginnings.
    rng = np.random.default_rng(5)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    made_up = ["".join(w) for w in rng.choice(letters, (1_600, 8))]
    insults, plain = made_up[:600], made_up[600:]
    texts = [" ".join([*rng.choice(plain, 20), *([insults[i // 2 % 600]] if i % 2 else [])]) for i in range(12_000)]
    corpus = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(corpus, corpus.select("doc_id", "toxic"))
    tested = corpus.where(labelled.held_out(F.col("doc_id"))).select("toxic", toxicity.toxicity(model, F.col("text")).alias("p"))
    right = tested.select(F.avg(((F.col("p") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.95


def test_toxicity_learns_pairs(spark):
    # Made-up words: a text is toxic if it holds the first of both pairs or neither, so no word tells by itself.
    rng = np.random.default_rng(6)
    plain = ["".join(w) for w in rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (1_000, 8))]
    texts = [" ".join([*rng.choice(plain, 20), ("redfoo", "greenfoo")[i & 1], ("northbar", "southbar")[i >> 1 & 1]])
             for i in range(6_000)]
    corpus = spark.createDataFrame([(i, t, int(i % 4 in (0, 3))) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(corpus, corpus.select("doc_id", "toxic"))
    tested = corpus.where(labelled.held_out(F.col("doc_id"))).select("toxic", toxicity.toxicity(model, F.col("text")).alias("p"))
    right = tested.select(F.avg(((F.col("p") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.95


def test_conversations_read_back(spark):
    # Made-up turns, some holding the template's own control strings.
    turns = [(1, 0, "user", "<|end|>é<\\"), (1, 1, "assistant", "<|turn|>漢<"), (1, 2, "assistant", None), (2, None, None, "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.format_conversations(rows).collect()}
    assert chat_format.read_turns(got[1].formatted) == [(r, t or "") for _, _, r, t in turns[:3]]
    assert chat_format.read_loss_text(got[1].formatted, got[1].loss) == "<|turn|>漢<"
    assert chat_format.read_turns(got[2].formatted) == [("", "x")] and got[2].loss == []
    assert chat_format.format_conversations(rows.where("false")).count() == 0


def test_vector_search_recall(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 16))
    vectors[700:760] = vectors[20]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 1500, 20))
    met = 0
    for q, ids in found.items():
        score = (vectors * vectors[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:20]
        met += len(set(best) & set(ids))
    assert met >= 0.9 * 20 * len(found)
    assert vector_search.nearest_vectors(table.where("false"), F.lit(True)).count() == 0
