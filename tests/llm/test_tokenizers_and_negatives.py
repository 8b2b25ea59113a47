"""Tokeniser rules, token alignment and hard negatives against plain versions of themselves."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenframe.llm import alignment, fertility, hard_negatives, queries

# Texts made up for these tests, with odd ones among them.
LINE = "one two three four five six seven eight nine ten"
TEXTS = [None, "", " ", " \n ", "x", "Él  dijo: “no” 漢字 it's", "a" * 5000, LINE, LINE, LINE + " eleven\n" + LINE, "a\x00b ▁ ﬁ",
         "<s> </s> <|endoftext|> [INST] <0x41>", "Wörter. " * 900, "tab\tand  spaces   \r\n end ", "🙂🙃 ok", " " * 900 + "x", LINE]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, copies int").repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_rules(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_plain_counts(spark, docs):
    got = {r[0]: r for r in fertility.apply_rules(docs, tokenizer("piece_bpe_32k.model")).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {i: tuple(r[n] for n in names) for i, r in got.items()} == {i: plain_rules(t) for i, t in enumerate(TEXTS)}
    assert got[7]["kept"] and got[8]["kept"] and not got[9]["kept"] and not got[0]["kept"]
    assert fertility.apply_rules(docs.where("false"), tokenizer("piece_bpe_32k.model")).count() == 0
    rng = np.random.default_rng(0)
    for n in (4, 5, 6, 30, 200):
        text = " ".join(rng.choice(list("abc"), n))
        assert fertility.plain_counts(text) == plain_rules(text)[:5]


def test_unusual_texts_are_rejected(spark):
    """Words of a language pass; the same number of hexadecimal strings does not."""
    rng = np.random.default_rng(1)
    words = "the quick brown fox and a lazy dog went over to their house while it was raining on green hills".split()
    usual = [" ".join(rng.choice(words, 60)) for _ in range(80)]
    odd = [" ".join(hashlib.md5(f"{i} {j}".encode()).hexdigest()[:8] for j in range(20)) for i in range(4)]
    made = spark.createDataFrame([(i, t, "en") for i, t in enumerate(usual + odd)], "doc_id long, text string, lang string")
    kept = {r[0]: r["kept"] for r in fertility.apply_rules(made, tokenizer("piece_bpe_32k.model")).collect()}
    assert sum(kept[i] for i in range(80)) >= 78 and not any(kept[i] for i in range(80, 84))


def plain_alignment(texts):
    """Alignment by the definition, with both libraries and loops over tokens."""
    import sentencepiece
    from tokenizers import Tokenizer
    a = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    symbols = alignment._byte_symbols()
    linked, counts = {}, Counter()
    for i, text in enumerate(texts):
        if not text:
            continue
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        data = ([bytes(symbols[c] for c in a.id_to_token(t)) for t in ids[0]],
                [bytes([int(p[3:5], 16)]) if b.is_byte(t) else p.replace("▁", " ").encode()
                 for t, p in zip(ids[1], map(b.id_to_piece, ids[1]))])
        if any(b"".join(d) != (" " + text).encode() for d in data):
            continue
        ends = [np.cumsum([len(x) for x in d]).tolist() for d in data]
        links = [(x, y) for e, x in zip(ends[0], ids[0]) for f, y in zip(ends[1], ids[1]) if e == f]
        groups, start = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [ends[0].index(end) + 1, ends[1].index(end) + 1]
            groups.append("|".join(",".join(map(str, ids[s][start[s]:stop[s]])) for s in (0, 1)))
            start = stop
        linked[i] = ids, links, groups
        counts.update(links)
    out = {i: (0, 0, 0, 0, 0, 0, "") for i in range(len(texts))}
    for i, (ids, links, groups) in linked.items():
        best = sum(counts[x] == max(n for (_, y), n in counts.items() if y == x[1]) for x in links)
        out[i] = (len(ids[0]), len(ids[1]), len(groups), len(links), best, sum(counts[x] for x in links),
                  hashlib.sha256(";".join(groups).encode()).hexdigest())
    return out


def test_alignment(spark, docs, monkeypatch):
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    expected = plain_alignment(TEXTS)
    assert expected[11][0] and expected[15][0]
    for share in (alignment.HOT_SHARE, 8):  # every text is hot, then only the one with three copies
        monkeypatch.setattr(alignment, "HOT_SHARE", share)
        got = {r[0]: tuple(r)[1:] for r in alignment.align_documents(docs, *paths).collect()}
        assert got == expected
    assert alignment.align_documents(docs.where("false"), *paths).count() == 0


def plain_negatives(rows):
    """Every anchor against every row."""
    usable = [(i, y, np.floor(256 * np.asarray(v, float))) for i, y, v in rows
              if y is not None and v is not None and None not in v and np.isfinite(v).all()]
    out = []
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        scored = sorted((-int(v @ vector), i, y) for i, y, v in usable if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            wanted = [s for s in scored if s[2] != label and 80 * p >= 100 * s[0] >= 100 * p]
            out += [(anchor, positive, rank + 1, s[1], -p, -s[0]) for rank, s in enumerate(wanted[:5])]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=8) * 0.3).tolist()) for i in range(600)]
    rows += [(600 + i, i % 3, rows[0][2]) for i in range(40)]  # equal vectors tie
    rows += [(700, None, rows[0][2]), (710, 1, None), (720, 1, [None] * 8), (730, 1, [float("nan")] * 8), (740, 1, [0.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit(1))
    expected = plain_negatives(rows)
    assert len(expected) > 500
    for block in (hard_negatives.BLOCK_ROWS, 150):
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
        monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 20)
        monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 40 if block == 150 else 1000)
        got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, got.collect())) == expected
    assert hard_negatives.mine_hard_negatives(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_boxes_leave_out_rows_that_cannot_count():
    """On clustered vectors, a search opens few leaves."""
    rng = np.random.default_rng(3)
    vectors = np.floor(np.repeat(rng.normal(size=(64, 8)) * 200, 128, axis=0) + rng.normal(size=(64 * 128, 8)) * 4)
    tree = hard_negatives.BoxTree(np.arange(len(vectors)), np.zeros(len(vectors)), vectors)
    opened = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            opened.append(at)
            return np.asarray(self)[at]

    tree.vectors = tree.vectors.view(Counted)
    tree.first(-1, vectors[0], 0, True, np.array([-np.inf]), np.array([np.inf]), 5)
    assert len(opened) <= 8


def test_jobs_return_a_row_for_each_document(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert queries.tokeniser_fertility(spark, folder).count() == n
    assert queries.tokenizer_alignment(spark, folder).count() == n
