"""Fill-in-the-middle, quality scores and the conversation tree, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from complaintlake.llm import conversation_tree, fill_in_middle, quality

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "\n\t ", "a", "one two", " lead", "trail \n", "é", "Öl und Käse, 日本語 текст 🙂!", "x <P> y", "<M>", "half <S", "a b c", "\x00 \x1c q", "🙂" * 50]


def made_up_documents(spark, copies=12):
    """Odd texts under many ids, so every form and cut occurs; a long text, a repeated row, a row without an id."""
    rows = [(i, t) for i, t in enumerate(TEXTS * copies)] + [(900, "word ßé " * 40_000), (1, TEXTS[1]), (None, "no id here")]
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], "doc_id long, text string, form string, draw1 int").repartition(3), rows


def expected(doc_id, text, unit):
    text = text or ""
    ends = [0, *([m.end() for m in TOKEN.finditer(text)] if unit == "word" else range(1, len(text) + 1))]
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(ends[x % len(ends)] for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, len(ends) - 1, "plain", None, None, text
    if h[3] % 100 < 80:
        return doc_id, len(ends) - 1, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, len(ends) - 1, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("unit", ["word", "character"])
def test_fill_in_middle(spark, unit):
    docs, rows = made_up_documents(spark)
    made = fill_in_middle.fill_in_middle(docs, unit=unit).withColumn("restored", fill_in_middle.restored_text(F.col("output"), F.col("form")))
    got = sorted(map(tuple, made.collect()), key=str)
    assert got == sorted(((*expected(i, t, unit), t or "") for i, t in rows), key=str)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0), unit=unit).count() == 0


def noisy_corpus(spark):
    """Made-up prose (good) and tables of symbols (bad); every tenth label is missing, one text is very common."""
    rng = random.Random(5)
    words = ["".join(rng.choice(["ka", "lo", "mi", "tu", "ren", "é"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    rows = []
    for i in range(600):
        some = rng.choices(words, k=rng.randint(20, 200))
        rows.append((i, " | ".join(some) if i % 4 == 0 else " ".join(some) + ".", 0 if i % 4 == 0 else 1))
    rows += [(600 + i, rows[1][1], 1) for i in range(50)]
    docs = spark.createDataFrame([(i, t, 7) for i, t, _ in rows] + [(None, "no id", 7), (990, None, 7), (991, "", 7)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, q if i % 10 else None) for i, _, q in rows] + [(990, 1), (992, 0)], "doc_id long, quality int")
    return docs.repartition(3), labels, {i: q for i, _, q in rows}


def test_quality_on_texts_held_out(spark):
    docs, labels, truth = noisy_corpus(spark)
    model = quality.fit(docs, labels.where("doc_id % 3 != 0"))
    scores = [tuple(r) for r in quality.score_quality(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for _, s in scores)
    held_out = [(s >= 0.5) == bool(truth[i]) for i, s in scores if i in truth and i % 3 == 0]
    assert sum(held_out) / len(held_out) > 0.95
    assert {s for i, s in scores if i in (990, 991)} == {model.share}
    again = quality.fit(docs.repartition(5), labels.where("doc_id % 3 != 0"))
    assert again.dictionaries == model.dictionaries and abs(again.curve - model.curve).max() < 1e-6


def test_quality_without_two_labels(spark):
    docs, labels, _ = noisy_corpus(spark)
    for known, share in ((labels.where("quality = 1"), 1.0), (labels.limit(0), 0.5)):
        model = quality.fit(docs, known)
        assert {r.score for r in quality.score_quality(docs, model).collect()} == {share}
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_curve_finds_known_coefficients():
    import numpy as np

    x = np.column_stack([np.ones(40_000), np.random.default_rng(2).normal(size=(40_000, 2))])
    true = np.array([0.5, -2.0, 1.0])
    p = 1 / (1 + np.exp(-x @ true))
    both = np.concatenate([x, x])
    fitted = quality.fit_curve(both, np.repeat([1, 0], len(x)), np.concatenate([p, 1 - p]))
    assert abs(fitted - true).max() < 1e-3


def plain_tree(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    sequences = [(c, tuple((r or "", t or "") for r, t in turns or [])) for c, turns in conversations if c is not None]
    for c, turns in sequences:
        for d in range(len(turns) + 1):
            members[turns[:d]].append((c, len(turns) == d))
    for node in members:
        children[node[:-1]] += node != ()
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    least = lambda node: min(c for c, _ in members[node])
    ends = lambda node: hashlib.sha256(",".join(str(c) for c, last in sorted(members[node]) if last).encode()).hexdigest()
    return sorted((least(n), len(n), least(n[:-1]) if n else -1, len(m), children[n], leaves[n], saved[n], ends(n)) for n, m in members.items())


def made_up_conversations():
    """Invented turns: shared openings, many copies of one conversation, two that part after 70 turns, none at all."""
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hi", "hi ", "héllo", "", None, "12", "2"]))
    rows = [(i, [turn() for _ in range(rng.randint(0, 5))]) for i in range(150)]
    rows += [(i, [("user", "same"), ("assistant", "reply"), ("user", "bye")]) for i in range(200, 260)]
    rows += [(i, [("user", f"{j % 7}") for j in range(70)] + [("user", "x" * (i % 3))] * (i % 4)) for i in range(300, 312)]
    # The role's end and the text's start must not be confused.
    return rows + [(400, [("a", "bc")]), (401, [("ab", "c")]), (402, None), (None, [("user", "no id")]), (403, [("user", "long " * 50_000)]), (5, [("user", "id of another")])]


@pytest.mark.parametrize("rows_per_range", [200_000, 20])
def test_conversation_tree(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(conversation_tree, "ROWS_PER_RANGE", rows_per_range)
    rows = made_up_conversations()
    schema = "conv_id long, turns array<struct<role string, text string>>, depth int, node string"
    frame = spark.createDataFrame([(c, t, 1, "extra") for c, t in rows], schema)
    got = conversation_tree.prefix_tree(frame.repartition(4)).fillna(-1, ["parent_conv_id"])
    assert sorted(map(tuple, got.collect())) == plain_tree(rows)
    if rows_per_range > 20:
        assert conversation_tree.prefix_tree(frame.limit(0)).count() == 0


def test_gather_turns_orders_turns(spark):
    rows = [(1, 2, "b", "x"), (1, None, "c", None), (1, 1, None, "y"), (1, 1, None, "a"), (2, 5, "u", "z"), (None, 1, "u", "lost")]
    got = conversation_tree.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got.collect()} == {1: [("c", ""), ("", "a"), ("", "y"), ("b", "x")], 2: [("u", "z")]}
