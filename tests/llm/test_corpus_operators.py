"""Corpus operators against brute-force versions, on small rows made up for the test."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import os
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from complaintlake.llm import bpe, exact_dedup, language_id, line_dedup, lm_scoring, minhash_dedup, mixing, nearest, storage, substring_dedup, token_files
from complaintlake.llm.elias_fano import EliasFano
from complaintlake.llm.text_batches import slices
from complaintlake.session import local_path, new_workspace, shared_root

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
UPPER = {v: k for k, v in LOWER.items()}
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, size date, id int"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def made_up_texts():
    """Invented prose with copies, near copies, shared lines, odd blanks and a very long text."""
    rng = np.random.default_rng(3)
    syllables = ["ka", "lo", "mi", "tu", "ren", "sol", "via", "Der", "é", "ß"]
    some = lambda n: " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(n))
    shared = some(14)
    base = some(120)
    texts = [some(int(n)) for n in rng.integers(1, 80, 25)]
    texts += [f"{some(9)}\n  {shared.translate(UPPER) if i % 2 else shared}\t\n{some(5)}" for i in range(6)]
    texts += [base, base, base, base.replace("ka", "KA", 1), base + " " + some(4), some(6) + " " + base]
    texts += [None, None, "", " ", "\n\n", "a", "a  b", " lead", "trail ", "x \n y  z", "12 + 3 = 15!", "日本語 текст", "<|endoftext|> it's", "\x00 \x1c q"]
    texts += [some(4000), "long" * 400]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with clashing extra columns; one row comes twice and one has no id."""
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", None, dt.date(2020, 1, 1), i) for i, t in enumerate(made_up_texts())]
    rows += [rows[3], (None, "no id here", "en", "", True, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def pairs(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_exact_duplicates(docs, empty):
    groups = collections.defaultdict(list)
    for i, t in pairs(docs):
        groups[t or ""].append(i)
    expected = []
    for i, t in pairs(docs):
        same = groups[t or ""]
        keep = max((x for x in same if x is not None), default=None)
        expected.append((i, keep, len(same), i == keep, sha((t or "").encode())))
    got = [tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()]
    assert collections.Counter(got) == collections.Counter(expected)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_common_lines(docs, empty):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = collections.defaultdict(set)
    for i, t in pairs(docs):
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    expected = []
    for i, t in pairs(docs):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = line_dedup.remove_common_lines(docs).select("row.doc_id", "kept_text", "n_lines", "n_dropped")
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(expected)
    assert sum(x[3] for x in expected) >= 5
    assert line_dedup.remove_common_lines(empty).count() == 0


def test_mix_meets_its_targets(docs, empty):
    mixed = mixing.mix_sources(docs).collect()
    sizes = collections.Counter()
    for r in docs.collect():
        sizes[r.source] += len(words(r.text))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while full := {s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) >= 2 * sizes[s]}:
        target |= {s: 2.0 * sizes[s] for s in full}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
        if not open_:
            break
    target |= {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
    taken, largest = collections.Counter(), collections.Counter()
    for r in mixed:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source]) and r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    assert len(mixed) == docs.count()
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in sizes)
    assert sorted(map(repr, mixed)) == sorted(map(repr, mixing.mix_sources(docs.repartition(7)).collect()))
    copies = mixing.mixed_documents(docs)
    assert copies.columns == docs.columns and copies.count() == sum(r.repeats for r in mixed)
    assert mixing.mix_sources(empty).count() == 0


def test_bpe_equals_the_tokenizer_library(docs, empty):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    expected = [(i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in pairs(docs)]
    got = bpe.encode_and_decode(docs, path).select("doc_id", "ids", "decoded").collect()
    assert collections.Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got) == collections.Counter(expected)
    assert bpe.encode_and_decode(empty, path).count() == 0


def test_long_pieces_are_contracted_alike():
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(5)
    for text in ("a" * 1000, "".join(rng.choice(list("abcdeést"), 3000))):
        assert np.frombuffer(bpe.contract_long(text.encode(), ranks), "<u4").tolist() == library.encode_ordinary(text)


def test_decoding_takes_a_small_part_of_encoding():
    """Made-up words, nearly all different, so that no lookup of earlier ones helps."""
    rng = np.random.default_rng(6)
    syllables = ["ka", "lo", "mi", "tu", "ren", "sol", "via", "Der", "é", "ß"]
    texts = [" ".join("".join(rng.choice(syllables, 5)) for _ in range(500)) for _ in range(40)]
    coder = bpe.RankCoder(bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    began = time.process_time()
    ids = coder.encode(texts)
    encoded = time.process_time()
    assert coder.decode(ids) == [text.encode() for text in texts]
    assert time.process_time() - encoded < (encoded - began) / 6


def test_words_are_looked_up_without_punctuation_behind_them():
    asked = []
    lookup = bpe.ChunkLookup(lambda chunks: asked.extend(chunks) or [bpe.chunk_text(chunk).encode() for chunk in chunks])
    texts = ["Made up, made. Up; up!", "it's 3.5, up", "ends!? ", "déjà, жук, up\n(up)"]
    assert [lookup.encode([text])[0].decode() for text in texts] == texts
    assert asked.count("up") == 1 and "up," not in asked and "3.5," in asked and "жук," in asked


def test_tokenizer_gets_each_word_of_a_batch_once(monkeypatch):
    path = tokenizer_file("byte_bpe_50k.json")
    coder, library = token_files.TokenizerCoder(path), Tokenizer.from_file(path)
    library.encode_special_tokens = True
    got, ask = [], coder._ids
    monkeypatch.setattr(coder, "_ids", lambda texts: got.extend(texts) or ask(texts))
    monkeypatch.setattr(token_files, "JOINED_WORDS", 3)
    made_up = ["So tukaren, tukaren. tukaren", None, "", "tukaren", "one\ntukaren tukaren\n", "long" * 50, "é tukaren жук \u3000x", "two  blanks", " blank \x1c", "ends ", "it's 3.5 <|endoftext|>"]
    encoded = [np.frombuffer(ids, f"<u{coder.width}").tolist() for ids in coder.encode(pa.array(made_up))]
    assert encoded == [library.encode(text or "", add_special_tokens=False).ids for text in made_up]
    got.clear()
    coder.encode(pa.array([f"made {i % 7} up words" for i in range(500)]))
    coder.encode(pa.array([f"made {i % 7} up words" for i in range(500)]))
    assert sum(text.count("words") for text in got) == 2


def test_token_files_round_trip(spark, docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    folder = new_workspace(spark, "test-token-ids")
    got = token_files.read_token_files(spark, folder, token_files.write_token_files(docs, folder, path)).orderBy("start").collect()
    start, expected = 0, []
    for i, t in sorted(pairs(docs), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == expected
    folder = new_workspace(spark, "test-token-ids")
    assert token_files.read_token_files(spark, folder, token_files.write_token_files(empty, folder, path)).count() == 0


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [-(2**63), -1, 0, 2**63 - 1], sorted(np.random.default_rng(1).integers(0, 10**6, 3000).tolist())])
def test_elias_fano(values):
    coded, _ = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.int64)).to_bytes())
    assert coded.values().tolist() == values
    assert [coded[i] for i in range(0, len(values), 7)] == values[::7]


def test_languages_are_told_apart(spark, docs, empty):
    english = "the cat sat on the mat and then this dog went with them to that other house where they were".split()
    german = "der hund und die katze sind nicht mit dem mann in das haus gegangen weil es schon sehr spät war".split()
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(german if i % 2 else english, 60)), "de" if i % 2 else "en") for i in range(60)]
    labelled = spark.createDataFrame(rows[:40] + [(98, None, "en"), (99, "unlabelled", None)], "doc_id long, text string, lang string")
    model = language_id.fit(labelled)
    found = language_id.identify(spark.createDataFrame(rows[40:], "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_pred == r.row.lang and 0 < r.score <= 1 for r in found)
    everything = language_id.identify(docs, model).collect()
    assert len(everything) == docs.count()
    assert {r.lang_pred for r in everything if not re.search(r"[^\W\d_]", r.row.text or "")} == {"und"}
    unlearned = language_id.identify(docs, language_id.fit(empty)).collect()
    assert {(r.lang_pred, r.score) for r in unlearned} == {("und", 0.0)}


def test_language_model_scores(docs, empty):
    training = docs.where("doc_id % 3 > 0")
    counts = collections.Counter()
    for _, t in pairs(training):
        counts.update([*words(t), None])
    total, unit = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    expected = collections.defaultdict(list)
    for i, t in pairs(docs):
        tokens = [*words(t), None]
        expected[i].append((len(tokens), sum(counts[w] > 0 for w in tokens), sum(np.log10((counts[w] + 1) / unit) for w in tokens)))
    scored = lm_scoring.score_texts(docs, F.expr("doc_id % 3 > 0")).collect()
    assert len(scored) == docs.count()
    for r in scored:
        assert (r.n_tokens, r.n_known) in [x[:2] for x in expected[r.doc_id]] and r.train_tokens == total
        assert min(abs(r.base_score - x[2]) for x in expected[r.doc_id]) < 1e-6
        # A share of a known token's probability is its own frequency, as in the base score. An unknown one is spelled.
        assert r.score < 0 and (r.n_known < r.n_tokens or r.base_score + r.n_tokens * np.log10(lm_scoring.WHOLE) <= r.score)
    assert lm_scoring.score_texts(docs, F.lit(False)).where("n_known > 0").count() == 0
    assert lm_scoring.score_texts(empty, F.lit(True)).count() == 0


def asked_and_learned(asked, training):
    """Texts to score, then texts without an id to learn from, and what tells these apart."""
    return asked.withColumn("learn", F.lit(False)).unionByName(training.select(F.lit(None).cast("long").alias("doc_id"), "text", F.lit(True).alias("learn"))), F.col("learn")


def test_probabilities_of_different_texts_sum_to_one_at_most(spark):
    """All words of up to three of eight letters, alone in a text, most of them unknown."""
    letters = "abcdefgh"
    every = [x + y + z for x in letters for y in ["", *letters] for z in (["", *letters] if y else [""])]
    training = spark.createDataFrame([(w,) for w in every[::9] for _ in range(3)] + [("",)], "text string")
    asked = spark.createDataFrame(list(enumerate(["", *every])), "doc_id long, text string")
    scores = lm_scoring.score_texts(*asked_and_learned(asked, training)).where("doc_id is not null").collect()
    assert len(scores) == len(every) + 1
    assert 0.3 < sum(10**r.score for r in scores) <= 1


def test_suffix_tree_keeps_rare_contexts_of_any_script(spark, monkeypatch):
    """Made-up texts: a rare word in another script among many common ones."""
    common = spark.range(60_000).select(F.concat(F.lit("plain words here "), F.col("id").cast("string"), F.lit(" and more of them " * 4)).alias("text"))
    rare = spark.range(40).select(F.lit("жук").alias("text"))
    asked = spark.createDataFrame([(1, "жук"), (2, "кжу")], "doc_id long, text string")
    training = common.unionByName(rare)
    chances = {r.string: r.chance for r in lm_scoring.string_chances(*asked_and_learned(asked, training)).collect()}
    spelled = lm_scoring.strings(lm_scoring.spell(pa.array(["жук"]))[0])
    assert all(chances[s] > 0.7 for s in spelled[1:].tolist())
    scores = sorted(map(tuple, lm_scoring.score_texts(*asked_and_learned(asked, training)).where("doc_id is not null").collect()))
    monkeypatch.setattr(lm_scoring, "COMMON_STRINGS", 1)
    assert np.allclose([r[1:] for r in scores], [r[1:] for r in sorted(map(tuple, lm_scoring.score_texts(*asked_and_learned(asked, training)).where("doc_id is not null").collect()))], atol=1e-5)


def tables_left_by(spark, operator):
    """Which tables stay in the shared folder once ``operator`` has run."""
    folder = local_path(shared_root(spark))
    before = set(os.listdir(folder))
    operator()
    return sorted(name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before)


def test_suffix_tree_only_leaves_its_chances_on_disk(spark):
    docs = spark.createDataFrame([("ab ab ac",), (None,)], "text string")
    assert tables_left_by(spark, lambda: lm_scoring.string_chances(docs, F.lit(True))) == ["string-chances"]


def test_most_frequent_rows_up_to_a_number(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([0, 1, 1, 1, 5, 900])], "key long, n long")
    taken = {most: sorted(r.n for r in lm_scoring._most_frequent(counts, "n", most).collect()) for most in (0, 1, 4, 5, 6)}
    assert taken == {0: [], 1: [900], 4: [5, 900], 5: [1, 1, 1, 5, 900], 6: [0, 1, 1, 1, 5, 900]}


def test_suffix_tree_helps_on_unseen_texts(spark):
    """The base score gives every unknown word the chance of all of them; with words spelled evenly instead, it is a probability too."""
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    known = {w for r in docs.where("doc_id % 4 > 0").collect() for w in words(r.text)}
    spelled = sum(len(w.encode()) + 1 for r in docs.where("doc_id % 4 = 0").collect() for w in words(r.text) if w not in known)
    scored = lm_scoring.score_texts(docs, F.expr("doc_id % 4 > 0")).where("doc_id % 4 = 0")
    score, base = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base - spelled * np.log10(lm_scoring.SYMBOLS)


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates(docs, empty, n):
    def shingle_set(text):
        w = words(text)
        return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())

    rows = [(i, shingle_set(t)) for i, t in pairs(docs)]
    root = {i: i for i, _ in rows}
    for _ in rows:  # as often as the longest path could need
        for i, a in rows:
            for j, b in rows:
                if None not in (i, j) and a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    expected = collections.Counter((i, len(s), root[i], i == root[i]) for i, s in rows)
    assert collections.Counter(map(tuple, minhash_dedup.near_duplicates(docs, words=n).collect())) == expected
    assert minhash_dedup.near_duplicates(empty).count() == 0


def test_members_unlike_their_buckets_head_find_each_other(spark):
    """Made-up signatures: 1 heads the only bucket of 5, 6 and 7; only 5 and 6 are alike."""
    sketches = {1: bytes(128), 5: bytes([1] * 128), 6: bytes([1] * 100 + [2] * 28), 7: bytes([3] * 128)}
    signed = spark.createDataFrame([(key, key, [9], sketch) for key, sketch in sketches.items()], "id long, key long, bands array<long>, sketch binary")
    assert {tuple(r) for r in minhash_dedup._families(signed).select("key", "family").collect()} == {(5, 5), (6, 5)}


def test_near_copies_among_texts_of_stock_phrases(spark):
    """Texts made up of the same few phrases share many buckets; every planted near copy is found all the same."""
    rng = np.random.default_rng(5)
    phrases = [" ".join(f"w{i}x{k}" for k in range(8)) for i in range(60)]
    texts = [" ".join(phrases[i] for i in rng.choice(60, 24, replace=False)) for _ in range(3000)]
    copies = [f"{text} ends otherwise" for text in texts[:200]]
    rows = spark.createDataFrame(list(enumerate(texts + copies)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in minhash_dedup.near_duplicates(rows, words=2).collect()}
    assert all(found[3000 + i] == found[i] for i in range(200))


def test_large_families_are_compared_in_blocks(spark, docs, monkeypatch):
    short = spark.range(9000).select(F.lit(1).alias("family"), F.col("id").alias("key"), F.lit(20).alias("n_shingles"), F.lit(b"").alias("shingles"))
    groups = minhash_dedup.paired_blocks(short).groupBy("i", "j").count().collect()
    assert len(groups) == 15 and max(r["count"] for r in groups) < 4200
    whole = minhash_dedup.near_duplicates(docs, words=2).collect()
    monkeypatch.setattr(minhash_dedup, "BLOCK_SETS", 2)
    assert collections.Counter(minhash_dedup.near_duplicates(docs, words=2).collect()) == collections.Counter(whole)


def test_repeated_strings(docs, empty):
    first, expected = {}, collections.Counter()
    for i, t in pairs(docs):
        data = (t or "").encode()
        for p in range(len(data) - 49):
            if i is not None:
                first[data[p : p + 50]] = min(i, first.get(data[p : p + 50], i))
    for i, t in pairs(docs):
        data = (t or "").encode()
        covered = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 49):
            if i is not None and first[data[p : p + 50]] < i:
                covered[p : p + 50] = True
        starts = int((covered[:-1] & ~np.append(False, covered[:-2])).sum()) if data else 0
        expected[i, len(data), int(covered.sum()), starts, bytes(b for b, c in zip(data, covered, strict=False) if not c)] += 1
    got = substring_dedup.remove_repeated_strings(docs).collect()
    assert collections.Counter((*r[:4], bytes(r.kept)) for r in got) == expected
    assert substring_dedup.remove_repeated_strings(empty).count() == 0


def test_repeated_strings_across_groups_of_texts(spark, docs, monkeypatch):
    whole = collections.Counter((*r[:4], bytes(r.kept)) for r in substring_dedup.remove_repeated_strings(docs).collect())
    for name, size in (("GROUP_BYTES", 3000), ("SHARE_BYTES", 20_000), ("SHARE_STRINGS", 500)):
        monkeypatch.setattr(substring_dedup, name, size)
    assert collections.Counter((*r[:4], bytes(r.kept)) for r in substring_dedup.remove_repeated_strings(docs).collect()) == whole


def test_repeated_strings_are_kept_by_the_hundred_in_a_row(spark, monkeypatch):
    words = np.random.default_rng(3).integers(10**6, 10**7, (300, 60)).astype(str)
    texts = [" ".join(row) for row in words]
    docs = spark.createDataFrame(list(enumerate(texts + [text[100:] for text in texts])), "doc_id long, text string")
    saved, sizes = storage._saved, []
    monkeypatch.setattr(storage, "_saved", lambda df, path: sizes.append((table := saved(df, path)).count()) or table)
    assert substring_dedup.remove_repeated_strings(docs).agg(F.sum("n_removed")).first()[0] == sum(len(text) - 100 for text in texts)
    assert sum(sizes) < 100


def test_memory_of_a_batch_is_bounded():
    batch = pa.record_batch({"text": ["some words " * 900] * 600})
    tracemalloc.start()
    for part in slices(iter([batch])):
        substring_dedup._runs(part["text"], 50)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 150e6


def test_repeated_strings_only_leave_their_spans_on_disk(spark):
    docs = spark.createDataFrame([(1, "ab" * 40), (2, "x" + "ab" * 40)], "doc_id long, text string")
    assert tables_left_by(spark, lambda: substring_dedup.remove_repeated_strings(docs)) == ["covered-spans"]


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(300, 8)), 2).astype(np.float32)
    vectors[50:90] = vectors[50]  # equal vectors
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [(400, None, 0), (401, [0.0] * 8, 0), (402, [None] + [1.0] * 7, 0), (403, [float("nan")] * 8, 0), (404, [1.0, 2.0], 0), (None, [1.0] * 8, 0)]
    table = spark.createDataFrame(rows + odd + [rows[7]], "vec_id long, embedding array<float>, score int")
    got = collections.defaultdict(list)
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=6).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == list(range(0, 300, 10))
    exact = vectors.astype(np.float64)
    for q, found in got.items():
        score = (exact * exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:6]
        assert [x[:2] for x in found] == [(k, i) for k, i in enumerate(order, 1)]
        assert np.allclose([x[2] for x in found], score[order], rtol=0, atol=1e-12)
    few = nearest.nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert nearest.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
