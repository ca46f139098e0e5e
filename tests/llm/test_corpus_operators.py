"""Operators against brute force, exact round trips and held-out rows, on small made-up rows."""

import io
import random
import zipfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteomart.llm import decontamination, embeddings, huffman, langid, lattice, lm_score, packing
from meteomart.llm import sharding, simhash, token_files, tokens, toxicity, warc
from meteomart.llm.components import connected_components
from tests.conftest import spark  # noqa: F401

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so") for b in ("ta", "ven", "dor", "lis", "pum", "x")]
ODD = [None, "", " ", "one", "a  b", "x\n y", "é 一二 'S <|endoftext|>", "z" * 5000]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)],
                                 "doc_id long, text string, score string")


def test_components_of_chains_and_repeats(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(5, 5), (30, 29), (29, 30), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert found == {**{i: 1 for i in range(1, 21)}, 29: 29, 30: 29}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_sharding_moves_rows_only_to_the_new_shard(spark):
    docs = spark.range(3000).withColumn("slot", F.lit("replaced"))
    rows = sharding.assign_shards(docs, "id", [1, 1, 2], [1, 1, 2, 1]).collect()
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    for shard, share in ((0, 0.25), (1, 0.25), (2, 0.5)):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) / 3000 - share) < 0.04
    assert sharding.assign_shards(docs.limit(0), "id", [1.0]).count() == 0


def test_anchors_cover_all_close_fingerprints():
    rng = random.Random(1)
    for _ in range(300):
        x = rng.getrandbits(63)
        y = x ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(3)))
        home = simhash.anchors(np.array([x]), 0)[0][0]
        assert home in simhash.anchors(np.array([y]), 2)[0]


def test_simhash_groups_match_all_pairs(spark):
    base = [prose(i, 60) for i in range(12)]
    texts = base + [b + " kata" for b in base] + base[:3] + ODD
    rows = simhash.simhash_groups(documents(spark, texts)).collect()
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in rows} == group
    kept = simhash.one_per_group(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(group.values()) and len(kept.columns) == 3


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.read_vocabulary("byte_bpe_50k.json")


def plain_ids(vocabulary, text):
    tokenizer = Tokenizer.from_str(vocabulary)
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(name):
    vocabulary = tokens.read_vocabulary(name)
    encoder = tokens.TextEncoder(vocabulary, max_words=20)  # forgets again and again
    texts = ODD + [prose(i, 50) + ".\nNext, it's 12." for i in range(5)]
    texts += ["Word word. WORD, Éa. éa", "Σας Σ.", "b.\nWord Word.\nB", "a\n\nb", " c \n d", "A.b,\nc"]
    for _ in range(2):
        for text in texts:
            assert encoder.encode([text])[0].tolist() == plain_ids(vocabulary, text)


def test_words_with_marks_are_learned_once():
    vocabulary = tokens.read_vocabulary("word_bpe_49k.json")
    encoder, plain = tokens.TextEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    texts = ["Word, wörd. WORD! (word) \"wörd\"...\nWord?", "it's 'word', Word's; 'tis x_1½ 'Sword'", "\x1cword\x85word ,", " "]
    for text, ids in zip(texts[:1], encoder.encode(texts[:1])):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    assert {p for p in encoder._words if any(c.isalpha() for c in str(p))} == {"word", "wörd"}
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_holds_every_token_once(spark, vocabulary):
    texts = ODD + [prose(i, 5 + 37 * i % 400) for i in range(60)]
    rows = packing.pack_documents(documents(spark, texts).repartition(3), vocabulary, size=128).collect()
    windows, pieces = {}, {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= 128
    assert sum(sum(n for _, n in p) < 128 for p in windows.values()) <= 3  # one for each task
    for doc, text in enumerate(texts):
        ids, end = np.array([*plain_ids(vocabulary, text), 0], "<u4"), 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert r.start == end and r.doc_tokens == len(ids)
            end += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start:end].tobytes())
        assert end == len(ids)


def test_huffman_round_trip_and_limit():
    rng = np.random.default_rng(0)
    symbols = np.minimum(rng.geometric(0.4, 5000), 30)
    counts = np.bincount(symbols)
    for limit in (5, 16):
        code = huffman.Code(huffman.code_lengths(counts, limit))
        assert code.limit <= limit
        assert (2.0 ** -code.lengths[code.lengths > 0].astype(float)).sum() == 1
        for n in (0, 1, 255, 257, 5000):
            packed, offsets = code.encode(symbols[:n])
            assert (code.decode(packed, offsets, n) == symbols[:n]).all()


def test_token_files_round_trip(spark, vocabulary):
    texts = ODD + [prose(i, 40) for i in range(30)]
    found = token_files.token_file_digests(documents(spark, texts).repartition(4), vocabulary)
    start = 0
    for r in sorted(found.collect()):
        ids = np.array([*plain_ids(vocabulary, texts[r.doc_id]), 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_file_digests(documents(spark, []), vocabulary).count() == 0


def test_warc_round_trip(spark):
    pages = [(1, "http://a/ b", "<p>x"), (2, None, "<p>x"), (3, "http://c", None), (4, "u", ""), (-5, "u", "é")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    listed = warc.write_archives(frame, warc.run_folder(spark, "warc-test"))
    rows = {r.page_id: r for r in warc.read_records(listed, with_payload=True).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in rows.items()} == {
        1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("revisit", 4, 0), 4: ("response", None, 0),
        -5: ("response", None, 2)}
    assert bytes(rows[-5].payload).decode() == "é"
    for r in listed.collect():  # any ZIP reader opens the archives
        with zipfile.ZipFile(r.path.removeprefix("file:")) as archive:
            assert archive.testzip() is None


def test_zip_directory_with_wide_fields():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        archive.writestr("small", b"abc")
        with archive.open("wide", "w", force_zip64=True) as member:
            member.write(b"defg")
        archive.writestr("deflated", b"x" * 100, zipfile.ZIP_DEFLATED)
        archive.comment = b"note"
    found = warc.stored_members(data)
    assert {n: data.getvalue()[a:a + s] for n, (a, s) in found.items()} == {"small": b"abc", "wide": b"defg"}


def test_language_of_held_out_texts(spark):
    # Two made-up languages with their own letters.
    texts = [(prose(i, 30).translate(str.maketrans("aeiou", "åéíöü" if i % 2 else "aeiou")), "xy"[i % 2])
             for i in range(60)]
    model = langid.train_language_model(spark.createDataFrame(texts[:40], "text string, lang string"))
    rows = langid.identify_languages(documents(spark, [t for t, _ in texts[40:]] + [None, "", "12 !"]), model)
    rows = sorted(rows.collect())
    assert [r.lang_pred for r in rows] == [k for _, k in texts[40:]] + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in rows)


def test_copies_take_one_place_in_the_language_sample(spark, monkeypatch):
    monkeypatch.setattr(langid, "train", lambda texts, labels: sorted(texts))
    rows = [(t, "x") for t in ["same"] * 50 + ["also same"] * 50 + ["one", "two", "three"]]
    found = langid.train_language_model(spark.createDataFrame(rows, "text string, lang string"), per_language=5)
    assert found == ["also same", "one", "same", "three", "two"]


def test_block_index_is_exact():
    rng = np.random.default_rng(0)
    dense = rng.random((3000, 30)) * (rng.random((3000, 30)) < 0.1)
    dense = dense[dense.any(axis=1)]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = toxicity.BlockMaxIndex([(np.flatnonzero(d), d[d > 0]) for d in dense], 30)
    for query in dense[:50]:
        _, scores = index.nearest(np.flatnonzero(query), query[query > 0], 9)
        assert np.allclose(scores, np.sort(dense @ query)[::-1][:9])


def test_nearest_examples_of_many_texts_at_once():
    rng = np.random.default_rng(5)
    dense = rng.random((300, 400)) * (rng.random((300, 400)) < np.where(np.arange(400) < 40, 0.4, 0.02))
    dense[:, 0] += 0.01  # no vector is empty
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    sparse = [(np.flatnonzero(d), d[d > 0]) for d in dense]
    index = toxicity.BlockMaxIndex(sparse, 400)
    nothing = (np.empty(0, np.int64), np.empty(0))
    found = index.nearest_of_each([*sparse[:70], nothing], 7)
    for query, (rows, cosines) in zip(dense, found[:70]):
        assert np.allclose(cosines, np.sort(dense @ query)[::-1][:7], atol=1e-5)
        assert np.allclose(dense[rows] @ query, cosines, atol=1e-5)
    assert len(found) == 71 and not len(found[70][0])


def test_toxic_evidence_has_the_cosine_over_all_terms():
    texts = [prose(i, 30) + (" grumbal" if i % 5 == 0 else "") for i in range(80)] + ["", None]
    toxic = np.array([int(i % 5 == 0) for i in range(80)] + [0, 0])
    model = toxicity.learn_toxicity(list(range(82)), toxic, list(toxicity.text_terms(texts)))
    counts = [Counter(t for w in (text or "").split() for t in (w, (w[:4],))) for text in texts]
    share = toxic.mean()

    def weight(term):
        have = np.array([term in c for c in counts])
        bad, other = have[toxic == 1].sum(), have[toxic == 0].sum()
        apart = np.log((bad + share) / (toxic.sum() + 1)) - np.log((other + 1 - share) / ((toxic == 0).sum() + 1))
        return np.log(83 / have.sum()) * (abs(apart) + 0.01)

    weights = {t: weight(t) for t in set().union(*counts)}
    vectors = np.array([[(1 + np.log(c[t])) * w if t in c else 0 for t, w in weights.items()] for c in counts[:80]])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for i, terms in enumerate(toxicity.text_terms(texts[:80])):
        _, evidence = model.score(*terms)
        assert np.allclose([e[1] for e in evidence], np.sort(vectors @ vectors[i])[::-1][:3], atol=1e-5)


def test_toxicity_of_held_out_texts(spark):
    # "grumbal" and "snorvel" are made-up insults.
    texts = [(i, prose(i, 40) + (" grumbal" if i % 8 == 0 else " snorvels" if i % 8 == 4 else ""), int(i % 4 == 0))
             for i in range(400)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(frame.filter("doc_id < 300"))
    rows = toxicity.score_toxicity(frame.filter("doc_id >= 300"), model).collect()
    assert all(r.predicted == r.toxic for r in rows)
    odd = toxicity.score_toxicity(documents(spark, ODD), model).collect()
    assert all(0 <= r.score < 0.7 for r in odd)
    assert toxicity.train_toxicity(frame.filter("toxic = 0")) is None


def test_leaks_with_edits_are_found(spark):
    rng = random.Random(3)
    new = lambda n: ["".join(rng.choices("bcdfgklmnprst", k=6)) for _ in range(n)]
    items = [" ".join(new(20 + i)) for i in range(12)]
    edited = []
    for item in items:
        words = item.split()
        words[3:4] = []
        words[12] = "other"
        edited.append(" ".join(new(50) + words + new(50)))
    texts = [" ".join(new(9)) + ". " + i.upper() for i in items] + edited + [" ".join(new(200)), *ODD]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(99, "the"), (98, None)],
                                      "item_id long, text string")
    rows = decontamination.find_leaks(documents(spark, texts), benchmark, recall=0.99).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i, i % 12) for i in range(24)}
    assert {r.doc_id: r.distance for r in rows} == {i: 2 * (i >= 12) for i in range(24)}
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_and_items_without_spaces_are_found():
    long = "今天天气很好我们去公园散步吧"
    index = decontamination.BenchmarkIndex([(7, "Kata lo"), (8, "kata, LO!"), (9, long), (5, "?!")], 0.2, 0.95)
    texts = ["mi kata", "lo kata lo kata lo", "ru " + long.replace("很", "真") + " so", "你" + long]
    numbers = [n for t in texts for n in [*(index.vocabulary.get(w, 0) for w in decontamination.words(t)), -1]]
    found = {(d, index.ids[i]): v for (d, i), v in index.leaks(np.array(numbers, np.int32)).items()}
    assert {k: v[0] for k, v in found.items()} == {(1, 7): 0, (1, 8): 0, (2, 9): 1, (3, 9): 0}
    assert found[1, 7] == (0, 1)


def test_recall_is_measured_on_every_item():
    index = decontamination.BenchmarkIndex([(i, prose(i, 12)) for i in range(450)], 0.2, 0.5)
    assert {item for item, _ in index._edited(np.random.default_rng(0))} == set(range(450))


def test_lattice_points_are_nearest():
    rng = np.random.default_rng(0)
    x = rng.normal(0, 2, (200, 8))
    near = lattice.nearest_points(x)
    around = near[:, None] + lattice.NEIGHBOURS
    assert (((x - near) ** 2).sum(1) <= ((x[:, None] - around) ** 2).sum(2).min(1) + 1e-9).all()


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_BLOCK", 16)  # cells are compared in several blocks
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(4, 16))
    vectors = np.concatenate([c + rng.normal(0, 0.12, (25, 16)) for c in centres] + [rng.normal(size=(40, 16))])
    vectors = np.concatenate((vectors, vectors[:5]))
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in embeddings.embedding_groups(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), tables=12).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert [found[i].n_links for i in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    root = np.arange(len(vectors))
    for _ in root:
        root = np.where(linked, root[None, :], len(root)).min(axis=1)
    assert [found[i].component_id for i in range(len(vectors))] == root.tolist()
    assert all(found[500 + i][1:] == (0, 500 + i, True) for i in range(len(odd)))


def test_target_like_texts_score_lower(spark):
    texts = [prose(i, 60) if i % 2 else prose(i, 60).replace("a", "##") for i in range(40)] + [None, ""]
    docs = documents(spark, texts).withColumn("good", F.when(F.col("doc_id") < 20, F.col("doc_id") % 2 == 1))
    rows = sorted(lm_score.cross_entropy_difference(docs, "good").collect())
    assert max(r.score for r in rows[21:40:2]) < min(r.score for r in rows[20:40:2])
    assert rows[40].score is None and rows[41].score is None


def test_word_chances_add_up_to_one():
    texts = [prose(i, 300) for i in range(4)]
    block = lm_score.Block(texts, np.array([True, True, False, False]))
    counts = block.counts()
    words, pairs = np.unique(block.word), dict(zip(zip(block.before, block.word), block.pair))
    for model in counts:
        common = model[words] / model[block.all]
        assert np.isclose(common.sum(), 1)
        for before in words:
            seen = np.array([model[pairs[before, w]] if (before, w) in pairs else 0 for w in words])
            assert np.isclose(lm_score.after_word(seen, model[before], common).sum(), 1)


def test_word_order_and_letters_tell_texts_apart(spark):
    # Made-up texts of the same words in two orders, and of two letters with accents.
    rng = random.Random(5)
    ordered = lambda a, b: " ".join(f"{a} {b}" if rng.random() < 0.9 else f"{b} {a}" for _ in range(60))
    for wanted, other in ((lambda: ordered("kata lo", "mi ruven"), lambda: ordered("lo kata", "ruven mi")),
                          (lambda: " ".join(rng.choices(["pà", "tà"], k=60)),
                           lambda: " ".join(rng.choices(["pü", "tü"], k=60)))):
        texts = [(wanted if i % 2 else other)() for i in range(40)]
        docs = documents(spark, texts).withColumn("good", (F.col("doc_id") < 20) & (F.col("doc_id") % 2 == 1))
        rows = sorted(lm_score.cross_entropy_difference(docs, "good").collect())
        assert max(r.score for r in rows[21::2]) < min(r.score for r in rows[20::2]) - 0.1


def test_scores_do_not_depend_on_blocks(spark, monkeypatch):
    docs = documents(spark, [prose(i, 60) for i in range(30)] + ODD).withColumn("good", F.col("doc_id") < 9)
    whole = sorted(lm_score.cross_entropy_difference(docs.coalesce(1), "good").collect())
    monkeypatch.setattr(lm_score, "_BLOCK", 700)
    parts = sorted(lm_score.cross_entropy_difference(docs.repartition(5), "good").collect())
    assert [r.doc_id for r in whole] == [r.doc_id for r in parts]
    for a, b in zip(whole, parts):
        assert a.score is b.score is None or np.isclose(a.score, b.score)
