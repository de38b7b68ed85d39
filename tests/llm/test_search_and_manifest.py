"""Fingerprints, hard negatives and manifests against plain versions, on small rows made up for the tests."""

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tally.llm import merkle, negatives, simhash
from tally.llm.topk import quantise


def _slow_fingerprint(text, size):
    words = (text or "").lower().split()
    runs = [" ".join(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_their_groups(spark):
    pick = random.Random(4)
    text = lambda n: " ".join(pick.choice(["the", "of", "Stone", "river,", "☃", "a"]) + str(pick.randrange(9)) for _ in range(n))
    texts = {i: text(pick.randint(1, 60)) for i in range(120)} | {200: "", 201: None, 202: " \n\t", 203: "one two", 204: "One  two", 205: text(9000)}
    for i in range(120, 160):  # near-copies
        words = texts[205].split()
        words[pick.randrange(9000)] = "changed"
        texts[i] = " ".join(words)
    prints = {i: _slow_fingerprint(x, 3) for i, x in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    # Columns whose names are used inside.
    rows = spark.createDataFrame([(i, x, 0, "b") for i, x in texts.items()], "doc_id long, text string, fingerprint int, component string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.similar_fingerprints(rows, shingle_words=3).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    assert len({g for _, g in got.values()}) < len(texts) - 40


def test_rows_without_an_id_are_linked_too(spark):
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "x y z"), (3, None)]
    got = simhash.similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter({(7, 7): 2, (None, 7): 1, (None, None): 1, (3, 3): 1})
    assert simhash.similar_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_large_bucket_is_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 20)
    pick = random.Random(8)
    # A chain: each value differs from the next in four bits, all of them low ones.
    chain = [0]
    for _ in range(150):
        chain.append(chain[-1] ^ sum(1 << b for b in pick.sample(range(20), 4)))
    far = [pick.getrandbits(63) | 1 << 62 for _ in range(50)]
    values = sorted({*chain, *far})
    links = simhash._close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4).collect()
    group = {v: v for v in values}
    for a, b in links:
        assert a in group and b in group
        group = {v: group[b] if g == group[a] else g for v, g in group.items()}
    assert len({group[v] for v in chain}) == 1 and len(set(group.values())) == 1 + len({*far} - {*chain})


def test_distances_in_bit_planes():
    pick = np.random.default_rng(1)
    prints = pick.integers(0, 2**63, 300, dtype=np.uint64)
    prints[100:] = prints[:200] ^ (np.uint64(1) << pick.integers(0, 63, 200, dtype=np.uint64)) ^ (np.uint64(1) << pick.integers(0, 63, 200, dtype=np.uint64))
    planes = simhash.bit_planes(prints)
    for radius in (1, 2, 3, 4, 7):
        for apart in (1, 63, 64, 100, 299):
            near = [i for i in range(300 - apart) if int(prints[i] ^ prints[i + apart]).bit_count() <= radius]
            assert simhash.close_at(planes, np.ones(300 - apart, bool), apart, radius).tolist() == near


def test_any_close_fingerprints_share_a_part():
    pick = random.Random(2)
    for n in (10, 10**6, 10**10):
        masks = simhash.part_masks(n, 4)
        for _ in range(200):
            differ = sum(1 << b for b in pick.sample(range(64), 4))
            assert any(differ & mask == 0 for mask in masks)


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(negatives, "CANDIDATES", 90)
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    pick = random.Random(6)
    centres = [[pick.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = [(i, [x + pick.gauss(0, 0.6) for x in centres[i % 4]][: pick.choice([20, 20, 12])], pick.randrange(3)) for i in range(300)]
    rows += [(300, None, 1), (301, [math.nan], 1), (302, [1.0, None], 0), (303, [1.0], None), (304, [], 2), (None, [1.0], 1), (305, rows[8][1], 1), (306, rows[8][1], 2)]
    weights = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = Counter()
    for anchor in (i for i in weights if i % 17 == 0):
        score = {i: sum(a * b for a, b in zip(weights[anchor][0], v, strict=False)) for i, (v, _) in weights.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if weights[i][1] == weights[anchor][1]][:5]:
            hard = [i for i in order if weights[i][1] != weights[anchor][1] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            expected.update((anchor, p, rank, i, score[p], score[i]) for rank, i in enumerate(hard, 1))
    vectors = spark.createDataFrame([(*row, 0, "x") for row in rows], "vec_id long, embedding array<double>, label int, asks int, id string")
    got = negatives.hard_negatives(vectors.withColumn("weights", quantise("embedding")), F.col("vec_id") % 17 == 0)
    assert Counter(map(tuple, got.collect())) == expected and len(expected) > 100
    assert negatives.hard_negatives(spark.createDataFrame([], "vec_id long, label int, weights array<long>"), F.lit(True)).count() == 0


def _hash(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def _slow_tree(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def test_manifest_proves_every_row(spark):
    # A large group, one of 17, single rows, and a repeated row; columns whose names are used inside.
    sizes = {"big": 4100, "é": 17, "": 1, None: 2, **{f"s{i}": 1 for i in range(14)}}
    rows = [(source, i, _hash(str(source), str(i)), "p", 1) for source, n in sizes.items() for i in range(n)] + [("é", 3, _hash("é", "3"), "p", 1)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, leaf string, proof string, pos int")
    got = merkle.manifest(docs, "source", ["doc_id"]).withColumn("folded", merkle.fold("leaf")).collect()
    assert Counter((r.source, r.doc_id, r.leaf, r.pos) for r in got) == Counter((s, i, leaf, pos) for s, i, leaf, _, pos in rows)
    roots = {s: _slow_tree([leaf for _, leaf in sorted((i, leaf) for x, i, leaf, *_ in rows if x == s)]) for s in sizes}
    root = _slow_tree([roots[s] for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))])
    assert all((r.subroot, r.root, r.folded) == (roots[r.source], root, root) for r in got)


def test_manifest_of_few_rows(spark):
    leaves = lambda rows: merkle.manifest(spark.createDataFrame(rows, "source string, doc_id long, leaf string"), "source", ["doc_id"]).collect()
    assert leaves([]) == []
    assert [tuple(r) for r in leaves([(None, None, "ab")])] == [(None, None, "ab", "ab", "ab", [])]
    one_each = leaves([("b", 1, "b0"), ("a", 1, "a0")])
    assert {(r.source, r.subroot, r.root, tuple(r.proof[0])) for r in one_each} == {("b", "b0", _hash("a0", "b0"), ("a0", "")), ("a", "a0", _hash("a0", "b0"), ("", "b0"))}


def test_changed_documents_are_found(spark):
    rows = [(1, "a", None, 3, "Abc", "Abc"), (2, "a", "en", None, "Abc", "abc"), (3, None, "en", 0, None, None), (4, "a", "en", 0, "", None), (None, "b", "en", 9, "x" * 100_000, "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, found_text string")
    got = {r.doc_id: r for r in merkle.audit(docs).collect()}
    assert {i: r.verified for i, r in got.items()} == {1: True, 2: False, 3: True, 4: False, None: True}
    assert got[1].leaf == _hash("1:1", "1:a", "-", "1:3", "3:Abc")
