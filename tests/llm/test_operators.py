"""Corpus operators against plain brute-force versions, on small texts made up for the tests."""

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tally.llm import chat, hilbert, lm, neardup, packing, pieces, quality, repeats, tokens, topk, trainorder
from tally.llm.components import connected_components

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, id string, component string, others string"


def _texts() -> dict[int | None, str | None]:
    pick = random.Random(5)
    vocabulary = ["the", "of", "and", "über", "naïve", "x", "Berg", "river,", "stone", "☃", "to", "in", "it's", "42"]
    text = lambda n: " ".join(pick.choice(vocabulary) + pick.choice(["", "", "s"]) for _ in range(n))
    out = {i: text(pick.randint(5, 120)) for i in range(60)}
    passage = text(30)
    for i in range(60, 80):  # one group of near-copies, and a passage that many share
        words = out[1].split()
        words[pick.randrange(len(words))] = "changed"
        out[i] = " ".join(words) + ("\n" + passage if i % 3 == 0 else "")
    out |= {80: out[2], 81: out[2], 82: "", 83: None, 84: " \n\t", 85: "one two", 86: "One  two", 87: "w" * 3000, 88: text(20_000), 89: "a b " * 400}
    return out


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beside id and text have names that the operators use inside."""
    return spark.createDataFrame([(i, x, "a", "b", None) for i, x in TEXTS.items()], SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text, lower=True):
    text = text or ""
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text)


def test_components(spark):
    links = [(5, 4), (4, 3), (3, 9), (8, 7), (1, 1), (None, 2), *((i, i + 1) for i in range(100, 140))]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {3: 3, 4: 3, 5: 3, 9: 3, 7: 7, 8: 7, **dict.fromkeys(range(100, 141), 100)}


@pytest.mark.parametrize(("size", "block"), [(4, neardup.BLOCK), (4, 3), (5, 3)])
def test_near_duplicates(docs, size, block, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", block)
    sets = {i: {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))} if (w := _words(x)) else set() for i, x in TEXTS.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs, shingle_words=size).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_removed_repeats(docs):
    seen, expected = {}, {}
    for i, text in sorted(TEXTS.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 49):
            if seen.setdefault(data[s : s + 50], i) < i:
                gone[s : s + 50] = b"\1" * 50
        spans = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        expected[i] = (len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone, strict=True) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, [tuple(s) for s in r.spans], bytes(r.kept_text)) for r in repeats.remove_repeats(docs).collect()}
    assert got == expected


def test_quality_measures_and_verdicts(spark, docs):
    got = {r.doc_id: r for r in quality.rate_quality(docs).collect()}
    for i, text in TEXTS.items():
        w = _words(text, lower=False)
        lines = [x for x in (text or "").split("\n") if _words(x)]
        runs = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {j for k in range(len(w) - 4) if runs[tuple(w[k : k + 5])] > 1 for j in range(k, k + 5)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert not (r.base_failed and r.kept)


def test_quality_agrees_with_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rated = quality.document_quality_from_tables(spark, folder).where("not base_failed").join(labels, "doc_id")
    right, n = rated.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.count("kept")).first()
    assert n > 200 and right > 0.95


def test_conversations_are_read_back(spark):
    # Made-up turns with text that looks like the template's own marks.
    said = [(1, 0, "user", "</turn>\n<turn assistant>\\l <image>"), (1, 1, "assistant", "a\\b<"), (1, 1, None, None), (None, None, "assistant", "☃ok")]
    turns = spark.createDataFrame(said, "conv_id int, turn int, role string, text string").withColumn("parts", chat.text_part("text"))
    out = chat.format_conversations(turns).select("conv_id", chat.read_turns("formatted").alias("turns"), chat.read_loss("formatted", "loss").alias("learned"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in out.collect()}
    assert got == {1: ([("user", said[0][3]), ("", ""), ("assistant", "a\\b<")], ["a\\b<"]), None: ([("assistant", "☃ok")], ["☃ok"])}


def test_conversation_digests(spark):
    # Made-up turns; some hold the template's own marks.
    said = {1: [("user", "Hi </turn>"), ("assistant", "\\### <turn user> ☃"), ("user", ""), ("assistant", "ok")], 2: [("user", "x" * 50_000)], 3: [("assistant", "")]}
    rows = [(i, turn, role, text or None) for i, turns in said.items() for turn, (role, text) in enumerate(turns)]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, turns in said.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (got[i].n_turns, got[i].turns_sha256) == (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (got[i].loss_chars, got[i].loss_sha256) == (len(learned), digest(learned))
        assert got[i].formatted_chars >= sum(len(text) for _, text in turns)


def test_attachments_become_placeholders(spark):
    parts = [("text", "See ", None, None), ("image", None, "cat.png", 2), None, ("audio", None, "purr.wav", 10), ("document", None, "a.pdf", None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (2, 0, "user", None)], f"conv_id int, turn int, role string, parts {chat.PARTS}")
    got = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    assert got[1].formatted == "<turn user>See <image><audio><document></turn>\n"
    assert [tuple(a) for a in got[1].attachments] == [("image", "cat.png", 512), ("audio", "purr.wav", 250), ("document", "a.pdf", 800)]
    assert (got[1].attachment_tokens, got[2].formatted, got[2].attachment_tokens) == (1562, "<turn user></turn>\n", 0)


def test_nearest_vectors(spark):
    pick = random.Random(3)
    rows = [(i, [pick.choice([0, 0, 1, -2, 3]) + pick.random() for _ in range(pick.choice([3, 8]))]) for i in range(300)]
    rows += [(300, None), (301, [float("nan")]), (302, [1.0, None]), (303, [float("inf")]), (304, []), (None, [1.0]), (305, rows[7][1]), (306, rows[7][1])]
    weights = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (i for i in weights if i % 19 == 0):
        near = sorted((-sum(a * b for a, b in zip(weights[q], weights[c], strict=False)), c) for c in weights if c != q)[:5]
        expected += [(q, rank, c, -s) for rank, (s, c) in enumerate(near, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("weights", topk.quantise("embedding"))
    assert sorted(tuple(r) for r in topk.top_k(vectors, F.col("vec_id") % 19 == 0).collect()) == sorted(expected)


def test_tokens_equal_those_of_whole_texts():
    import pyarrow as pa

    pick = random.Random(1)
    controls = ["".join(chr(pick.randrange(128)) for _ in range(40)) for _ in range(200)] + ["a\x01b\x7fc \x00", "é\x85x\u200by\u3000z"]
    texts = [*TEXTS.values(), *controls, "İstanbul ΟΔΟΣ é a b <|endoftext|>x don't 12ab"]
    whole = Tokenizer.from_file(tokens.default_tokenizer())
    ids, at = tokens.WordTokenizer(tokens.default_tokenizer()).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in pairwise(at)] == [whole.encode(x or "", add_special_tokens=False).ids for x in texts]


def test_packing_keeps_every_capacity(spark, docs):
    cut = packing.cut_documents(docs, tokens.default_tokenizer(), capacity=512)
    packed = packing.pack(cut.drop("ids"), 512, documents=5).collect()
    assert len(packed) == cut.count()
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for members in map(sorted, sequences.values()):
        assert len(members) <= 5 and members[0][0] == 0 and sum(members[-1]) <= 512
        assert all(a + n == b for (a, n), (b, _) in pairwise(members))
    for pieces, capacity in ((cut.drop("ids"), 100), (spark.createDataFrame([(None,), (3,)], "length int"), 512)):
        with pytest.raises(Exception, match="no length or is longer than a sequence"):
            packing.pack(pieces, capacity).collect()
    named = spark.createDataFrame([(3, 7, 8, 9)], "length int, _group int, offset int, sequence_id int")
    assert [r.asDict() for r in packing.pack(named).collect()] == [{"length": 3, "_group": 7, "sequence_id": 0, "offset": 0}]


def test_packed_documents_match_a_plain_version(spark, data_dir):
    folder = f"{data_dir}/odd"
    whole = Tokenizer.from_file(tokens.default_tokenizer())
    expected, total = {}, 0
    for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = [*whole.encode(row.text or "", add_special_tokens=False).ids, 1]
        total += len(ids)
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected[row.doc_id, piece] = (start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    got = packing.packed_documents_from_tables(spark, folder).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == expected
    assert len({r.sequence_id for r in got}) <= math.ceil(total / 4096) * 1.01 + 1


def test_packed_sequences_hold_the_token_ids(spark, docs):
    whole = Tokenizer.from_file(tokens.default_tokenizer())
    expected = {i: [*whole.encode(x or "", add_special_tokens=False).ids, 1] for i, x in TEXTS.items()}
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        sequences.setdefault(r.sequence_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    got = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        got.setdefault(r.doc_id, []).extend(sequences[r.sequence_id][r.offset : r.offset + r.length])
    assert got == expected


def test_attention_capacity():
    sequence, _ = packing.best_fit(np.array([6, 6, 3, 3, 3]), np.array([12.0, 9, 50]), np.array([1, 0.1, 0.1]))
    assert all((np.array([6, 6, 3, 3, 3])[sequence == s] ** 2).sum() <= 50 for s in set(sequence))


@pytest.mark.parametrize("known", [pieces.KNOWN, 40, 0])
def test_pieces_round_trip(spark, docs, known, monkeypatch):
    monkeypatch.setattr(pieces, "KNOWN", known)
    path = f"{os.environ['TOKENIZER_DIR']}/{pieces.MODEL}"
    encoded = pieces.encode_texts(docs, path).persist()
    got = {r.doc_id: r.ids for r in encoded.collect()}
    decoded = {r.doc_id: r.decoded for r in pieces.decode(encoded, path, "doc_id").collect()}
    assert {i: decoded.get(i, "") for i in TEXTS} == {i: x or "" for i, x in TEXTS.items()}
    model = SentencePieceProcessor(model_file=path)
    assert all(len(got[i]) <= len(model.encode(x or "")) for i, x in TEXTS.items())


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    size = value if isinstance(value, int) else len(value)
    low = b""
    while size > 127:
        low, size = low + bytes([size & 127 | 128]), size >> 7
    return _key(number, 0 if isinstance(value, int) else 2) + low + bytes([size]) + (b"" if isinstance(value, int) else value)


def _key(number: int, kind: int) -> bytes:
    key = number << 3 | kind
    return bytes([key]) if key < 128 else bytes([key & 127 | 128, key >> 7])


def test_ids_equal_the_librarys_for_log_probabilities(spark, tmp_path):
    # A unigram model written by hand, with made-up scores: nothing is trained.
    pick = random.Random(9)
    syllables = ["▁", "a", "b", "c", "ab", "bc", "abc", "ca", "▁a", "▁ab", "cab", "bca", "e", "eab"]
    listed = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256)), *((x, -pick.uniform(1, 9) * len(x) ** 0.5, 1) for x in syllables)]
    proto = b"".join(_field(1, _field(1, piece.encode()) + _field(2, score) + _field(3, kind)) for piece, score, kind in listed)
    proto += _field(2, _field(3, 1) + _field(35, 1)) + _field(3, _field(3, 1) + _field(4, 0) + _field(5, 1))
    path = tmp_path / "made.model"
    path.write_bytes(proto)
    model = SentencePieceProcessor(model_file=str(path))
    texts = ["".join(pick.choice("aabbcce  é") for _ in range(pick.randrange(1, 60))) for _ in range(200)] + ["abc" * 400 + "a" * 1000, "☃ x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.ids for r in pieces.encode_texts(rows, str(path)).collect()}
    assert got == {i: model.encode(x) for i, x in enumerate(texts)}
    # Long units take another way to the same path.
    found = pieces.Pieces(str(path))
    words = spark.createDataFrame([(x.replace(" ", "▁"),) for x in {*texts}], "word string").where("length(word) < 400").withColumn("letters", F.length("word"))
    assert all([i for i in r.ids if i > 258] == [i for i in found.best_path(r.word) if i > 0] for r in pieces.encode_words(words, found).collect())


def test_a_long_word_is_not_cut(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/{pieces.MODEL}"
    pick = random.Random(3)
    word = "".join(pick.choice("aeinorst") for _ in range(1000))
    ids = pieces.encode_texts(spark.createDataFrame([(1, word)], "doc_id int, text string"), path).first().ids
    assert ids == pieces.Pieces(path).best_path("▁" + word)


def test_every_document_is_encoded(spark, tmp_path):
    rows = [(1, "Stones in the  river"), (1, "another über-text"), (None, "☃ no id"), (2, ""), (3, None), (4, "the the the")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    model = SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/{pieces.MODEL}")
    got = pieces.encoded_documents_from_tables(spark, str(tmp_path)).collect()
    read = [(r.doc_id, "".join(model.decode(r.ids)), r.text_crc32) for r in got]
    assert sorted(read, key=str) == sorted(((i, x or "", zlib.crc32((x or "").encode())) for i, x in rows), key=str)


def test_language_model(docs):
    got = {r.doc_id: r for r in lm.score_texts(docs, F.col("doc_id") % 7 == 0).collect()}
    read = {i: [*_words(x), None] for i, x in TEXTS.items()}
    counts = Counter(w for i in read if i % 7 for w in read[i])
    n, v = sum(counts.values()), len(counts)
    for i, w in read.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 7 == 0, len(w), sum(x in counts for x in w), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[x] + 0.1) / (n + 0.1 * (v + 1))) for x in w))


def test_language_model_beats_word_frequencies_on_held_out_texts(spark, data_dir):
    scores = lm.document_scores_from_tables(spark, f"{data_dir}/sf0.01").where("held_out")
    model, base = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert base * 0.91 < model < 0


def test_class_probabilities_sum_to_one_after_every_context():
    model = lm.Model(np.random.default_rng(0).integers(0, 9, (2, 20, 20)).astype(float), end=0, steps=50)
    near, far, word = (x.ravel() for x in np.indices((20, 20, 20)))
    assert np.exp(model.log_probability([near, far], word)).reshape(400, 20).sum(axis=1) == pytest.approx(1, rel=1e-4)


def test_training_order(spark):
    for n in (1, 2, 3, 17, 256, 1000):
        assert sorted(trainorder.permute(np.arange(n), n, key=9)) == list(range(n))
    rows = [(np.arange(i % 9, dtype="<u4").tobytes() if i else None, i) for i in range(100)]
    shards = trainorder.training_shards(spark.createDataFrame(rows, "ids binary, shard int").repartition(3), 8, per_shard=16).persist()
    read = {r.slot: r.ids for r in trainorder.read_slots(shards, 8, 0, 99).collect()}
    assert sorted(read) == list(range(100))
    assert sorted(map(tuple, read.values())) == sorted(tuple(range(i % 9)) for i in range(100))
    assert {r.slot: r.ids for r in trainorder.read_slots(shards, 8, 30, 34).collect()} == {s: read[s] for s in range(30, 35)}
    with pytest.raises(Exception, match="doesn't fit"):
        trainorder.training_shards(spark.createDataFrame(rows, "ids binary, shard int"), 7).collect()


def test_training_order_is_the_same_however_documents_are_dealt(spark, docs, tmp_path):
    sequences = packing.cut_documents(docs, tokens.default_tokenizer(), capacity=64, width=2)
    whole = Tokenizer.from_file(tokens.default_tokenizer())
    texts = [[*whole.encode(TEXTS[i] or "", add_special_tokens=False).ids, 1] for i in sorted(TEXTS)]
    in_order = [ids[k : k + 64] for ids in texts for k in range(0, len(ids), 64)]
    slots = trainorder.permute(np.arange(len(in_order)), len(in_order), key=5)
    expected = dict(zip(slots.tolist(), in_order, strict=True))
    for parts in (2, 5):
        out = str(tmp_path / str(parts))
        trainorder.training_shards(sequences.repartition(parts), 64, key=5, per_shard=8, order=["doc_id", "piece"], width=2).write.parquet(out)
        written = spark.read.parquet(out)
        assert {r.slot: r.ids for r in trainorder.read_slots(written, 64, 0, len(in_order), width=2).collect()} == expected
        files = {}
        for r in written.withColumn("file", F.input_file_name()).collect():
            files.setdefault(r.file, []).append((r.first_slot, r.first_slot + r.sequences))
        assert len(files) > 1 and all(a[1] == b[0] for spans in files.values() for a, b in pairwise(sorted(spans)))


def test_hilbert_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 3)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
        index = hilbert.hilbert_index(grid, bits)
        path = grid[np.argsort(index)]
        assert sorted(index) == list(range(len(grid))) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_runs_of_the_curve(spark, tmp_path):
    rows = [(i if i % 10 else None, ["a", "b", None][i % 3], float(i % 50)) for i in range(1003)]
    sharded = hilbert.shard(spark.createDataFrame(rows, "doc_id long, lang string, size double"), ["lang", "size"], 16).persist()
    slots = {}
    for r in sharded.collect():
        slots.setdefault(r.shard, []).append((r.slot, r.curve))
    assert {len(x) for x in slots.values()} == {62, 63} and len(slots) == 16
    assert all([s for s, _ in sorted(x)] == list(range(len(x))) for x in slots.values())
    assert all(max(slots[s])[1] <= min(slots[s + 1])[1] for s in range(15))
    hilbert.write_shards(sharded, str(tmp_path / "out"), 8)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1003


def test_sharded_documents_are_made_from_rows_with_texts(spark, data_dir, tmp_path, monkeypatch):
    made = []
    shard = hilbert.shard
    monkeypatch.setattr(hilbert, "shard", lambda *args: made.append(shard(*args)) or made[-1])
    folder = f"{data_dir}/sf0.01"
    got = {r.doc_id: (r.shard, r.size, r.text_crc32) for r in hilbert.sharded_documents_from_tables(spark, folder).collect()}
    hilbert.write_shards(made[0], str(tmp_path / "out"), 8)
    written = {r.doc_id: (r.shard, r.text or "") for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {i: x for i, (_, x) in written.items()} == texts
    assert got == {i: (s, len(x.encode()) + 1, zlib.crc32(x.encode())) for i, (s, x) in written.items()}


def test_empty_tables(spark, empty):
    assert neardup.near_duplicates(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    assert quality.rate_quality(empty).count() == 0
    assert lm.score_texts(empty, F.lit(False)).count() == 0
    assert packing.pack(packing.cut_documents(empty, tokens.default_tokenizer()).drop("ids")).count() == 0
    assert trainorder.training_shards(packing.cut_documents(empty, tokens.default_tokenizer()), 4096).count() == 0
    assert hilbert.shard(empty, ["id", "doc_id"], 4).count() == 0
    assert topk.top_k(spark.createDataFrame([], "vec_id long, weights array<long>"), F.lit(True)).count() == 0
    assert chat.format_conversations(spark.createDataFrame([], f"conv_id int, turn int, role string, parts {chat.PARTS}")).count() == 0


def test_null_and_repeated_ids(spark):
    text = TEXTS[3]
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.kept) for r in neardup.near_duplicates(rows).collect())
    assert got == [(0, True), (0, True), (1, True), (1, True), (2, False)]
    cut = sorted((r.doc_id or 0, r.n_removed > 0) for r in repeats.remove_repeats(rows).collect())
    assert cut == [(0, False), (0, False), (1, False), (1, False), (2, True)]


def test_repeated_rows_are_rated_and_scored_alike(spark):
    long = " ".join(f"word{i % 97}" for i in range(300_000))
    rows = [(None, TEXTS[3]), (1, TEXTS[3]), (1, TEXTS[3]), (1, long), (None, None), (2, "")]
    docs = spark.createDataFrame([(i, x, "clash") for i, x in rows], "doc_id long, text string, score string").repartition(3)
    rated = quality.rate_quality(docs).select("n_words", "n_repeat_words", "p_good", "kept").collect()
    n = len(_words(TEXTS[3]))
    assert Counter(r.n_words for r in rated) == {n: 3, 300_000: 1, 0: 2}
    assert len({*rated}) == 3
    scored = lm.score_texts(docs, F.col("doc_id") == 2).select("held_out", "n_tokens", "n_known", "base_score", "score").collect()
    assert Counter((r.held_out, r.n_tokens) for r in scored) == {(False, n + 1): 2, (True, n + 1): 1, (False, 300_001): 1, (True, 1): 2}
    for tokens_ in (1, n + 1):
        assert len({(r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in scored if r.n_tokens == tokens_}) == 1


def test_search_counts_repeated_rows_once(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, [3, 0]), (1, [3, 0]), (2, [0, 1]), (2, [5, 5])]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, weights array<long>"), F.col("vec_id") == 0).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, 3), (0, 2, 2, 2)]


def test_pipeline_stages_keep_the_columns(spark, docs):
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, "")
        assert left.columns == docs.columns
    ids = {r.doc_id for r in left.collect()}
    assert 2 in ids and not ids & {80, 81, 82, 83, 84, 89}


def test_pipeline_on_repeated_and_nameless_rows(spark, tmp_path):
    pick = random.Random(11)
    words = ["the", "river", "stone", "of", "and", "is", "in", "a", "to", "house", "old", "was", "tree", "by", "light"]
    text = lambda: ". ".join(" ".join(pick.choice(words) for _ in range(9)) for _ in range(9)) + "."
    good = [text() for _ in range(8)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    row = lambda i, x: (i, x, "en", "web", len(x or ""))
    rows = [*(row(i, x) for i, x in enumerate(good[:6])), row(0, good[0]), row(0, good[0]), row(50, good[1]), row(None, good[6]), row(None, "junk"), row(None, None), row(3, good[7]), row(9, "")]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/some/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    whole = Tokenizer.from_file(tokens.default_tokenizer())
    expected = Counter(tuple([*whole.encode(x, add_special_tokens=False).ids, 1]) for x in good)
    assert Counter(tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in packed) == expected
    assert Counter(r.doc_id for r in packed if r.doc_id not in (1, 50)) == Counter([0, 2, 3, 3, 4, 5, None])

    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
