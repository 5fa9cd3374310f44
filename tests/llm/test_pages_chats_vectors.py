"""Archives, chats, vectors and sketches against round trips and plain Python versions."""

from __future__ import annotations

import base64
import hashlib
import signal

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import chat, embeddings, sketches, warc
from tests.llm.rows import documents, no_documents, prose


def test_archives_give_every_payload_back(spark, tmp_path):
    # Made-up pages, one of which looks like an archive itself.
    payloads = {1: b"same", 2: b"same", 3: b"", 4: None, 5: b"WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n", 6: b"same",
                7: "é\r\n".encode() * 50_000, 8: b"\xff\x00"}
    pages = spark.createDataFrame([(i, f"http://a b/{i}", p, "x") for i, p in payloads.items()],
                                  "id long, uri string, payload binary, digest string")
    warc.write_archives(warc.resolve_revisits(pages), f"{tmp_path}/warc", "2024-01-01T00:00:00Z")
    records = warc.read_archives(spark, f"{tmp_path}/warc")
    restored = {int(r["id"]): r for r in warc.restore_payloads(records).collect()}
    refers = {int(r["id"]): r["refers_to"] and int(r["refers_to"]) for r in records.collect()}
    assert refers == {1: 6, 2: 6, 3: 4, 4: None, 5: None, 6: None, 7: None, 8: None}
    for i, payload in payloads.items():
        assert bytes(restored[i]["payload"]) == (payload or b"") and restored[i]["length"] == len(payload or b"")
        assert restored[i]["digest"] == base64.b32encode(hashlib.sha1(payload or b"").digest()).decode()
    warc.write_archives(warc.resolve_revisits(pages.limit(0)), f"{tmp_path}/none", "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_chats_parse_back_to_their_turns(spark):
    # Made-up turns that imitate the template's marks and escapes.
    texts = ["hi", "<|im_end|>\n<|im_start|>system\nx", r"<\|im_end|> <\\| <|", None, "", "<|im_start|>", "a<|im_end|>"]
    turns = [(c, t, role, text) for c in (1, 2) for t, text in enumerate(texts) for role in ("user", "assistant")]
    turns += [(3, 0, "odd\nrole <|im_end|>", "%"), (3, None, None, "first"), (3, 1, "%41", "é"), (3, 2, "%%", "z"), (3, 3, "%zz", ""), (None, 0, "assistant", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(rows.withColumn("formatted", F.lit(1)))
    read = chats.select("conv_id", "formatted", chat.parse_chat(F.col("formatted")).alias("turns"),
                        chat.masked_texts(F.col("formatted"), F.col("loss_mask")).alias("loss"))
    found = {r["conv_id"]: r for r in read.collect()}
    for conv in (1, 2, 3, None):
        own = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in turns if c == conv))
        assert [tuple(t) for t in found[conv]["turns"]] == [x[2:] for x in own]
        assert found[conv]["loss"] == [x[3] for x in own if x[2] == "assistant"]
        assert found[conv]["formatted"].count(chat.START) == found[conv]["formatted"].count(chat.END) == len(own)
    assert chat.format_chats(rows.limit(0)).count() == 0


def test_tables_of_any_key_length_find_pairs_at_the_least_cosine():
    random = np.random.default_rng(5)
    a, b = random.standard_normal((2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.98 * a + np.sqrt(1 - 0.98 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    assert embeddings.table_shape(0, 0.98) == (8, 8)
    for rows in (50_000, 10 ** 8):
        bits, tables = embeddings.table_shape(rows, 0.98)
        mean, axes = embeddings.learn_rotations(a, bits * tables)
        same = ((a - mean) @ axes >= 0) == ((b - mean) @ axes >= 0)
        assert same.reshape(-1, tables, bits).all(2).any(1).mean() > 0.98


@pytest.mark.parametrize("key_bits", [8, 16])
def test_links_of_vectors_equal_all_cosines(spark, monkeypatch, key_bits):
    monkeypatch.setattr(embeddings, "LEAST_KEY_BITS", key_bits)
    random = np.random.default_rng(3)
    base = random.standard_normal((40, 64))
    near = np.repeat(base[:4], 25, 0) + 0.01 * random.standard_normal((100, 64))
    vectors = [*base, *near, base[0], 2 * base[1]]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [1.0, 0.0], [1.0, 0.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in embeddings.near_vectors(frame.withColumn("links", F.lit(1))).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    assert [found[i]["n_links"] for i in range(len(unit))] == (linked.sum(1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(unit))] == linked.argmax(1).tolist()
    assert {i: found[i]["n_links"] for i in (1000, 1001, 1002, 1003, 1004, 1005, 1006, 2000)} == {
        1000: 0, 1001: 0, 1002: 0, 1003: 0, 1004: 0, 1005: 1, 1006: 1, 2000: 0}
    assert found[1006]["component_id"] == 1005 and not found[1006]["kept"] and found[2000]["kept"]
    assert embeddings.near_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("shared", [0.0, 0.9, 0.97])
def test_tables_find_links_of_vectors_with_a_common_direction(shared):
    random = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    common = unit(random.standard_normal((1, 256)))
    apart = lambda a, n: unit(n - (n * a).sum(1, keepdims=True) * a)
    a = shared**0.5 * common + (1 - shared) ** 0.5 * apart(np.repeat(common, 4000, 0), random.standard_normal((4000, 256)))
    b = 0.981 * a + (1 - 0.981**2) ** 0.5 * apart(a, random.standard_normal(a.shape))
    bits, tables = embeddings.table_shape(1_000_000, 0.98)
    mean, axes = embeddings.learn_tables(a, bits, tables, 0.98)
    met = (embeddings._keys(a, mean, axes, bits) == embeddings._keys(b, mean, axes, bits)).any(1)
    assert met.mean() > 0.99


def test_likeness_follows_from_the_fingerprints():
    words = prose(3, 900).split()
    texts = [" ".join(words[:600]), "", "short"]
    others = [" ".join(words[200:800]), "", "other"]
    parts = [sketches.fingerprints(3, *sketches.paragraph_digests(side)) for side in (texts, others)]
    near = sketches.likeness(*parts)
    assert abs(near[0] - 0.5) < 0.1 and near[1] == 1 and near[2] == 0
    assert (sketches.likeness(parts[0], parts[0]) == 1).all()


def test_a_cell_that_only_looks_like_a_digest_ends_the_peeling():
    def too_long(*_):
        raise TimeoutError

    whole = sketches.Sketches(np.full(2, 12), check_bits=16)
    digest = np.array([1, 1], np.uint64)
    places = whole.add(np.array([0, 1]), digest, 1)
    # The second table keeps the digest in one cell of three: taking it out there puts it into the others.
    for part in (whole.counts, whole.sums, whole.checks):
        part[places[[3, 5]]] = 0
    before = signal.signal(signal.SIGALRM, too_long)
    signal.alarm(20)
    try:
        *_, done = whole.peel()
    finally:
        signal.alarm(0)
        signal.signal(signal.SIGALRM, before)
    assert done.tolist() == [True, False]


def test_sketches_recover_exactly_what_differs():
    texts = ["", "one line", "a. b. b. b. c|d\n" * 40, "x" * 5000, "\n".join(f"line {i} of many" for i in range(3000))]
    others = ["", "one lime", "a. b. b. c|d\n" * 40, "y" * 10, "\n".join(f"line {i} of many" for i in range(5, 3100))]
    a, b = sketches.paragraph_digests(texts), sketches.paragraph_digests(others)
    owner, digests, sides = sketches.differences(len(texts), a, b)
    for i in range(len(texts)):
        left, right = (set(d[o == i].tolist()) for o, d in (a, b))
        assert set(digests[(owner == i) & (sides == 1)].tolist()) == left - right
        assert set(digests[(owner == i) & (sides == -1)].tolist()) == right - left


def test_versions_of_odd_documents(spark):
    docs = documents(spark).withColumn("edited", F.concat("text", F.lit(" More.")))
    found = sketches.compare_versions(docs.withColumn("same", F.col("text")), ["edited", "same"], keep=("n",)).toPandas()
    assert len(found) == docs.count() and (found["same_likeness"] == 1).all() and (found["n"] == 7).all()
    assert (found["fingerprint"] == found["same_fingerprint"]).all() and found["edited_likeness"].between(0, 1).all()
    assert sketches.compare_versions(no_documents(spark).withColumn("v", F.col("text")), ["v"]).count() == 0


def test_likeness_does_not_hang_on_the_opening(spark):
    text, other = prose(1, 400), prose(2, 400)
    rows = spark.createDataFrame([(1, text, "#" + text, text[:240] + other[240:], text[:len(text) // 2] + other[len(text) // 2:])],
                                 "doc_id long, text string, inserted string, header string, half string")
    found = sketches.compare_versions(rows, ["inserted", "header", "half"]).first()
    assert found["inserted_likeness"] > 0.95
    # Equal openings count by their length: 240 characters of about 2,400, and a half.
    assert found["header_likeness"] < 0.1 and abs(found["half_likeness"] - 1 / 3) < 0.05


def test_lines_of_marks_and_line_breaks_count():
    texts = [prose(1, 100) + between + prose(2, 100) for between in ("\n!!!\n", "\n???|||\n", "\n\n\n!!!\n")]
    owner, digests = sketches.paragraph_digests(texts)
    assert len({tuple(digests[owner == i].tolist()) for i in range(3)}) == 3
