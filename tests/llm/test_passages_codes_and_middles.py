"""Repeated passages, vector codes and fill-in-the-middle texts against plain versions. All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from speedtrace.llm import fill_in_middle, repeated_passages, vector_codes
from speedtrace.llm.tables import stored

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_removal(docs, window=13):
    """doc_id -> (words, words removed, text left), by comparing every window with those of all documents."""
    words = {}
    for i, text in docs:
        words.setdefault(i, []).append(WORDS.findall(text or ""))
    earliest = {}
    for i, texts in words.items():
        for w in texts:
            for at in range(len(w) - window + 1):
                key = tuple(w[at : at + window])
                earliest[key] = min(earliest.get(key, i), i)
    out = {}
    for i, texts in words.items():
        for w in texts:
            gone = {p for at in range(len(w) - window + 1) if earliest[tuple(w[at : at + window])] < i for p in range(at, at + window)}
            out.setdefault(i, []).append((len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    return {i: sorted(rows) for i, rows in out.items()}


@pytest.fixture(scope="module")
def passages(spark):
    """Passages of 12 to 60 words set into texts at any place, many of them into a third of all texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdé", k=4)) for _ in range(300)]
    shared = [rng.choices(vocabulary, k=n) for n in (12, 13, 14, 20, 60)]
    texts = [None, "", " \n", "one two", " ".join(["same"] * 40), " ".join(["same"] * 30), "\x0b".join(shared[3]), "a b " * 14]
    for i in range(240):
        w = rng.choices(vocabulary, k=rng.randint(0, 60))
        for passage in rng.sample(shared, rng.randint(0, 2)) + ([shared[4]] if i % 3 == 0 else []):
            at = rng.randint(0, len(w))
            w[at:at] = passage
        texts.append(rng.choice([" ", "  ", "\t"]).join(w))
    texts += texts[20:26]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    ids[5] = ids[6]  # an id twice
    rows = list(zip(ids, texts))
    frame = spark.createDataFrame([(i, t, "own", 1) for i, t in rows], "doc_id long, text string, spans string, _row int").repartition(8)
    return stored(frame, "passages-test"), rows


@pytest.mark.parametrize("bucket_bytes", [300, 12_000_000])
def test_repeats_are_removed_as_by_comparing_all_windows(passages, monkeypatch, bucket_bytes):
    docs, rows = passages
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket_bytes)
    found = {}
    for r in repeated_passages.remove_repeats(docs).collect():
        assert r["spans"] == "own" and r["_row"] == 1
        found.setdefault(r["doc_id"], []).append((r["n_words"], r["n_removed"], r["kept_text"]))
    assert {i: sorted(v) for i, v in found.items()} == plain_removal(rows)


def test_texts_without_ids_come_last(spark):
    text = " ".join(map(str, range(15)))
    docs = stored(spark.createDataFrame([(None, text), (7, text)], "doc_id long, text string"), "passages-null")
    assert {r["doc_id"]: r["n_removed"] for r in repeated_passages.remove_repeats(docs).collect()} == {None: 15, 7: 0}
    assert repeated_passages.remove_repeats(docs.where("false")).count() == 0


def test_packed_numbers_come_back():
    for kind in (np.int8, np.int32, np.int64):
        values = np.random.default_rng(1).integers(np.iinfo(kind).min, np.iinfo(kind).max, 1000, kind)
        import pyarrow as pa
        assert (repeated_passages.unpacked(pa.scalar(repeated_passages.packed(values), pa.binary()), 1000, kind) == values).all()


def plain_codes(vectors, parts=16):
    """The same codebooks and codes, one part at a time."""
    whole = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in vectors}
    width = len(next(iter(whole.values()))) // parts
    books = [[whole[i][p * width : (p + 1) * width] for i in sorted(whole)[:64]] for p in range(parts)]

    def nearest(part, book):
        gaps = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return gaps.index(min(gaps)), min(gaps)

    for _ in range(2):
        for p, book in enumerate(books):
            mine = {}
            for v in whole.values():
                mine.setdefault(nearest(v[p * width : (p + 1) * width], book)[0], []).append(v[p * width : (p + 1) * width])
            books[p] = [[sum(c) // len(mine[e]) for c in zip(*mine[e])] if e in mine else entry for e, entry in enumerate(book)]
    codes = {i: [nearest(v[p * width : (p + 1) * width], books[p]) for p in range(parts)] for i, v in whole.items()}
    name = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    return {i: ("".join(f"{c:02x}" for c, _ in v), sum(d for _, d in v)) for i, v in codes.items()}, name


def test_codes_match_a_plain_version(spark):
    rng = random.Random(8)
    vectors = [(i, [round(rng.gauss(0, 0.02), 2) for _ in range(32)]) for i in range(300)]
    vectors[250] = (250, vectors[3][1])
    odd = [(900, None), (901, [None] + [0.5] * 31), (902, [float("nan")] * 32), (903, [float("inf")] * 32), (904, [])]
    frame = spark.createDataFrame([(i, v, "x", 5) for i, v in vectors + odd], "vec_id long, embedding array<float>, id string, vector int")
    rows = vector_codes.compress(frame).collect()
    codes, name = plain_codes(vectors)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in rows} == codes
    assert {(r["codebooks_sha256"], r["id"], r["vector"]) for r in rows} == {(name, "x", 5)}


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(2, [0.5] * 16), (1, [0.25] * 16)], "vec_id long, embedding array<double>")
    assert {r["vec_id"]: (r["code"], r["error"]) for r in vector_codes.compress(few).collect()} == {1: ("00" * 16, 0), 2: ("01" * 16, 0)}
    assert vector_codes.compress(few.where("false")).count() == 0


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_group_totals(spark, monkeypatch, few):
    monkeypatch.setattr(vector_codes, "BROADCAST_ROWS", few)
    monkeypatch.setattr(vector_codes, "HOT_ROWS", 5)
    rows = spark.createDataFrame([(g, 1) for g in [None] * 9 + ["a"] * 8 + ["b"] * 3], "g string, v long")
    assert {r["g"]: (r["n"], r["t"]) for r in vector_codes.with_group_totals(rows, "g", "v", "t").groupBy("g").agg(
        F.count("*").alias("n"), F.max("t").alias("t")).collect()} == {None: (9, 9), "a": (8, 8), "b": (3, 3)}


def plain_middle(doc_id, text):
    text, h = text or "", hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_a_plain_version(spark):
    rng = random.Random(9)
    signs = "ab <>PSM\ńéß漢字😀\U0010ffff\u0000"
    texts = [None, "", "x", "é", "😀", "<P>", "a<S>b", "<<P", "S>>", "漢" * 5000] + ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(500)]
    frame = spark.createDataFrame([(i * 7 - 3, t, i) for i, t in enumerate(texts)], "doc_id long, text string, own int")
    rows = fill_in_middle.fill_in_middle(frame).withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    for r in rows:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain_middle(r["doc_id"], r["text"])
        assert r["back"] == (r["text"] or "") and r["own"] * 7 - 3 == r["doc_id"]
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(frame.where("false")).count() == 0
