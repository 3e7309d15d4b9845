"""Corpus operators against plain versions, on small tables with odd rows. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from speedtrace.llm import (
    bpe, components, exact_dedup, fill_in_middle, language_id, language_model, near_dedup, packing, page_text, quality, repeated_passages, shingles, token_files,
    topk_search, vector_codes,
)
from speedtrace.llm.tables import numbered, stored
from speedtrace.llm.wordcodec import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, _length int"
ODD_TEXTS = [None, "", " ", "a", "  two  spaces   here ", "line\n \n line\t\tx ", "it's 12 o'clock, don't!", "é à  ü", "x <|endoftext|> y", "word " * 3000]


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, null ids, and columns whose names operators use themselves."""
    rng = random.Random(1)
    texts = ODD_TEXTS + [words(rng, 40) for _ in range(20)]
    rows = [(i, t, None if i % 5 == 0 else "en", None, 7) for i, t in enumerate(texts)]
    return stored(spark.createDataFrame([*rows, rows[12], rows[12], (None, texts[13], "en", "s", 7), (None, None, None, None, None)], SCHEMA), "docs")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pair_index_encodes_and_decodes_like_the_library(docs, tokenizer):
    rows = bpe.decode_ids(bpe.encode_texts(docs.select("text", F.col("text").alias("given")))).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row["ids"] == ids_of(tokenizer, row["given"]) and row["decoded"] == (row["given"] or "")


def test_token_files_keep_order_and_ids(spark, docs, tokenizer, scratch):
    token_files.write_token_files(docs, f"{scratch}/ids", partitions=3)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in docs.collect()), key=lambda i: -1 if i is None else i)
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(rows))]
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(r["ids"] == [*ids_of(tokenizer, texts[r["doc_id"]]), 0] for r in rows if r["doc_id"] is not None)
    assert token_files.read_token_files(spark, f"{scratch}/ids", F.col("doc_id") == 3).count() == 1


def test_packing_is_gapless_and_tight(docs, tokenizer):
    rows = packing.pack(packing.token_pieces(docs)).toPandas().sort_values(["sequence_id", "offset"])
    total = sum(len(ids_of(tokenizer, r["text"])) + 1 for r in docs.collect())
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (before == rows["offset"]).all() and rows.groupby("sequence_id")["length"].sum().max() <= 2048
    assert rows["length"].sum() == total and rows["sequence_id"].nunique() == -(-total // 2048)


def test_plan_places_every_piece_once():
    rng = random.Random(2)
    for _ in range(50):
        counts = {rng.randint(1, 20): rng.randint(1, 30) for _ in range(8)}
        spans = {}
        for length, first, each, sequence, offset in packing.plan_by_length(counts, 20):
            spans.setdefault(length, []).append((first, each, sequence, offset))
        used = {}
        for length, many in counts.items():
            runs = sorted(spans[length])
            for i in range(many):
                first, each, sequence, offset = [r for r in runs if r[0] <= i][-1]
                used.setdefault(sequence + (i - first) // each, []).append((offset + (i - first) % each * length, length))
        for places in used.values():
            ends = 0
            for offset, length in sorted(places):
                assert offset == ends
                ends += length
            assert ends <= 20


def test_exact_copies(docs):
    rows = exact_dedup.mark_copies(docs).toPandas()
    body = rows["text"].map(lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or ""))
    assert (rows["text_sha256"] == body.map(lambda b: hashlib.sha256(b.encode()).hexdigest())).all()
    assert (rows["group_size"] == body.map(body.value_counts())).all()
    assert rows["kept"].sum() == body.nunique() == exact_dedup.drop_copies(docs).count()
    for _, group in rows.groupby("text_sha256"):
        best = min((-len(r.text or ""), np.inf if np.isnan(r.doc_id) else r.doc_id) for r in group.itertuples())
        assert group["keep_id"].isna().all() if best[1] == np.inf else (group["keep_id"] == best[1]).all()


def test_near_copies_follow_chains_of_links(spark):
    rng = random.Random(3)
    base = words(rng, 200).split()
    texts = [" ".join(base[i : i + 100]) for i in range(0, 60, 10)]  # each is linked with the next alone
    texts += [words(rng, 60), "a b", "A  b", None, "", texts[0].upper(), words(rng, 30)]
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "docs")
    rows = near_dedup.group_near_copies(numbered(docs)).toPandas().set_index("doc_id").sort_index()
    assert rows["component_id"].to_dict() == {**dict.fromkeys(range(6), 0), 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, 11: 0, 12: 12}
    assert rows["n_shingles"].tolist() == [96] * 6 + [56, 1, 1, 0, 0, 96, 26]
    assert sorted(rows.index[rows["kept"]]) == [0, 6, 7, 9, 10, 12]


def test_similarity_estimate_is_close():
    rng = np.random.default_rng(4)
    for common in (0, 500, 900, 1000):
        a = rng.integers(1, 2**63, 1000).astype(np.uint64)
        b = np.concatenate([a[:common], rng.integers(1, 2**63, 1000 - common).astype(np.uint64)])
        found = near_dedup.estimated_similarity(near_dedup.registers(a)[None], near_dedup.registers(b)[None], np.array([1000]), np.array([1000]))
        assert abs(found[0] - common / (2000 - common)) < 0.12


def test_components_of_paths_and_cycles(spark):
    links = spark.createDataFrame([*((i + 1, i) for i in range(40)), (100, 101), (101, 102), (102, 100), (7, 7)], "a long, b long").repartition(6)
    found = dict(components.connected(links).collect())
    assert found == {**dict.fromkeys(range(1, 41), 0), 101: 100, 102: 100}


def test_top_k_breaks_ties_by_id(spark):
    rng = random.Random(5)
    vectors = [[rng.choice([-0.5, 0.0, 0.25]) for _ in range(4)] for _ in range(120)] + [None, [None, 1.0, 1.0, 1.0], [float("nan")] * 4]
    rows = stored(spark.createDataFrame([*enumerate(vectors), (None, [1.0] * 4)], "vec_id long, embedding array<float>"), "vectors")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in topk_search.top_k(rows, F.coalesce(F.col("vec_id") % 40 == 0, F.lit(False)), 7).collect()}
    whole = [(i, np.floor(256 * np.array(v))) for i, v in [*enumerate(vectors[:120]), (None, [1.0] * 4)]]
    for q in (0, 40, 80):
        best = sorted((-int(v @ whole[q][1]), np.inf if i is None else i) for i, v in whole if i != q)[:7]
        assert [found[q, k + 1] for k in range(7)] == [(None if i == np.inf else i, -s) for s, i in best]
    assert len(found) == 21


def test_languages_of_new_texts(spark):
    rng = random.Random(6)
    make = {"xx": lambda: " ".join(rng.choices(["thing", "other", "with", "then"], k=30)), "yy": lambda: " ".join(rng.choices(["été", "leçon", "queue", "voilà"], k=30))}
    known = spark.createDataFrame([(make[lang](), lang) for lang in make for _ in range(10)] + [(None, "xx"), ("x", None)], "text string, lang string")
    new = spark.createDataFrame([(make["xx"](), "xx"), (make["yy"](), "yy"), ("12 !?", "und"), (None, "und"), ("", "und")], "text string, expected string")
    rows = language_id.identify(new, language_id.train(known)).collect()
    assert all(r["lang_pred"] == r["expected"] and 0 <= r["score"] <= 1 for r in rows)
    assert language_id.identify(new, language_id.train(known.limit(0))).where("lang_pred = 'und'").count() == 5


def test_language_samples_are_bounded_and_count_copies_once(spark):
    texts = spark.range(3000).select(F.lit("x").alias("lang"), F.concat(F.lit("z"), F.col("id").cast("string")).alias("text"))
    copies = spark.range(3000).select(F.lit("x").alias("lang"), F.lit("q").alias("text"))

    def texts_counted(rows, sample_docs):
        trees = language_id.train(rows, sample_docs)
        return trees.symbols[3][1][trees.symbols[3][0] >> 8 == 0x202020].sum()  # each text has one first letter

    assert texts_counted(texts.union(copies), 40) == 40
    assert texts_counted(copies, 40) == 1
    assert texts_counted(texts, 5000) == 3000


def test_code_lengths_are_those_of_a_probability():
    trees = language_id.ContextTrees(["a"], np.array([0x20202061, 0x20206162, 0x20616261], np.uint32), np.zeros(3, int), np.array([4.0, 3, 1]))
    shares = np.exp2(-trees.code_lengths(np.arange(256, dtype=np.uint32) | np.uint32(0x20206100)))
    assert shares.sum() <= 1 + 1e-9 and shares.argmax() == 0x62


def test_quality_learns_from_labels(spark):
    rng = random.Random(7)
    texts = [words(rng, 30) + (" dreadfulword" if i % 4 == 1 else "") if i % 4 else "SPAM!! " * 30 + words(rng, 3) for i in range(400)] + [None]
    docs = stored(spark.createDataFrame([(i, t, None if i % 3 else "host", "path") for i, t in enumerate(texts)], "doc_id long, text string, source string, low string"), "docs")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 4 == 1)) for i in range(0, 300)] + [(None, 1, 1), (5, None, 1)], "doc_id long, quality int, toxic int")
    rows = quality.assess(docs, labels, F.col("source"), F.col("low")).toPandas().set_index("doc_id")
    assert rows["kept"].to_dict() == {i: i % 4 > 1 or i == 400 for i in range(401)}
    kept = quality.drop_rejected(docs, labels, F.col("source"), F.col("low"))
    assert kept.count() == 201 and kept.columns == docs.columns
    assert quality.assess(docs, labels.limit(0), F.col("source"), F.col("low")).where("kept").count() == 401


def test_language_model_is_normalised_and_learns_context(spark):
    rng = random.Random(8)
    pairs = [f"{a} {b}" for a, b in zip("abcdefgh", "stuvwxyz")]
    texts = [" ".join(rng.choices(pairs, k=50)) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, None), (301, "Unknown word")], "doc_id long, text string")
    rows = language_model.score_texts(docs, docs.where("doc_id < 200")).toPandas().set_index("doc_id")
    new = rows.loc[200:299]
    assert (new["n_tokens"] == 101).all() and (new["n_known"] == 101).all() and (new["score"] > 0.8 * new["base_score"]).all()
    assert rows.loc[300, "n_tokens"] == 1 and rows.loc[301, "n_known"] == 1 and np.isfinite(rows["score"]).all()


def test_language_model_learns_which_word_of_a_class_follows(spark):
    rng = random.Random(9)
    pairs = [f"a{i}ing b{i}ing" for i in range(60)]  # all words share their last letters, and so a class
    docs = spark.createDataFrame([*enumerate(" ".join(rng.choices(pairs, k=100)) for _ in range(600)), (600, "a50ing b50ing"), (601, "a50ing b51ing")], "doc_id long, text string")
    rows = language_model.score_texts(docs, docs.where("doc_id < 500")).toPandas().set_index("doc_id")
    assert rows.loc[600, "score"] > rows.loc[601, "score"] + 1
    assert (rows.loc[500:599, "score"] > 0.75 * rows.loc[500:599, "base_score"]).all()  # half of the words follow from the one before


PAGE = """<html><head><title>t</title><script>var x="</p>";</script></head><body><nav>menu</nav><div class="ad">buy</div>{main}
<div><p>All rights reserved by us</p></div><footer>&copy; us</footer>"""


def test_page_text_without_templates(spark, monkeypatch):
    article = "<article><h1>Head &amp; tail</h1><p>One <b>two</b>\n three<br>four<div class='comments'><p>first!</div></article>"
    rows = [(i, "http://h/x", PAGE.format(main=f"<section><p>Only page {i}</section>")) for i in range(12)]
    rows += [(12, "http://h/y", PAGE.format(main=article)), (13, "http://other/", "<div>All rights<p>reserved"), (14, None, None), (15, "", "plain &lt;text")]
    pages = stored(spark.createDataFrame(rows, "page_id long, url string, html string"), "pages")
    expected = {**{i: f"Only page {i}" for i in range(12)}, 12: "Head & tail One two three four", 13: "All rights reserved", 14: "", 15: "plain <text"}
    for most in (1_000_000, 0):  # templates sent to all tasks, and joined
        monkeypatch.setattr(page_text, "BROADCAST_TEMPLATES", most)
        assert {r["page_id"]: r["text"] for r in page_text.extract_text(pages).collect()} == expected


def texts_of(spark, rows):
    pages = stored(spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string"), "pages")
    return [r["text"] for r in page_text.extract_text(pages).orderBy("page_id").collect()]


def test_page_text_keeps_what_recurs_by_chance(spark):
    box, note = "<div>Site box</div>", "<ul><li>Salt<li>Pepper</ul>"
    own = "<p>Recipe number {} has a text of its own, longer than any box</p>"
    rows = [("http://h/", own.format(i) + box + (note if i < 12 else "")) for i in range(400)]
    rows += [("http://h/", f"<article><p>Marked{box}{note}</article>{box}")]
    # One text under many addresses, on a small site; the second kind differs in a line beside it.
    rows += [(f"http://copies/{i}", "<div><div>All of the text</div><div>of this page</div></div>") for i in range(12)]
    rows += [(f"http://stamped/{i}", f"<div><div>All of the text, which is long</div><div>and in two halves of like length</div></div><p>No {i}</p>") for i in range(12)]
    texts = texts_of(spark, rows)
    plain = [re.sub("<.*?>", "", own.format(i)) for i in range(400)]
    assert texts[:400] == [t + " Salt Pepper" * (i < 12) for i, t in enumerate(plain)]
    assert texts[400] == "Marked Salt Pepper"  # the box is on every page, the list on a few
    assert texts[401:413] == ["All of the text of this page"] * 12
    assert texts[413:] == [f"All of the text, which is long and in two halves of like length No {i}" for i in range(12)]


def test_page_text_in_frames_named_after_parts_beside(spark):
    article = "<article><p>The article</p><div class='comments-area'><article>First!</article></div></article>"
    frames = ["<div class='layout has-sidebar'>{}</div>", "<div class='post no-comments'>{}</div>", "<div class='sidebar'>{}</div>", "<form>{}</form>",
              "<main><div id='related'>{}</div></main>"]
    rows = [(None, "<nav>Menu</nav>" + frame.format(text)) for frame in frames for text in (article, "<article>The</article><article>article</article>")]
    rows += [(None, "<form><div id='site-footer'>Us</div><p>The article</p></form>"), (None, "<div class='post no-comments'>The article</div>"),
             (None, "<p>The article</p><form>Search</form>"), (None, "<article>The article</article><div class='related'><article>Teaser</article></div>")]
    assert texts_of(spark, rows) == ["The article"] * len(rows)


def test_page_text_without_adverts_in_lines_and_comments(spark):
    rows = ["<article><p>One <a class='advert' href='x'>Buy <b>now</b></a>two<span class=ad>!</span></p></article>",
            "<article>One two<div class='comment-body'>First!</div></article>", "<article><p>One <span class='ad'>Buy<p>two</p></article>",
            "<article>One <span class='read'>two</span><img class='ad'></article>"]
    assert texts_of(spark, [(None, row) for row in rows]) == ["One two"] * 4


def test_page_text_after_drawings_and_in_formulas(spark):
    formula = "<math><mi>x</mi><mo>=</mo><mn>12</mn><annotation encoding='tex'>x=12</annotation></math>"
    rows = ["One <svg class='i'/>two", "One <svg class='i'>two", "One <svg><text>no</text></svg>two", "One <svg/>two<svg><text>no</text></svg>", "One <math/>two",
            f"<article>If {formula} then</article>", "One two<script>var a", "One two<title/>no"]
    assert texts_of(spark, [(None, row) for row in rows]) == [*["One two"] * 5, "If x = 12 then", "One two", "One two"]


def test_a_document_is_expected_to_be_like_the_others_of_its_site(spark):
    """The priors equal those worked out for each document from the rows of all others."""
    rng = random.Random(11)
    rows = [(i, f"h{rng.randint(0, 3)}", f"p{rng.randint(0, 2)}", rng.uniform(-4, 4), rng.uniform(-4, 4)) for i in range(60)] + [(60, "alone", "p0", 9.0, 9.0)]
    evidence = spark.createDataFrame(rows, "doc_id int, host string, path string, low_odds double, toxic_odds double")
    sites, priors = quality.site_priors(evidence, {"low": 0.3, "toxic": 0.1})
    found = {r["doc_id"]: r["prior"] for r in evidence.join(sites, ["host", "path"]).select("doc_id", priors["low"].alias("prior")).collect()}

    chance = {r[0]: 1 / (1 + np.exp(-r[3] - np.log(0.3 / 0.7))) for r in rows}
    above = np.mean(list(chance.values()))

    def strength(groups):
        """Groups are (chances, expected share)."""
        spread = sum(len(c) * (np.mean(c) - m) ** 2 for c, m in groups) - sum(m * (1 - m) for _, m in groups)
        return max(1.0, 1 / max(spread / sum(len(c) * m * (1 - m) for c, m in groups), 1e-4) - 1)

    hosts = {h: [chance[r[0]] for r in rows if r[1] == h] for h in {r[1] for r in rows}}
    of_host = strength([(c, above) for c in hosts.values()])
    of_path = strength([([chance[r[0]] for r in rows if r[1:3] == site], (sum(hosts[site[0]]) + of_host * above) / (len(hosts[site[0]]) + of_host))
                        for site in {r[1:3] for r in rows}])
    for i, host, path, *_ in rows:
        near, close = ([chance[r[0]] for r in rows if r[0] != i and r[1] == host and (r[2] == path or not same)] for same in (False, True))
        expected = (sum(near) + of_host * above) / (len(near) + of_host)
        assert found[i] == pytest.approx((sum(close) + of_path * expected) / (len(close) + of_path))
    assert found[60] == pytest.approx(above)


def test_own_columns_keep_their_values(spark, docs):
    """Whatever names the steps of an operator use, a table's own columns of such names come out unchanged."""
    names = ["_row", "_length", "_part", "_number", "_before", "_check", "_body", "_claim", "_best", "_salt", "_rows", "_host", "_path", "_templates", "_known",
             "_base", "_score", "_rare", "_gains", "_more", "_id", "own", "spans", "id", "vector", "node", "component", "bucket"]
    wide = stored(docs.where("doc_id IS NOT NULL").select("doc_id", "text", "lang", "source", *(F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names)), "wide")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    pages = wide.withColumnsRenamed({"text": "html", "source": "url"})
    vectors = wide.drop("text").withColumn("embedding", F.array_repeat(F.lit(0.5), 16))
    results = {
        "packing": packing.pack(packing.token_pieces(wide)), "copies": exact_dedup.mark_copies(wide), "near copies": near_dedup.drop_near_copies(wide),
        "quality": quality.drop_rejected(wide, labels, F.col("_host"), F.col("lang")), "scores": language_model.score_texts(wide, wide),
        "languages": language_id.drop_unidentified(wide), "ids": bpe.decode_ids(bpe.encode_texts(wide)), "pages": page_text.extract_text(pages),
        "passages": repeated_passages.remove_repeats(wide), "middles": fill_in_middle.fill_in_middle(wide),
        "codes": vector_codes.compress(vectors, vec_id="doc_id")}
    for job, rows in results.items():
        found = rows.select("doc_id", *names).collect()
        assert found and all(r[n] == f"{n}{r['doc_id']}" for r in found for n in names), job


def test_empty_tables(spark, docs):
    none = stored(docs.limit(0), "none")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [bpe.encode_texts(none), packing.pack(packing.token_pieces(none)), exact_dedup.mark_copies(none), near_dedup.drop_near_copies(none),
               language_model.score_texts(none, none), page_text.extract_text(pages), topk_search.top_k(vectors, F.lit(True), 5),
               quality.assess(none, spark.createDataFrame([], "doc_id long, quality int, toxic int"), F.col("source"), F.col("lang"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_checksums_are_of_little_endian_ids(spark):
    rows = spark.createDataFrame([(1, [5, 70000, 0])], "doc_id long, ids array<int>")
    assert token_files.id_checksums(rows).first()["ids_crc32"] == zlib.crc32(np.array([5, 70000, 0], "<u4").tobytes())
    assert os.path.exists(tokenizer_path())


def test_unidentified_texts_go_and_own_columns_stay(spark):
    # Made-up words of two languages; the own column Score shares its name with one that the step adds for a while.
    texts = {"aa": "the house and the garden of the other brother", "bb": "der garten und das haus von dem anderen bruder"}
    rows = [(i, f"{texts[lang]} {texts[lang][i % 20:]}", lang, i / 8) for i, lang in enumerate(["aa", "bb"] * 20)]
    odd = [(100, None, "aa", 1.0), (101, "", "bb", 2.0), (102, "12 34 !?", None, None), (103, texts["aa"], None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, Score double")
    kept = language_id.drop_unidentified(docs)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert sorted(map(tuple, kept.collect())) == rows + odd[3:]


def test_freed_memory_goes_back_to_the_system():
    def pages():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1])

    held = [np.ones(100_000, np.uint8) for _ in range(1000)]
    full, held = pages(), held[-1:]  # the last one keeps the allocator from giving back the rest by itself
    assert len(list(shingles.text_slices(pa.array(["a text"])))) == 1
    assert (full - pages()) * os.sysconf("SC_PAGE_SIZE") > 80_000_000 and len(held) == 1
