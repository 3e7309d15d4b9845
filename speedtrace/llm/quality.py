"""Document quality by hierarchical empirical Bayes.

A classifier learned from labels gives each document its evidence: how much more often the most telling trait of its
text occurs in bad documents than in good ones. Sites give the prior: the share of bad documents of a host, and of each
path on it, counted over the other documents of the whole corpus. Sparse paths shrink towards their host and sparse hosts towards all
documents, by as much as hosts or paths differ from one another. Evidence and prior make the posterior.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speedtrace.llm.shingles import give_back_memory, shingle_sets
from speedtrace.llm.tables import corpus_table, join_rows, numbered, shielded, stored

SAMPLE_DOCS = 20_000
MIN_DOCS = 10
TELLING = 0.9
MAX_TRAITS = 20_000
TARGETS = ("low", "toxic")
REJECT_FROM = 0.5
NO_TRAIT = -1000.0  # stands for the odds of a text without telling traits until they are known
KNOWN_WORDS = 100_000
SLICE_BYTES = 2_000_000
_LETTERS = re.compile(r"[^\W\d_]+")
_CAPITALS = re.compile(r"[^\W\d_a-z]+")


def word_traits(word: str) -> set[str]:
    """A word's letters in lower case, its beginnings of 4 to 6 letters, and its shape if that has signs in it."""
    letters = "".join(_LETTERS.findall(word))
    low = letters.lower()
    traits = {low} | {low[:n] + "-" for n in (4, 5, 6) if len(low) >= n}
    if len(letters) < len(word):
        traits.add("shape " + _LETTERS.sub("A" if letters and letters == letters.upper() and len(letters) > 1 else "a", word)[:12])
    traits.discard("")
    return traits


def _documents(texts: pa.Array) -> Iterator[tuple[int, list[str], np.ndarray, np.ndarray, list[tuple[str, str]]]]:
    """For some texts at a time: index of the first, distinct words, each text's words by number, offsets, traits of repetition.

    These are the share of distinct words, and that of words equal to the one before, both in tenths."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES, "right")))
        lists = pc.ascii_split_whitespace(texts.slice(at, to - at))
        coded = lists.flatten().dictionary_encode()
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        codes = coded.indices.to_numpy()
        sizes = np.diff(offsets)
        pairs = np.unique(np.repeat(np.arange(len(sizes)), sizes) << 32 | codes)
        kinds = np.bincount(pairs >> 32, minlength=len(sizes))
        again = np.concatenate([[0], np.cumsum(np.append(False, codes[1:] == codes[:-1]))])[offsets] if len(codes) else offsets
        repeats = [(f"distinct {10 * k // n}", f"again {10 * a // n}") if n else ("empty", "empty")
                   for n, k, a in zip(sizes.tolist(), kinds.tolist(), np.diff(again).tolist())]
        yield at, coded.dictionary.to_pylist(), codes, offsets, repeats
        at = to
    give_back_memory()


def learn_traits(labelled: DataFrame) -> dict[str, dict[str, float]]:
    """For each target, the log odds that telling traits add, learned from rows (text, low, toxic).

    A trait counts if it occurs in at least 10 texts (and 1 in 1000) and nine in ten of these are bad. Texts with the same
    smallest shingle count once, which leaves few of a group of copies. "" stands for a text without any such trait."""

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = [int(s[0].view(np.int64)) if len(s) else 0 for s in shingle_sets(batch["text"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], [*batch.schema.names, "least"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            many = {key: Counter() for key in ("all", *TARGETS)}
            bad = {t: batch[t].to_numpy(zero_copy_only=False) for t in TARGETS}
            for at, words, codes, offsets, repeats in _documents(batch["text"]):
                recurring = {c: word_traits(words[c]) for c in np.flatnonzero(np.bincount(codes, minlength=len(words)) > 2).tolist()}
                for i, repeat in enumerate(repeats):
                    own = np.unique(codes[offsets[i] : offsets[i + 1]]).tolist()
                    traits = set().union(*(recurring.get(c) or word_traits(words[c]) for c in own), repeat, ("any",))
                    many["all"].update(traits)
                    for t in TARGETS:
                        if bad[t][at + i]:
                            many[t].update(traits)
            names = list(many["all"])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in many.values())],
                                             ["trait", *many])

    distinct = stored(labelled.select("text", *TARGETS).mapInArrow(first_shingles, "text string, low boolean, toxic boolean, least long")
                      .dropDuplicates(["least"]).drop("least"), "distinct-labelled")
    counts = (distinct.mapInArrow(count, "trait string, all long, low long, toxic long")
              .groupBy("trait").agg(*(F.sum(c).alias(c) for c in ("all", *TARGETS))))
    counts = stored(counts.where(F.col("all") >= MIN_DOCS), "traits")
    total = counts.where("trait = 'any'").first()
    learned = {}
    for target in TARGETS:
        if not total or not 0 < total[target] < total["all"]:
            learned[target] = {"": 0.0}
            continue
        bad, good = total[target], total["all"] - total[target]
        telling = counts.where((F.col("trait") != "any") & (1000 * F.col("all") >= total["all"]) & (F.col(target) >= TELLING * F.col("all"))).withColumn(
            "odds", F.log((F.col(target) + 0.5) / (bad + 1)) - F.log((F.col("all") - F.col(target) + 0.5) / (good + 1)))
        best = telling.orderBy(F.desc("odds"), F.desc("all"), "trait").limit(MAX_TRAITS).collect()
        learned[target] = {r["trait"]: r["odds"] for r in best}
        learned[target][""] = NO_TRAIT if learned[target] else 0.0
    # What it says that a text has no telling trait follows from how many good and bad texts have none.
    found = weigh(distinct, learned)
    for target in TARGETS:
        if learned[target][""] == NO_TRAIT:
            none = F.col(f"{target}_odds") == NO_TRAIT
            bad, good, bad_none, good_none = found.agg(*(F.count_if(c) for c in (
                F.col(target), ~F.col(target), F.col(target) & none, ~F.col(target) & none))).first()
            learned[target][""] = math.log((bad_none + 0.5) / (bad + 1)) - math.log((good_none + 0.5) / (good + 1))
    return learned


def weigh(docs: DataFrame, learned: dict[str, dict[str, float]]) -> DataFrame:
    """Add low_odds and toxic_odds, the log odds of each text's most telling trait, in place of text."""
    others = [f for f in docs.schema.fields if f.name != "text"]
    model = docs.sparkSession.sparkContext.broadcast(learned)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds_of = [model.value[t] for t in TARGETS]

        known: dict[str, tuple[float, ...]] = {}

        def of_words(words: list[str], recurs: np.ndarray) -> Iterator[tuple[float, ...]]:
            """The odds of each word; those that recur are remembered, up to a number."""
            if len(known) > KNOWN_WORDS:
                known.clear()
            for word, often in zip(words, recurs.tolist()):
                if (odds := known.get(word)) is None:
                    traits = word_traits(word)
                    odds = tuple(max((odds[t] for t in traits if t in odds), default=odds[""]) for odds in odds_of)
                    if often:
                        known[word] = odds
                yield odds

        for batch in batches:
            for at, words, codes, offsets, repeats in _documents(batch["text"]):
                by_word = np.array([*of_words(words, np.bincount(codes, minlength=len(words)) > 1), [o[""] for o in odds_of]])
                best = np.maximum.reduceat(by_word[np.append(codes, len(words))], offsets[:-1])
                best[np.diff(offsets) == 0] = by_word[-1]
                own = np.array([[max(odds.get(r, odds[""]) for r in pair) for odds in odds_of] for pair in repeats])
                best = np.maximum(best, own)
                yield pa.RecordBatch.from_arrays([*(batch[f.name].slice(at, len(repeats)) for f in others), *map(pa.array, best.T.copy())],
                                                 [*(f.name for f in others), *(f"{t}_odds" for t in TARGETS)])

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return docs.mapInArrow(score, columns + ", ".join(f"{t}_odds double" for t in TARGETS))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(share: Column) -> Column:
    share = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), share))
    return F.log(share / (1 - share))


def _strength(groups: DataFrame, share: str, above: str) -> float:
    """How many documents' worth of evidence the level above gives: high if its groups hardly differ from it."""
    spread = F.pow(F.col(share) / F.col("docs") - F.col(above), 2)
    noise = F.col(above) * (1 - F.col(above))
    row = groups.where("docs > 0").agg(F.sum(spread * F.col("docs")), F.sum(noise), F.sum(noise * F.col("docs"))).first()
    if not row[2]:
        return 1.0
    between = max((row[0] - row[1]) / row[2], 1e-4)  # variance between groups, as a share of the greatest possible
    return max(1.0, 1 / between - 1)


def own_chance(target: str, base: dict[str, float]) -> Column:
    """How likely a document is bad by its own evidence and the overall share alone."""
    return _probability(F.col(f"{target}_odds") + _log_odds(F.lit(base[target])))


def site_priors(evidence: DataFrame, base: dict[str, float]) -> tuple[DataFrame, dict[str, Column]]:
    """A row per host and path, and for rows joined with it the share of bad documents to expect at each document's site.

    Paths are shrunk towards their host and hosts towards all documents. A document's own evidence doesn't count for what
    is expected of it: it is taken out of the sums of its path and host."""
    paths = stored(evidence.select("host", "path", *(own_chance(t, base).alias(t) for t in TARGETS)).groupBy("host", "path").agg(
        F.count("*").alias("docs"), *(F.sum(t).alias(t) for t in TARGETS)), "paths")
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("docs", *TARGETS)))
    total = hosts.agg(*(F.sum(c).alias(c) for c in ("docs", *TARGETS))).first()
    above, of_host = {t: (total[t] or 0.0) / (total["docs"] or 1) for t in TARGETS}, {}
    for t in TARGETS:
        of_host[t] = _strength(hosts.withColumn("above", F.lit(above[t])), t, "above")
        hosts = hosts.withColumn(f"{t}_host", (F.col(t) + of_host[t] * above[t]) / (F.col("docs") + of_host[t]))
    sites = paths.join(hosts.select("host", F.col("docs").alias("host_docs"), *(F.col(t).alias(f"host_{t}") for t in TARGETS), *(f"{t}_host" for t in TARGETS)), "host")
    priors = {}
    for t in TARGETS:
        of_path, own = _strength(sites, t, f"{t}_host"), own_chance(t, base)
        host = (F.col(f"host_{t}") - own + of_host[t] * above[t]) / (F.col("host_docs") - 1 + of_host[t])
        priors[t] = (F.col(t) - own + of_path * host) / (F.col("docs") - 1 + of_path)
    return sites.drop(*(f"{t}_host" for t in TARGETS)), priors


def assess(docs: DataFrame, labels: DataFrame, host: Column, path: Column, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Add host, path, low, toxic and kept to documents, in place of text.

    `low` and `toxic` are posterior probabilities that the document is of low quality or toxic; it is kept if both are
    under 0.5. The classifier learns from at most `sample_docs` labelled documents, chosen by a hash of their id; all
    else covers all documents. Null hosts and paths are sites of their own, and a null text is an empty one. Without
    labels of both kinds a target has no evidence, and nothing is rejected for it. Own columns of these names are
    replaced."""
    docs = docs.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))}).drop("low", "toxic", "kept")
    known = labels.select(F.col("doc_id").alias("_id"), (F.col("quality") == 0).alias("low"), (F.col("toxic") == 1).alias("toxic")).dropna()
    known = known.orderBy(F.xxhash64("_id"), "_id", "low", "toxic").limit(sample_docs)
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(known), F.col("doc_id") == F.col("_id"))
    labelled = stored(labelled.select("text", "low", "toxic"), "labelled")
    rates = labelled.agg(*(F.avg(F.col(t).cast("int")).alias(t) for t in TARGETS)).first()
    evidence = stored(weigh(docs, learn_traits(labelled)), "evidence")
    sites, priors = site_priors(evidence, {t: rates[t] or 0.0 for t in TARGETS})
    chances = {t: _probability(F.col(f"{t}_odds") + _log_odds(priors[t])) for t in TARGETS}
    names = [c for c in evidence.columns if not c.endswith("_odds")]
    return evidence.join(sites, ["host", "path"]).select(*(evidence[f"`{c}`"] for c in names), *(p.alias(t) for t, p in chances.items())).withColumn(
        "kept", (F.col("low") < REJECT_FROM) & (F.col("toxic") < REJECT_FROM))


def drop_rejected(docs: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """The documents that are kept, with the columns of docs, which has to be a stored table."""
    docs, unshielded = shielded(docs.select("*", host.alias("site host"), path.alias("site path")))
    rows = numbered(docs)
    judged = assess(rows.select("_row", "doc_id", "site host", "site path", "text"), labels, F.col("site host"), F.col("site path"))
    rejected = stored(judged.where("NOT kept").select("_row"), "rejected")
    return unshielded(join_rows(rows, rejected, "left_anti").drop("_row", "site host", "site path"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a source is a host, and its part in one language a path."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    return assess(docs, corpus_table(spark, folder, "labels"), F.col("source"), F.col("lang")).drop("source", "lang")
