"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes. The code length of a byte is that of its count in the
longest context that has seen it, plus the escapes from the longer ones. The counts are frozen after training, so the
length depends on four bytes alone: it is worked out once for each known window, and a text's exact code length is a
sum of table entries. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from speedtrace.llm.shingles import text_slices
from speedtrace.llm.tables import corpus_table

ORDER = 3
SAMPLE_DOCS = 2000
UNKNOWN = "und"
MOST_BITS = 6.0
SLICE_BYTES = 500_000
_LETTER = np.isin(np.arange(256), [*range(ord("a"), ord("z") + 1), *range(128, 256)])


def letter_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte windows of the lower-cased letters of all texts, and the offsets of each text's windows.

    Runs of ASCII signs, digits and white space count as one space; each text begins after spaces."""
    texts = pc.utf8_lower(texts)
    places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[places[0] : places[-1]]
    places = places - places[0]
    letters = np.where(_LETTER[data], data, np.uint8(32))
    spaces = letters == 32
    kept = ~spaces
    kept[1:] |= ~spaces[:-1]
    kept[places[:-1][places[:-1] < len(data)]] = True
    offsets = np.concatenate([[0], np.cumsum(kept)])[places]
    padded = np.insert(letters[kept], np.repeat(offsets[:-1], ORDER), 32).astype(np.uint32)
    windows = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:] if len(padded) > 3 else np.zeros(0, np.uint32)
    ends = offsets + ORDER * np.arange(len(offsets))
    inside = np.ones(len(windows), bool)
    for k in range(ORDER):  # windows that reach into the next text's spaces
        at = ends[1:-1] - 1 - k
        inside[at[at >= 0]] = False
    return windows[inside] if len(texts) > 1 else windows, offsets


class ContextTrees:
    """The counts of all languages: for each order, windows in ascending order with a count for each language."""

    def __init__(self, languages: list[str], windows: np.ndarray, language: np.ndarray, counts: np.ndarray):
        self.languages = languages
        self.symbols, self.contexts = [], []
        known, row = np.unique(windows, return_inverse=True)
        table = np.zeros((len(known), len(languages)))
        np.add.at(table, (row, language), counts)
        for order in range(ORDER, -1, -1):
            self.symbols.insert(0, (known, table))
            context, row = np.unique(known >> np.uint32(8), return_inverse=True)
            seen, kinds = (np.zeros((len(context), len(languages))) for _ in range(2))
            np.add.at(seen, row, table)
            np.add.at(kinds, row, table > 0)
            self.contexts.insert(0, (context, seen, kinds))
            shorter, row = np.unique(known & np.uint32((1 << 8 * order) - 1), return_inverse=True)
            sums = np.zeros((len(shorter), len(languages)))
            np.add.at(sums, row, table)
            known, table = shorter, sums
        # Windows of two known pairs have a place of their own in a square table.
        windows = self.symbols[ORDER][0]
        pairs = np.unique(np.concatenate([windows >> np.uint32(16), windows & np.uint32(0xFFFF)]))
        self.pair = np.zeros(1 << 16, np.int32)
        self.pair[pairs] = np.arange(1, len(pairs) + 1)
        self.across = len(pairs) + 1
        self.place = np.zeros(self.across**2, np.int32)
        self.place[self._square(windows)] = np.arange(1, len(windows) + 1)
        self.bits = np.concatenate([np.zeros((1, len(languages))), self.code_lengths(windows)]).astype(np.float32)

    def _square(self, windows: np.ndarray) -> np.ndarray:
        return self.pair[windows >> np.uint32(16)] * self.across + self.pair[windows & np.uint32(0xFFFF)]

    def code_lengths(self, windows: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits of each window's last byte after the others, for each language."""
        if order < 0:
            return np.full((len(windows), len(self.languages)), 8.0)
        count = _found(self.symbols[order][0], self.symbols[order][1], windows)
        context, seen, kinds = self.contexts[order]
        seen, kinds = _found(context, seen, windows >> np.uint32(8)), _found(context, kinds, windows >> np.uint32(8))
        shorter = self.code_lengths(windows & np.uint32((1 << 8 * order) - 1), order - 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(seen > 0, np.log2((seen + kinds) / kinds), 0)
            return np.where(count > 0, np.log2((seen + kinds) / count), escape + shorter)

    def text_bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The code length of each text in each language, and the number of bytes coded."""
        windows, offsets = letter_windows(texts)
        place = self.place[self._square(windows)]
        bits = np.zeros((len(place) + 1, len(self.languages)), np.float32)  # the last row is where empty texts at the end begin
        np.take(self.bits, place, 0, bits[:-1], "clip")
        new = np.flatnonzero(place == 0)
        if len(new):
            rare, row = np.unique(windows[new], return_inverse=True)
            bits[new] = self.code_lengths(rare)[row]
        sums = np.add.reduceat(bits, offsets[:-1], dtype=np.float64)
        sizes = np.diff(offsets)
        sums[sizes == 0] = 0
        return sums, sizes


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros((len(wanted), values.shape[1]))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], 0)


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ContextTrees:
    """Count the byte windows of each language over at most `sample_docs` different whole texts of it, chosen by a hash.

    Rows without a text or a language are left out. Only a range of hashes that holds about twice the texts needed is
    ranked, so no task gets all texts of a frequent language."""
    rows = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).where("text IS NOT NULL AND lang IS NOT NULL")
    share = (2 * sample_docs + 50) / F.approx_count_distinct("hash")
    shares = rows.groupBy("lang").agg(share.alias("share"))  # one row for each language
    drawn = rows.join(F.broadcast(shares), "lang").where(F.pmod("hash", F.lit(1 << 30)) < F.col("share") * (1 << 30))
    chosen = drawn.dropDuplicates(["lang", "hash"]).withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("hash")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_numpy(zero_copy_only=False)
            for at, texts in text_slices(batch["text"], SLICE_BYTES):
                windows, offsets = letter_windows(texts)
                names, lang = np.unique(langs[at : at + len(texts)].astype(str), return_inverse=True)
                keys, counts = np.unique(np.repeat(lang, np.diff(offsets)).astype(np.uint64) << np.uint64(32) | windows, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(names[(keys >> np.uint64(32)).astype(np.int64)], pa.string()),
                    pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)], ["lang", "window", "many"])

    counts = (chosen.where(F.col("n") <= sample_docs).select("text", "lang")
              .mapInArrow(count, "lang string, window long, many long").groupBy("lang", "window").agg(F.sum("many").alias("many")))
    # As many rows as the sample has distinct windows.
    found = counts.toPandas().sort_values(["lang", "window"])
    languages = sorted(found["lang"].unique())
    return ContextTrees(languages, found["window"].to_numpy(np.uint32), np.searchsorted(languages, found["lang"]).astype(np.int64),
                        found["many"].to_numpy(float))


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Add lang_pred, score and bits_per_byte from the text alone.

    `score` is the probability of the predicted language if all are equally likely beforehand. Texts that are null
    or have no letters get `und`, score 0 and null bits, and so do all if nothing was learned. Own columns of these
    names are replaced."""
    docs = docs.drop("lang_pred", "score", "bits_per_byte")
    names = docs.columns
    model = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = model.value
        labels = np.array([*trees.languages, UNKNOWN], object)
        for batch in batches:
            for at, texts in text_slices(batch["text"], SLICE_BYTES):
                known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & (len(trees.languages) > 0)
                best, score, per_byte = np.full(len(texts), len(labels) - 1), np.zeros(len(texts)), np.zeros(len(texts))
                if known.any():
                    bits, sizes = trees.text_bits(texts)
                    best[known] = bits.argmin(1)[known]
                    least = bits.min(1, keepdims=True)
                    score[known] = (1 / np.exp2(np.maximum(least - bits, -1000)).sum(1))[known]
                    per_byte[known] = least[known, 0] / sizes[known]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(at, len(texts)) for c in batch.columns), pa.array(labels[best], pa.string()), pa.array(score),
                     pa.array(per_byte, mask=~known)], [*names, "lang_pred", "score", "bits_per_byte"])

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields)
    return docs.mapInArrow(predict, f"{columns}lang_pred string, score double, bits_per_byte double")


def held_out(doc_id: Column, folds: int) -> Column:
    """True for the fold that training never sees: CRC-32 of the id's text leaves remainder 2."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 2, F.lit(False))


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents in a learned language, with the columns of docs.

    Learns from the language column of docs. Texts without letters go, and so do those that no language codes in fewer
    than 6 bits a byte, more than random letters take."""
    added = ["lang_pred", "score", "bits_per_byte"]
    own = {c: f"own column {c}" for c in docs.columns if c.lower() in added}
    docs = docs.withColumnsRenamed(own)
    found = identify(docs, train(docs)).where((F.col("lang_pred") != UNKNOWN) & (F.col("bits_per_byte") < MOST_BITS))
    return found.drop(*added).withColumnsRenamed({new: old for old, new in own.items()})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the corpus."""
    docs = corpus_table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4))
    trees = train(docs.where("NOT held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), trees).drop("text")
