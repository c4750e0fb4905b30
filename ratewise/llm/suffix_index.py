"""Removal of long repeated passages with a logarithmic family of suffix arrays.

Documents arrive in batches. Each batch gets a suffix array: its sampled
suffixes, ordered by a fingerprint of their opening bytes. Arrays of equal rank
are merged into one of the next rank, so a corpus of n batches has at most
log2(n) arrays, and each suffix is rewritten log2(n) times at most. Merging two
arrays brings equal openings together, which is what finds the long matches.

Sampling loses nothing. Every ``length``-byte string is assigned to a position
inside it that its bytes alone decide (the smallest hash of eight bytes), so
equal strings are assigned alike. Neighbouring strings with one such position
form a run; what all strings of a run have in common is its ``core`` (the
opening that is compared), and what they cover together is its ``extent``. A run
whose core occurs once holds no repeat. A run whose extent occurs twice is one
repeat throughout. Only runs between the two, at the edges of copied passages,
are compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.llm.blocks import U64, Block, RollingHash, blocks, mix
from ratewise.llm.tables import load, split_by_ids
from ratewise.session import materialize, scratch_path

LENGTH = 400      # bytes of a repeated string
GRAM = 8          # bytes hashed to choose a position
RUN = 96          # most strings that one run holds
BATCHES = 2       # batches in which a whole corpus is indexed
COMMON_SHARE = 0.001   # of all suffixes; a core with more is counted without bringing its suffixes together
COMMON_ROWS = 10_000   # fewest suffixes for which that pays
SKETCH_ITEMS = 10_000  # tracked by the sketch that finds common cores

ENTRY = "id long, core long, extent long, start int, strings int"


def _anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For each string start, the position of the smallest hash inside the string."""
    grams = np.lib.stride_tricks.sliding_window_view(data, GRAM)
    at, value = np.arange(len(grams), dtype=U64), np.zeros(len(grams), dtype=U64)
    for i in range(GRAM):
        value = value << U64(8) | grams[:, i]
    # Ties go to the leftmost position: the low half of each value is its place.
    best = (mix(value) & U64(0xFFFFFFFF00000000)) | at
    width, reach = length - GRAM + 1, 1
    while reach * 2 <= width:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    if reach < width:
        best = np.minimum(best[: len(best) - (width - reach)], best[width - reach:])
    return (best & U64(0xFFFFFFFF)).astype(np.int64)


def _runs(block: Block, length: int) -> tuple[np.ndarray, ...] | None:
    """Row, start, number of strings, core and extent of every run of a block."""
    n, run = len(block.data), min(RUN, length // 4)
    if n < length:
        return None
    hashes = RollingHash(block.data)
    starts = np.arange(n - length + 1)
    rows = np.repeat(np.arange(block.rows), np.diff(block.bounds))[: len(starts)]
    inside = starts + length <= block.bounds[rows + 1]
    anchors = _anchors(block.data, length)[inside]
    starts, rows = starts[inside], rows[inside]
    if not len(starts):
        return None
    part = (anchors - starts) // run
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (part[1:] != part[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    core = anchors[first] - part[first] * run
    return (rows[first], starts[first] - block.bounds[rows[first]], last - first + 1,
            hashes.of(core, core - run + 1 + length), hashes.of(starts[first], starts[last] + length))


def suffixes(docs: DataFrame, length: int = LENGTH, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """The sampled suffixes of ``docs``, in no order."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                if found := _runs(block, length):
                    rows, start, strings, core, extent = found
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[block.first + rows]), pa.array(core.view(np.int64)),
                         pa.array(extent.view(np.int64)), pa.array(start.astype(np.int32)),
                         pa.array(strings.astype(np.int32))],
                        ["id", "core", "extent", "start", "strings"])

    return docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long"), text).mapInArrow(sample, ENTRY)


def common_cores(entries: DataFrame, share: float = COMMON_SHARE, least: int = COMMON_ROWS) -> DataFrame:
    """Cores that hold more than about ``share`` of all suffixes, and more than ``least``: at most 1 / ``share``.

    They are found with one small sketch. Which cores are listed decides only how their suffixes are counted.
    """
    found = entries.agg(
        F.expr(f"approx_top_k(core, {round(1 / share)}, {SKETCH_ITEMS})").alias("top"), F.count("*").alias("n"))
    return (found.select("n", F.inline("top")).where((F.col("count") > share * F.col("n")) & (F.col("count") > least))
            .select(F.col("item").alias("core")))


def merge_scan(entries: DataFrame) -> DataFrame:
    """Order suffixes by core and count, for each, the equal cores and extents.

    ``first`` marks one suffix of each core and extent. ``entries`` is read several times. The
    suffixes of a very common passage aren't brought together: they are counted where they
    are, and the counts are joined back.
    """
    cores, extents = Window.partitionBy("core"), Window.partitionBy("core", "extent")
    hot = materialize(common_cores(entries), "common-cores")
    split = not hot.isEmpty()
    rest = entries.join(F.broadcast(hot), "core", "left_anti") if split else entries
    scanned = (rest.withColumn("extents", F.count("*").over(extents))
               .withColumn("first", F.row_number().over(extents.orderBy("id", "start")) == 1)
               .withColumn("cores", F.count("*").over(cores))
               .withColumn("least", F.min("extents").over(cores)))
    if not split:
        return scanned
    common = entries.join(F.broadcast(hot), "core", "left_semi")
    counts = materialize(common.groupBy("core", "extent").agg(
        F.count("*").alias("extents"), F.min(F.struct("id", "start")).alias("_one")), "common-extents")
    totals = counts.groupBy("core").agg(F.sum("extents").alias("cores"), F.min("extents").alias("least"))
    counted = common.join(counts, ["core", "extent"]).join(F.broadcast(totals), "core").withColumn(
        "first", F.struct("id", "start") == F.col("_one"))
    return scanned.unionByName(counted.select(scanned.columns))


class SuffixIndex:
    """A growing family of suffix arrays under the shared checkpoint folder."""

    COLUMNS = ["id", "core", "extent", "start", "strings"]

    def __init__(self, spark: SparkSession, length: int = LENGTH):
        self.spark, self.length = spark, length
        self.levels: list[tuple[int, str]] = []  # rank and path, greatest rank first

    def add(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> None:
        """Index one batch, merging it with every level that its size reaches."""
        entries, rank = materialize(suffixes(docs, self.length, key, text), "new-suffixes"), 0
        while self.levels and self.levels[-1][0] == rank:
            older = self.spark.read.parquet(self.levels.pop()[1])
            entries, rank = entries.unionByName(older.select(self.COLUMNS)), rank + 1
        path = scratch_path(self.spark, f"suffixes-{rank}")
        merge_scan(entries).write.parquet(path)
        self.levels.append((rank, path))

    def repeats(self) -> DataFrame:
        """Suffixes whose core occurs more than once in the whole family."""
        levels = [self.spark.read.parquet(path) for _, path in self.levels]
        if len(levels) > 1:
            entries = levels[0].select(self.COLUMNS)
            for level in levels[1:]:
                entries = entries.unionByName(level.select(self.COLUMNS))
            levels = [merge_scan(entries)]
        return levels[0].where("cores > 1")


def _strings(docs: DataFrame, runs: DataFrame, length: int, key: str, text: str) -> DataFrame:
    """One fingerprint for each single string of the given runs."""
    wanted = runs.groupBy("id").agg(F.collect_list("start").alias("starts"),
                                    F.collect_list("strings").alias("counts"))
    near, _ = split_by_ids(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")),
                           wanted, "id")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, counts = (batch.column(i) for i in (0, 2, 3))
            for block in blocks(batch.column(1)):
                hashes, out = RollingHash(block.data), []
                for row in range(block.rows):
                    run = np.array(starts[block.first + row].as_py(), dtype=np.int64)
                    many = np.array(counts[block.first + row].as_py(), dtype=np.int64)
                    fits = run + many - 1 + length <= block.bounds[row + 1] - block.bounds[row]
                    run, many = run[fits], many[fits]
                    base = np.repeat(run, many)
                    at = base + np.arange(len(base)) - np.repeat(np.cumsum(many) - many, many)
                    whole = at + block.bounds[row]
                    out.append((np.full(len(at), ids[block.first + row].as_py()), base, at,
                                hashes.of(whole, whole + length).view(np.int64)))
                each = [np.concatenate(x) for x in zip(*out)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(each[0]), pa.array(each[1].astype(np.int32)),
                     pa.array(each[2].astype(np.int32)), pa.array(each[3])],
                    ["id", "start", "at", "string"])

    return near.join(wanted, "id").mapInArrow(emit, "id long, start int, at int, string long")


def repeated_spans(docs: DataFrame, length: int = LENGTH, batches: int = BATCHES,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Byte ranges (id, from, to) covered by strings that start elsewhere too."""
    index = SuffixIndex(docs.sparkSession, length)
    for i in range(batches):
        index.add(docs.where(F.pmod(F.xxhash64(key), F.lit(batches)) == i), key, text)
    found = index.repeats()
    whole = found.where("extents > 1").select(
        "id", F.col("start").alias("from"), (F.col("start") + F.col("strings") - 1 + length).alias("to"))
    # One run stands for all with its extent, so that an edge run can meet it.
    edges = found.where("least = 1 AND first").select("id", "start", "strings")
    single = _strings(docs, edges, length, key, text)
    partly = (single.withColumn("copies", F.count("*").over(Window.partitionBy("string")))
              .where("copies > 1").groupBy("id", "start")
              .agg(F.min("at").alias("from"), (F.max("at") + length).alias("to"))
              .select("id", "from", "to"))
    return whole.unionByName(partly)


def remove_repeats(docs: DataFrame, length: int = LENGTH, batches: int = BATCHES,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts elsewhere too.

    Texts are compared as UTF-8 bytes; matches never cross documents, may lie in
    one document and may overlap, and all copies go, the first included. Adds
    ``kept`` (the remaining bytes, which can split a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed ranges); columns of these
    names are replaced. Ids are whole numbers. Rows that repeat an id share the
    ranges found for it; rows with a null id are kept whole. A null text counts
    as empty, and texts shorter than ``length`` are kept whole.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*added)
    spans = (repeated_spans(docs, length, batches, key, text).groupBy("id")
             .agg(F.collect_list("from").alias("from"), F.collect_list("to").alias("to")))
    stored = scratch_path(docs.sparkSession, "repeated-spans")
    spans.write.parquet(stored)
    spans = docs.sparkSession.read.parquet(stored).select(
        F.col("id").alias("_id"), F.col("from").alias("_from"), F.col("to").alias("_to"))
    near, clean = split_by_ids(docs.withColumn("_id", F.col(key).cast("long")), spans, "_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, starts, ends in zip(*(batch.column(c).to_pylist() for c in (text, "_from", "_to"))):
                data, pieces, done, runs = (value or "").encode(), [], 0, 0
                gone = 0
                for a, b in sorted(zip(starts or (), ends or ())):
                    a, b = min(a, len(data)), min(b, len(data))
                    if b <= done and runs:
                        continue
                    if a > done or not runs:
                        pieces.append(data[done:a])
                        runs += b > a
                    gone += b - max(a, done)
                    done = max(done, b)
                pieces.append(data[done:])
                rows.append((b"".join(pieces), len(data), gone, runs))
            new = [pa.array([row[i] for row in rows], pa.int64() if i else pa.binary()) for i in range(4)]
            kept = [c for c in batch.schema.names if c not in ("_from", "_to")]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + new, kept + added)

    fields = T.StructType(docs.schema.fields + [
        T.StructField(name, T.LongType() if i else T.BinaryType()) for i, name in enumerate(added)])
    body = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    return (near.join(spans, "_id", "left").select(*docs.columns, "_from", "_to").mapInArrow(cut, fields)
            .unionByName(clean.drop("_id").withColumns({
                "kept": body, "n_bytes": F.length(body).cast("long"),
                "n_removed": F.lit(0).cast("long"), "n_spans": F.lit(0).cast("long")})))


def run_repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: size, bytes and ranges removed, what is left and its digest.

    In the text that is left, characters that a removal has split are replaced.
    """
    return remove_repeats(load(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages of ``length`` bytes or more cut from their texts and ``n_chars`` counted anew.

    A character that a cut would split goes as a whole, as do replacement
    characters (U+FFFD) of cut texts. Texts without repeats stay as they are, null
    texts too; all other columns pass through, whatever their names. Rows that repeat an id
    are cut alike, and rows with a null id stay whole.
    """
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    carried = docs.select("doc_id", "text", F.struct(*others).alias("_others"))
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text"))
    return (remove_repeats(carried, length).select("_others.*", text.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns))
