"""Groups of near copies: an exact Jaccard join over word shingles.

Every text is a set of hashed shingles. A parity sketch splits the hash space
into parts and keeps, for each part, the XOR of the hashes in it. A shingle that
only one of two sets holds changes one part at most, so the number of parts that
differ is a lower bound of the symmetric difference. Sets that are similar
enough differ in fewer shingles than the sketch has parts, hence (pigeonhole)
agree in a whole part. Sketches are made for bands of set sizes, joined on their
parts, and every candidate pair is verified on its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.blocks import LOWER, U64, Block, RollingHash, blocks, mix, run_hashes
from ratewise.llm.tables import load, split_by_ids
from ratewise.session import materialize

WORDS = 5            # words in a shingle
SIMILARITY = 80      # least Jaccard similarity, in percent
BAND_GROWTH = 1.6    # each band's sizes reach this many times those of the one before
SKETCH_BITS = 512    # of the sketch that compares two whole sets
TEXT_ROW = -1        # in place of a band: the row tells a text's own id and set size


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, and their rows, in order of both.

    ASCII letters are compared in lower case. A text with fewer words than a
    shingle takes has its whole sequence as its only one.
    """
    data = LOWER[block.data]
    starts, ends, rows = block.words()
    words = RollingHash(data).of(starts, ends)
    at, hashes = run_hashes(words, rows, WORDS)
    found, owners = [hashes], [rows[at]]
    lengths = np.bincount(rows, minlength=block.rows)
    firsts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    for size in range(1, WORDS):
        short = np.flatnonzero(lengths == size)
        total = np.zeros(len(short), dtype=U64)
        for j in range(size):
            total = mix(total + words[firsts[short] + j] + U64(size))
        found.append(total)
        owners.append(short)
    hashes, owners = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]


def band_edges(largest: int) -> np.ndarray:
    """First set size of each band, past ``largest``."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_GROWTH)))
    return np.array(edges)


def sketch_keys(hashes: np.ndarray, owners: np.ndarray, rows: int) -> tuple[np.ndarray, ...]:
    """Join keys of each set, with their rows, bands and how many keys a partner shares.

    Two sets A and B, A the smaller, meet in the band of B's size. They differ
    in at most (1-t)/(1+t) of |A|+|B| shingles, and a band has more parts than
    that. A part without shingles says nothing; a set with so few filled parts
    that all of them could differ also gets the smallest of its hashes as keys,
    of which two such sets share one. Any other set shares at least as many parts
    with a partner as it has filled parts beyond the greatest difference.
    """
    sizes = np.bincount(owners, minlength=rows)
    edges = band_edges(int(sizes.max(initial=0)) * 100 // SIMILARITY + 1)
    own = np.searchsorted(edges, sizes, side="right") - 1
    upper = np.searchsorted(edges, sizes * 100 // SIMILARITY, side="right") - 1
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    rank = np.arange(len(hashes)) - starts[owners]
    out = []
    differ = sizes * (100 - SIMILARITY) // SIMILARITY
    for step in range(int((upper - own).max(initial=0)) + 1):
        used = (own + step <= upper) & (sizes > 0)
        band = (own + step)[owners]
        pick = used[owners]
        h, o, b, r = hashes[pick], owners[pick], band[pick], rank[pick]
        if not len(h):
            continue
        # 0.3 of the greatest size is over 2(1-t)/(1+t) of it, with room for empty parts.
        parts = ((edges[b + 1] - 1) * 3 // 10 + 1).astype(U64)
        part = mix(h) % parts
        order = np.argsort((o.astype(U64) << U64(32)) | part, kind="stable")
        h, o, b, r, part = h[order], o[order], b[order], r[order], part[order]
        first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (o[1:] != o[:-1])]))
        parity = np.bitwise_xor.reduceat(h, first)
        tag = b[first].astype(U64) << U64(32)
        filled = np.bincount(o[first], minlength=rows)
        weak = filled <= differ
        least = np.where(weak, 1, filled - differ)
        out.append((mix(mix(parity) + tag + part[first]), o[first], b[first], least[o[first]]))
        prefix = sizes - -(-sizes * SIMILARITY // 100) + 1
        extra = weak[o] & (r < prefix[o])
        out.append((mix(h[extra] + (b[extra].astype(U64) << U64(32)) + U64(1 << 63)),
                    o[extra], b[extra], least[o[extra]]))
    return tuple(map(np.concatenate, zip(*out))) if out else tuple(np.zeros(0, U64) for _ in range(4))


def _set_names(hashes: np.ndarray, owners: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit name for each whole set."""
    sums = np.concatenate([[U64(0)], np.cumsum(mix(hashes + U64(5)), dtype=U64)])
    ends = np.cumsum(np.bincount(owners, minlength=rows))
    return mix(sums[ends] - sums[np.concatenate([[0], ends[:-1]]).astype(np.int64)])


def sketch_rows(docs: DataFrame) -> DataFrame:
    """Sketch keys of every text of ``docs`` (id, text), and one row for the text itself.

    Equal sets have one name. ``least`` is the number of keys that a set shares
    with any partner; in a text's own row, whose key is the set's name, it is
    the set's size and ``name`` is the text's id.
    """
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                hashes, owners = shingle_sets(block)
                names = _set_names(hashes, owners, block.rows)
                keys, at, bands, least = sketch_keys(hashes, owners, block.rows)
                at = at.astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([keys, names]).view(np.int64)),
                     pa.array(np.concatenate([names[at].view(np.int64), ids[block.first:][:block.rows]])),
                     pa.array(np.concatenate([bands.astype(np.int16), np.full(block.rows, TEXT_ROW, np.int16)])),
                     pa.array(np.concatenate([least, np.bincount(owners, minlength=block.rows)]).astype(np.int32))],
                    ["key", "name", "band", "least"])

    return docs.mapInArrow(rows_of, "key long, name long, band short, least int")


def shared_keys(rows: DataFrame) -> DataFrame:
    """Keys that at least two different sets have, without repeated rows; text rows stay."""
    group = Window.partitionBy("key", "band")
    text = F.col("band") == TEXT_ROW
    return (rows.withColumn("_before", F.lag("name").over(group.orderBy("name")))
            .withColumn("_lowest", F.min("name").over(group)).withColumn("_highest", F.max("name").over(group))
            .where(text | (F.col("_lowest") != F.col("_highest")) & ~F.col("_before").eqNullSafe(F.col("name")))
            .drop("_before", "_lowest", "_highest"))


def prune(shared: DataFrame) -> DataFrame:
    """Leave out sets that share fewer keys, over all partners, than one partner would take.

    Adds ``_shared``, the number of keys that a set shares.
    """
    counted = shared.withColumn("_shared", F.count("*").over(Window.partitionBy("name", "band")))
    group = Window.partitionBy("key", "band")
    return (counted.where("_shared >= least")
            .withColumn("_sets", F.count("*").over(group)).where("_sets > 1").drop("_sets"))


def set_hashes(texts: DataFrame) -> DataFrame:
    """The shingle hashes of each text and the parities of their numbers, bit by bit.

    From (name, text) to (name, hashes, bits).
    """
    def hashes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                hashes, owners = shingle_sets(block)
                ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=block.rows))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))
                bit = owners * SKETCH_BITS + (mix(hashes) % U64(SKETCH_BITS)).astype(np.int64)
                odd = np.bincount(bit, minlength=block.rows * SKETCH_BITS).astype(np.uint8) & 1
                words = pa.array(np.packbits(odd).view(np.int64))
                bits = pa.ListArray.from_arrays(
                    pa.array(np.arange(block.rows + 1) * (SKETCH_BITS // 64), pa.int32()), words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), lists, bits], ["name", "hashes", "bits"])

    return texts.mapInArrow(hashes_of, "name long, hashes array<long>, bits array<long>")


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by their exact similarity."""
    left, right = (sets.select(F.col("name").alias(n), F.col("hashes").alias(f"_{n}")) for n in "ab")
    sizes = F.size("_a") + F.size("_b")
    joined = pairs.join(left, "a").join(right, "b").where(
        F.least(F.size("_a"), F.size("_b")) * 100 >= F.greatest(F.size("_a"), F.size("_b")) * SIMILARITY)
    both = F.size(F.array_intersect("_a", "_b"))
    return joined.where(100 * both >= SIMILARITY * (sizes - both)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The smallest name that each linked name reaches: (name, component).

    Each round, a name takes the smallest component among its neighbours, then
    that of its component, so the distance covered grows with every round.
    """
    edges = materialize(links.select(F.explode(F.array(
        F.struct(F.col("a").alias("name"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("name"), F.col("a").alias("other")))).alias("e")).select("e.*"), "edges")
    labels = materialize(edges.groupBy("name").agg(F.min("other").alias("_near"))
                         .select("name", F.least("name", "_near").alias("component")), "components")
    while True:
        near = (edges.join(labels.withColumnRenamed("name", "other"), "other")
                .groupBy("name").agg(F.min("component").alias("_near")))
        far = labels.select(F.col("name").alias("component"), F.col("component").alias("_far"))
        moved = materialize(
            labels.join(far, "component", "left").join(near, "name")
            .select("name", F.least("component", "_far", "_near").alias("component"),
                    (F.least("_far", "_near") < F.col("component")).alias("changed")), "components")
        labels = moved.select("name", "component")
        if moved.where("changed").isEmpty():
            return labels


def _hub_pairs(shared: DataFrame) -> DataFrame:
    """Each set with two hubs of its groups.

    One hub shares most keys, as the original of many edited copies does.
    """
    group = Window.partitionBy("key", "band")
    hubs = [F.max(F.struct("_shared", "name")).over(group)["name"],
            F.min(F.struct(F.xxhash64("name"), "name")).over(group)["name"]]
    return (shared.withColumn("_hubs", F.array_distinct(F.array(*hubs)))
            .select("name", F.explode("_hubs").alias("hub")).where("name != hub")
            .select(F.least("name", "hub").alias("a"), F.greatest("name", "hub").alias("b")).distinct())


def _split_groups(placed: DataFrame) -> DataFrame:
    """The groups that hold more than one component."""
    group = Window.partitionBy("key", "band")
    return (placed.withColumn("_least", F.min("component").over(group))
            .withColumn("_most", F.max("component").over(group)).where("_least != _most").drop("_least", "_most"))


def _pairs_between(shared: DataFrame, parts: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of a group that no chain of links joins yet and that may be similar.

    Whole sketches of single bits rule out most pairs of heavily edited copies:
    their Hamming distance is at most the symmetric difference.
    """
    split = materialize(_split_groups(
        shared.select("key", "band", "name").join(parts, "name", "left")
        .withColumn("component", F.coalesce("component", "name")))
        .join(sets.select("name", F.size("hashes").alias("size"), "bits"), "name"), "split-groups")
    one, two = (split.select("key", "band", *(F.col(c).alias(f"{c}_{n}") for c in ("name", "component", "size", "bits")))
                for n in "ab")
    distance = sum(F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(SKETCH_BITS // 64))
    return (one.join(two, ["key", "band"]).where("name_a < name_b AND component_a != component_b")
            .where((100 + SIMILARITY) * distance <= (100 - SIMILARITY) * (F.col("size_a") + F.col("size_b")))
            .select(F.col("name_a").alias("a"), F.col("name_b").alias("b")).distinct())


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: its number of shingles and the smallest id it reaches by links.

    Two texts link if they share at least ``SIMILARITY`` percent of all their
    shingles. Returns (id, n_shingles, component_id), one row for each row of
    ``docs``. Ids are whole numbers. Null, empty and blank texts have no
    shingles and link with nothing; rows with a null id are left out.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows = materialize(shared_keys(sketch_rows(texts)), "shared-keys")
    owners = rows.where(F.col("band") == TEXT_ROW).select(
        F.col("name").alias("id"), F.col("least").alias("n_shingles"), F.col("key").alias("name"))
    shared = materialize(prune(rows.where(F.col("band") != TEXT_ROW)), "near-sets")

    # Equal sets are compared once, by the text with the smallest id.
    named = owners.where("n_shingles > 0").groupBy("name").agg(F.min("id").alias("id"))
    chosen = materialize(named.join(shared.select("name").distinct(), "name", "left_semi"), "near-texts")
    near, _ = split_by_ids(texts, chosen, "id")
    sets = materialize(set_hashes(near.join(chosen, "id").select("name", "text")), "near-hashes")

    links = materialize(verify(_hub_pairs(shared), sets), "links")
    rest = materialize(verify(_pairs_between(shared, components(links), sets), sets), "links")
    parts = components(links.unionByName(rest))
    # Aggregated and joined back, as a window would bring a whole component together.
    placed = named.join(parts, "name")
    lowest = placed.join(placed.groupBy("component").agg(F.min("id").alias("component_id")), "component").select(
        "name", "component_id")
    groups = materialize(named.join(lowest, "name", "left").select(
        "name", F.coalesce("component_id", "id").alias("component_id")), "components")
    return owners.join(groups, "name", "left").select(
        "id", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    others = near_copies(docs).where("id != component_id").select(F.col("id").alias("doc_id"))
    near, clean = split_by_ids(docs, materialize(others, "near-copies"), "doc_id")
    return near.join(others, "doc_id", "left_anti").unionByName(clean)


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of shingles and its group of near copies."""
    return near_copies(load(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
