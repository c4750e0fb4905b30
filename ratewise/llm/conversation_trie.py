"""A prefix trie of conversations, for training that computes shared openings once.

Each node of the trie is an opening: the first turns that some conversations have
in common. Identical conversations are collapsed first, into one weighted
sequence with the list of conversations that end there, so a
conversation with a million copies is walked once. Sequences that are no opening of
another one are the leaves. All openings of the remaining sequences are
then summed up by weight.

An opening is known by its length and 128 bits of hashes, so texts stay where they are. A
conversation that names an opening (the smallest id with it) also names all
longer openings it has; this tells, without walking the tree, which texts
below a node are its own.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.ranking import full_rank
from ratewise.session import materialize

STRIDE = 4096  # turns of one conversation, or ids of one list, that one step takes together
OPENING = ["depth", "a", "b"]


def _placed_turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn's conversation, place in it (``depth``), hashes and size; the conversation's ``turns``.

    All turns are sorted together, so a very long conversation spreads over many tasks.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    said = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("conv_id"), F.col(turn).alias("turn"), said.alias("said"),
        F.octet_length(text).cast("long").alias("size"))
    placed = full_rank(rows, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("said"), F.col("size")], "place")
    first = placed.groupBy("conv_id").agg(F.min("place").alias("first"), F.count("*").alias("turns"))
    depth = F.col("place") - F.col("first") + 1
    return placed.join(first, "conv_id").select(
        "conv_id", "turns", "size", depth.alias("depth"),
        *(F.xxhash64(F.lit(seed), depth, "said").alias(f"own_{name}") for seed, name in ((1, "a"), (2, "b"))))


def openings(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
             text: str = "text") -> DataFrame:
    """Every opening of every conversation but the empty one.

    Returns conv_id, turns (of the whole conversation), depth, a and b (the opening's hashes),
    own_a and own_b (those of its last turn), size (bytes of its last text) and
    before (bytes of the texts before that one). Totals run within strides of a
    conversation and are then carried from stride to stride.
    """
    stride = F.floor((F.col("depth") - 1) / STRIDE)
    rows = _placed_turns(turns, key, turn, role, text).withColumn("stride", stride)
    running = Window.partitionBy("conv_id", "stride").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("stride").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.where(F.col("turns") > STRIDE).groupBy("conv_id", "stride")
               .agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"), F.sum("size").alias("s"))
               .select("conv_id", "stride", F.bit_xor("a").over(earlier).alias("from_a"),
                       F.bit_xor("b").over(earlier).alias("from_b"), F.sum("s").over(earlier).alias("from_size")))
    start = lambda name: F.coalesce(F.col(name), F.lit(0))
    return (rows.withColumns({"a": F.bit_xor("own_a").over(running), "b": F.bit_xor("own_b").over(running),
                              "before": F.sum("size").over(running) - F.col("size")})
            .join(carried, ["conv_id", "stride"], "left").select(
                "conv_id", "turns", "depth", F.col("a").bitwiseXOR(start("from_a")).alias("a"),
                F.col("b").bitwiseXOR(start("from_b")).alias("b"), "own_a", "own_b", "size",
                (F.col("before") + start("from_size")).alias("before")))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id",
                      turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and which conversations end at them.

    Nodes have conv_id (the smallest id of a conversation with that opening) and
    depth (its turns), which together name a node; parent_conv_id (null for the
    root, the empty opening), n_convs, n_children, n_leaves (nodes without
    children at or below this one) and saved_tokens (bytes of text that needn't be
    processed again at or below this one). Ends have conv_id and depth of a node and
    end_conv_id.

    Turns are ordered by ``turn``, nulls first, then by content. Null roles and texts
    count as empty; turns of a null conversation are left out; repeated rows are
    turns of their own. ``conversations`` lists all ids, where some may have no turns; without
    it, these are the ids in ``turns``. Without conversations there are no nodes.
    """
    steps = materialize(openings(turns, key, turn, role, text), "openings")
    last = steps.where("depth = turns").select("conv_id", *OPENING, (F.col("before") + F.col("size")).alias("total"))
    if conversations is not None:
        ids = conversations.where(F.col(key).isNotNull()).select(F.col(key).alias("conv_id")).distinct()
        silent = ids.join(last, "conv_id", "left_anti")
        last = last.unionByName(silent.select("conv_id", *(F.lit(0).cast("long").alias(c) for c in (*OPENING, "total"))))
    last = materialize(last, "whole-sequences")
    sequences = materialize(last.groupBy(*OPENING).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("total").alias("total")), "sequences")

    weighed = sequences.select("conv_id", "weight", "total", F.col("depth").alias("length"))
    none = F.lit(0).cast("long")
    walked = (steps.join(weighed, "conv_id").select(*weighed.columns, *OPENING, "own_a", "own_b", "size", "before")
              .unionByName(weighed.select("*", *(none.alias(c) for c in (*OPENING, "own_a", "own_b", "size", "before")))))
    inner = walked.where("depth < length").select(*OPENING).distinct()
    leaves = sequences.join(inner, OPENING, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # The bytes of a sequence that belong to nodes it names, which are its last ones.
    named = (walked.groupBy(*OPENING).agg(F.min("conv_id").alias("conv_id"), F.first("before").alias("before"))
             .groupBy("conv_id").agg(F.min("before").alias("named_from")))
    rest = F.col("total") - F.col("before")
    nodes = materialize(
        walked.join(named, "conv_id", "left").join(leaves, "conv_id", "left").groupBy(*OPENING).agg(
            F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
            F.count("leaf").alias("n_leaves"), F.first("own_a").alias("own_a"), F.first("own_b").alias("own_b"),
            F.sum(F.col("weight") * rest - F.least(
                rest, F.coalesce(F.col("total") - F.col("named_from"), none))).alias("saved_tokens"))
        .withColumns({"up_a": F.col("a").bitwiseXOR(F.col("own_a")), "up_b": F.col("b").bitwiseXOR(F.col("own_b"))}),
        "trie-nodes")

    above = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    tree = (nodes.join(children, OPENING, "left").join(parents, ["depth", "up_a", "up_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", none).alias("n_children"), "n_leaves", "saved_tokens"))
    ends = last.select(*OPENING, F.col("conv_id").alias("end_conv_id")).join(
        nodes.select(*OPENING, "conv_id"), OPENING).select("conv_id", "depth", "end_conv_id")
    return tree, ends


def add_end_digests(tree: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``ends_sha256``: a digest of the ids that end at a node, in order, joined by commas.

    Ids are joined in strides of their values, and the strides of a node stream
    through one hash, so no list is ever held whole.
    """
    name = ["conv_id", "depth"]
    lists = ends.groupBy(*name, F.floor(F.col("end_conv_id") / STRIDE).alias("stride")).agg(
        F.array_join(F.array_sort(F.collect_list("end_conv_id")), ",").alias("ids"))

    def digest(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (conv, depth) != current:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = (conv, depth), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _digests(done)
        if current:
            yield _digests([(*current, state.hexdigest())])

    digests = (lists.repartition(*name).sortWithinPartitions(*name, "stride").select(*name, "ids")
               .mapInArrow(digest, "conv_id long, depth long, ends_sha256 string"))
    return tree.join(digests, name, "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))],
        ["conv_id", "depth", "ends_sha256"])
