"""The tree of shared openings of conversations that continue each other.

Many conversations are stored as branches: the first turns are those of a base
conversation, the rest are their own.  The tree has a node for every distinct
opening of the whole conversations, and says how many tokens a training run or
a cache saves by reading shared openings once.

No conversation is put together for this.  A sequence of turns is known by a
fingerprint, the sum of turn hash * base**place, and fingerprints compose: that
of a base's opening and that of a conversation's own later turns give that of
the whole.  Turns with equal fingerprints up to them form a node; a second,
independent hash of the turn, stored with it, confirms that they are equal.

Sums over subtrees need no walk through the tree.  A node belongs to its
smallest member, and the nodes of one conversation are a path down to its end.
So a node's subtree consists of the paths of all its members, less what its own
member holds above the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.llm.documents import table
from foldgrade.llm.running_sums import power, running_sums
from foldgrade.session import stored

MOST_SHARED = 3
BASES = {"a": 0x9E3779B97F4A7C15, "b": 0xD6E8FEB86659FD93}
NODE = ["depth", "a", "b"]
TURN = ["a", "b", "a_before", "b_before", "c", "d", "words"]
IDS_A_PIECE = 512


def with_turn_hashes(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with the number of words and four 64-bit hashes (a to d) of role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    quarters = {name: F.conv(F.substring("digest", 16 * i + 1, 16), 16, -10).cast("long") for i, name in enumerate("abcd")}
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
                        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"), digest.alias("digest")).select(
        "conv_id", "turn", "role", "text", "words", *(column.alias(name) for name, column in quarters.items()))


def whole_conversations(turns: DataFrame, base_id: Column, shared: Column, most_shared: int) -> DataFrame:
    """Every turn of every whole conversation: conv_id, depth (from 1) and TURN, with fingerprints of the whole opening."""
    own = running_sums(with_turn_hashes(turns.where("conv_id is not null")), "conv_id",
                       [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], BASES, ["c", "d", "words"])
    own = own.withColumn("place", F.col("place") + 1)
    first = (own.where(F.col("place") <= most_shared).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("place", *TURN))).alias("first")))
    lent = first.select(F.col("conv_id").alias("base_id"), F.col("first").alias("lent"))
    branches = (first.select("conv_id", "first", base_id.alias("base_id"), F.least(shared, F.lit(most_shared)).cast("int").alias("shared"))
                .join(lent, "base_id", "left")
                .select("conv_id", "shared", "first", F.slice(F.coalesce("lent", F.array().cast(lent.schema["lent"].dataType)), 1, F.col("shared")).alias("lent")))
    branches = stored(branches, "branches")
    opening = branches.select("conv_id", F.inline("lent")).withColumnRenamed("place", "depth")

    def before(turns_column: str, count: Column, name: str) -> Column:
        """Fingerprint of the first `count` turns, or of none."""
        return F.when(count == 0, F.lit(0)).otherwise(F.try_element_at(turns_column, count)[name])

    joints = branches.select("conv_id", "shared", F.size("lent").alias("lent"),
                             *(before("lent", F.size("lent"), name).alias(f"{name}_lent") for name in BASES),
                             *(before("first", F.col("shared"), name).alias(f"{name}_own") for name in BASES))
    rest = own.join(joints, "conv_id").where(F.col("place") > F.col("shared"))
    return opening.unionByName(rest.mapInArrow(compose, opening.schema))


def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move a conversation's own later turns behind the opening that its base lends."""
    for batch in batches:
        number = {name: batch[name].to_numpy() for name in ("place", "shared", "lent")}
        moved = {}
        for name, base in BASES.items():
            factor = power(base, number["lent"].astype(np.int64) - number["shared"])
            lent, own = (batch[f"{name}_{part}"].to_numpy().view(np.uint64) for part in ("lent", "own"))
            for column in (name, f"{name}_before"):
                moved[column] = (lent + (batch[column].to_numpy().view(np.uint64) - own) * factor).view(np.int64)
        yield pa.RecordBatch.from_pydict({"conv_id": batch["conv_id"], "depth": number["place"] - number["shared"] + number["lent"]}
                                         | {name: moved[name] if name in moved else batch[name] for name in TURN})


def id_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive ids of one node as comma-joined text, a few hundred a row."""
    for batch in batches:
        keys = np.stack([batch[name].to_numpy() for name in NODE])
        ids = batch["conv_id"].to_numpy()
        new = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))[:len(ids)]
        start = np.flatnonzero(new)
        place = np.arange(len(ids)) - np.repeat(start, np.diff(np.append(start, len(ids))))
        first = np.flatnonzero(place % IDS_A_PIECE == 0)
        pieces = [",".join(map(str, part)) for part in np.split(ids, first[1:])] if len(ids) else []
        yield pa.RecordBatch.from_pydict({name: key[first] for name, key in zip(NODE, keys)} | {"first": ids[first], "ids": pa.array(pieces, pa.string())})


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the pieces of each node, which arrive in order."""
    node, running, done = None, None, []
    for batch in batches:
        for *key, piece in zip(*(batch[name].to_pylist() for name in (*NODE, "ids"))):
            if key == node:
                running.update(b"," + piece.encode())
                continue
            if node:
                done.append((*node, running.hexdigest()))
            node, running = key, hashlib.sha256(piece.encode())
        yield digest_rows(done)
        done = []
    yield digest_rows([(*node, running.hexdigest())] if node else [])


def digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_pydict({name: pa.array(column, pa.string() if name == "ends_sha256" else pa.int64())
                                       for name, column in zip((*NODE, "ends_sha256"), columns)})


def digest_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids of every node in `ends`."""
    schema = "depth long, a long, b long"
    pieces = (ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
              .mapInArrow(id_pieces, f"{schema}, first long, ids string"))
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digests, f"{schema}, ends_sha256 string")


def opening_tree(turns: DataFrame, base_id: Column, shared: Column, most_shared: int = MOST_SHARED) -> DataFrame:
    """One row per distinct opening of the whole conversations, the empty one included.

    Reads conv_id, turn, role and text.  A conversation's own turns are in order of
    turn, null first, then role and text; its first `shared` ones, at most
    `most_shared`, are replaced by those of conversation `base_id` (two
    expressions over conv_id), or by none if that doesn't exist.  Returns conv_id (the smallest
    member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens and
    ends_sha256.  Null roles and texts count as empty, repeated rows as repeated
    turns; rows without a conv_id are ignored, other columns too; an empty table gives no rows."""
    members = whole_conversations(turns, base_id, shared, most_shared)
    root = (turns.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
            .select("conv_id", F.lit(0).cast("long").alias("depth"), *(F.lit(0).cast("long").alias(name) for name in TURN)))
    members = stored(members.unionByName(root), "members")

    check = ["a_before", "b_before", "c", "d", "words"]
    nodes = members.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                       *(F.min(name).alias(name) for name in check), *(F.max(name).alias(f"{name}_most") for name in check))
    differ = F.greatest(*((F.col(name) != F.col(f"{name}_most")).cast("int") for name in check)) == 1
    nodes = nodes.where(F.when(differ, F.raise_error(F.lit("two different openings have one fingerprint")).cast("boolean")).otherwise(True))
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("a_before").alias("a"), F.col("b_before").alias("b"))
                .agg(F.count("*").alias("n_children")))
    nodes = stored(nodes.join(children, NODE, "left").select(
        *NODE, "conv_id", "n_convs", "a_before", "b_before", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), "nodes")

    paths = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    last = members.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    below = members.join(paths, "conv_id").groupBy(*NODE).agg(F.sum("saved").alias("below"), F.sum("leaves").alias("n_leaves"))
    ends = digest_of_ends(members.select("conv_id", *NODE).join(last, ["conv_id", "depth"]))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("a_before"), F.col("b").alias("b_before"),
                           F.col("conv_id").alias("parent_conv_id"))
    summed = running_sums(nodes, "conv_id", [F.col("depth")], {"saved": 1}, [*NODE, "n_convs", "n_children", "a_before", "b_before"])
    return (summed.join(below, NODE).join(ends, NODE, "left").join(parents, ["depth", "a_before", "b_before"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("below") - F.col("saved_before")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def conversation_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The openings that conversations share when each starts with up to three turns of the first one of its twenty."""
    conv_id = F.col("conv_id")
    return opening_tree(table(spark, tables_dir, "conversations"), conv_id - conv_id % 20, F.crc32(conv_id.cast("string").cast("binary")) % 4)
