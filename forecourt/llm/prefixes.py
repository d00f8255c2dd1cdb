"""The trie of all conversation prefixes, from whole sequences collapsed to one row each.

Equal conversations become one weighted sequence with a list of those that end
there.  Sequences that are proper prefixes of others are dropped by an anti-join;
the rest are the leaves.  All figures of a node are then sums over the weighted
sequences that begin with it, so no conversation is compared with another.

Turns are told apart by 128-bit digests chained from turn to turn, which alone
are shuffled; the texts stay where they are read.  What a subtree shares is the
text of its members less the text of its nodes.  Each node is counted with its
sequence of smallest id, which so counts its path from some depth down to its end.

A NULL role or text is empty, and so is a NULL list of turns.  A conversation
without turns ends at the root.  Rows that share an id count as often as they
occur.  Very long conversations cost memory for one list of digests.  An empty
table gives no nodes.  Columns other than those named are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.scratch import saved

# Ids that are joined to one text before lists of ends meet.
BLOCK = 4096


class Trie(NamedTuple):
    """``nodes`` by ``node``, the key of the prefix, and the conversations that end at each as ``(node, id)``."""

    nodes: DataFrame
    ends: DataFrame


def _paths(conversations: DataFrame) -> DataFrame:
    """``(id, path, rest)``: the node at every depth, and the code points from its last text on."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column(1)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(turns), 0).to_numpy(zero_copy_only=False))
            role, text = (pc.fill_null(x, "") for x in turns.flatten().flatten())
            sizes = np.concatenate([[0], np.cumsum(pc.utf8_length(text).to_numpy())])
            said = list(zip(role.to_pylist(), text.to_pylist()))
            path, rest, low = [], [], 0
            for high in ends.tolist():
                chain = hashlib.blake2b(digest_size=16)
                path.append(chain.digest())
                for words in said[low:high]:
                    for part in words:
                        part = part.encode("utf-8", "surrogatepass")
                        chain.update(len(part).to_bytes(8, "little") + part)
                    path.append(chain.digest())
                rest += [sizes[high : high + 1] - sizes[low], sizes[high] - sizes[low:high]]
                low = high
            limits = pa.array(np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]), pa.int32())
            lists = [pa.array(path, pa.binary()), pa.array(np.concatenate(rest) if rest else np.zeros(0, np.int64))]
            columns = [batch.column(0), *[pa.ListArray.from_arrays(limits, x) for x in lists]]
            yield pa.RecordBatch.from_arrays(columns, ["id", "path", "rest"])

    kind = conversations.schema["id"].dataType.simpleString()
    return conversations.mapInArrow(walk, f"id {kind}, path array<binary>, rest array<long>")


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> Trie:
    """The trie of ``turns``, a list of ``(role, text)`` in the order they were said.

    A node has its ``depth``, its ``parent``, the smallest id among its members
    as ``first`` and that of its parent as ``parent_first``, the number of
    members, ``children`` and ``leaves`` below it, itself included, and the code
    points ``shared`` that its subtree need not repeat.
    """
    turns = conversations[turns_col].cast("array<struct<role:string,text:string>>")
    members = saved(_paths(conversations.select(conversations[id_col].alias("id"), turns.alias("turns"))), "conversation-paths")
    ends = members.select(F.element_at("path", -1).alias("node"), "id")
    sequences = saved(
        members.groupBy(F.element_at("path", -1).alias("end")).agg(
            F.count(F.lit(1)).alias("weight"), F.min("id").alias("first"), F.first("path").alias("path"), F.first("rest").alias("rest")
        ),
        "conversation-sequences",
    )
    inner = sequences.select(F.explode(F.slice("path", F.lit(1), F.size("path") - 1)).alias("end")).distinct()
    leaves = sequences.join(inner, "end", "left_anti").select("end", F.lit(1).alias("leaf"))
    owned = (
        sequences.select(F.struct("first", "end").alias("owner"), F.posexplode("path").alias("depth", "node"))
        .groupBy("node")
        .agg(F.min("owner").alias("owner"), F.first("depth").alias("depth"))
        .groupBy("owner.end")
        .agg(F.min("depth").alias("from_depth"))
    )
    weighted = sequences.join(leaves, "end", "left").join(owned, "end", "left")
    steps = weighted.select("*", F.posexplode("path").alias("depth", "node"))
    text = F.col("weight") * F.get("rest", F.col("depth"))
    own = F.coalesce(F.get("rest", F.greatest("depth", "from_depth")), F.lit(0))
    nodes = saved(
        steps.groupBy("node").agg(
            F.first("depth").alias("depth"),
            F.first(F.get("path", F.col("depth") - 1)).alias("parent"),
            F.min("first").alias("first"),
            F.sum("weight").alias("members"),
            F.count("leaf").alias("leaves"),
            F.sum(text - F.when(F.col("from_depth").isNotNull(), own).otherwise(0)).alias("shared"),
        ),
        "conversation-nodes",
    )
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("first").alias("parent_first"))
    found = nodes.join(children, "node", "left").join(above, "parent", "left").fillna(0, ["children"])
    return Trie(found, ends)


def list_digests(ends: DataFrame) -> DataFrame:
    """``(node, digest)``: the SHA-256 of the ids that end at each node, ascending and joined by commas.

    Ids must be whole numbers.  They are joined in blocks before they meet, and
    a task adds one block after the other to the digest, so no list is ever held
    whole.
    """
    block = F.floor(F.col("id") / BLOCK)
    joined = F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",")
    blocks = ends.groupBy("node", block.alias("block")).agg(joined.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, chain = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key != node:
                    if chain:
                        done.append((node, chain.hexdigest()))
                    node, chain = key, hashlib.sha256()
                else:
                    chain.update(b",")
                chain.update(ids.encode())
            yield _digests(done)
        if chain:
            yield _digests([(node, chain.hexdigest())])

    ordered = blocks.repartition("node").sortWithinPartitions("node", "block")
    return ordered.mapInArrow(digest, "node binary, digest string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    columns = [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["node", "digest"])
