"""A manifest of a dataset as a tree of digests, and a proof for every row that it belongs to it.

Rows are the leaves of one tree per group, and the groups' roots those of a tree above.  Digests rise through
a queue ordered by node: a node is computed once all its children have arrived, and sends its own digest to its
parent.  The nodes are then visited in reverse, and each hands down to its children what their proofs have in common.

A task does this for a subtree of three levels; what leaves a subtree is sorted and delivered by Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.operators.rank import with_position

#: Children of a node, and levels of a subtree that one task works on.
FAN, LEVELS = 16, 3
SPAN = FAN**LEVELS

#: One level of a proof: the digests of a node's siblings before and after it.
PROOF = "array<struct<before: string, after: string>>"


def levels_above(n: int) -> int:
    """Levels that a subtree has over its ``n`` lowest nodes; only a lone node has none."""
    levels = 0
    while n > 1 and levels < LEVELS:
        n, levels = -(-n // FAN), levels + 1
    return levels


def rise(digests: Sequence[str], levels: int) -> tuple[list, str]:
    """The nodes of a subtree with their children's digests, in the order of their labels, and its root's digest."""
    queue = [(1, i // FAN, i, digest) for i, digest in enumerate(digests)] if levels else []
    nodes, digest = [], digests[0]
    while queue:
        label, children = queue[0][:2], []
        while queue and queue[0][:2] == label:
            children.append(heappop(queue)[3])
        nodes.append((label, children))
        digest = sha256("".join(children).encode()).hexdigest()
        if label[0] < levels:
            heappush(queue, (label[0] + 1, label[1] // FAN, label[1], digest))
    return nodes, digest


def hand_down(nodes: list, levels: int, proof: list[tuple[str, str]]) -> dict[int, list[tuple[str, str]]]:
    """The proof of each leaf of a subtree, whose root has ``proof``."""
    inbox = {(levels, 0): proof}
    for (level, index), children in reversed(nodes):
        common = inbox.pop((level, index))
        for i in range(len(children)):
            inbox[level - 1, index * FAN + i] = [("".join(children[:i]), "".join(children[i + 1 :])), *common]
    return {index: found for (_, index), found in inbox.items()}


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (key, pos, n, digest), and above them the roots of their subtrees, up to one for each key."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        n = table["n"][0].as_py()
        _, digest = rise(table["digest"].to_pylist(), levels_above(n))
        return pa.table({"key": [table["key"][0].as_py()], "pos": [table["pos"][0].as_py() // SPAN], "n": [-(-n // SPAN)], "digest": [digest]})

    layers = [nodes]
    while (layers[-1].agg(F.max("n")).first()[0] or 1) > 1:
        subtrees = layers[-1].select("key", "pos", "n", "digest").groupBy("key", F.expr(f"pos div {SPAN}").alias("subtree"))
        layers.append(subtrees.applyInArrow(run, "key string, pos long, n long, digest string").checkpoint())
    return layers


def _proofs(layer: DataFrame, above: DataFrame) -> DataFrame:
    """``layer`` with each node's ``proof`` and ``subroot``, from those of the subtrees' roots."""

    def run(nodes: pa.Table, root: pa.Table) -> pa.Table:
        nodes = nodes.select(names).sort_by("pos")
        levels = levels_above(nodes["n"][0].as_py())
        given = [(step["before"], step["after"]) for step in root["proof"][0].as_py()]
        found = hand_down(rise(nodes["digest"].to_pylist(), levels)[0], levels, given)
        steps = [step for i in range(len(nodes)) for step in found[i]]
        bounds = pa.array([i * len(found[0]) for i in range(len(nodes) + 1)], pa.int32())
        parts = pa.StructArray.from_arrays([pa.array([step[i] for step in steps], pa.string()) for i in (0, 1)], ["before", "after"])
        return nodes.append_column("proof", pa.ListArray.from_arrays(bounds, parts)).append_column("subroot", pa.repeat(root["subroot"][0], len(nodes)))

    names = layer.columns
    schema = StructType([*layer.schema, *StructType.fromDDL(f"proof {PROOF}, subroot string")])
    nodes = layer.groupBy("key", F.expr(f"pos div {SPAN}").alias("subtree"))
    return nodes.cogroup(above.select("key", "pos", "proof", "subroot").groupBy("key", F.col("pos").alias("subtree"))).applyInArrow(run, schema)


def _leaves(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows with a ``key`` and a ``digest``, numbered within their key from 0, and the key's number of rows."""
    placed = with_position(rows, order, ["key"]).withColumn("pos", F.col("pos") - 1)
    return placed.join(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")), "key")


def row_digest(*columns: str) -> Column:
    """A digest of a row's values, each written with its length, so that no two different rows are written alike."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.when(x.isNull(), "-").otherwise(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x)) for x in texts)), 256)


def proof_digest(proof: str = "proof") -> Column:
    """One digest of a whole proof."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda step: F.array(step["before"], step["after"]))), ""), 256)


def fold(digest: Column | str, proof: str = "proof") -> Column:
    """The root that a row's digest and its proof lead to."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def manifest(rows: DataFrame, group: str, order: Sequence[str], digest: str = "leaf") -> DataFrame:
    """Add ``subroot``, the root of a row's group, ``root``, that of the dataset, and ``proof`` to rows with a digest.

    Leaves stand in ``order`` within their group, groups by the bytes of their name, null first.  Runs of 16 nodes
    have one parent, also a last run of fewer, until one node is left.  Rows tied in ``order`` stand by their digest; repeated
    rows are leaves of their own.  An empty table gives an empty one.  The added names replace columns of these names.

    A group may hold any share of the rows: each task gets 4096 consecutive ones.
    """
    rows = rows.drop("subroot", "root", "proof")
    # A key without nulls, in the same order.
    key = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    leaves = rows.select(key.alias("key"), F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row"))
    layers = _layers(_leaves(leaves, [*(F.col("row")[c].asc() for c in order), F.col("digest").asc()]).checkpoint())

    groups = _leaves(layers[-1].select(F.lit("").alias("key"), "digest", F.col("key").alias("group")), [F.col("group").asc()])
    top = _layers(groups.checkpoint())
    given = top[-1].select("key", "pos", F.array().cast(PROOF).alias("proof"), F.lit("").alias("subroot"))
    for layer in reversed(top[:-1]):
        given = _proofs(layer, given)
    if len(top) == 1:  # a lone group, or none
        given = given.join(groups.select("key", "group", "digest"), "key")
    given = given.select(F.col("group").alias("key"), F.lit(0).cast("long").alias("pos"), "proof", F.col("digest").alias("subroot"))
    for layer in reversed(layers[:-1]):
        given = _proofs(layer, given)
    if len(layers) == 1:  # every group has one row
        given = given.join(layers[0].select("key", "row"), "key")
    root = top[-1].select("digest").first()
    return given.select("row.*", "subroot", F.lit(root and root.digest).cast("string").alias("root"), "proof")


def audit(docs: DataFrame, found: str = "found_text") -> DataFrame:
    """Check documents as they are ``found`` now against a manifest of what they were.

    ``docs`` has doc_id, source, lang, n_chars and text, and the text that was found.  Returns ``doc_id, leaf, subroot, root,
    proof_sha256``, the root that the found text leads to as ``folded_root``, and ``verified`` if it is the manifest's.
    """
    columns = ("doc_id", "source", "lang", "n_chars")
    digests = docs.select("doc_id", "source", row_digest(*columns, "text").alias("leaf"), row_digest(*columns, found).alias("found"))
    proven = manifest(digests, "source", ["doc_id"]).withColumn("folded_root", fold("found"))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
