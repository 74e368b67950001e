"""A Merkle tree over a dataset, for proving that single rows are unchanged.

Every row is a leaf; the leaves of one source form a tree, and the sources'
roots form another one above them.  A parent is the SHA-256 of its children's
digests.  While a parent is built it keeps a copy of the hash state before each
child, so a changed leaf is folded to the root by resuming that state with the
new digest and the siblings to its right; nothing on the left is hashed again.

Trees of any size are built in blocks of ``fan_out ** depth`` neighbours:
each round replaces every block by its root until one node is left, and on the
way down each block learns its siblings above.  No task holds more than a block,
however large a source is, and rounds are cut off by written tables.

Leaves are ordered by id; repeated ids are ordered by their digests.  Null is a
value like any other, and rows without a source form the first tree.  An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.lookup import settle

FAN_OUT = 3
BLOCK_LEVELS = 7
#: Rows in one Arrow batch of a task's output.
_BATCH = 2048

_NODES = "tree string, pos long, size long, digest string"
_PATHS = "tree string, pos long, subroot string, path array<struct<left: string, right: string>>"
#: The hash state before a child, the siblings on its left and those on its right.
Step = tuple["hashlib._Hash", bytes, bytes]


def row_digest(columns: Sequence[Column]) -> Column:
    """Hex SHA-256 of a row: each value as its length in bytes, ``:`` and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``pos``, a row's place in its ``tree`` by ``order``, and the tree's ``size``.

    Rows are sorted across the cluster, so a tree may span many partitions;
    each partition's first place follows from the row counts of those before it.
    """
    spread = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = settle(spread.withColumn("_at", F.monotonically_increasing_id()), "sorted-leaves")
    rows = rows.withColumn("_part", F.shiftright("_at", 33))
    parts = rows.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_part")) - F.col("_rows")
    parts = parts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    return (rows.join(parts, ["tree", "_part"]).withColumn("pos", F.col("_at") + F.col("_shift"))
            .drop("_at", "_part", "_shift"))


def join_children(children: list[bytes], fan_out: int) -> tuple[list[bytes], list[Step]]:
    """The parents of a row of nodes, and for each child the state its parent had before it."""
    parents, steps = [], []
    for start in range(0, len(children), fan_out):
        run, state = children[start:start + fan_out], hashlib.sha256()
        for slot, child in enumerate(run):
            steps.append((state.copy(), b"".join(run[:slot]), b"".join(run[slot + 1:])))
            state.update(child)
        parents.append(state.hexdigest().encode())
    return parents, steps


def fold(digest: bytes, path: Sequence[Step]) -> bytes:
    """The root that ``digest`` leads to in place of the node whose ``path`` this is."""
    for before, _, right in path:
        state = before.copy()
        state.update(digest)
        state.update(right)
        digest = state.hexdigest().encode()
    return digest


def _block_paths(digests: list[bytes], size: int, fan_out: int, depth: int) -> tuple[bytes, list[list[Step]]]:
    """A block's root and each node's steps to it; ``size`` is the number of nodes in the whole tree."""
    levels, nodes = [], digests
    while size > 1 and len(levels) < depth:
        nodes, steps = join_children(nodes, fan_out)
        levels.append(steps)
        size = -(-size // fan_out)
    return nodes[0], [[steps[n // fan_out ** level] for level, steps in enumerate(levels)] for n in range(len(digests))]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, block in itertools.groupby(rows, key=lambda row: (row["tree"], row["block"])):
        yield list(block)


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(rows, _BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema=schema)


def _by_block(nodes: DataFrame, paths: DataFrame | None, block: int) -> DataFrame:
    """Nodes dealt out and sorted by block, each block led by the row that holds its own path."""
    nodes = nodes.withColumn("block", F.floor(F.col("pos") / block))
    if paths is not None:
        nodes = nodes.unionByName(paths.withColumnRenamed("pos", "block"), allowMissingColumns=True)
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", F.col("pos").asc_nulls_first())


def _climb(nodes: DataFrame, fan_out: int, depth: int) -> list[DataFrame]:
    """The nodes and, round by round, the roots of their blocks, until each tree has one node."""
    block = fan_out ** depth
    text = pa.schema([("tree", pa.string()), ("pos", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])

    def roots(batches):
        found = ({"tree": b[0]["tree"], "pos": b[0]["block"], "size": -(-b[0]["size"] // block),
                  "digest": _block_paths([r["digest"].encode() for r in b], b[0]["size"], fan_out, depth)[0].decode()}
                 for b in _blocks(batches))
        return _in_batches(found, text)

    layers = [nodes]
    while len(layers) == 1 or layers[-1].where("size > 1").limit(1).count():
        below = layers[-1].select("tree", "pos", "size", "digest")
        layers.append(settle(_by_block(below, None, block).mapInArrow(roots, _NODES), "tree-level"))
    return layers


def _upper_steps(path: list[dict]) -> list[Step]:
    """Steps above a block, with the states that their left siblings lead to."""
    sides = [(side["left"].encode(), side["right"].encode()) for side in path]
    return [(hashlib.sha256(left), left, right) for left, right in sides]


def _descend(nodes: DataFrame, paths: DataFrame, fan_out: int, depth: int) -> DataFrame:
    """Paths of the nodes from the paths of their blocks."""
    side = pa.struct([("left", pa.string()), ("right", pa.string())])
    schema = pa.schema([("tree", pa.string()), ("pos", pa.int64()), ("subroot", pa.string()), ("path", pa.list_(side))])

    def extend(batches):
        def found():
            for head, *block in _blocks(batches):
                _, below = _block_paths([r["digest"].encode() for r in block], block[0]["size"], fan_out, depth)
                for row, steps in zip(block, below):
                    path = [{"left": left.decode(), "right": right.decode()} for _, left, right in steps]
                    yield {"tree": row["tree"], "pos": row["pos"], "subroot": head["subroot"], "path": path + head["path"]}
        return _in_batches(found(), schema)

    return _by_block(nodes.select("tree", "pos", "size", "digest"), paths, fan_out ** depth).mapInArrow(extend, _PATHS)


def prove_rows(rows: DataFrame, received: Mapping[str, Column], columns: Sequence[str], id_col: str = "doc_id",
               source_col: str = "source", fan_out: int = FAN_OUT, depth: int = BLOCK_LEVELS) -> DataFrame:
    """Build the tree over ``rows`` and check each row as it was received.

    ``columns`` enter a row's digest in this order; ``received`` gives the
    columns that may have changed since.  Returns per row its id, ``leaf``,
    ``subroot`` (of its source), ``root``, ``proof_sha256`` (over its siblings
    on the way up), ``folded_root`` (reached from the received row) and
    ``verified``.
    """
    kept = [F.col(f"`{c}`") for c in columns]
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{source_col}`").cast("string")), F.lit(""))
    leaves = settle(rows.select(F.col(f"`{id_col}`").alias("id"), tree.alias("tree"), row_digest(kept).alias("digest"),
                                row_digest([received.get(c, F.col(f"`{c}`")) for c in columns]).alias("received")), "leaves")
    layers = _climb(numbered(leaves, ["id", "digest", "received"]), fan_out, depth)

    sources = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    above = _climb(numbered(sources, ["source"]), fan_out, depth)
    top = above[-1].first()
    root = top.digest if top else ""
    paths = above[-1].select("tree", "pos", F.lit("").alias("subroot"), F.array().cast("array<struct<left: string, right: string>>").alias("path"))
    for layer in reversed(above[:-1]):
        paths = _descend(layer, paths, fan_out, depth)
    paths = (above[0].join(paths.select("pos", "path"), "pos")
             .select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("digest").alias("subroot"), "path"))
    for layer in reversed(layers[1:-1]):
        paths = _descend(layer, paths, fan_out, depth)

    id_type = leaves.schema["id"].dataType
    names = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]

    def check(batches):
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("id").with_name(id_col), *[(n, pa.string()) for n in names]])

        def found():
            for head, *block in _blocks(itertools.chain([first], batches)):
                upper = _upper_steps(head["path"])
                beside = b"".join(left + right for _, left, right in upper)
                _, below = _block_paths([r["digest"].encode() for r in block], block[0]["size"], fan_out, depth)
                for row, steps in zip(block, below):
                    siblings = b"".join(left + right for _, left, right in steps) + beside
                    yield {id_col: row["id"], "leaf": row["digest"], "subroot": head["subroot"], "root": root,
                           "proof_sha256": hashlib.sha256(siblings).hexdigest(),
                           "folded_root": fold(row["received"].encode(), steps + upper).decode()}
        yield from _in_batches(found(), schema)

    result = _by_block(layers[0], paths, fan_out ** depth).mapInArrow(
        check, f"`{id_col}` {id_type.simpleString()}, " + ", ".join(f"{n} string" for n in names))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))


def prove_documents(docs: DataFrame, received_text: Column, depth: int = BLOCK_LEVELS) -> DataFrame:
    """``prove_rows`` for a table of documents whose texts may have changed on the way."""
    return prove_rows(docs, {"text": received_text}, ["doc_id", "source", "lang", "n_chars", "text"], depth=depth)
