"""Group conversations by what they begin with: a trie whose nodes are the distinct openings.

Each conversation becomes a path of turn digests. Splitters cut the sorted paths
into shards of about equal size; copies of one conversation are cut by their id.
Only an opening that a splitter begins with can lie in two shards. These
openings, the skeleton, are sent to all tasks. A shard finishes every other node
by itself while it walks through its sorted paths, and adds up its share of each
skeleton node; the shares are then summed over shards.

The skeleton has at most ``LONGEST_SPLITTER`` nodes for each shard. A
conversation's digests are one row, but never its texts. Member lists are hashed
as a stream, a chunk of ids at a time.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.connected_groups import stored
from dimloom.session import run_dir

TURNS_PER_SHARD = 500_000
#: Conversations of more turns don't become splitters, so the skeleton's size is bounded.
LONGEST_SPLITTER = 256
SAMPLES_PER_SHARD = 16
DIGEST_BYTES = 16
CHUNK_IDS = 1 << 16
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """For each conv_id its turns in order, as ``path`` (a digest of role and text for each) and ``sizes`` (characters of each text)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).alias("size")).alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["entry"].dataType).alias("entry")))
    gathered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    return gathered.select(F.col("conv_id").cast("long"), F.unhex(F.array_join("entries.digest", "")).alias("path"), F.col("entries.size").alias("sizes"))


def shared_turns(a: bytes, b: bytes) -> int:
    """With how many equal turns two paths begin."""
    n = min(len(a), len(b)) // DIGEST_BYTES
    if a[: n * DIGEST_BYTES] == b[: n * DIGEST_BYTES]:
        return n
    return next(i for i in range(n) if a[i * DIGEST_BYTES : (i + 1) * DIGEST_BYTES] != b[i * DIGEST_BYTES : (i + 1) * DIGEST_BYTES])


@dataclass
class Skeleton:
    """The trie of the splitters' paths. Node 0 is the root; ``routes`` has the nodes along each splitter."""

    splitters: list[tuple[bytes, int]]
    routes: list[list[int]] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])

    def __post_init__(self):
        before, route = b"", [0]
        for path, _ in self.splitters:  # sorted, so a new path leaves the trie at the end of the one before
            route = route[: shared_turns(before, path) + 1]
            for depth in range(len(route), len(path) // DIGEST_BYTES + 1):
                self.parents.append(route[-1])
                self.depths.append(depth)
                route = [*route, len(self.parents) - 1]
            self.routes.append(route)
            before = path

    def along(self, path: bytes, shard: int) -> list[int]:
        """The skeleton nodes that ``path``, a path of ``shard``, passes: only the splitters at both ends of the shard matter."""
        best = [0]
        for i in (shard - 1, shard):
            if 0 <= i < len(self.splitters):
                depth = shared_turns(path, self.splitters[i][0])
                if depth >= len(best):
                    best = self.routes[i][: depth + 1]
        return best


def choose_splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Up to ``shards`` - 1 paths with conv_id that cut ``paths`` into parts of about equal size, from a sample of bounded size."""
    short = paths.where(F.length("path") <= LONGEST_SPLITTER * DIGEST_BYTES).select("path", "conv_id")
    sample = sorted((bytes(r["path"]), r["conv_id"]) for r in short.orderBy(F.xxhash64("conv_id"), "conv_id").limit(SAMPLES_PER_SHARD * shards).collect())
    return sorted({sample[i * len(sample) // shards] for i in range(1, shards)}) if sample else []


@dataclass
class _Open:
    """A node whose members are still being read."""

    size: int
    skeleton: int | None
    conv_id: int | None = None
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[str] = field(default_factory=list)
    digest: object = field(default_factory=hashlib.sha256)
    some_ends: bool = False
    finished: list[list] = field(default_factory=list)

    def take(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n

    def chunk(self) -> str:
        """The ids gathered since the last chunk, with a comma before them if there was one."""
        text = ("," if self.some_ends else "") + ",".join(self.ends)
        self.ends, self.some_ends = [], True
        return text


_WALKED = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends", pa.string()), ("skeleton", pa.int64()), ("parent", pa.int64()), ("size", pa.int64()), ("shard", pa.int64()), ("part", pa.int64()),
])


class _Walk:
    """Goes through the sorted paths of a shard and keeps the nodes along the current one open."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton, self.rows, self.stack, self.path, self.shard, self.part = skeleton, [], [], b"", None, 0

    def visit(self, shard: int, path: bytes, sizes: list[int], conv_id: int) -> None:
        if shard != self.shard:
            self.close(0)
            self.shard = shard
        elif self.path != path:
            self.close(shared_turns(self.path, path) + 1)
        if len(self.stack) <= len(sizes):
            known = self.skeleton.along(path, shard)
            for depth in range(len(self.stack), len(sizes) + 1):
                self.stack.append(_Open(sizes[depth - 1] if depth else 0, known[depth] if depth < len(known) else None))
        self.path, node = path, self.stack[-1]
        node.take(conv_id, 1)
        node.ends.append(str(conv_id))
        if len(node.ends) >= CHUNK_IDS:
            self._hand_over(node)

    def _hand_over(self, node: _Open) -> None:
        """Hash the ids gathered at a node, or send them on where other shards have some too."""
        if not node.ends:
            return
        if node.skeleton is None:
            node.digest.update(node.chunk().encode())
        else:
            self.part += 1
            self.rows.append([None, None, None, 0, 0, 0, 0, ",".join(node.ends), node.skeleton, None, None, self.shard, self.part])
            node.ends = []

    def close(self, depth: int) -> None:
        """Finish all open nodes from ``depth`` on, deepest first."""
        while len(self.stack) > depth:
            node, at = self.stack.pop(), len(self.stack)
            self._hand_over(node)
            if node.skeleton is not None:
                self.rows.append([node.conv_id, at, None, node.n, node.children, node.leaves, node.saved, None, node.skeleton, None, node.size, self.shard, 0])
                continue
            leaves, saved, parent = node.leaves or 1, node.saved + (node.n - 1) * node.size, self.stack[-1]
            for row in node.finished:
                row[2] = node.conv_id
            self.rows += node.finished
            row = [node.conv_id, at, None, node.n, node.children, leaves, saved, node.digest.hexdigest(), None, parent.skeleton, None, self.shard, 0]
            (parent.finished if parent.skeleton is None else self.rows).append(row)
            parent.take(node.conv_id, node.n)
            parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + leaves, parent.saved + saved

    def batch(self) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [[]] * len(_WALKED)
        made = pa.record_batch([pa.array(c, type=t.type) for c, t in zip(columns, _WALKED, strict=True)], schema=_WALKED)
        self.rows = []
        return made


def _skeleton_rows(skeleton: Skeleton, shares: DataFrame) -> list[tuple]:
    """Add up the skeleton from its deepest nodes to the root; ``shares`` has one row for each of its nodes."""
    found = {r["skeleton"]: r for r in shares.collect()}
    total = [[r["conv_id"], r["n"], r["children"], r["leaves"], r["saved"]] for i in range(len(skeleton.parents)) for r in [found[i]]]
    for i in range(len(total) - 1, -1, -1):
        conv_id, n, _, leaves, saved = total[i]
        total[i][3], total[i][4] = leaves or 1, saved + (n - 1) * found[i]["size"]
        if i:
            above = total[skeleton.parents[i]]
            above[0] = conv_id if above[0] is None else min(above[0], conv_id)
            above[1:] = above[1] + n, above[2] + 1, above[3] + total[i][3], above[4] + total[i][4]
    return [(i, t[0], skeleton.depths[i], total[skeleton.parents[i]][0] if i else None, *t[1:]) for i, t in enumerate(total)]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    An opening's members are the conversations that begin with it, ``conv_id`` is
    the smallest of them. ``saved_tokens`` counts characters that need not be
    processed again if members share what they have in common, summed over the
    opening's subtree; ``ends_sha256`` is a digest of the ids that end there.

    Turns are ordered by turn, null first, then by role and digest. A null role or
    text counts as empty, a repeated row as a turn of its own, and rows without a
    conv_id are left out. ``conversations`` (conv_id) may name ones without turns.
    No conversation at all gives no row. Other columns are ignored.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "turn-trie")
    paths = stored(turn_paths(turns, conversations), f"{folder}/paths")
    n_turns = paths.agg(F.sum(F.size("sizes"))).first()[0]
    if n_turns is None:
        return spark.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_turns // TURNS_PER_SHARD)
    skeleton = Skeleton(choose_splitters(paths, shards))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column(1).to_pylist(), batch.column(0).to_pylist(), strict=True)
            yield batch.append_column("shard", pa.array([bisect_right(skeleton.splitters, key) for key in keys], type=pa.int64()))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _Walk(skeleton)
        for batch in batches:
            for row in zip(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("shard", "path", "sizes", "conv_id")), strict=True):
                state.visit(*row)
            yield state.batch()
        state.close(0)
        yield state.batch()

    dealt = paths.mapInArrow(deal, "conv_id long, path binary, sizes array<int>, shard long")
    sorted_paths = dealt.repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
    walked = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, skeleton long, parent long, size long, shard long, part long"
    nodes = stored(sorted_paths.mapInArrow(walk, walked), f"{folder}/nodes")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if now != node:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = now, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield pa.record_batch([pa.array([d[0] for d in done], type=pa.int64()), pa.array([d[1] for d in done], type=pa.string())], names=["skeleton", "ends_sha256"])
        if state:
            yield pa.record_batch([pa.array([node]), pa.array([state.hexdigest()])], names=["skeleton", "ends_sha256"])

    crossing = nodes.where("skeleton IS NOT NULL")
    shares = crossing.groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n"), F.sum("n_children").alias("children"), F.sum("n_leaves").alias("leaves"),
        F.sum("saved_tokens").alias("saved"), F.max("size").alias("size"),
    )
    tops = spark.createDataFrame(_skeleton_rows(skeleton, shares), "skeleton long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    ends = crossing.where("ends IS NOT NULL").select("skeleton", "ends", "shard", "part").repartition("skeleton").sortWithinPartitions("skeleton", "shard", "part")
    digests = ends.select("skeleton", "ends").mapInArrow(digest, "skeleton long, ends_sha256 string")
    no_ends = F.lit(hashlib.sha256().hexdigest())
    upper = tops.join(digests, "skeleton", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", no_ends))

    parents = F.broadcast(tops.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("top_conv_id")))
    lower = nodes.where("skeleton IS NULL").join(parents, "parent", "left")
    lower = lower.withColumns({"parent_conv_id": F.coalesce("parent_conv_id", "top_conv_id"), "ends_sha256": F.col("ends")})
    return upper.select(*NODE_COLUMNS).unionByName(lower.select(*NODE_COLUMNS))
