"""Link near copies of documents by recursive branching on minwise shingles.

A document is the set of its word shingles; documents with equal sets are one
node from the start. In each of several independent trees, a node of documents
branches by the shingle that is lowest under the tree's hash of that level.
Similar documents choose the same branches with a probability of their
similarity at each level, so most pairs meet in a small node of some tree.

All members of a node are first compared with one of them. What that links is
grouped, and only then are members of small nodes compared with each other,
where they are still in different groups.

Nodes that are still large after several levels hold sets that are much alike.
If such a node has several groups, each of its sets is compared with the most
typical one for each of its rarest shingles, which is the original where copies
resemble only that. A group of a thousand near copies thus costs thousands of
comparisons and not their square. What is still apart then branches on until
every node is small. Links are confirmed on the full sets. A pair at the
threshold may be missed in a large group whose members are all about as far from
each other; its two sets then rely on links to others of the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm.connected_groups import components, stored, stored_with
from dimloom.llm.id_screen import screened
from dimloom.llm.text_arrays import FOLDED_WEIGHTS, SpanHasher, TextSlice, mix, slices
from dimloom.session import run_dir
from dimloom.sources.tables import scan_table

SHINGLE_WORDS = 3
MIN_PERCENT = 85
TREES = 10
LEVELS = 8
SMALL_NODE = 32
FIRST_DEPTHS = (1, 2, 3, 4)
#: Sets that have little in common don't stay in one large node to the last of the first depths, so few sets go on from there.
#: Of two similar ones that are in small nodes by then, one pair in 3,000 meets in none of the trees.
NEXT_DEPTHS = (6, 9, 13, 18, 25, 36, 52, 80)
#: Pairs whose tokens agree less often than this are far below any similarity that counts as a link.
SKETCH_MARGIN = 0.25
LAST_ID = (1 << 63) - 1  # stands for a null id
#: Shingles are ranked by how common they are in as many classes as these bits tell apart.
RANK_BITS = 16

_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, TREES * LEVELS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(piece: TextSlice, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of every document as sorted hashes; a text of fewer words is one shingle."""
    words = SpanHasher(piece.hashes(FOLDED_WEIGHTS))
    for a, b in zip(piece.word_offsets[:-1].tolist(), piece.word_offsets[1:].tolist(), strict=True):
        starts = np.arange(a, max(b - size + 1, a + 1 if b > a else a))
        yield np.unique(words.spans(starts, np.minimum(starts + size, b)))


def _set_id(shingles: np.ndarray) -> np.int64:
    with np.errstate(over="ignore"):
        total = mix(np.array([mix(shingles).sum(), len(shingles)], dtype=np.uint64))
        return mix(total[:1] ^ (total[1:] >> np.uint64(1))).view(np.int64)[0]


def _sketches(documents: DataFrame, size: int) -> DataFrame:
    """Per row: id, text_key, number of shingles, a hash of the whole set, and the lowest shingle for each tree and level."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column(1)):
                sizes, ids, tokens = [], [], []
                for shingles in shingle_sets(piece, size):
                    sizes.append(len(shingles))
                    ids.append(_set_id(shingles))
                    lowest = np.zeros(len(_FACTORS), dtype=np.uint64)
                    if len(shingles):
                        lowest.fill(np.iinfo(np.uint64).max)
                        for part in range(0, len(shingles), 4096):
                            np.minimum(lowest, (shingles[part : part + 4096, None] * _FACTORS).min(axis=0), out=lowest)
                    tokens.append((lowest >> np.uint64(16)).astype(np.uint32).view(np.int32))
                offsets = pa.array(np.arange(len(piece) + 1) * len(_FACTORS), type=pa.int32())
                yield pa.record_batch(
                    [*(batch.column(c).slice(piece.first, len(piece)) for c in (0, 2)), pa.array(sizes, type=pa.int64()), pa.array(ids, type=pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(tokens)))],
                    names=["id", "text_key", "n_shingles", "set_id", "tokens"],
                )

    return documents.select("id", "text", "text_key").mapInArrow(sketch, "id long, text_key long, n_shingles long, set_id long, tokens array<int>")


def _shared_nodes(sets: DataFrame, depths: tuple[int, ...], folder: str) -> DataFrame:
    """Branch ``sets`` (set_id, tokens), looking at the nodes of each of ``depths`` until all are small.

    Returns node, set_id, depth, how many ``members`` the node has, and its
    ``hub``, one of them. Deep trees go on with the tokens of the next trees.
    """

    def branch(tree: Column) -> Column:
        own = F.slice("tokens", tree * LEVELS + 1, depths[-1])
        return F.slice(F.concat(own, F.slice("tokens", 1, tree * LEVELS)), 1, depths[-1])

    frontier = sets.select("set_id", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), branch)).alias("tree", "path"))
    for depth in depths:
        keyed = frontier.withColumn("node", F.xxhash64("tree", F.slice("path", 1, depth)))
        shared = keyed.groupBy("node").agg(F.count(F.lit(1)).alias("members"), F.min("set_id").alias("hub")).where("members > 1")
        is_large = F.col("members") > SMALL_NODE
        found, seen = stored_with(keyed.join(shared, "node"), f"{folder}/depth={depth}", large=F.count_if(is_large))
        if not seen["large"]:
            break
        frontier = found.where(is_large).select("set_id", "tree", "path")
    return sets.sparkSession.read.schema(found.select("node", "set_id", "members", "hub", F.lit(depth).alias("depth")).schema).parquet(folder)


def _confirmed(pairs: DataFrame, sets: DataFrame, documents: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """The ``pairs`` (a, b) of set ids that are similar enough, judged on their full sets."""

    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("id").alias(f"id_{name}"), F.col("n_shingles").alias(f"n_{name}"), F.col("tokens").alias(f"tokens_{name}"))

    agreeing = F.size(F.filter(F.zip_with("tokens_a", "tokens_b", lambda x, y: x == y), lambda same: same))
    likely = pairs.distinct().join(side("a"), "a").where(F.col("n_a").isNotNull()).join(side("b"), "b")
    likely = likely.where((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (agreeing >= (percent / 100 - SKETCH_MARGIN) * TREES * LEVELS))
    likely = stored(likely.select("a", "b", "id_a", "id_b", "n_a", "n_b"), f"{folder}/likely")
    wanted, _ = screened(documents, "id", likely.select(F.explode(F.array("id_a", "id_b")).alias("id")).distinct())

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column(1)):
                found = list(shingle_sets(piece, size))
                offsets = pa.array(np.append(0, np.cumsum([len(s) for s in found])), type=pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found).view(np.int64)))
                yield pa.record_batch([pa.array([_set_id(s) for s in found], type=pa.int64()), lists], names=["set_id", "shingles"])

    whole = wanted.select("id", "text").mapInArrow(full_sets, "set_id long, shingles array<long>")
    whole = stored(whole, f"{folder}/sets")
    paired = likely.join(whole.select(F.col("set_id").alias("a"), F.col("shingles").alias("s_a")), "a")
    paired = paired.join(whole.select(F.col("set_id").alias("b"), F.col("shingles").alias("s_b")), "b")
    common = F.size(F.array_intersect("s_a", "s_b"))
    return paired.where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _rarest_shingles(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """For each set, as many of its rarest shingles as it takes to share one with every similar set.

    Returns shingle, set_id and common (how common the set's shingles are on average).
    """
    shift = np.uint64(64 - RANK_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << RANK_BITS, dtype=np.int64)
        for batch in batches:
            for piece in slices(batch.column(0)):
                totals += np.bincount((np.concatenate(list(shingle_sets(piece, size))) >> shift).astype(np.int64), minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(seen), pa.array(totals[seen])], names=["rank", "n"])

    counted = documents.select("text").mapInArrow(count, "rank long, n long").groupBy("rank").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(1 << RANK_BITS, dtype=np.int64)
    totals[counted["rank"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy(dtype=np.int64)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column(0)):
                found = [s for s in shingle_sets(piece, size) if len(s)]
                if not found:
                    continue
                counts = [totals[(s >> shift).astype(np.int64)] for s in found]
                rarest = [s[np.argsort(n, kind="stable")][: len(s) + percent * len(s) // -100 + 1] for s, n in zip(found, counts, strict=True)]
                each = [len(r) for r in rarest]
                columns = [np.concatenate(rarest).view(np.int64), np.repeat([_set_id(s) for s in found], each), np.repeat([n.mean() for n in counts], each)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["shingle", "set_id", "common"])

    return documents.select("text").mapInArrow(choose, "shingle long, set_id long, common double").distinct()


def _linked(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """For each row id, a ``text_key`` that tells its text from others, n_shingles, and the first id and text_key of its group (``own``)."""
    folder = run_dir(documents.sparkSession, "near-copies")
    texts = documents.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "text", F.xxhash64("text").alias("text_key"))
    sketches = stored(_sketches(texts, shingle_words), f"{folder}/sketches")
    smallest = sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min(F.struct("id", "text_key")).alias("first"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("tokens").alias("tokens"))
    sets = stored(smallest.withColumn("id", F.col("first.id")), f"{folder}/distinct")

    nodes = _shared_nodes(sets, FIRST_DEPTHS, f"{folder}/nodes")
    hubs = nodes.where("set_id != hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    links = stored(_confirmed(hubs, sets, texts, shingle_words, percent, f"{folder}/hubs"), f"{folder}/hub-links")
    groups = components(links, f"{folder}/hub-groups")

    def grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
        roots = groups.select(F.col("node").alias("set_id"), "root")
        return members.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")).withColumnRenamed("set_id", "a")

    def merged(groups: DataFrame, links: DataFrame, name: str) -> DataFrame:
        return components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links), f"{folder}/{name}")

    def divided_pairs(nodes: DataFrame, groups: DataFrame) -> DataFrame:
        members = grouped(nodes.where(F.col("members") <= SMALL_NODE).select("node", "set_id"), groups)
        others = members.select("node", F.col("a").alias("b"), F.col("root").alias("other_root"))
        return members.join(others, "node").where("root != other_root AND a < b").select("a", "b")

    pairs = divided_pairs(nodes, groups)
    crowd = grouped(nodes.where((F.col("members") > SMALL_NODE) & (F.col("depth") == FIRST_DEPTHS[-1])).select("node", "set_id"), groups)
    divided = crowd.groupBy("node").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    apart = crowd.join(divided, "node", "left_semi").select(F.col("a").alias("set_id")).distinct().join(sets, "set_id").select("id", "set_id", "tokens")
    apart, seen = stored_with(apart, f"{folder}/apart", n=F.count(F.lit(1)))
    if seen["n"]:
        rarest = stored(_rarest_shingles(screened(texts, "id", apart.select("id"))[0], shingle_words, percent), f"{folder}/rarest")
        typical = rarest.groupBy("shingle").agg(F.max_by("set_id", F.struct("common", "set_id")).alias("b"), F.count(F.lit(1)).alias("sharing")).where("sharing > 1")
        pairs = pairs.unionByName(rarest.join(typical, "shingle").where("set_id != b").select(F.col("set_id").alias("a"), "b"))
    groups = merged(groups, _confirmed(pairs, sets, texts, shingle_words, percent, f"{folder}/members"), "member-groups")
    if seen["n"]:
        deeper = _shared_nodes(apart, NEXT_DEPTHS, f"{folder}/deeper")
        groups = merged(groups, _confirmed(divided_pairs(deeper, groups), sets, texts, shingle_words, percent, f"{folder}/deep"), "groups")

    rooted = sets.select("set_id", "first").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("lowest"))
    placed = sketches.select("id", "text_key", "n_shingles", "set_id").join(rooted.join(lowest, "root").select("set_id", "lowest"), "set_id", "left")
    return placed.select("id", "text_key", "n_shingles", F.coalesce("lowest", F.struct("id", "text_key")).alias("own"))


def link_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Group ``documents`` (doc_id, text) by links between texts that share ``percent`` of their shingles or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and kept (whether that is the document's own). A text without words
    has no shingles and is linked with nothing. Rows with equal texts are always
    linked; repeated rows are all kept together or not at all. A null doc_id
    stays null and is never the smallest unless a whole group is without ids.
    Other columns are ignored, and an empty table gives an empty result.
    """
    own = F.col("own.id")
    return _linked(documents, shingle_words, percent).select(
        F.nullif("id", F.lit(LAST_ID)).alias("doc_id"), "n_shingles", F.nullif(own, F.lit(LAST_ID)).alias("component_id"), (F.col("id") == own).alias("kept"),
    )


def without_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``documents`` with one document of each group of near copies, the one with the smallest doc_id; all columns are kept.

    Texts that are no near copies all stay, also under one doc_id. Of rows that
    repeat a doc_id and its text, the lowest by the other columns stays. Rows
    without a doc_id can't be told apart by it and all stay.
    """
    folder = run_dir(documents.sparkSession, "distinct-documents")
    linked = _linked(documents.select("doc_id", "text"), shingle_words, percent).where(F.col("id") != LAST_ID)
    row = F.struct("id", "text_key")
    decided = linked.groupBy("id", "text_key").agg(F.count(F.lit(1)).alias("n"), F.max(row == F.col("own")).alias("kept"))
    # Most documents stay as they are, so only the others are listed, and kept texts need no shuffle.
    others = decided.where("NOT kept OR n > 1").select(F.col("id").alias("_copy_id"), F.col("text_key").alias("_copy_key"), "kept")
    others = stored(others, f"{folder}/others")
    same = [F.col("doc_id") == F.col("_copy_id"), F.xxhash64("text") == F.col("_copy_key")]
    doubtful, single = screened(documents, "doc_id", others.select("_copy_id"))
    spared = doubtful.join(others.drop("kept"), same, "left_anti").select(*documents.columns)

    repeated = others.where("kept").drop("kept")
    again = screened(documents, "doc_id", repeated.select("_copy_id"))[0].join(repeated, same, "left_semi")
    rest = [c for c in documents.columns if c not in ("doc_id", "text")]
    lowest = again.groupBy("doc_id", "text").agg(F.min(F.struct(F.lit(0).alias("_"), *rest)).alias("row")).select("doc_id", "text", "row.*").select(*documents.columns)
    return single.unionByName(spared).unionByName(lowest)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """``link_copies`` over the whole documents table."""
    return link_copies(scan_table(spark, folder, "documents"))
