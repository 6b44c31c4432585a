"""Near copies of documents, found with a forest of sorted MinHash signatures.

Each distinct set of word shingles gets a signature of 128 minima. The signatures are
sorted in 32 orders, each led by four other minima. Documents that share the leading
four form a region; inside it a document is compared with the neighbour that shares
its longest prefix, so that crowded regions are searched at a greater depth by
themselves, and with the region's most typical member. Candidates are confirmed on
the full shingle sets, and confirmed links are followed to connected components.

Regions whose members are then still in several components are searched completely:
every pair from different components is either compared or ruled out by its rare
shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.llm.common import (WorkTables, arrow_rows, identified, join_spread,
                                           original_id, read_table)

ORDERS, LEAD, DEPTH = 32, 4, 6
MINIMA = ORDERS * LEAD
# One odd multiplier for each minimum.
FACTORS = np.array([xxhash.xxh64_intdigest(bytes([i]), seed=3) | 1 for i in range(MINIMA)], np.uint64)

SET_COLUMNS = "doc bigint, tag bigint, n_shingles bigint, set1 bigint, set2 bigint, minima binary"
SET_SCHEMA = pa.schema([("doc", pa.int64()), ("tag", pa.int64()), ("n_shingles", pa.int64()),
                        ("set1", pa.int64()), ("set2", pa.int64()), ("minima", pa.binary())])

# Documents whose sets one task compares with that of one document.
SENDERS_PER_TASK = 1_000
# Shingles on each side of the blocks in which an open region is searched.
BLOCK_SHINGLES = 300_000


def shingle_hashes(body: bytes, words_each: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words_each`` words, A-Z lower-cased."""
    words = body.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    n = max(1, len(words) - words_each + 1)
    mixed = np.full(n, np.uint64(len(words) if len(words) < words_each else 0))
    for i in range(min(words_each, len(words))):
        mixed = (mixed ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The minimum of the shingle hashes under each of 128 permutations."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[at:at + 4096, None] * FACTORS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def shingle_sets(docs: DataFrame, words_each: int) -> DataFrame:
    """Size, digest and signature of each document's shingle set; empty sets have no digest."""
    def build(batches):
        def rows_of(out, doc, tag, body):
            hashes = shingle_hashes(body or b"", words_each)
            digest = np.frombuffer(xxhash.xxh3_128_digest(hashes.tobytes()), np.int64).tolist()
            row = ((doc, tag, len(hashes), *digest, signature(hashes).tobytes()) if len(hashes)
                   else (doc, tag, 0, None, None, None))
            for column, value in zip(out, row):
                column.append(value)
        return arrow_rows(batches, SET_SCHEMA, rows_of, 20_000)

    return docs.mapInArrow(build, SET_COLUMNS)


ORDER_KEYS = [f"k{i}" for i in range(DEPTH // 2)]


def sorted_signatures(sets: DataFrame) -> DataFrame:
    """Each signature once per order, as the order's first six minima packed in three longs."""
    schema = pa.schema([("tree", pa.int32()), *((k, pa.int64()) for k in ORDER_KEYS), ("doc", pa.int64())])
    columns = "tree int, " + ", ".join(f"{k} bigint" for k in ORDER_KEYS) + ", doc bigint"
    picks = (np.arange(ORDERS)[:, None] * LEAD + np.arange(DEPTH)) % MINIMA

    def explode(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            docs, minima = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            table = np.frombuffer(b"".join(minima), np.uint32).reshape(-1, MINIMA)
            keys = np.ascontiguousarray(table[:, picks]).view(np.int64).reshape(-1, DEPTH // 2)
            yield pa.record_batch(
                [pa.array(np.tile(np.arange(ORDERS, dtype=np.int32), len(docs))),
                 *(pa.array(np.ascontiguousarray(keys[:, i])) for i in range(DEPTH // 2)),
                 pa.array(np.repeat(docs, ORDERS))], schema=schema)

    return sets.select("doc", "minima").mapInArrow(explode, columns)


def neighbour_pairs(trees: DataFrame) -> DataFrame:
    """Candidate pairs (doc, other) with doc > other, from neighbours in each sorted order."""
    schema = pa.schema([("doc", pa.int64()), ("other", pa.int64())])

    def walk(batches):
        tail = np.empty((DEPTH // 2 + 2, 0), np.int64)  # the row before, and the region's typical member
        typical, longest, run = None, 0, 0
        for batch in batches:
            rows = np.array([c.to_numpy() for c in batch.columns], np.int64)
            rows = np.concatenate([tail, rows], axis=1)
            if rows.shape[1] < 2:
                tail = rows
                continue
            docs = rows[-1]
            near = (rows[:3, 1:] == rows[:3, :-1]).all(axis=0)  # order and four leading minima
            equal = near & (rows[3:-1, 1:] == rows[3:-1, :-1]).all(axis=0)
            pairs = [np.stack([docs[1:][near], docs[:-1][near]])]
            # The region's typical member stands in its longest run of equal keys.
            region = np.concatenate([[0], np.cumsum(~near)])
            level = np.concatenate([[0], np.cumsum(~equal)])
            begins = np.flatnonzero(np.concatenate([[True], ~equal]))
            sizes = np.diff(np.append(begins, len(docs)))
            order = np.lexsort((-sizes, region[begins]))
            firsts = order[np.concatenate([[True], np.diff(region[begins][order]) > 0])]
            hubs = docs[begins[firsts]][region]
            keep = hubs != docs
            if typical is not None:  # a region that goes on from the batch before keeps its member
                on = (region == 0) & (docs != typical)
                pairs.append(np.stack([docs[on], np.full(on.sum(), typical)]))
            pairs.append(np.stack([docs[keep], hubs[keep]]))
            typical = hubs[-1] if region[-1] else (typical if typical is not None else hubs[-1])
            tail = rows[:, -1:]
            a, b = np.concatenate(pairs, axis=1)
            both = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1)
            both = both[:, both[0] != both[1]]
            yield pa.record_batch([pa.array(both[0]), pa.array(both[1])], schema=schema)

    return trees.mapInArrow(walk, "doc bigint, other bigint").distinct()


def confirmed_links(docs: DataFrame, pairs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets have ``100 * shared >= percent * united``.

    Each document sends its set to the smaller member of its pairs, which is compared
    with them one by one. A document with many partners is served by several tasks.
    """
    places = pairs.groupBy("other").agg(
        F.ceil(F.count("*") / SENDERS_PER_TASK).cast("int").alias("tasks"))
    sent = pairs.join(places, "other").select(
        "doc", "other", F.pmod(F.xxhash64("doc"), F.col("tasks")).cast("int").alias("task"))
    own = places.select(F.col("other").alias("doc"), "other",
                        F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"))
    routes = sent.unionAll(own).groupBy("doc").agg(
        F.collect_list(F.struct("other", "task")).alias("routes"))
    schema = pa.schema([("other", pa.int64()), ("task", pa.int32()), ("doc", pa.int64()),
                        ("hashes", pa.binary())])

    def send(batches):
        def rows_of(out, doc, body, others, tasks):
            hashes = shingle_hashes(body, words_each).tobytes()
            out[0].extend(others)
            out[1].extend(tasks)
            out[2].extend([doc] * len(others))
            out[3].extend([hashes] * len(others))
        return arrow_rows(batches, schema, rows_of, 5_000)

    def compare(batches):
        own, place = [], None
        for batch in batches:
            links = []
            for other, task, doc, raw in zip(*(c.to_pylist() for c in batch.columns)):
                if (other, task) != place:
                    own, place = [], (other, task)
                hashes = np.frombuffer(raw, np.uint64)
                if doc == other:
                    own.append(hashes)
                    continue
                for mine in own:
                    shared = np.searchsorted(mine, hashes)
                    shared = int((mine[np.minimum(shared, len(mine) - 1)] == hashes).sum())
                    if 100 * shared >= percent * (len(mine) + len(hashes) - shared):
                        links.append((doc, other))
                        break
            yield pa.record_batch([pa.array([x[0] for x in links], pa.int64()),
                                   pa.array([x[1] for x in links], pa.int64())], names=["doc", "other"])

    # The routes grow with the corpus; they are never worth sending to every task.
    sets = docs.join(routes.hint("merge"), "doc").select("doc", "body", "routes.other", "routes.task").mapInArrow(
        send, "other bigint, task int, doc bigint, hashes binary")
    return (sets.repartition("other", "task")
            .sortWithinPartitions("other", "task", F.col("doc") != F.col("other"))
            .mapInArrow(compare, "doc bigint, other bigint"))


def open_regions(sets: DataFrame, groups: DataFrame, work: WorkTables) -> DataFrame:
    """Members of regions that hold several groups, dealt out to blocks: region, row, col, doc, comp, stray.

    ``sets`` has doc, n_shingles and minima, ``groups`` the component of each linked doc.
    Members outside the region's largest group are strays. A region's blocks pair each
    part of its strays with each part of all its members.
    """
    region = F.xxhash64("tree", *ORDER_KEYS[:LEAD // 2])
    members = sorted_signatures(sets).select(region.alias("region"), "doc")
    # The same documents often meet in several orders; one region is enough for them. Sums
    # of both halves of their hashes tell sets of members apart without gathering them.
    member = F.xxhash64("doc")
    regions = work.save(
        members.groupBy("region").agg(
            F.count("*").alias("n"), F.sum(F.shiftright(member, 32)).alias("high"),
            F.sum(member.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")).where("n > 2")
        .groupBy("n", "high", "low").agg(F.min("region").alias("region")).select("region", "n"), "regions")
    placed = sets.select("doc", "n_shingles").join(groups, "doc", "left").select(
        "doc", "n_shingles", F.coalesce("component", "doc").alias("comp"))
    members = work.save(join_spread(members, regions, ["region"], "n").drop("n").join(placed, "doc"), "members")
    sizes = (members.groupBy("region", "comp").agg(F.sum("n_shingles").alias("size"), F.count("*").alias("n"))
             .groupBy("region").agg(F.count("*").alias("groups"), F.sum("size").alias("total"), F.sum("n").alias("n"),
                                    F.max(F.struct("size", "comp")).alias("main"))
             .where("groups > 1")
             .select("region", "n", F.col("main.comp").alias("main"),
                     F.ceil((F.col("total") - F.col("main.size")) / BLOCK_SHINGLES).alias("rows"),
                     F.ceil(F.col("total") / BLOCK_SHINGLES).alias("cols")))
    row, col = F.pmod(F.xxhash64("doc"), F.col("rows")), F.pmod(F.xxhash64("doc"), F.col("cols"))
    stray = F.col("comp") != F.col("main")
    across = F.transform(F.sequence(F.lit(0).cast("long"), F.col("cols") - 1), lambda c: F.struct(
        row.alias("row"), c.alias("col"), F.lit(True).alias("stray")))
    down = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), lambda r: F.struct(
        r.alias("row"), col.alias("col"), (stray & (r == row)).alias("stray")))
    return join_spread(members, work.save(sizes, "open-regions"), ["region"], "n").select(
        "region", "doc", "comp",
        F.explode(F.when(stray, F.array_union(across, down)).otherwise(down)).alias("block")).select(
        "region", "block.row", "block.col", "doc", "comp", "block.stray")


def joining_links(sets: list[np.ndarray], groups: np.ndarray, stray: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Links that join the groups of a block wherever a stray is similar to another member.

    Members that aren't strays are all in one group. A set that holds ``percent``
    hundredths of another one has some of any ``100 - percent`` hundredths and one more
    of its shingles, so the rarest ones tell which members to compare.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    stops, ends = np.cumsum(spread), np.cumsum(sizes)
    central = np.add.reduceat(spread[codes], ends - sizes) / sizes
    order = np.argsort(-central, kind="stable")
    # A text that many were copied from shares most with the others, and joins them at once.
    home = order[0] if stray.all() else np.flatnonzero(~stray)[0]
    groups, links = groups.copy(), []
    for turn, at in enumerate([order[0], *order[stray[order]]]):
        if turn and groups[at] == groups[home]:
            continue
        own = codes[ends[at] - sizes[at]:ends[at]]
        own = own[np.argsort(spread[own], kind="stable")]
        rare = own[:sizes[at] - -(-percent * sizes[at] // 100) + 1]
        if all(spread[rare] == 1):
            continue
        shared = np.bincount(np.concatenate([owners[stops[c] - spread[c]:stops[c]] for c in own]),
                             minlength=len(sets))
        near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[at] - shared)) & (groups != groups[at]))
        found, first = np.unique(groups[near], return_index=True)
        links += [(int(at), int(other)) for other in near[first]]
        groups[np.isin(groups, found)] = groups[at]
    return links


def links_in_blocks(docs: DataFrame, blocks: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Search each block of ``open_regions`` for links between its groups: doc, other."""
    place = ["region", "row", "col"]
    routes = blocks.groupBy("doc").agg(F.collect_list(F.struct(*place, "stray", "comp")).alias("routes"))
    schema = pa.schema([*((c, pa.int64()) for c in place), ("stray", pa.bool_()), ("comp", pa.int64()),
                        ("doc", pa.int64()), ("hashes", pa.binary())])

    def send(batches):
        def rows_of(out, doc, body, *routes):
            hashes = shingle_hashes(body, words_each).tobytes()
            for column, values in zip(out, (*routes, [doc] * len(routes[0]), [hashes] * len(routes[0]))):
                column.extend(values)
        return arrow_rows(batches, schema, rows_of, 1_000)

    def search(batches):
        def links(rows):
            docs, comps, stray, sets = zip(*rows)
            found = joining_links([np.frombuffer(s, np.uint64) for s in sets], np.array(comps), np.array(stray), percent)
            return pa.record_batch([pa.array([docs[x[i]] for x in found], pa.int64()) for i in (0, 1)],
                                   names=["doc", "other"])

        rows, block = [], None
        for batch in batches:
            for *at, stray, comp, doc, hashes in zip(*(c.to_pylist() for c in batch.columns)):
                if at != block and rows:
                    yield links(rows)
                    rows = []
                block = at
                rows.append((doc, comp, stray, hashes))
        if rows:
            yield links(rows)

    sets = docs.join(routes.hint("merge"), "doc").select(
        "doc", "body", *(f"routes.{c}" for c in [*place, "stray", "comp"])).mapInArrow(
        send, "region bigint, row bigint, col bigint, stray boolean, comp bigint, doc bigint, hashes binary")
    return sets.repartition(*place).sortWithinPartitions(*place).mapInArrow(search, "doc bigint, other bigint")


def components(links: DataFrame, work: WorkTables) -> DataFrame:
    """The smallest reachable document of each linked one: doc, component.

    Alternates two steps until nothing changes: every document links its larger
    neighbours to its smallest one, then its smaller neighbours. The number of links
    never grows, and none of them leaves the executors.
    """
    def least(edges: DataFrame) -> DataFrame:
        return edges.groupBy("doc").agg(F.min("other").alias("least"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("doc", "other").cast("decimal(38,0)"))).first())

    edges = work.save(links.where("doc != other").distinct(), "links-0")
    before, step = state(edges), 0
    while before[0]:
        both = edges.unionAll(edges.select(F.col("other").alias("doc"), F.col("doc").alias("other")))
        smallest = least(both).withColumn("least", F.least("least", "doc"))
        larger = both.join(smallest, "doc").where("other > doc").select(
            F.col("other").alias("doc"), F.col("least").alias("other")).distinct()
        smallest = least(larger)
        smaller = larger.join(smallest, "doc").select(
            F.explode(F.array(F.struct(F.col("other").alias("doc"), F.col("least").alias("other")),
                              F.struct("doc", F.col("least").alias("other")))).alias("link")).select(
            "link.*").where("doc != other").distinct()
        step += 1
        edges = work.save(smaller, f"links-{step}")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select("doc", F.col("other").alias("component"))


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Assign each document to its group of near copies.

    Documents are linked if the Jaccard similarity of their sets of ``words_each``-word
    shingles is at least ``percent`` hundredths. With fewer words, the whole sequence is
    the one shingle; without words the set is empty and links with nothing. A null
    doc_id counts as the smallest. Rows under one doc_id are placed by their own texts.

    Returns doc, tag, n_shingles, component (the smallest doc of the group).
    """
    spark = docs.sparkSession
    docs = identified(docs)
    work = WorkTables(spark, "near-dedup")
    sets = work.save(shingle_sets(docs, words_each), "sets")
    # Equal sets are searched and compared once, under their smallest document.
    distinct = work.save(sets.where("set1 is not null").groupBy("set1", "set2").agg(
        F.min("doc").alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.first("minima").alias("minima")), "distinct")
    trees = sorted_signatures(distinct.select(F.col("node").alias("doc"), "minima"))
    keys = ["tree", *ORDER_KEYS]
    ranged = trees.repartitionByRange(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), 12), *keys).sortWithinPartitions(*keys, "doc")
    pairs = work.save(neighbour_pairs(ranged), "pairs")
    links = confirmed_links(docs, pairs, words_each, percent)
    members = sets.join(distinct.select("set1", "set2", "node"), ["set1", "set2"], "left")
    groups = components(links, work)
    blocks = work.save(open_regions(distinct.withColumnRenamed("node", "doc"), groups, work), "blocks")
    more = work.save(links_in_blocks(docs, blocks, words_each, percent), "more-links")
    if not more.isEmpty():
        groups = components(groups.withColumnRenamed("component", "other").unionAll(more),
                            WorkTables(spark, "near-dedup-groups"))
    roots = groups.withColumnRenamed("doc", "node")
    return members.join(roots, "node", "left").select(
        "doc", "tag", "n_shingles", F.coalesce("component", "node", "doc").alias("component"))


def run_minhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of four-word shingles, its group, and whether it represents it."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), words_each=4)
    return found.select(
        original_id(F.col("doc")).alias("doc_id"), "n_shingles",
        original_id(F.col("component")).alias("component_id"),
        (F.col("doc") == F.col("component")).alias("kept"))
