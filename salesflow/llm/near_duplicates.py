"""Groups of near-duplicate documents: an exact Jaccard join over word shingles with signature trees.

A document's set is its distinct five-word shingles, as 64-bit hashes.  Two
documents link when their sets' intersection is at least `PERCENT` per cent of
their union; groups are the components of those links.

1. Documents with equal sets are one set from here on.
2. Two linking sets share one of their first shingles in any common order, so
   only those are shuffled.  Rare shingles come first in the order, which leaves
   passages that many documents quote out of it.  Each task merges what its own
   documents share before the shuffle, and small bitmaps rule out most pairs that
   share only a passage.  What remains connects sets to families; most sets have
   none and are done.
3. Families are joined in blocks of bounded size by a signature tree: a node
   holds the combined token bitmap, the sizes and the hidden tokens of all sets
   below it, and two nodes are only opened if sets below them could overlap
   enough.  Large families are several blocks, joined pair by pair.
4. Remaining pairs are compared exactly, except those already in one group.

Nothing is sampled or capped: the order of shingles decides the cost, not the
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm import words
from salesflow.llm.components import components
from salesflow.llm.storage import written
from salesflow.llm.worker import let_go
from salesflow.session import checkpointed

SHINGLE_WORDS = 5
PERCENT = 80
#: Slots of the fixed-size tables that tell common shingles and sets in families.
SLOTS = 1 << 22
#: Shingles a task holds at once to see which ones its documents share.
CHUNK_SHINGLES = 3_000_000
#: Most shingles and sets in one block of the tree join.
BLOCK_SHINGLES = 1 << 22
BLOCK_SETS = 12_000
FANOUT = 8
#: Sets that share a shingle are paired one by one in groups of up to this many.
PAIRED = 40
#: Fewest bits of the small bitmap that rules out most such pairs; longer texts have twice as many bits as shingles.
SKETCH_BITS = 1024
#: Node pairs opened at a time just above the sets.
OPEN_PAIRS = 4096


def shingle_sets(texts: words.Texts) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z lower-cased; shorter texts have one of all their words."""
    found = words.words_of(texts)
    hashes = words.span_hashes(texts.data, found.starts, found.ends, words.FOLDED_VALUES)
    shingles, at = words.window_hashes(hashes, found.first, SHINGLE_WORDS)
    bounds = np.searchsorted(at, found.first)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    for value, text in zip(*words.short_text_hashes(hashes, found.first, SHINGLE_WORDS), strict=True):
        sets[text] = np.array([value])
    return sets


def set_name(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    total = np.array([words.mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])
    return int(words.mixed(total).view(np.int64)[0])


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    let_go()
    for batch, texts in words.text_batches(batches):
        sets = shingle_sets(texts)
        columns = [
            batch.column("doc_id").cast(pa.int64()),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([set_name(s) if len(s) else None for s in sets], pa.int64()),
            pa.array([_bitmaps([s], max(SKETCH_BITS, 1 << (2 * len(s) - 1).bit_length()))[0].view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set", "sketch"])


def _distinct_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, np.ndarray]]:
    """The distinct sets of a task's documents, by name, in chunks of bounded size."""
    chunk, size = {}, 0
    for _, texts in words.text_batches(batches):
        for shingles in shingle_sets(texts):
            if len(shingles) and (name := set_name(shingles)) not in chunk:
                chunk[name], size = shingles, size + len(shingles)
        if size > CHUNK_SHINGLES:
            yield chunk
            chunk, size = {}, 0
    if chunk:
        yield chunk


def _slots(values: np.ndarray) -> np.ndarray:
    return (values.view(np.uint64) % np.uint64(SLOTS)).astype(np.int64)


def _table(rows: DataFrame, value: Column, bits: int) -> np.ndarray:
    """The bytes of a fixed-size table with `bits` bits for each slot, from rows with a `slot`.

    Executors pack neighbouring slots into one number, so the driver gets one small table whatever the input.
    """
    per_word = 64 // bits
    shifted = F.call_function("shiftleft", value.cast("long"), (F.pmod("slot", F.lit(per_word)) * bits).cast("int"))
    found = rows.groupBy(F.floor(F.col("slot") / per_word).alias("word")).agg(F.bit_or(shifted).alias("packed")).toArrow()
    table = np.zeros(SLOTS // per_word, np.int64)
    table[found["word"].to_numpy()] = found["packed"].to_numpy()
    return table.view(np.uint8)


def _commonness(texts: DataFrame) -> np.ndarray:
    """For each slot, how common the shingles that fall there are, from 0 to 255 on a log scale."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _distinct_sets(batches):
            tokens = np.sort(np.concatenate(list(chunk.values())))
            first = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
            counts = np.diff(np.append(first, len(tokens)))
            some = counts > 1
            columns = [pa.array(_slots(tokens[first[some]])), pa.array(counts[some])]
            yield pa.RecordBatch.from_arrays(columns, names=["slot", "n"])

    counts = texts.mapInArrow(shared, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    return _table(counts, F.least(F.lit(255), F.floor(F.log2(F.col("n") + 1) * 8)), 8)


def _prefix_sharing(texts: DataFrame) -> DataFrame:
    """Pairs `(a, b)` of sets of similar size that share a first shingle, and whether they are `sure` to stay.

    In small groups every pair is there and may be dropped if it cannot link.
    Pairs of larger groups only connect the group, so all of them must stay.
    """
    common = texts.sparkSession.sparkContext.broadcast(_commonness(texts))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _distinct_sets(batches):
            keys, names, sizes = [], [], []
            for name, shingles in chunk.items():
                ranked = np.sort((common.value[_slots(shingles)].astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8)))
                first = ranked[: len(ranked) - -(-len(ranked) * PERCENT // 100) + 1]
                keys.append(first)
                names.append(np.full(len(first), name))
                sizes.append(np.full(len(first), len(shingles)))
            keys, names, sizes = np.concatenate(keys), np.concatenate(names), np.concatenate(sizes)
            order = np.lexsort((sizes, keys))
            keys, names, sizes = keys[order].view(np.int64), names[order], sizes[order]
            new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (sizes[1:] != sizes[:-1])])
            start = np.flatnonzero(new)
            hub = names[start[np.cumsum(new) - 1]]
            alike = np.diff(np.append(start, len(keys)))
            alike = np.repeat(np.where(alike > PAIRED, alike, 1), alike)
            merged = ~new & (alike > 1)
            shared = np.unique(np.stack([names[merged], hub[merged]]), axis=1)
            # Many sets with one shingle and size go on as one row that counts them all; their pairs with it have no shingle.
            none = pa.nulls(shared.shape[1], pa.int64())
            columns = [
                pa.concat_arrays([pa.array(keys[~merged]), none]),
                pa.concat_arrays([pa.array(sizes[~merged]), none]),
                pa.array(np.concatenate([names[~merged], shared[0]])),
                pa.array(np.concatenate([names[~merged], shared[1]])),
                pa.concat_arrays([pa.array(alike[~merged]), none]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["shingle", "size", "a", "b", "alike"])

    rows = texts.mapInArrow(prefixes, "shingle long, size long, a long, b long, alike long")
    # Rows without a shingle are spread by their own values and stand alone.
    rows = rows.withColumn("key", F.coalesce("shingle", F.xxhash64("a", "b")))
    by_size = Window.partitionBy("key").orderBy("size", "a")
    shared = rows.withColumns({"before": F.lag("a").over(by_size), "after": F.lead("a").over(by_size)}).where(
        "shingle is null or before is not null or after is not null"
    )
    shared = shared.withColumn("members", F.sum("alike").over(Window.partitionBy("key")))

    def earlier(k: int) -> Column:
        fits = 100 * F.lag("size", k).over(by_size) >= PERCENT * F.col("size")
        wanted = fits if k == 1 else fits & (F.col("members") <= PAIRED)
        return F.when(wanted, F.lag("a", k).over(by_size))

    others = F.when(F.col("shingle").isNull(), F.array("b")).otherwise(F.array(*[earlier(k) for k in range(1, PAIRED)]))
    sure = F.col("shingle").isNull() | (F.col("members") > PAIRED)
    pairs = shared.select("a", others.alias("others"), sure.alias("sure")).select("a", F.explode("others").alias("b"), "sure")
    return pairs.where("a <> b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("sure").alias("sure"))


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """`pairs` without those whose bitmaps rule out a link; `sets` has `node`, `size` and `sketch`."""

    def count(bits: Column) -> Column:
        return F.aggregate(bits, F.lit(0), lambda total, word: total + F.bit_count(word))

    def folded(bits: Column, other: Column) -> Column:
        half = F.size(bits) / 2
        halves = F.zip_with(F.slice(bits, 1, half.cast("int")), F.slice(bits, (half + 1).cast("int"), half.cast("int")), lambda x, y: x.bitwiseOR(y))
        return F.when(F.size(bits) > F.size(other), halves).otherwise(bits)

    known = sets.select("node", F.struct("size", "sketch").alias("set"))
    both = pairs.join(known.select(F.col("node").alias("a"), F.col("set").alias("x")), "a").join(
        known.select(F.col("node").alias("b"), F.col("set").alias("y")), "b"
    )
    # Sizes of a pair differ by less than half, so one fold brings both bitmaps to the same length.
    x, y = folded(F.col("x.sketch"), F.col("y.sketch")), folded(F.col("y.sketch"), F.col("x.sketch"))
    common = count(F.zip_with(x, y, lambda a, b: a.bitwiseAND(b)))
    overlap = common + F.least(F.col("x.size") - count(x), F.col("y.size") - count(y))
    return both.where(F.col("sure") | ((100 + PERCENT) * overlap >= PERCENT * (F.col("x.size") + F.col("y.size")))).select("a", "b")


def _family_sets(texts: DataFrame, families: DataFrame) -> DataFrame:
    """`(node, shingles)` of the sets in `families`, read from the text of the one document that `least` names."""
    named = families.select(F.pmod(F.coalesce("least", F.lit(-1)), F.lit(SLOTS)).alias("slot"))
    wanted = texts.sparkSession.sparkContext.broadcast(np.unpackbits(_table(named, F.lit(1), 1), bitorder="little").astype(bool))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch.column("doc_id"), -1).to_numpy()
            for _, part in words.text_batches([batch.filter(pa.array(wanted.value[ids % SLOTS]))]):
                sets = [shingles for shingles in shingle_sets(part) if len(shingles)]
                columns = [
                    pa.array([set_name(shingles) for shingles in sets], pa.int64()),
                    pa.array([shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "shingles"])

    return texts.mapInArrow(members, "node long, shingles array<long>")


def _bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    slot = (np.concatenate(sets) >> np.uint64(7)) % np.uint64(bits)
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    np.bitwise_or.at(maps, (row, (slot >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (slot & np.uint64(63)))
    return maps


def signature_tree(sets: list[np.ndarray]) -> list[tuple[np.ndarray, ...]]:
    """Levels from the sets up to one root: bitmaps, least and most tokens of a set, and most tokens hidden by another's bit."""
    sizes = np.array([len(s) for s in sets])
    bits = int(min(1 << 14, max(256, 1 << int(2 * np.median(sizes)).bit_length())))
    maps = _bitmaps(sets, bits)
    levels = [(maps, sizes, sizes, sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64))]
    while len(levels[-1][0]) > 1:
        maps, least, most, hidden = levels[-1]
        at = np.arange(0, len(maps), FANOUT)
        levels.append(
            (
                np.bitwise_or.reduceat(maps, at),
                np.minimum.reduceat(least, at),
                np.maximum.reduceat(most, at),
                np.maximum.reduceat(hidden, at),
            )
        )
    return levels


def _may_link(level: tuple[np.ndarray, ...], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets below nodes `a` and `b` could link, by sizes and by the largest possible overlap."""
    maps, least, most, hidden = level
    fits = (100 * most[a] >= PERCENT * least[b]) & (100 * most[b] >= PERCENT * least[a])
    a, b, out = a[fits], b[fits], fits.copy()
    overlap = np.empty(len(a), np.int64)
    for k in range(0, len(a), 4096):
        part = slice(k, k + 4096)
        overlap[part] = np.bitwise_count(maps[a[part]] & maps[b[part]]).sum(axis=1, dtype=np.int64)
    overlap += np.minimum(hidden[a], hidden[b])
    out[fits] = (100 + PERCENT) * overlap >= PERCENT * (least[a] + least[b])
    return out


def _children(a: np.ndarray, b: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the children of node pairs, each pair once."""
    child = np.arange(FANOUT)
    a, b = np.broadcast_arrays(FANOUT * a[:, None, None] + child[None, :, None], FANOUT * b[:, None, None] + child[None, None, :])
    a, b = a.ravel(), b.ravel()
    real = (a <= b) & (b < count)
    return a[real], b[real]


def node_pairs(levels: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the nodes just above the sets that a dual traversal of the signature tree leaves."""
    a = b = np.zeros(1, np.int64)
    for level in reversed(levels[1:-1]):
        a, b = _children(a, b, len(level[0]))
        keep = _may_link(level, a, b)
        a, b = a[keep], b[keep]
    return a, b


def links(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets overlap enough."""
    if len(a) > len(b):
        a, b = b, a
    shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


def group_sets(sets: list[np.ndarray]) -> np.ndarray:
    """The group of each set: the number of one of its members.  Pairs within a group need no comparison."""
    order = np.array(sorted(range(len(sets)), key=lambda k: sets[k][0]))
    sets = [sets[k] for k in order]
    levels, group = signature_tree(sets), np.arange(len(sets))
    above = node_pairs(levels) if len(levels) > 1 else (np.zeros(0, np.int64),) * 2
    near = np.argsort(above[1] - above[0], kind="stable")
    for k in range(0, len(near), OPEN_PAIRS):
        a, b = _children(*(side[near[k : k + OPEN_PAIRS]] for side in above), len(sets))
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
        keep = _may_link(levels[0], a, b)
        a, b = a[keep], b[keep]
        while len(a):
            # One comparison for each set at a time, so a group of copies closes before its other pairs come up.
            _, turn = np.unique(a, return_index=True)
            for x, y in zip(a[turn].tolist(), b[turn].tolist(), strict=True):
                if group[x] != group[y] and links(sets[x], sets[y]):
                    group[group == group[y]] = group[x]
            left = group[a] != group[b]
            left[turn] = False
            a, b = a[left], b[left]
    out = np.empty(len(sets), np.int64)
    out[order] = order[group]
    return out


def _join_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the groups of one block."""
    names = rows["node"].to_numpy()
    group = group_sets([np.asarray(s, np.int64).view(np.uint64) for s in rows["shingles"]])
    linked = pd.DataFrame({"a": names, "b": names[group]})
    return linked[linked["a"] != linked["b"]]


def _blocks(sets: DataFrame) -> DataFrame:
    """The blocks in which each set of `sets` (`node`, `component`, `size`) is joined: `block`, `low` and `high`.

    Small families share blocks.  A family over the limits is cut into parts,
    and every pair of parts is a block.
    """
    families = sets.groupBy("component").agg(F.sum("size").alias("shingles"), F.count("*").alias("sets"))
    parts = F.greatest(F.ceil(2 * F.col("shingles") / BLOCK_SHINGLES), F.ceil(2 * F.col("sets") / BLOCK_SETS))
    families = families.select("component", F.when(parts > 1, parts).otherwise(1).alias("parts"))
    shingles, count = sets.agg(F.sum("size"), F.count("*")).first()
    shared = 1 + max((shingles or 0) * 2 // BLOCK_SHINGLES, count * 4 // BLOCK_SETS)
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    split = sets.join(families, "component").withColumn("part", part).withColumn("other", other)
    alone = F.col("parts") == 1
    return split.select(
        "node",
        F.when(alone, F.pmod(F.xxhash64("component"), F.lit(shared))).otherwise(F.col("component")).alias("block"),
        F.when(~alone, F.least("part", "other")).alias("low"),
        F.when(~alone, F.greatest("part", "other")).alias("high"),
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id`, the smallest `doc_id` of the group, for every row of `docs`.

    Texts without words have no shingle and stand alone, as do rows with a null
    `doc_id` among no others.  Rows that repeat a `doc_id` are judged each by its text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    survey = written(texts.mapInArrow(_survey, "doc_id long, n_shingles long, set long, sketch array<long>"), "sets")
    smallest = survey.where("set is not null").groupBy("set").agg(
        F.min("doc_id").alias("least"), F.min("n_shingles").alias("size"), F.first("sketch").alias("sketch")
    )
    sets = smallest.withColumnRenamed("set", "node")
    connected = components(_possible(_prefix_sharing(texts), sets))
    families = checkpointed(connected.join(sets.drop("sketch"), "node"))
    members = _family_sets(texts, families).dropDuplicates(["node"]).join(_blocks(families), "node")
    found = members.groupBy("block", "low", "high").applyInPandas(_join_block, "a long, b long")
    groups = components(found)
    named = smallest.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set")
    )
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = named.join(least, "component").select("set", "component_id")
    return survey.join(labels, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near duplicates: the smallest `doc_id` of each group stays, once.

    Rows with a null `doc_id` cannot be told apart by it and all stay.  If rows
    with different texts share a `doc_id`, they go together, and only if each
    of them has a near duplicate with a smaller one.
    """
    judged = near_duplicates(docs).where("doc_id is not null").groupBy("doc_id")
    dropped = judged.agg(F.bool_and(F.col("component_id") < F.col("doc_id")).alias("dropped")).where("dropped").select("doc_id")
    named = docs.where("doc_id is not null").join(dropped, "doc_id", "left_anti").withColumn("_digest", F.xxhash64("text"))
    return named.dropDuplicates(["doc_id", "_digest"]).select(docs.columns).unionByName(docs.where("doc_id is null"))
