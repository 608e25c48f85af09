"""Joining documents whose sets of word shingles are similar, exactly.

Two sets are linked when their Jaccard similarity reaches a percentage. The
join keeps an index of lists, as such joins do, and uses what is known about
sets to skip most of the work:

* Equal sets are one set.
* A set, sorted by hash, is cut at fixed hash positions into more segments than
  two linked sets can have differences, so linked sets have a segment in
  common. The index has one list for each segment content. Unrelated sets
  hardly ever share one. As long sets have hundreds of segments, the index is
  built in portions, and of each only lists with several sets are kept.
* In each list every set is compared with one leader. Sets that the leader
  links are connected, and need no comparison with each other.
* Only sets in lists with several components are looked at again. Most of them
  share no more than a passage, and two short tests that need no text settle
  that: similarity obeys the triangle inequality, so the distances to a common
  leader can rule a link out, and a parity sketch bounds the differences.
* Sets that are still open towards each other form a family, read with its texts
  in blocks of similar size. Pairs of blocks whose sizes rule a link out, or that
  belong to one component, are skipped whole. For the rest, sets are compared
  until their components are joined. So a task returns fewer links than it has
  sets, however many of them are similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trailmark.llm.components import connected
from trailmark.llm.tables import discard, save_and_reread
from trailmark.llm.text_hashing import hash_runs, hash_words, mix, slices

SLICE_BYTES = 1 << 20
SKETCH_WORDS = 8
#: The same for sets that are looked at again; 4096 cells tell sets of up to about 8000 shingles apart.
FINE_SKETCH_WORDS = 64
#: Most shingles, of all its sets together, that a block holds unless it is a single set.
BLOCK = 1 << 18
#: Most sets whose sketches are compared with those of another block at once.
SKETCH_BLOCK = 1 << 11
#: Most partners of a set that are compared with it in one group.
CHUNK = 1000
#: How many portions the index is built in; its keys are shuffled for one portion at a time.
PORTIONS = 8
KEYS = [f"keys_{portion}" for portion in range(PORTIONS)]


def size_classes(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """(smallest size, most differences, segments) of each class of set sizes.

    A pair belongs to the class of its larger set. Linked sets of sizes a and b
    differ in at most (100 - percent) * (a + b) / (100 + percent) shingles.
    """
    classes, low = [], 1
    while low <= largest:
        high = max(low + 1, low * 3 // 2)
        differences = (100 - percent) * 2 * (high - 1) // (100 + percent)
        classes.append((low, differences, differences + 4 + differences // 8))
        low = high
    return classes


def signatures(shingles: np.ndarray, percent: int, classes: list[tuple[int, int, int]]) -> np.ndarray:
    """Index keys of a sorted set: sets that are linked, and differ, have one in common.

    An empty segment says nothing, so a set needs more filled segments than it
    can have differences. In the rare case that it has not, its single shingles are keys too.
    """
    keys, size = [], len(shingles)
    for low, differences, segments in classes:
        own = low <= size < max(low + 1, low * 3 // 2)
        below = size < low and 100 * size >= percent * low
        if not differences or not (own or below):
            continue
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        begins = np.flatnonzero(np.diff(segment, prepend=np.uint64(segments)))
        salt = np.uint64(segments) << np.uint64(32)
        keys.append(mix(np.add.reduceat(mix(shingles), begins) ^ mix(segment[begins] + salt)))
        if len(begins) <= differences:
            keys.append(mix(shingles + salt))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def parity_sketch(shingles: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """Parity of the set in each of 64 * words cells; the sketches of two sets differ in no more bits than the sets in shingles."""
    cells = np.bincount((shingles & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(cells.astype(bool), bitorder="little").view("<i8")


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text; a text with fewer words than `length` is one shingle."""
    words = hash_words(texts.cast(pa.large_string()).fill_null(""), fold_case=True)
    runs = hash_runs(words.hashes, length)
    for a, b in zip(words.first.tolist(), words.first[1:].tolist(), strict=False):
        if b - a >= length:
            yield np.unique(runs[a : b - length + 1])
        elif b > a:
            yield hash_runs(words.hashes[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield np.zeros(0, np.uint64)


def measure(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_id, sketch) and the keys of each portion for each row; equal sets have equal set_id, an empty one has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = size_classes(percent, 100_000 // percent)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sizes, ids, sketches, keys = [], [], [], {name: [] for name in KEYS}
                for shingles in shingle_sets(part.column("text"), length):
                    if 100 * len(shingles) >= percent * classes[-1][0]:  # a larger set may be linked
                        classes = size_classes(percent, 400 * len(shingles) // percent)
                    sizes.append(len(shingles))
                    ids.append(int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))])).view(np.int64)[0]) if len(shingles) else None)
                    sketches.append(parity_sketch(shingles))
                    found = signatures(shingles, percent, classes)
                    for portion, name in enumerate(KEYS):
                        keys[name].append(found[found % np.uint64(PORTIONS) == portion].view(np.int64))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "text_key": part.column("text_key"),
                        "n_shingles": pa.array(sizes, pa.int64()),
                        "set_id": pa.array(ids, pa.int64()),
                        "sketch": pa.array(sketches, pa.list_(pa.int64())),
                    }
                    | {name: pa.array(found, pa.list_(pa.int64())) for name, found in keys.items()}
                )

    schema = "doc_id long, text_key long, n_shingles long, set_id long, sketch array<long>"
    return docs.mapInArrow(run, ", ".join([schema, *(f"{name} array<long>" for name in KEYS)]))


def shared_lists(known: DataFrame, keys: str) -> DataFrame:
    """(key, set_id, leader) for each list of one portion of the index that holds several sets; the smallest set leads."""
    in_list = Window.partitionBy("key")
    entries = known.groupBy("set_id").agg(F.first(keys).alias("keys")).select("set_id", F.explode("keys").alias("key"))
    spread = entries.withColumns({"leader": F.min("set_id").over(in_list), "last": F.max("set_id").over(in_list)})
    return spread.where("leader != last").select("key", "set_id", "leader").distinct()


def texts_of(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """(set_id, text) for each of `sets` (set_id, doc): the text of one of its documents, which takes less room than its shingles."""
    texts = docs.select(F.struct("doc_id", "text_key").alias("doc"), "text").join(sets.select("set_id", "doc"), "doc")
    return texts.groupBy("set_id").agg(F.first("text").alias("text"))  # rows may be repeated


def in_common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted sets share."""
    if len(a) > len(b):
        a, b = b, a
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())


def compare(pairs: DataFrame, sets: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """(a, b, common, total) for `pairs` (a, b) of sets that can be linked; total is the size of the union.

    The text of each set is fetched once for each `a`, in chunks that hold `a` itself and some of its partners.
    """
    few = (100 - percent) * (F.col("size_a") + F.col("size_b")) >= (100 + percent) * differing_bits("sketch_a", "sketch_b")
    near = percent * F.greatest("size_a", "size_b") <= 100 * F.least("size_a", "size_b")
    for side in "ab":
        columns = {"set_id": side, "n_shingles": f"size_{side}", "sketch": f"sketch_{side}"}
        pairs = pairs.join(sets.select(*(F.col(k).alias(v) for k, v in columns.items())), side)
    turn = F.row_number().over(Window.partitionBy("a").orderBy("b"))
    pairs = save_and_reread(pairs.where(near & few).select("a", "b", F.floor(turn / CHUNK).alias("chunk")), "pairs")
    wanted = pairs.union(pairs.select("a", F.col("a").alias("b"), "chunk").distinct()).withColumnRenamed("b", "set_id")
    a_first = Window.partitionBy("a", "chunk").orderBy(F.col("set_id") != F.col("a")).rowsBetween(Window.unboundedPreceding, 0)
    fetched = wanted.join(texts, "set_id").withColumn("text_a", F.first("text").over(a_first))
    pairs = fetched.where("set_id != a").withColumnsRenamed({"set_id": "b", "text": "text_b"})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_b", SLICE_BYTES):
                new = np.diff(part.column("a").to_numpy(), prepend=0) != 0  # neighbours mostly have the same `a`
                new[:1] = True
                of_a = list(shingle_sets(part.column("text_a").filter(pa.array(new)), length))
                sides = zip((np.cumsum(new) - 1).tolist(), shingle_sets(part.column("text_b"), length), strict=True)
                counts = [(in_common(of_a[k], b), len(of_a[k]) + len(b)) for k, b in sides]
                common, both = np.array(counts, np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("b"), pa.array(common), pa.array(both - common)], names=["a", "b", "common", "total"]
                )

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(count, "a long, b long, common long, total long")


def differing_bits(a: str, b: str):
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)


class Sketches:
    """Sets of one block, as arrays."""

    def __init__(self, sets: pa.StructArray):
        columns = ("set_id", "component", "leader", "distance", "size")
        self.ids, self.components, self.leaders, self.distances, self.sizes = (sets.field(x).to_numpy(zero_copy_only=False) for x in columns)
        self.sketches = sets.field("sketch").flatten().to_numpy().view(np.uint64).reshape(len(sets), -1)

    def near(self, k: int, other: Sketches, wanted: np.ndarray, percent: int) -> np.ndarray:
        """Those of the `wanted` sets of another block that set k can be linked with."""
        size = self.sizes[k] + other.sizes
        apart = np.abs(other.distances - self.distances[k]) > 1 - percent / 100 + 1e-9  # false if a distance is not known
        wanted = wanted & ~(apart & (other.leaders == self.leaders[k]))
        wanted &= percent * np.maximum(self.sizes[k], other.sizes) <= 100 * np.minimum(self.sizes[k], other.sizes)
        rest = np.flatnonzero(wanted)
        bits = np.bitwise_count(other.sketches[rest] ^ self.sketches[k]).sum(axis=1, dtype=np.int64)
        return rest[(100 + percent) * bits <= (100 - percent) * size[rest]]


class Block(Sketches):
    """The same with texts; shingles are made of a set's text when they are first asked for."""

    def __init__(self, sets: pa.StructArray, length: int):
        super().__init__(sets)
        self.texts, self.length, self.made = sets.field("text"), length, {}

    def shingles(self, k: int) -> np.ndarray:
        if k not in self.made:
            self.made[k] = next(shingle_sets(self.texts.slice(k, 1), self.length))
        return self.made[k]


def open_pairs(left: Sketches, right: Sketches, percent: int) -> list[tuple[int, int]]:
    """Pairs of sets from two blocks that can be linked and are in different components, as few as connect all such sets."""
    names, places = np.unique(np.concatenate([left.ids, right.ids]), return_inverse=True)
    label, (own, other), pairs = np.arange(len(names)), np.split(places, [len(left.ids)]), []
    for k in range(len(left.ids)):
        wanted = (label[other] != label[own[k]]) & (right.components != left.components[k])
        near = left.near(k, right, wanted, percent)
        joined, first = np.unique(label[other[near]], return_index=True)
        pairs += [(int(left.ids[k]), int(right.ids[j])) for j in near[first].tolist()]
        if len(joined):
            label[np.isin(label, joined)] = label[own[k]]
    return pairs


def joining_links(left: Block, right: Block, percent: int) -> list[tuple[int, int]]:
    """Linked pairs of sets from two blocks, as few as connect the components that links connect."""
    names, places = np.unique(np.concatenate([left.components, right.components]), return_inverse=True)
    label, (own, other), links = np.arange(len(names)), np.split(places, [len(left.ids)]), []
    for k in range(len(left.ids)):
        for j in left.near(k, right, label[other] != label[own[k]], percent).tolist():
            a, b = label[own[k]], label[other[j]]
            if a != b:
                common = in_common(left.shingles(k), right.shingles(j))
                if 100 * common >= percent * (int(left.sizes[k] + right.sizes[j]) - common):
                    links.append((int(left.ids[k]), int(right.ids[j])))
                    label[label == b] = a
    return links


def fine_sketches(texts: DataFrame, length: int) -> DataFrame:
    """(set_id, sketch) for `texts` (set_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found = [parity_sketch(shingles, FINE_SKETCH_WORDS) for shingles in shingle_sets(part.column("text"), length)]
                yield pa.RecordBatch.from_arrays([part.column("set_id"), pa.array(found, pa.list_(pa.int64()))], names=["set_id", "sketch"])

    return texts.select("set_id", "text").mapInArrow(run, "set_id long, sketch array<long>")


def compare_blocks(sets: DataFrame, group: str, entry: list[str], percent: int, pairs_of: Callable) -> DataFrame:
    """(a, b) for all pairs that `pairs_of` finds between blocks of one group, which hold the columns `entry` of `sets`."""
    blocks = (
        sets.groupBy(F.col(group).alias("group"), "block")
        .agg(
            F.collect_list(F.struct(*entry)).alias("sets"),
            F.min("size").alias("low"),
            F.max("size").alias("high"),
            F.min("component").alias("one"),
            F.max("component").alias("other"),
        )
    )
    blocks = save_and_reread(blocks, "blocks")
    left, right = blocks.alias("l"), blocks.alias("r")
    meeting = left.join(right, F.col("l.group") == F.col("r.group")).where(
        (F.col("l.block") <= F.col("r.block"))
        & (percent * F.col("r.low") <= 100 * F.col("l.high"))
        & ~((F.col("l.one") == F.col("r.other")) & (F.col("l.other") == F.col("r.one")))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = np.array(pairs_of(*(batch.column(side).slice(k, 1).flatten() for side in ("left", "right"))), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return meeting.select(F.col("l.sets").alias("left"), F.col("r.sets").alias("right")).mapInArrow(run, "a long, b long")


def links_between_components(lists: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Links (a, b) that connect sets from different components that share a list.

    `lists` has set_id, component, leader (of the list), distance (to the leader) and size.
    """
    contested = texts.join(lists.select("set_id").distinct(), "set_id")
    sketches = save_and_reread(fine_sketches(contested, length), "sketches")
    entry = ["set_id", "component", "leader", "distance", "size", "sketch"]

    def by_size(group: str) -> WindowSpec:
        return Window.partitionBy(group).orderBy("size", "set_id").rowsBetween(Window.unboundedPreceding, 0)

    led = lists.withColumn("block", F.floor(F.count("*").over(by_size("leader")) / SKETCH_BLOCK)).join(sketches, "set_id")
    families = connected(compare_blocks(led, "leader", entry, percent, lambda *sides: open_pairs(*map(Sketches, sides), percent)))

    nearest = F.min(F.struct(F.coalesce("distance", F.lit(float("nan"))).alias("distance"), "leader")).alias("near")
    sets = lists.groupBy("set_id").agg(nearest, *(F.first(x).alias(x) for x in ("component", "size"))).select("*", "near.*")
    sets = sets.join(families.select(F.col("node").alias("set_id"), F.col("component").alias("family")), "set_id")
    sets = sets.withColumn("block", F.floor(F.sum("size").over(by_size("family")) / BLOCK)).join(sketches, "set_id").join(texts, "set_id")
    return compare_blocks(
        sets, "family", [*entry, "text"], percent, lambda *sides: joining_links(*(Block(side, length) for side in sides), percent)
    )


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text).

    Words are taken in lower case (A to Z only). A document's set holds its
    distinct runs of `length` words, or all its words as one run if it has
    fewer. component_id is the smallest doc_id that links lead to. A text that
    is null or has no words is linked with nothing. Repeated rows are kept, and
    rows that share a doc_id each count as a document. A row without a doc_id
    takes no part and has no component_id. Other columns are ignored, and an
    empty table gives no rows. Sets are compared by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    measured = save_and_reread(measure(docs, length, percent), "shingle_sets")
    rows = save_and_reread(measured.select("doc_id", "n_shingles", "set_id"), "set_of_each_row")
    known = measured.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
    first = F.min(F.struct("doc_id", "text_key")).alias("doc")
    sets = save_and_reread(known.groupBy("set_id").agg(first, *(F.first(x).alias(x) for x in ("n_shingles", "sketch"))), "distinct_sets")

    portions = [save_and_reread(shared_lists(known, keys), "lists") for keys in KEYS]
    discard(measured)
    lists, in_list = reduce(DataFrame.unionByName, portions), Window.partitionBy("key")
    texts = save_and_reread(texts_of(sets.join(lists.select("set_id").distinct(), "set_id"), docs), "texts")

    to_leader = lists.where("set_id != leader").select(F.col("leader").alias("a"), F.col("set_id").alias("b")).distinct()
    compared = save_and_reread(compare(to_leader, sets, texts, length, percent), "compared")
    links = compared.where(F.expr(f"100 * common >= {percent} * total")).select("a", "b")
    nodes = connected(links)

    distance = compared.select(F.col("a").alias("leader"), F.col("b").alias("set_id"), (1 - F.col("common") / F.col("total")).alias("distance"))
    placed = (
        lists.join(nodes.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
        .withColumns({"one": F.min("component").over(in_list), "other": F.max("component").over(in_list)})
        .where("one != other")
        .select("set_id", "component", "leader")
        .distinct()
        .join(distance, ["leader", "set_id"], "left")
        .withColumn("distance", F.when(F.col("set_id") == F.col("leader"), 0.0).otherwise(F.col("distance")))
        .join(sets.select("set_id", F.col("n_shingles").alias("size")), "set_id")
        .select("set_id", "component", "leader", "distance", "size")
    )
    contested = save_and_reread(placed, "contested_sets")
    others = save_and_reread(links_between_components(contested, texts, length, percent), "more_links")
    if not others.isEmpty():
        nodes = connected(links.unionByName(others))
    discard(*portions, texts, compared, contested, others)

    grouped = sets.select("set_id", F.col("doc.doc_id").alias("doc_id")).join(nodes.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = grouped.join(smallest, "component").select("set_id", "component_id")
    labelled = rows.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"))


def one_of_each_group(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """`docs` without the documents that are linked to one with a smaller doc_id; rows without a doc_id stay."""
    groups = similar_documents(docs, length, percent)
    return docs.join(groups.where("component_id < doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
