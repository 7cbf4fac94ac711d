"""Near duplicates: a similarity join on word n-grams that loses no link.

Two texts are linked when the Jaccard similarity of their sets of word n-grams
(shingles) reaches a bound.  The result gives each text its set's size and the
smallest key that links lead to.

**Signatures.**  Sets that similar differ in at most ``H`` shingles, a number that
follows from their sizes.  For each band of sizes the universe of shingles is cut
by hash into segments that tolerate 0 or 1 differences.  When their tolerances,
one added to each, come to more than ``H``, two linked sets agree in some segment.
A segment's signature is a hash of the set's shingles in it; one that tolerates a
difference also has a signature with each of them left out.  ``allocate`` picks the
cheapest mix: few large segments for tiny sets, many small ones otherwise.
Segments that are empty on both sides agree without saying anything, and so do those
that tolerate a difference when one side is empty and the other has one shingle.  A set
with too many that may be so is also cut by another hash.

**Groups of copies.**  Sets that share a signature are not paired with each other.
All are compared with one of them, the pivot: the one that shares most signatures
with others, as an original does with its edited copies.  Suppose two sets are
linked and one of them is not linked to the pivot.  Then both differ from the pivot
in some same shingle, or they would be no more alike than that set and the pivot.

* If it is one that the pivot lacks, they meet in the next, much smaller groups, of
  sets that share a pivot and such a shingle.  Small groups are compared pair by pair.
  Where many copies share an edit, the unlinked ones are compared with all in blocks.
* If it can only be one that both lack, the other set is smaller than the pivot by at
  least what the first is beyond the bound.  Few sets are, and these pairs are compared.

So work grows with the edits, and with the square only of those that many copies share.

**Chance matches.**  Most sets that share a signature only do so by chance, and the more texts
there are, the more sets meet like this.  A sketch, the parity of the number of shingles in each
of some bins, differs in at most as many bins as the sets differ in shingles.  Where it differs in
more than linked sets may, from the pivot and from every other set that has this pivot, the set is
left out.  So only sets that may have a link are read again and compared in full.

**Disk.**  Signatures take more room than the texts, so those of every other band of sizes are
matched first and the rest after them.  The pairs to compare are dealt into parts by their pivot, and
each part's sets are gone before the next part starts.  A pivot's groups never span two parts.

Equal sets are one node throughout.  A text shorter than a shingle is one shingle.
A text without words, or null, has no shingles and no links, and its component is
its own key.  Rows with a null key get a null component.  Rows may repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from xxhash import xxh64_intdigest

from postpulse.llm.words import stored, stored_alone
from postpulse.operators.graph import connected_components

#: Hashes by which the universe is cut, in turn, for sets with too many empty segments.
CUTS = 4
ROWS = 512
#: Bits of the map that tells which texts are compared.
SLOTS = 1 << 22
#: Sets up to which a group is compared pair by pair, and those of a larger one that are compared at a time.
SMALL_GROUP, BLOCK = 16, 512
#: Turns in which signatures are matched, most parts in which sets are compared, and pairs that are worth a part.
TURNS, PARTS, PART_PAIRS = 2, 4, 40_000
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _A
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Hashes of the distinct n-grams of ``words`` words, A-Z in lower case, in order."""
    hashes = np.array([xxh64_intdigest(word) for word in (text or "").encode().lower().split()], np.uint64)
    n = min(words, len(hashes))
    if not n:
        return hashes
    count = len(hashes) - n + 1
    joined = np.full(count, n, np.uint64)
    for i in range(n):
        joined = joined * _A + hashes[i : i + count]
    return np.unique(_mix(joined))


def node_of(found: np.ndarray) -> int:
    """One number for a set of shingles."""
    return int(np.sum(_mix(found + _A), dtype=np.uint64).astype(np.int64))


def sketch_of(found: np.ndarray) -> np.ndarray:
    """Parities of the shingles in each of a power of two of bins, at least one bin for each shingle."""
    bins = 1 << max(6, (len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


@cache
def band_starts(percent: int) -> np.ndarray:
    """Smallest sizes of the bands: linked sets are in the same band or in neighbouring ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


@cache
def allocate(band: int, percent: int) -> tuple[int, int, int]:
    """Segments, how many of them tolerate a difference, and the tolerance that may fall on empty ones.

    For pairs whose smaller set is in ``band``.  A signature costs 1; so does a chance
    match, taken to be four times rarer with each shingle in the segment.
    """
    least, most = band_starts(percent)[band], int(band_starts(percent)[band + 1]) - 1
    differences = (100 - percent) * (most + most * 100 // percent) // (100 + percent)
    if not differences:
        return 0, 0, 0
    spare = differences // 16
    needed = differences + 1 + spare

    def cost(tolerant: int) -> float:
        segments = needed - tolerant
        return segments * (1 + 1000 * 4.0 ** -(least / segments)) + least * tolerant / segments

    tolerant = min(range(needed // 2 + 1), key=cost) if needed < 64 else 0
    return needed - tolerant, tolerant, spare


def signatures(found: np.ndarray, percent: int, turn: int) -> np.ndarray:
    """The signatures of a set, as the smaller one of a pair and as the larger one, for the bands of one turn."""
    own = int(np.searchsorted(band_starts(percent), len(found), side="right")) - 1
    result = []
    for band in range(max(0, own - 1), own + 1):
        segments, tolerant, spare = allocate(band, percent)
        if not segments or band % TURNS != turn:
            continue
        for cut in range(CUTS):
            name = np.uint64((band * CUTS + cut) << 40)
            values = _mix(found + name + np.uint64(1))
            segment = ((values >> np.uint64(32)) % np.uint64(segments)).astype(np.int64)
            total = np.zeros(segments, np.uint64)
            np.add.at(total, segment, values)
            held = np.bincount(segment, minlength=segments)
            filled = held > 0
            names = name + np.arange(segments, dtype=np.uint64)
            # The other set may be empty where this one has a single shingle and a difference is tolerated.
            enough = (~filled[tolerant:]).sum() + 2 * (held[:tolerant] < 2).sum() <= spare
            emitted = filled if enough or cut < CUTS - 1 else np.ones(segments, bool)
            result.append(_mix(_mix(names) + total)[emitted])
            if tolerant:
                inside = segment < tolerant
                result.append(_mix(_mix(names[segment[inside]]) + total[segment[inside]] - values[inside]))
            if enough:
                break
    return np.concatenate(result) if result else np.empty(0, np.uint64)


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def text_nodes(texts: DataFrame, words: int) -> DataFrame:
    """``(key, node, size, sketch)`` of each row of ``(key, text)``; node and sketch are null without shingles."""

    @F.arrow_udf("node long, size long, sketch array<long>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch.slice(start, ROWS) for batch in batches for start in range(0, len(batch), ROWS)):
            found = [shingles(text.as_py(), words) for text in texts]
            nodes = pa.array([node_of(x) if len(x) else None for x in found], pa.int64())
            sketches = pa.array([sketch_of(x) if len(x) else None for x in found], pa.list_(pa.int64()))
            yield pa.StructArray.from_arrays([nodes, pa.array(map(len, found), pa.int64()), sketches], ["node", "size", "sketch"])

    return texts.select("key", describe("text").alias("found")).select("key", "found.*")


def text_signatures(texts: DataFrame, words: int, percent: int, turn: int) -> DataFrame:
    """``(group, node)``: a row for each signature of a turn, of each distinct set that a task meets."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in _few(batches):
            nodes, keys = [], [np.empty(0, np.uint64)]
            for text in batch["text"]:
                found = shingles(text.as_py(), words)
                node = node_of(found)
                if len(found) and node not in met:
                    met.add(node)
                    nodes.append(node)
                    keys.append(signatures(found, percent, turn))
            each = [len(x) for x in keys[1:]]
            columns = np.concatenate(keys).view(np.int64), np.repeat(np.array(nodes, np.int64), each)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["group", "node"])

    return texts.select("text").mapInArrow(sign, "group long, node long")


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def text_sets(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``(node, place, size, shingles)`` for each row of ``wanted``, ``(key, node, place, copies)`` with distinct nodes.

    ``copies`` counts the rows that have both this key and this set.

    A bitmap of fixed size passes the texts whose key may be wanted, so that others are not
    shuffled.  When it is full, all texts pass, and the join that follows still decides.
    """
    slot = _slot(F.col("key")) + 1
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    open_ = np.zeros(SLOTS, bool)
    for row in bitmaps.collect():
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little").astype(bool)
        open_[(row.part - 1) * len(bits) : row.part * len(bits)] = bits

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(open_[batch["slot"].to_numpy()]))
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                found = [shingles(text.as_py(), words) for text in rows["text"]]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                values = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
                columns = rows["key"], pa.array(map(node_of, found), pa.int64()), pa.ListArray.from_arrays(ends, values)
                yield pa.RecordBatch.from_arrays(list(columns), ["key", "node", "shingles"])

    schema = StructType([texts.schema["key"], StructField("node", LongType()), StructField("shingles", ArrayType(LongType()))])
    keyed = texts.where("key IS NOT NULL").select("key", "text", _slot(F.col("key")).alias("slot"))
    found = keyed.mapInArrow(describe, schema).join(wanted, ["key", "node"])
    if not wanted.where("copies > 1").isEmpty():
        found = found.dropDuplicates(["node"])
    return found.select("node", "place", F.size("shingles").cast("long").alias("size"), "shingles")


def _by_pivot(groups: DataFrame, by: list[str]) -> DataFrame:
    """``(pivot, pivot_place, node, alone)``: the members of each group with its first node by ``place``.

    Two sets are ``alone`` when no group that gives this pair has a third row.
    """
    group = Window.partitionBy(*by)
    first = F.min(F.struct("place", "node")).over(group)
    others = groups.withColumn("first", first).withColumn("alone", F.count("node").over(group) == 2).where("node <> first.node")
    pairs = others.groupBy(F.col("first.node").alias("pivot"), F.col("first.place").alias("pivot_place"), "node")
    return pairs.agg(F.min("alone").alias("alone"))


def _halved(sketch: Column) -> Column:
    """The sketch of the same set with half as many bins."""
    half = F.floor(F.size(sketch) / 2).cast("int")
    return F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))


def _unlinked(size: str, sketch: str, other_size: str, other_sketch: str, percent: int) -> Column:
    """Whether the sketches of two sets tell that they are not linked."""
    a, b = F.col(sketch), F.col(other_sketch)
    # Linked sets have sketches of the same length, or one has twice that of the other.
    a, b = F.when(F.size(a) > F.size(b), _halved(a)).otherwise(a), F.when(F.size(b) > F.size(a), _halved(b)).otherwise(b)
    bins = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    return F.coalesce(bins * (100 + percent) > (100 - percent) * (F.col(size) + F.col(other_size)), F.lit(False))


def _may_count(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose sketches tell that they lead to no link.

    A set leads to one if it may be linked to its pivot or, unless the two are alone, to another set
    that has this pivot.  The others are compared for pivots of up to ``BLOCK`` sets; those of larger ones stay.
    """
    sketches = rows.where("node IS NOT NULL").select("node", "size", "sketch").dropDuplicates(["node"])
    pivots = sketches.select(F.col("node").alias("pivot"), F.col("size").alias("pivot_size"), F.col("sketch").alias("pivot_sketch"))
    # Known before sets are dealt by pivot below, so that the many sets of a large one do not end up in one task.
    counts = pairs.where("NOT alone").groupBy("pivot").agg(F.count("node").alias("members"))
    pivots = pivots.join(counts, "pivot", "left")
    far = _unlinked("size", "sketch", "pivot_size", "pivot_sketch", percent)
    met = pairs.join(sketches, "node").join(pivots, "pivot").withColumn("far", far).where("NOT (alone AND far)")
    met = stored(met.drop("pivot_size", "pivot_sketch"), "sketched")
    members = met.where(~F.col("alone") & F.col("members").between(2, BLOCK))
    others = members.select(*(F.col(name).alias(f"other_{name}") for name in ("pivot", "node", "size", "sketch")))
    linked = ~_unlinked("size", "sketch", "other_size", "other_sketch", percent)
    meets = (F.col("pivot") == F.col("other_pivot")) & (F.col("node") != F.col("other_node")) & linked
    chance = members.where("far").join(others, meets, "left_anti").select("pivot", "node")
    return met.select(*pairs.columns).drop("alone").join(chance, ["pivot", "node"], "left_anti")


def _block_links(percent: int):
    """Links between some unlinked sets and a block of others, as few as connect what is linked."""

    def link(probes: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        links = []
        if len(probes) and len(block):
            sets = [*probes["shingles"], *block["shingles"]]
            sizes = np.array(list(map(len, sets)))
            found, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            shared = seen > 1
            rows = np.repeat(np.arange(len(sets)), sizes)[shared[column]]
            held = np.zeros((len(sets), int(shared.sum())), np.float32)
            held[rows, (np.cumsum(shared) - 1)[column[shared[column]]]] = 1
            n = len(probes)
            both = held[:n] @ held[n:].T
            linked = 100 * both >= percent * (sizes[:n, None] + sizes[None, n:] - both)
            names = np.concatenate([probes["node"], block["node"]])
            parent = list(range(len(sets)))

            def root(i: int) -> int:
                while parent[i] != i:
                    parent[i] = i = parent[parent[i]]
                return i

            for i, j in np.argwhere(linked):
                u, v = root(int(i)), root(n + int(j))
                if u != v:
                    parent[u] = v
                    links.append((names[i], names[n + j]))
        return pd.DataFrame(links, columns=["u", "v"], dtype="int64")

    return lambda _, probes, block: link(probes, block)


def _large_groups(found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(u, v)``: links of the unlinked members of large groups, from rows of ``(former, node, unlinked)``.

    The members of a pivot's large groups are compared in blocks, and no pairs leave a block but links.
    """
    members = stored(found.groupBy("former", "node").agg(F.max("unlinked").alias("unlinked")), "members")
    blocks = members.groupBy("former").agg(F.ceil(F.count("node") / BLOCK).alias("blocks"))
    placed = members.join(blocks, "former").join(sets.select("node", "shingles"), "node")
    placed = placed.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    placed = stored(placed, "placed")
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    probes = placed.where("unlinked").select("former", "node", "shingles", F.col("own").alias("probes"), others.alias("block"))
    block = stored(placed.select("former", "node", "shingles", F.col("own").alias("block"), others.alias("probes")), "blocks")
    by = ["former", "probes", "block"]
    return probes.groupBy(*by).cogroup(block.groupBy(*by)).applyInPandas(_block_links(percent), "u long, v long")


def _agreeing(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What to compare next among sets that agree in a shingle that their pivot lacks.

    ``members`` has a row for each set, its ``former`` pivot and such a ``shingle``.  Returns
    the pairs ``(pivot, node)`` within small groups, and the members of large ones.
    """
    group = Window.partitionBy("former", "shingle")
    # Sets that were both compared with a better pivot meet in that pivot's groups.
    apart = (F.min("best").over(group) < F.max("best").over(group)) | (F.col("best") == F.col("former"))
    open_ = F.max("unlinked").over(group) & (F.min("node").over(group) < F.max("node").over(group))
    found = members.withColumn("open", open_ & apart).withColumn("members", F.count("node").over(group))
    found = stored(found.where("open").drop("open"), "agreeing")
    few = found.where(F.col("members") <= SMALL_GROUP)
    others = few.select("former", "shingle", F.col("node").alias("other"), F.col("best").alias("other_best"))
    pairs = few.where("unlinked").join(others, ["former", "shingle"]).where("node <> other AND (best <> other_best OR best = former)")
    pairs = pairs.select(F.least("node", "other").alias("pivot"), F.greatest("node", "other").alias("node")).distinct()
    return pairs, found.where(F.col("members") > SMALL_GROUP)


def shared_signatures(turns: Iterable[DataFrame], rows: DataFrame) -> DataFrame:
    """``(group, node, place)`` of the signatures that several sets have; sets that share most come first.

    ``turns`` have ``(group, node)`` and no group in common; ``rows`` has ``(node, size)``.
    """
    more = F.min("node").over(Window.partitionBy("group")) < F.max("node").over(Window.partitionBy("group"))
    found = [stored(signed.withColumn("more", more).where("more").select("group", "node"), "groups") for signed in turns]
    several = reduce(DataFrame.union, found)
    shared = several.groupBy("node").agg(F.count("group").alias("shared"))
    sizes = rows.where("node IS NOT NULL").groupBy("node").agg(F.max("size").alias("size"))
    shared = shared.join(sizes, "node").select("node", (-F.col("shared") * 1000 / F.col("size")).cast("long").alias("place"))
    return several.select("group", "node").join(shared, "node")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with what each set adds to its pivot and lacks of it, and whether the two are unlinked."""
    # Few sets are pivots.  Both joins read the same columns by node, so that Spark shuffles the sets once.
    sets = sets.select("node", "size", "shingles")
    pivots = sets.join(pairs.select(F.col("pivot").alias("node")).distinct(), "node", "left_semi")
    pivots = pivots.select(*(F.col(name).alias(f"pivot_{name}" if name != "node" else "pivot") for name in ("node", "size", "shingles")))
    added, lacking = F.array_except("shingles", "pivot_shingles"), F.array_except("pivot_shingles", "shingles")
    both = F.col("size") - F.size("added")
    found = pairs.join(sets, "node").join(pivots, "pivot").withColumns({"added": added, "lacking": lacking})
    unlinked = 100 * both < percent * (F.col("size") + F.col("pivot_size") - both)
    return found.withColumn("unlinked", unlinked).drop("shingles", "pivot_shingles")


def _links(compared: DataFrame) -> DataFrame:
    return compared.where("NOT unlinked").select(F.col("pivot").alias("u"), F.col("node").alias("v"))


def similar_sets(first: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(u, v)``: links that connect all linked sets, from ``(pivot, node, best)`` of the first groups.

    ``best`` is the first by place of all pivots that a set is compared with.
    ``sets`` has ``(node, place, size, shingles)``.
    """
    # Linked sets share most of their shingles.  Beyond what one has in common with the pivot, so many
    # are among the added ones that two linked sets agree in one of the first few, in order of hash.
    few = F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1
    # Sets that agree only in what they lack have few shingles of their own.
    lean = F.size("added") <= few
    # Only what is compared again is kept, as most sets that just share a signature differ in almost everything.
    members = _compared(first, sets, percent).select(
        "pivot", "pivot_size", "node", "size", "best", "unlinked",
        F.slice("added", F.lit(1), few).alias("first_added"),
        F.when(lean, F.size("added") + F.size("lacking")).alias("differences"),
        F.when(lean, F.col("lacking")).alias("lacking"),
    )
    members = stored(members, "compared")
    groups = members.select(F.col("pivot").alias("former"), "best", "node", "unlinked", F.explode("first_added").alias("shingle"))
    pairs, large = _agreeing(groups)
    lean = members.select("pivot", "node", "size", "pivot_size", "unlinked", "differences", F.explode("lacking").alias("shingle"))
    far = lean.where("unlinked").select("pivot", "shingle", "node", F.col("size").alias("far_size"), "differences")
    small = lean.where("size < pivot_size").select("pivot", "shingle", F.col("node").alias("other"), "size", "pivot_size")
    bound = (100 - percent) * (F.col("far_size") + F.col("size")) / (100 + percent)
    lacking_alike = far.join(small, ["pivot", "shingle"]).where(
        (F.col("node") != F.col("other")) & (F.col("differences") - bound <= F.col("pivot_size") - F.col("size"))
    )
    pairs = stored(pairs.union(lacking_alike.select(F.col("other").alias("pivot"), "node")).distinct(), "more-pairs")
    return _links(members).union(_links(_compared(pairs, sets, percent))).union(_large_groups(large, sets, percent))


def _components(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``(key, size, component_id)`` of each row of ``(key, text)``."""
    rows = stored(text_nodes(texts, words), "nodes")
    keyed = texts.where("key IS NOT NULL")
    groups = stored(shared_signatures((text_signatures(keyed, words, percent, turn) for turn in range(TURNS)), rows), "shared")
    first = _may_count(stored(_by_pivot(groups, ["group"]), "met"), rows, percent)
    best = F.min(F.struct("pivot_place", "pivot")).over(Window.partitionBy("node"))["pivot"]
    first = stored(first.select("pivot", "node", best.alias("best")), "pairs")
    # One text for each set that is compared.
    copies = rows.where("key IS NOT NULL").groupBy("node", "key").agg(F.count(F.lit(1)).alias("copies"))
    places = groups.select("node", "place").distinct()
    chosen = copies.groupBy("node").agg(F.min(F.struct("key", "copies")).alias("row")).join(places, "node")
    chosen = stored(chosen.select("row.key", "node", "place", "row.copies"), "chosen")
    parts = min(PARTS, 1 + first.count() // PART_PAIRS)

    def links_of(part: int) -> DataFrame:
        pairs = first.where(F.pmod(F.xxhash64("pivot"), F.lit(parts)) == part)
        met = pairs.select("node").union(pairs.select("pivot")).distinct()
        wanted = stored(chosen.join(met, "node", "left_semi").select(*chosen.columns), "wanted")
        return similar_sets(pairs, stored(text_sets(texts, wanted, words), "sets"), percent)

    found = [stored_alone(texts.sparkSession, partial(links_of, part), "links") for part in range(parts)]
    links = reduce(DataFrame.union, found)
    labels = connected_components(links.select(F.col("u").alias("node")).union(links.select("v")), links)
    placed = rows.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("key").alias("component_id"))
    return placed.join(smallest, "component", "left").select("key", "size", "component_id")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id)`` of each row of ``docs``.

    Rows are linked when ``100 * common shingles >= percent * all shingles`` of the two.
    """
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    found = stored_alone(docs.sparkSession, partial(_components, texts, words, percent), "components")
    return found.select(
        F.col("key").alias(key),
        F.col("size").alias("n_shingles"),
        F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key")).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of each group the rows with the smallest key stay.

    Rows that repeat this key all stay.  So do rows with a null key and rows without
    words, which are in no group.
    """
    groups = near_duplicates(docs, key, text, words, percent)
    copies = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_copy")).distinct()
    return docs.join(copies, docs[key] == copies["_copy"], "left_anti")
