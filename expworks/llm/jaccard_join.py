"""Near duplicates by a size-aware join of word-shingle sets.

Two documents link when the Jaccard similarity of their distinct SHINGLE-word shingles
reaches a threshold. Sets that similar share a known number of shingles, hence they also
share shingles among their first few in any common order; frequent shingles come last in
that order. Large sets post each of those first shingles, and the lists of equal shingles
are scanned. For small sets the first shingles are combined into pairs: linked sets share a
whole pair, and a list of equal pairs is far shorter. The size where pairs stop paying off
is chosen by comparing the number of pairs with the expected length of the lists.

A list of n sets is not compared pair by pair. Each set is first compared with the list's
smallest, and linked sets form components; only sets of different components are compared
further. A list with more sets than its sets have shingles is heavy: comparing its pairs would
cost more than reading its sets again. It gets a central set as leader, the one that
meets most sets, and all others are compared with that. Of two sets that are similar but not both linked
to the leader, one shares so little with it that the two must share a shingle outside the
leader (or one is smaller than the leader, by an amount that the shared count tells). So the
sets are listed anew under their shingles outside the leader, where copies with independent
changes do not meet. Thus a text copied thousands of times with small changes costs about two
comparisons per copy, yet every pair is compared, connected or ruled out, and the components
are exact.

Before texts are fetched for a comparison, a parity bitmap of PARITY_BITS bits per set rules
out most pairs: two sets differ in at least as many shingles as their bitmaps in bits. Larger
sets fill such a bitmap, so they have a second one with a bit or more per shingle, which is read
for the pairs that the first leaves.

Defined results: texts without words have an empty set and link with nothing. A text with
fewer words than a shingle is one shingle. Rows that repeat a doc_id are one document: its
links are those of all its texts. A null doc_id has its set's size but no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expworks.llm.components import connected_components
from expworks.llm.tables import written
from expworks.llm.word_hashes import mix, shingle_sets, slices
from expworks.sources.tables import load

SHINGLE, THRESHOLD = 5, Fraction(4, 5)
COUNTERS = 1 << 22  # counters for frequent shingles, shared by all shingles with equal leading bits
SAMPLED = 1 << 10  # one shingle in so many is counted exactly, to learn how long the lists are
PARITY_BITS = 1024
PAIRS_PER_COPY = 1000  # a text that is compared more often is sent to several tasks
SETS = "doc_id long, n_shingles long, set_id long, set_check long, parity array<long>, wide array<long>, frequent array<int>, often array<int>, sampled array<long>"


def document_sets(docs: DataFrame) -> DataFrame:
    """Size and identity of every document's set, and shingle statistics (rows without n_shingles)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), SHINGLE)
                every = np.concatenate([*sets, np.zeros(0, np.uint64)]).astype(np.uint64)
                counts += np.bincount(every >> np.uint64(42), minlength=COUNTERS)
                sampled = [s[s % np.uint64(SAMPLED) == 0].view(np.int64) for s in sets]
                ids = np.array([[mix(s).sum(dtype=np.uint64), (s * (s >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64)] for s in sets], np.uint64)
                yield _rows(part.column("doc_id"), [len(s) for s in sets], ids.view(np.int64), [parity(s) for s in sets], [wide_parity(s) for s in sets], (None, None), sampled)
        frequent = np.flatnonzero(counts > 6 + 4 * counts.mean())
        yield _rows(pa.nulls(1, pa.int64()), [None], np.zeros((1, 2), np.int64), None, None, ([frequent], [counts[frequent]]), None)

    def _rows(doc_id, sizes, ids, parities, wide, frequent, sampled):
        lists = [pa.array(x, pa.list_(t)) if x else pa.nulls(len(sizes), pa.list_(t))
                 for x, t in ((parities, pa.int64()), (wide, pa.int64()), *((f, pa.int32()) for f in frequent), (sampled, pa.int64()))]
        return pa.RecordBatch.from_arrays([doc_id, pa.array(sizes, pa.int64()), pa.array(ids[:, 0]), pa.array(ids[:, 1]), *lists],
                                          ["doc_id", "n_shingles", "set_id", "set_check", "parity", "wide", "frequent", "often", "sampled"])

    return written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, SETS), "shingle-sets")


def parity(shingles: np.ndarray, bits: int = PARITY_BITS) -> np.ndarray:
    """Whether an odd number of shingles falls on each of these bits, as 64-bit words."""
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def wide_parity(shingles: np.ndarray) -> np.ndarray | None:
    """The bitmap of a set with more than PARITY_BITS shingles: as many bits, rounded up to a power of two."""
    return parity(shingles, 1 << (len(shingles) - 1).bit_length()) if len(shingles) > PARITY_BITS else None


def differing_bits(a: Column, b: Column) -> Column:
    """In how many bits two wide bitmaps differ; null where a set has none.

    Half a bitmap laid over the other half is the bitmap of half the width, so sets on both
    sides of a power of two can be compared.
    """
    def folded(wide: Column, other: Column) -> Column:
        half = (F.size(wide) / 2).cast("int")
        halves = F.zip_with(F.slice(wide, 1, half), F.slice(wide, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(wide) > F.size(other), halves).otherwise(wide)

    return F.aggregate(F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, m: n + m)


def _may_be_similar(pairs: DataFrame, groups: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs(a, b) of sets whose bitmaps and sizes do not rule the threshold out."""
    a, b = (groups.select(F.col("set_id").alias(k), F.col("parity").alias(f"{k}_parity"), F.col("size").alias(f"{k}_size")) for k in "ab")
    differ = sum(F.bit_count(F.get("a_parity", F.lit(i)).bitwiseXOR(F.get("b_parity", F.lit(i)))) for i in range(PARITY_BITS // 64))
    top, bottom = threshold.numerator, threshold.denominator
    allowed = (F.col("a_size") + F.col("b_size")) * (bottom - top)
    close = written(pairs.join(a, "a").join(b, "b").filter(differ * (bottom + top) <= allowed).select("a", "b", allowed.alias("allowed")).distinct(), "near-pairs")
    a, b = (groups.select(F.col("set_id").alias(k), F.col("wide").alias(f"{k}_wide")) for k in "ab")
    beyond = differing_bits(F.col("a_wide"), F.col("b_wide")) * (bottom + top) > F.col("allowed")
    return close.join(a, "a").join(b, "b").filter(~F.coalesce(beyond, F.lit(False))).select("a", "b").distinct()


def least_shared(size: int, threshold: Fraction) -> int:
    """How many elements a set of this size shares with any set it links to."""
    return ceil(size * threshold)


def choose_boundary(list_length: float, threshold: Fraction) -> int:
    """The largest size whose pairs of first shingles are fewer than the list entries they save."""
    size = 1
    while True:
        spare = size + 1 - least_shared(size + 1, threshold)
        if comb(spare + 2, 2) > (spare + 1) * list_length:
            return size
        size += 1


def posted_list_length(described: DataFrame) -> float:
    """How many different sets a list holds on average, from the point of view of a set in it.

    Frequent shingles are left out: a set posts its rarest, so their lists are hardly ever used.
    """
    frequent = described.select(F.explode("frequent").alias("counter")).distinct()
    posted = described.select("set_id", F.explode("sampled").alias("shingle")).distinct().withColumn("at", F.shiftrightunsigned("shingle", 42))
    lists = posted.join(frequent, F.col("at") == F.col("counter"), "left_anti").groupBy("shingle").count()
    return lists.agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0] or 1.0


def keys_of_set(shingles: np.ndarray, frequent: np.ndarray, boundary: int, threshold: Fraction) -> np.ndarray:
    """The keys under which a set meets every set it may link to but does not equal."""
    size, shared = len(shingles), least_shared(len(shingles), threshold)
    if size < 2:
        return shingles[:0]
    take = size - shared + 2
    order = np.lexsort((shingles, frequent[(shingles >> np.uint64(42)).astype(np.int64)]))[:take]
    first = shingles[order]
    keys = [shingles[:0]]
    if size <= boundary:
        i, j = np.triu_indices(take, 1)
        keys.append(mix(np.minimum(first[i], first[j]) * np.uint64(3) + np.maximum(first[i], first[j])))
    if size > boundary * threshold:  # large, or small enough to link with a large one
        keys.append(first[:take - 1])
    return np.concatenate(keys)


def _posted_keys(docs: DataFrame, frequent: np.ndarray, boundary: int, threshold: Fraction) -> DataFrame:
    """(key, set_id, size) for the keys of all sets; a task posts equal sets once."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        posted: set[int] = set()
        for batch in batches:
            for part in slices(batch):
                keys, ids, sizes, counts = [np.zeros(0, np.uint64)], [], [], []
                for s in shingle_sets(part.column(0), SHINGLE):
                    set_id = int(mix(s).sum(dtype=np.uint64))
                    if set_id not in posted:
                        posted.add(set_id)
                        keys.append(keys_of_set(s, frequent, boundary, threshold))
                        ids.append(set_id)
                        sizes.append(len(s))
                        counts.append(len(keys[-1]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(ids, np.uint64), counts).view(np.int64)),
                    pa.array(np.repeat(np.array(sizes, np.int32), counts))], ["key", "set_id", "size"])

    return docs.select("text").mapInArrow(post, "key long, set_id long, size int")


def _compare_with_leader(threshold: Fraction):
    """Over rows sorted by (key, size, set_id): pairs of each set with its list's leader, and the
    lists of three and more sets once again for the second comparison (a null leader)."""

    top, bottom = threshold.numerator, threshold.denominator

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = leader = last = None
        led = 0
        for batch in batches:
            out = []
            for k, s, n in zip(*(c.to_pylist() for c in batch.columns)):
                if k != key or bottom * leader[1] < top * n:
                    follows = k == key and bottom * last[1] >= top * n
                    if follows:
                        out.append((k, s, n, last[0]))
                        if led < 2:
                            out += [(k, *leader, None)] * (led < 1) + [(k, *last, None)] * (led == 1)
                        out.append((k, s, n, None))
                    key, leader, led = k, (s, n), 2 if follows else 0
                elif s != last[0]:
                    out.append((k, s, n, leader[0]))
                    led += 1
                    if led == 2:
                        out += [(k, *leader, None), (k, *last, None)]
                    if led >= 2:
                        out.append((k, s, n, None))
                last = s, n
            if out:
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                                                 ["key", "set_id", "size", "leader"])

    return compare


def _with_texts(pairs: DataFrame, docs: DataFrame, groups: DataFrame) -> DataFrame:
    """pairs(a, b) of sets, each with a document that has the set and with its text."""
    involved = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    nodes = written(groups.join(involved, "set_id").select("set_id", "node"), "compared-sets")
    texts = written(docs.select(F.col("doc_id").alias("node"), "text").join(nodes, "node"), "set-texts")
    a, b = (texts.select(F.col("set_id").alias(k), F.col("node").alias(f"{k}_node"), F.col("text").alias(f"{k}_text")) for k in "ab")
    # Only ids are dealt anew. A set that meets many others is sent in several copies, so no task gets all its pairs.
    copies = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / PAIRS_PER_COPY).alias("copies"))
    b = b.join(copies, "b").select(*b.columns, F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"))
    dealt = pairs.join(copies, "b").select("a", "b", F.pmod(F.xxhash64("a"), "copies").alias("copy"))
    dealt = dealt.repartition(pairs.sparkSession.sparkContext.defaultParallelism * 2, "a", "b")
    return dealt.join(a, "a").join(b, ["b", "copy"]).select("a", "b", "a_node", "a_text", "b_node", "b_text")


def _is_link(shared: int, x: int, y: int, threshold: Fraction) -> bool:
    """Whether sets of x and y elements with so many in common reach the threshold."""
    return shared > 0 and threshold.denominator * shared >= threshold.numerator * (x + y - shared)


def _similar(pairs: DataFrame, docs: DataFrame, groups: DataFrame, threshold: Fraction) -> DataFrame:
    """(a, b): the documents of those pairs(a, b) of sets whose similarity reaches the threshold."""

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        answers = []
        for i in range(0, len(left), 64):
            for x, y in zip(shingle_sets(left[i:i + 64], SHINGLE), shingle_sets(right[i:i + 64], SHINGLE)):
                answers.append(_is_link(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), threshold))
        return pa.array(answers, pa.bool_())

    found = _with_texts(pairs, docs, groups).filter(linked("a_text", "b_text"))
    return written(found.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")), "similar-sets")


def keys_outside(shingles: np.ndarray, leader: np.ndarray, leader_id: int, threshold: Fraction) -> tuple[bool, np.ndarray, list[int]]:
    """Whether a set links to the leader, keys of its shingles outside the leader, and sizes.

    Two similar sets, not both linked to the leader, have a key in common, or the size of one
    is below the leader's and among the sizes of the other.
    """
    size, shared = len(shingles), len(np.intersect1d(shingles, leader, assume_unique=True))
    linked = _is_link(shared, size, len(leader), threshold)
    # Similar sets that share nothing outside the leader have at most this set's shared shingles in
    # common, which limits the other set's size: it is below the leader's if this set is not linked.
    largest = min(int(shared * (1 + threshold) / threshold) - size, len(leader) - 1)
    sizes = [] if linked else [*range(ceil(size * threshold), largest + 1)]
    outside = np.setdiff1d(shingles, leader, assume_unique=True)
    return linked, mix(outside ^ mix(np.array([leader_id], np.int64).view(np.uint64))), sizes


def _compare_with_center(led: DataFrame, docs: DataFrame, groups: DataFrame, threshold: Fraction) -> DataFrame:
    """For led(a, b), sets a and their leaders b: one row per set with the documents (a, b) if
    they link and the sizes that it may link to, and rows with the (key, set_id, size) of the new lists."""

    types = [pa.int64()] * 4 + [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int32())]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                texts = (shingle_sets(part.column(c), SHINGLE) for c in ("a_text", "b_text"))
                for set_id, leader_id, node, top, x, y in zip(*(part.column(c).to_pylist() for c in ("a", "b", "a_node", "b_node")), *texts):
                    linked, keys, sizes = keys_outside(x, y, leader_id, threshold)
                    n = len(keys)
                    columns = ([node if linked else None] + [None] * n, [top if linked else None] + [None] * n, [None, *keys.view(np.int64).tolist()],
                               [set_id] * (n + 1), [len(x)] * (n + 1), [leader_id] + [None] * n, [len(y)] + [None] * n, [sizes] + [None] * n)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                     ["a", "b", "key", "set_id", "size", "leader", "below", "sizes"])

    told = "a long, b long, key long, set_id long, size int, leader long, below int, sizes array<int>"
    return written(_with_texts(written(led, "led-pairs"), docs, groups).mapInArrow(compare, told), "led-sets")


def _pairs_by_size(told: DataFrame) -> DataFrame:
    """(a, b): sets smaller than their leader, with the sets of the same leader that name their size."""
    small = told.filter("size < below").select("leader", "size", F.col("set_id").alias("a"))
    other = told.select("leader", F.explode("sizes").alias("size"), F.col("set_id").alias("b"))
    return small.join(other, ["leader", "size"]).filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _mixed_lists(lists: DataFrame, components: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, set_id, size, component) of the lists whose sets are in different components."""
    told = lists.join(groups.select("set_id", "node"), "set_id").join(components, "node", "left")
    told = told.select("key", "set_id", "size", F.coalesce("component", "node").alias("component"))
    mixed = told.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("key")
    return written(told.join(mixed, "key"), "mixed-lists")


def _heavy_lists(mixed: DataFrame, lists: DataFrame) -> DataFrame:
    """(key, leader, n) of the lists with more sets than these have shingles on average.

    The leader is the set that meets most others there; of several, one with few keys of its own.
    """
    large = mixed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.avg("size").alias("mean")).filter("n > mean and n > 2").select("key", "n")
    heavy = written(mixed.join(large, "key").select("key", "set_id", "n"), "heavy-lists")
    met = heavy.groupBy("set_id").agg(F.sum("n").alias("met"))
    keys = lists.join(met, "set_id").groupBy("set_id", "met").agg((-F.count(F.lit(1))).alias("few"))
    central = F.max_by("set_id", F.struct("met", "few", "set_id")).alias("leader")
    return heavy.join(keys, "set_id").groupBy("key").agg(central, F.any_value("n").alias("n"))


def _pairs_across(mixed: DataFrame, threshold: Fraction) -> DataFrame:
    """(a, b): sets of one list in different components, of sizes that allow a link."""
    other = mixed.select(F.col("key").alias("k"), F.col("set_id").alias("b"), F.col("size").alias("m"), F.col("component").alias("other"))
    close = F.least("size", "m") * threshold.denominator >= F.greatest("size", "m") * threshold.numerator
    across = mixed.join(other, (F.col("key") == F.col("k")) & (F.col("set_id") < F.col("b")) & (F.col("component") != F.col("other")) & close)
    return across.select(F.col("set_id").alias("a"), "b").distinct()


def similar_components(docs: DataFrame, threshold: Fraction = THRESHOLD) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of docs(doc_id, text)."""
    described = document_sets(docs)
    sets = described.filter("n_shingles is not null").select("doc_id", "n_shingles", "set_id", "set_check")
    counts = described.select(F.explode(F.arrays_zip("frequent", "often")).alias("f")).groupBy("f.frequent").agg(F.sum("f.often")).collect()
    frequent = np.zeros(COUNTERS, np.uint8)
    for c, n in counts:
        frequent[c] = int(n).bit_length()
    boundary = choose_boundary(posted_list_length(described), threshold)

    groups = described.filter("n_shingles > 0 and doc_id is not null").groupBy("set_id", "set_check").agg(
        F.min("doc_id").alias("node"), F.any_value("n_shingles").alias("size"), F.any_value("parity").alias("parity"), F.any_value("wide").alias("wide"))
    groups = written(groups, "equal-sets")
    posted = _posted_keys(docs, frequent, boundary, threshold).repartition("key").sortWithinPartitions("key", "size", "set_id")
    met = written(posted.mapInArrow(_compare_with_leader(threshold), "key long, set_id long, size int, leader long"), "lists")
    pairs = met.filter("leader is not null").select(F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b")).distinct()
    lists = met.filter("leader is null").select("key", "set_id", "size").distinct()

    compared = written(pairs, "pairs")
    pairs = written(_may_be_similar(compared, groups, threshold), "close-pairs")
    same = sets.filter("n_shingles > 0").join(groups, ["set_id", "set_check"]).select(F.col("doc_id").alias("a"), F.col("node").alias("b")).filter("a != b").distinct()
    links = _similar(pairs, docs, groups, threshold)
    light, by_size, before = lists.limit(0), compared.limit(0), None
    while True:
        components = connected_components(links)
        mixed = _mixed_lists(lists, components, groups)
        heavy = written(_heavy_lists(mixed, lists), "leaders")
        entries = heavy.agg(F.sum("n")).first()[0] or 0
        if not entries or before and entries * 10 > before * 9:  # comparing with leaders no longer shortens the lists
            break
        led = mixed.join(heavy, "key").filter("set_id != leader").select(F.col("set_id").alias("a"), F.col("leader").alias("b")).distinct()
        told = _compare_with_center(led, docs, groups, threshold)
        by_size = by_size.unionByName(_pairs_by_size(told))
        light = light.unionByName(mixed.join(heavy, "key", "left_anti").select("key", "set_id", "size"))
        links = components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(told.filter("a is not null").select("a", "b"))
        lists, before = told.filter("key is not null").select("key", "set_id", "size"), entries
    if before:
        mixed = _mixed_lists(light.unionByName(lists).distinct(), components, groups)
    across = _pairs_across(mixed, threshold).unionByName(by_size).distinct()
    rest = written(_may_be_similar(across, groups, threshold).join(compared, ["a", "b"], "left_anti"), "close-pairs")
    links = links.unionByName(_similar(rest, docs, groups, threshold))
    components = connected_components(links.unionByName(same))
    found = sets.join(components, F.col("doc_id") == F.col("node"), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, threshold: Fraction = THRESHOLD) -> DataFrame:
    """The document with the smallest doc_id of each component, with all its columns."""
    dropped = similar_components(docs, threshold).filter("component_id != doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the component of near duplicates it belongs to."""
    return similar_components(load(spark, data_dir, "documents"))
