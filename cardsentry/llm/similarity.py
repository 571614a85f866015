"""N-gram Jaccard join: link texts that share most of their word shingles, exactly.

Two sets with a similarity of 0.8 share at least one of the first fifth of their shingles,
whatever order the shingles are put in, and several of a few more.  Texts that share fewer
with all others have no link and go first.  Of what the rest share, the most widely shared
shingles can be left out as long as one must remain; that keeps texts apart that merely quote
the same passage.  What still shares a leading shingle forms a candidate cluster; no link
leaves a cluster.

Within a cluster a token-group matrix does the work.  Similar texts are gathered into
groups, and the matrix knows which groups' token unions hold a shingle.  Counting a text's
shingles per group bounds its overlap with every member at once, so only groups whose bound
reaches the threshold are opened, and thousands of near copies cost one look at their group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.workers import ship_with_functions
from cardsentry.operators.components import components, drawn_together
from cardsentry.plans.workspace import stored

ship_with_functions(__name__)

SHINGLE_WORDS = 5
# Similarity is compared in whole numbers: 100 * intersection >= 80 * union.
PERCENT = 80
# Text hashed at once in a task, in bytes, and shingles of a cluster compared in one task.
SLICE_BYTES = 500_000
BLOCK_SHINGLES = 2_000_000
# Leading shingles beyond the first fifth, in percent of all; linked texts share most of as many.
MORE_LEADING = 10
# Times that candidates are tied to their smallest neighbours before labels spread; without effect on results.
DRAWN_TOGETHER = 3
# Shingles put last because they are common; a bound on the broadcast, without effect on results.
COMMON_SHINGLES = 1_000_000
COMMON_TIMES = 20

_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))
_WORD = np.uint64(0xDA942042E4DD58B5)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(max(0, n - 1), base)]).cumprod(dtype="uint64")[:n]


def shingle_sets(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of UTF-8 texts that lie one after another: (text number, hash), sorted.

    A word is what stands between spaces, tabs, line ends and the like, with A-Z in lower
    case.  Fewer than five words make one shingle, none make none.
    """
    n = len(data)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype("uint64")
    first = np.zeros(n, bool)
    first[:1] = True
    first[ends[:-1][ends[:-1] < n]] = True
    starts = np.flatnonzero(~space & (first | np.concatenate([[True], space[:-1]])))
    text = np.searchsorted(ends, starts, "right")
    stops = np.flatnonzero(~space & np.concatenate([first[1:] | space[1:], [True]])) + 1
    sums = np.concatenate([[np.uint64(0)], (_mix(lower + np.uint64(1)) * _powers(_BASE, n)).cumsum(dtype="uint64")])
    words = _mix((sums[stops] - sums[starts]) * _powers(_INVERSE, n + 1)[starts] + (stops - starts).astype("uint64"))
    # A text's words, and the place of each in it.
    counts = np.bincount(text, minlength=len(ends))
    place = np.arange(len(words)) - np.repeat(counts.cumsum() - counts, counts)
    size = np.minimum(counts, SHINGLE_WORDS)[text]
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, "uint64")])
    total = np.zeros(len(words), "uint64")
    for i in range(SHINGLE_WORDS):
        total = total * _WORD + np.where(i < size, padded[i : i + len(words)], np.uint64(0))
    whole = place + size <= counts[text]
    shingles, text = _mix(total[whole] + size[whole].astype("uint64")), text[whole]
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])])[: len(text)]
    return text[new], shingles[new]


def _sliced(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, next row, text number, shingle) of slices of a string column."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], "int64")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "uint8")
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        own = data[offsets[at] : offsets[stop]]
        yield at, stop, *shingle_sets(own, offsets[at + 1 : stop + 1] - offsets[at])
        at = stop


def _common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most widely shared shingles, sorted, and how common each is (in powers of two).

    Tasks report what they meet repeatedly.  The result only orders shingles.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = [shingles for *_, shingles in _sliced(batch.column(0))]
            shingles, times = np.unique(np.concatenate(met), return_counts=True) if met else (np.empty(0, "uint64"), np.empty(0, int))
            often = times > 1
            yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view("int64")), pa.array(times[often])], ["shingle", "n"])

    met = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = met.where(F.col("n") >= COMMON_TIMES).orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow()
    shingles, times = top["shingle"].to_numpy().view("uint64"), top["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], np.log2(np.maximum(times[order], 1)).astype("uint8")


def _profiles(docs: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per row: doc_id, n_shingles, two hashes of the whole set, and its leading shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, level = shared.value
        for batch in batches:
            for at, stop, text, shingles in _sliced(batch.column(1)):
                n = np.bincount(text, minlength=stop - at)
                bounds = np.concatenate([[0], n.cumsum()])
                rank = np.zeros(len(shingles), "uint8")
                if len(known) and len(shingles):
                    found = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    rank = np.where(known[found] == shingles, level[found], 0)
                ordered = shingles[np.lexsort((shingles, rank, text))]
                lead = np.where(n > 0, np.minimum(n, n - (n * PERCENT + 99) // 100 + 1 + n * MORE_LEADING // 100), 0)
                place = np.arange(len(shingles)) - np.repeat(bounds[:-1], n)
                leading = ordered[place < np.repeat(lead, n)]
                marks = [np.concatenate([[np.uint64(0)], _mix(shingles + np.uint64(salt)).cumsum(dtype="uint64")]) for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[at:stop],
                        pa.array(n),
                        *[pa.array((m[bounds[1:]] - m[bounds[:-1]]).view("int64")) for m in marks],
                        pa.ListArray.from_arrays(np.concatenate([[0], lead.cumsum()]).astype("int32"), leading.view("int64")),
                    ],
                    ["doc_id", "n_shingles", "mark1", "mark2", "leading"],
                )

    schema = "doc_id long, n_shingles long, mark1 long, mark2 long, leading array<long>"
    return docs.select("doc_id", "text").mapInArrow(profile, schema)


def _tied(profiles: DataFrame) -> DataFrame:
    """What rows of one batch have in common, so that a shingle of very many texts is shuffled once per batch.

    Three kinds of row: with a shingle, the smallest owner ``a`` and whether it is the only
    one here; with ``b``, an owner and the smallest owner it shares a shingle with; with
    neither, an owner and how many (``n``) of its shingles others here have too.
    """

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            owner = np.repeat(ids, np.diff(lists.offsets.to_numpy()))
            shingles = lists.flatten().to_numpy()
            order = np.lexsort((owner, shingles))
            owner, shingles = owner[order], shingles[order]
            new = np.concatenate([[True], shingles[1:] != shingles[:-1]])[: len(shingles)]
            group = new.cumsum() - 1
            times = np.bincount(group, minlength=new.sum()) if len(group) else np.empty(0, int)
            leader = owner[new]
            pairs = np.unique(np.stack([owner, leader[group]])[:, owner != leader[group]], axis=1)
            shared, n = np.unique(owner[times[group] > 1], return_counts=True)
            kinds = [len(leader), pairs.shape[1], len(shared)]
            columns = {
                "a": [leader, pairs[0], shared],
                "b": [None, pairs[1], None],
                "shingle": [shingles[new], None, None],
                "n": [(times == 1).astype("int64"), None, n],
            }
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([pa.nulls(k, pa.int64()) if x is None else pa.array(x, pa.int64()) for x, k in zip(c, kinds, strict=True)])
                    for c in columns.values()
                ],
                list(columns),
            )

    return profiles.select("doc_id", "leading").mapInArrow(tie, "a long, b long, shingle long, n long")


def _least_shared() -> Column:
    """How many leading shingles a text has in common with any text it is linked with."""
    return F.greatest(F.lit(1), F.floor(F.col("n_shingles") * MORE_LEADING * PERCENT / 10_000)).cast("int")


def _entangled(profiles: DataFrame) -> DataFrame:
    """The rows that share enough of their leading shingles with others to have a link at all.

    Linked texts have at least a twelfth of their shingles in common among the leading ones,
    which a quoted passage seldom makes up.
    """
    tied = _tied(profiles).where("b IS NULL")
    # One scan serves both kinds of row: those without a shingle get a key of their own.
    keyed = tied.select("a", "n", F.col("shingle").isNull().alias("here"), F.coalesce("shingle", F.xxhash64("a")).alias("shingle"))
    counted = keyed.withColumn("others", F.count("*").over(Window.partitionBy("here", "shingle")))
    shared = counted.where("here OR others > 1").groupBy("a").agg(F.sum("n").alias("shared"))
    return profiles.join(shared, F.col("doc_id") == F.col("a")).where(F.col("shared") >= _least_shared()).select(*profiles.columns)


def _telling(sets: DataFrame) -> DataFrame:
    """doc_id and the leading shingles that tell its candidates: shared ones without the most shared.

    Linked sets share at least so many leading shingles that, with one fewer left out of each
    in an order common to all, they still share one.
    """
    owned = sets.select("doc_id", "n_shingles", F.explode("leading").alias("shingle"))
    shared = owned.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = F.sort_array(F.collect_list(F.struct("n", "shingle")))
    found = owned.join(shared, "shingle").groupBy("doc_id", "n_shingles").agg(ordered.alias("ordered"))
    kept = F.slice("ordered", F.lit(1), F.greatest(F.lit(0), F.size("ordered") - _least_shared() + 1))
    return found.select("doc_id", kept["shingle"].alias("leading"))


def candidate_clusters(sets: DataFrame) -> DataFrame:
    """(doc_id, cluster) of different sets that may have a link, given as doc_id, n_shingles and leading.

    Every link lies inside a cluster.  Sets without any candidate are left out.
    """
    tied = stored(_tied(_telling(sets)), "leading-shingles")
    least = F.min("a").over(Window.partitionBy("shingle"))
    across = tied.where("shingle IS NOT NULL").select("a", least.alias("b")).where("a != b")
    edges = across.unionByName(tied.where("b IS NOT NULL").select("a", "b")).distinct()
    for _ in range(DRAWN_TOGETHER):
        edges = drawn_together(edges)
    return components(edges).withColumnsRenamed({"node": "doc_id", "root": "cluster"})


def linked_groups(ids: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """(id, id) links that connect what similar sets connect, found with a token-group matrix."""
    if not sets:
        return []
    # Shingles become small numbers, so that the matrix is one list instead of a large dict.
    known = np.concatenate(sets)
    known.sort()
    known = known[np.concatenate([[True], known[1:] != known[:-1]])[: len(known)]]
    sets = [np.searchsorted(known, s).astype("int32") for s in sets]
    matrix: list[tuple[int, ...]] = [()] * len(known)  # by shingle: groups whose union holds it
    groups: list[list[np.ndarray]] = []  # sets of the members; each is linked with another one
    smallest, leader, links = [], [], []
    for i in sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i])):
        tokens = sets[i].tolist()
        own, size = set(tokens), len(tokens)
        bound = Counter(g for t in tokens for g in matrix[t])
        home = None
        for g, overlap in bound.most_common():
            # An intersection of 80 % of the union is at least 80/180 of both sizes.
            if overlap * (100 + PERCENT) < PERCENT * (size + smallest[g]):
                continue
            for member in groups[g]:
                common = len(own.intersection(member.tolist())) if len(member) * 100 >= PERCENT * size else 0
                if common and 100 * common >= PERCENT * (size + len(member) - common):
                    links.append((ids[i], leader[g]))
                    home = g if home is None else home
                    break
        if home is None:
            home = len(groups)
            groups.append([])
            smallest.append(size)
            leader.append(ids[i])
        groups[home].append(sets[i])
        alone = (home,)  # one object for all shingles that only this group holds
        for t in tokens:
            holders = matrix[t]
            if home not in holders:
                matrix[t] = (*holders, home) if holders else alone
    return links


def _links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """(a, b) links between different sets of each cluster.

    A cluster with more shingles than one task should compare is cut into blocks, and every
    pair of blocks is one task's work.
    """
    weights = members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")).where("n > 1")
    cuts = stored(weights.select("cluster", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("cuts")), "cluster-sizes")
    mine = F.pmod(F.xxhash64("doc_id"), F.col("cuts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda x: F.struct(F.least(x, mine).alias("i"), F.greatest(x, mine).alias("j")))
    wanted = members.join(cuts, "cluster").select(F.col("doc_id").alias("id"), "cluster", others.alias("pairs"))
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("id"))
    tasks = texts.select("doc_id", "text", "cluster", F.explode("pairs").alias("pair")).select("doc_id", "text", "cluster", "pair.i", "pair.j")

    def compare(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks()
        sets = []
        for chunk in rows["text"].chunks:
            for at, stop, text, shingles in _sliced(chunk):
                sets += np.split(shingles, np.searchsorted(text, np.arange(1, stop - at)))
        links = np.array(linked_groups(rows["doc_id"].to_pylist(), sets), dtype="int64").reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return tasks.groupBy("cluster", "i", "j").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest linked doc_id) of every row.

    Rows are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    Texts without words, and nulls, have no shingles and are linked with nothing; repeated
    rows are linked as equal texts.  Rows without a doc_id are compared with nothing and have
    no component_id.
    """
    profiles = stored(_profiles(docs, _common_shingles(docs)), "profiles")
    # A second look counts only what is shared with rows that passed the first.
    entangled = stored(_entangled(profiles.where("doc_id IS NOT NULL")), "entangled")
    entangled = stored(_entangled(entangled), "entangled")
    same = ["n_shingles", "mark1", "mark2"]
    firsts = stored(entangled.groupBy(*same).agg(F.min("doc_id").alias("first")), "distinct-sets")
    copies = entangled.join(firsts, same).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    sets = entangled.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "n_shingles", "leading")
    members = stored(sets.drop("leading").join(candidate_clusters(sets), "doc_id"), "clustered")
    linked = components(_links(docs, members).unionByName(copies)).withColumnsRenamed({"node": "doc_id", "root": "component_id"})
    found = profiles.select("doc_id", "n_shingles").join(linked, "doc_id", "left")
    return found.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def one_of_each(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents without those that are linked with one of a smaller doc_id."""
    return docs.join(found.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
