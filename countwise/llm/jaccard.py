"""Groups of near-duplicate texts by the Jaccard similarity of their word shingles.

The join is exact.  Shingles are put in one global order, common ones last.  Two sets that are
similar enough must share ``k`` of their first ``n - ceil(threshold * n) + k`` shingles, for any
k; each document takes the k that promises the fewest candidates, so a document full of common
passages gets a longer prefix but more shingles have to match before a pair is compared.

Groups need no list of all pairs.  Equal sets count as one.  Every set is first compared with
one leader, the least changed set it shares many shingles with; that joins most of a large group
of near copies.  Then all candidate pairs between different groups are compared, which
finds every remaining link that could join two groups.  A changed copy has shingles of its own; two
copies that share none of those can overlap in the common ones only, which rules out most pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.shingles import confirmed, ends_of, fingerprints, named_groups, shingle_sets, signed
from countwise.llm.tables import components, discard, sized, written

#: Most shingles that a prefix may be asked to share.
MOST_MATCHES = 4
#: Shingles counted this often are placed last; of these the most frequent COMMON are listed
#: (8 MB at most, sent to every task).  The list only sets the order, never the result.
OFTEN, COMMON = 16, 1 << 20
#: Shingles of one task that are counted before their counts are handed on.
COUNTED_TOGETHER = 1 << 20
#: Bins of a set's histogram, a power of two.  Unrelated sets of up to some 20,000 shingles are told apart by it.
BINS = 256


def _needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The overlap that a set of this size must have with any similar one."""
    return -(-percent * sizes // 100)


def _histograms(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """A row of BINS counts for each set: how many of its hashes fall into each bin, in units of ``_unit``."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(text * BINS + (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64),
                         minlength=len(sizes) * BINS).reshape(-1, BINS)
    return (-(-counts // _unit(sizes)[:, None])).astype("<u2")


def _unit(sizes: np.ndarray) -> np.ndarray:
    return 1 + sizes // 65535


def _scan(size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document: doc_id, node (its set), n (the set's size), histogram."""
        for batch in batches:
            for row, n, shingles in shingle_sets(batch["text"], size):
                bins = pa.py_buffer(np.ascontiguousarray(_histograms(n, shingles)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(n)), pa.array(signed(fingerprints(n, shingles))), pa.array(n, pa.int64()),
                     pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * BINS), len(n), [None, bins]).cast(pa.binary())],
                    names=["doc_id", "node", "n", "histogram"])
    return scan


def _counts(size: int, percent: int):
    """Counts (node, n) of the shingles at the start of each document's hash order, and of all that occur
    twice or more among COUNTED_TOGETHER."""
    def rows(firsts: list, again: list) -> pa.RecordBatch:
        first = np.unique(np.concatenate(firsts), return_counts=True)
        other, repeats = np.unique(np.concatenate(again), return_counts=True)
        node, n = (np.concatenate(x) for x in zip(first, (other[repeats > 1], repeats[repeats > 1])))
        return pa.RecordBatch.from_arrays([pa.array(signed(node)), pa.array(n, pa.int64())], names=["node", "n"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, firsts, again = 0, [], []
        for batch in batches:
            for _, n, shingles in shingle_sets(batch["text"], size):
                within = np.arange(len(shingles)) - np.repeat(ends_of(n)[:-1], n)
                start = within <= np.repeat(n - _needed(n, percent), n)
                firsts.append(shingles[start])
                again.append(shingles[~start])
                held += len(shingles)
                if held >= COUNTED_TOGETHER:
                    yield rows(firsts, again)
                    held, firsts, again = 0, [], []
        if firsts:
            yield rows(firsts, again)
    return scan


def _prefixes(size: int, percent: int, common: np.ndarray):
    """The postings of each document's prefix.  ``common``: shingles that come last, most rare first."""
    by_hash = np.argsort(common)
    hashes = common[by_hash]
    last = np.uint64(1 << 63)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, n, shingles in shingle_sets(batch["text"], size):
                if not len(shingles):
                    continue
                rank = shingles >> np.uint64(1)
                weight = np.ones(len(shingles))
                listed = np.zeros(len(shingles), bool)
                if len(hashes):
                    found = np.minimum(np.searchsorted(hashes, shingles), len(hashes) - 1)
                    listed = hashes[found] == shingles
                    rank[listed] = last + by_hash[found[listed]].astype(np.uint64)
                    weight[listed] = OFTEN
                text = np.repeat(np.arange(len(n)), n)
                order = np.argsort(rank)
                order = order[np.argsort(text[order], kind="stable")]
                begin = ends_of(n)[:-1]
                at = np.arange(len(order)) - np.repeat(begin, n)
                needed = _needed(n, percent)
                cost = np.concatenate([[0.0], np.cumsum(weight[order])])
                best, matches = np.full(len(n), np.inf), np.ones(len(n), np.int64)
                for k in range(1, MOST_MATCHES + 1):
                    length = np.minimum(n - needed + k, n)
                    candidates = np.where(k <= needed, (cost[begin + length] - cost[begin]) / k, np.inf)
                    # A longer prefix must save a tenth of the candidates to be worth its rows.
                    better = candidates < 0.9 * best
                    best[better], matches[better] = candidates[better], k
                often = listed[order]
                own = n - np.diff(np.concatenate([[0], np.cumsum(often)])[ends_of(n)])
                # Sets that share common shingles only can't overlap by more than these.
                kept = (at < np.repeat(n - needed + matches, n)) & ~(often & np.repeat(n - own < needed, n))
                nodes = signed(fingerprints(n, shingles))
                yield pa.RecordBatch.from_pydict({
                    "shingle": signed(shingles[order][kept]), "node": np.repeat(nodes, n)[kept],
                    "n": np.repeat(n, n)[kept].astype(np.int32), "own": np.repeat(own, n)[kept].astype(np.int32),
                    "often": often[kept], "at": at[kept].astype(np.int32),
                    "k": np.repeat(matches, n)[kept].astype(np.int32)})
    return scan


def _possible(percent: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs whose sets can overlap enough: in each bin by no more than the smaller count."""
        for batch in batches:
            most, both = [], 0
            for side in "ab":
                n = batch[f"n_{side}"].to_numpy()
                bins = np.frombuffer(b"".join(batch[f"bins_{side}"].to_pylist()), "<u2").reshape(-1, BINS)
                most.append(bins * _unit(n)[:, None])
                both = both + n
            overlap = np.minimum(*most).sum(1)
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * overlap >= percent * both))
    return scan


def _links(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.  Full sets are only read where histograms allow it."""
    sides = [nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("histogram").alias(f"bins_{side}"))
             for side in "ab"]
    possible = pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(_possible(percent), "a long, b long")
    return confirmed(possible, texts, nodes, size, percent)


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id it is linked with
    over any number of links (its own if it has none).

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more, compared without ASCII case.  Null and empty texts link with
    nothing.  A null doc_id is returned as a row with null component_id, unless linked.  Rows
    that repeat a doc_id are compared each by its own text.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scanned = written(texts.mapInArrow(_scan(size), "doc_id long, node long, n long, histogram binary"), "shingle-scan")
    nodes = written(scanned.where("n > 0 AND doc_id IS NOT NULL").groupBy("node", "n")
                    .agg(F.min("doc_id").alias("doc_id"), F.first("histogram").alias("histogram")), "distinct-sets")
    common = (texts.select("text").mapInArrow(_counts(size, percent), "node long, n long")
              .groupBy("node").agg(F.sum("n").alias("n")).where(F.col("n") >= OFTEN)
              .orderBy(F.desc("n"), "node").limit(COMMON).select("node").toArrow()["node"].to_numpy())
    postings = written(texts.select("text").mapInArrow(
        _prefixes(size, percent, np.ascontiguousarray(common[::-1]).view(np.uint64)),
        "shingle long, node long, n int, own int, often boolean, at int, k int"), "postings")

    # Shingles that at least two sets have in their prefixes.
    shared = (postings.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select("shingle"))
    met = written(postings.join(shared, "shingle").dropDuplicates(["shingle", "node"]), "shared-postings")
    discard(postings)

    def may_link(a: str, b: str) -> Column:
        """Two sets that meet at a common shingle, and at no rarer one, share common ones only."""
        def most(side: str) -> Column:
            return F.col(f"{side}.n") - F.when(F.col("a.often"), F.col(f"{side}.own")).otherwise(0)
        return (100 + percent) * F.least(most(a), most(b)) >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))

    # The leader of a shingle is the set with the fewest rare shingles: the least changed copy.
    leaders = met.groupBy("shingle").agg(F.min(F.struct("own", "node", "n")).alias("leader"))
    led = (met.alias("a").join(leaders, "shingle").where((F.col("leader.node") != F.col("a.node")) & may_link("a", "leader"))
           .groupBy("node", F.col("leader.node").alias("leader")).agg(F.count("*").alias("shared"))
           .groupBy("node").agg(F.max(F.struct("shared", "leader")).alias("best"))
           .select(F.col("node").alias("a"), F.col("best.leader").alias("b")))
    links = _links(led, texts, nodes, size, percent)
    groups = components(links)

    grouped = written(met.join(groups, "node", "left")
                      .withColumn("component", F.coalesce("component", "node")), "grouped-postings")
    mixed = (grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("shingle"))
    apart = written(grouped.join(mixed, "shingle", "left_semi"), "mixed-postings")
    discard(met, grouped)
    a, b = apart.alias("a"), apart.alias("b")
    k = F.least("a.k", "b.k")

    def in_prefix(side):
        n = F.col(f"{side}.n")
        return F.col(f"{side}.at") < n - F.ceil(n * percent / 100) + k

    # A pair that shares a rare shingle is compared at once; others must share k common ones.
    across = (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") < F.col("b.component"))
                     & may_link("a", "b") & in_prefix("a") & in_prefix("b"))
              .groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
              .agg(F.count("*").alias("shared"), F.first(k).alias("k"), F.bool_and("a.often").alias("often"))
              .where("shared >= k OR NOT often").select("a", "b"))
    more = _links(across, texts, nodes, size, percent)
    groups = components(links.unionByName(more))
    discard(apart, nodes, links, more)
    return named_groups(scanned.select("doc_id", "node", "n"), groups)


def keep_one_of_each_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller doc_id in their group."""
    gone = near_duplicate_groups(documents, size, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(sized(gone, "near-duplicates"), "doc_id", "left_anti").select(*documents.columns)
