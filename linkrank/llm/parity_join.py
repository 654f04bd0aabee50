"""Near copies of documents by the Jaccard similarity of their word shingles.

Parity sketches: the shingles of a document are dealt over the words of a
sketch and XORed into them.  A shingle that only one of two documents has
changes one word, so the number of words in which two sketches differ is at
most the number of shingles in which the documents differ.  Linked documents
of n shingles differ in n/4 at most.  Of any n/4 + 1 sketch words taken in an
order common to all documents, they therefore share one (the pigeonhole
principle), and documents that share none are never compared.  Sketches are
made per band of sizes, so that documents of similar size deal their shingles
alike; words that many documents have come last in the order.

Documents that share a sketch word are then held against each other with
one-bit sketches, whose Hamming distance is the same kind of lower bound.
Those that still may be linked form clusters, within which the shingle sets
themselves are compared.  As a cluster is compared as a whole, not every pair
of a group is needed to form it: first each document meets one other of its
group, and only those that this leaves in different clusters are paired.  Every
step keeps all links; the result is exact but for collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import components
from linkrank.llm.tables import documents, stored
from linkrank.llm.words import scramble, shingle_sets, slices

# Similarity of linked documents: 100 * shared >= PERCENT * all shingles.
PERCENT = 80
# Sizes fall into classes, eight to a doubling; those of linked documents are
# at most so many classes apart.
CLASSES_APART = 1 + int(8 * log2(100 / PERCENT))
# How common a sketch word is, is read from counts of so many hash bins.
BIN_BITS = 17
# Documents that share a sketch word are paired where they lie in different
# clusters: up to this many at once with those of other groups, the members of
# a larger group by themselves, and in pairs of parts beyond GROUP_PART.
PAIRED_AT_ONCE = 128
MEMBERS_AT_ONCE = 1 << 14
GROUP_PART = 1 << 12
ROWS_AT_ONCE = 128
# Pairs of small groups are freed of repeats whenever so many have come.
PAIRS_WAITING = 1 << 19
# Clusters are compared in pairs of parts of about this many documents.
PART = 1024
# Small clusters share a task's memory with others, about this many sets at once.
SETS_AT_ONCE = 256
RANGE_BYTES = 12 << 20
BITMAP_BITS = 26

_U = np.uint64


def _sketch_words(shingles: np.ndarray, bands: str = "all") -> Iterator[np.ndarray]:
    """The non-empty sketch words of a set, for each band of sizes in which it
    can meet a linked document."""
    size = len(shingles)
    own = size.bit_length() - 1
    for band in [own, own + 1] if bands == "all" and 100 * size >= PERCENT * (2 << own) else [own]:
        words = 1024 if band < 5 else (6 << band) // 10
        place = ((shingles >> _U(32)) * _U(words)) >> _U(32)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        yield scramble(np.bitwise_xor.reduceat(shingles, first) + _U(band + 1))


def _bits(shingles: np.ndarray) -> bytes:
    """One-bit sketch of about as many bits as the set has shingles."""
    width = 64 << max(0, len(shingles).bit_length() - 6)
    odd = np.bincount((shingles & _U(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _set_key(shingles: np.ndarray) -> int:
    """A hash of the set with the class of its size in the last byte, so that
    a key alone tells which sets are too small or too large for a link."""
    key = scramble(shingles + _U(len(shingles))).sum(dtype=np.uint64)
    size_class = (len(shingles) ** 8).bit_length() - 1
    return int((key & ~_U(255) | _U(size_class)).astype(np.int64))


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per document, then one with the partition's sketch-word counts."""
    counts = np.zeros(1 << BIN_BITS, np.uint32)
    for batch in batches:
        rows = []
        for texts in slices(batch["text"]):
            for shingles in shingle_sets(texts):
                if len(shingles):
                    for words in _sketch_words(shingles, "own"):
                        np.add.at(counts, (words >> _U(64 - BIN_BITS)).astype(np.int64), 1)
                    rows.append((len(shingles), _set_key(shingles), _bits(shingles)))
                else:
                    rows.append((0, None, None))
        sizes, nodes, bits = zip(*rows) if rows else ([], [], [])
        # NULLs must not turn the 64-bit keys into floating-point numbers.
        yield pd.DataFrame({"n_shingles": sizes, "node": pd.array(nodes, "Int64"), "bits": bits}).assign(doc_id=batch["doc_id"].astype("Int64").to_numpy(), text_key=batch["text_key"].to_numpy(), counts=None)
    yield pd.DataFrame({"n_shingles": [-1], "node": pd.array([None], "Int64"), "bits": [None],
                        "doc_id": pd.array([None], "Int64"), "text_key": [0], "counts": [counts.tobytes()]})


def _add_counts(rows: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(1 << BIN_BITS, np.uint64)
    for counts in rows["counts"]:
        total += np.frombuffer(counts, np.uint64 if len(counts) == 8 << BIN_BITS else np.uint32)
    return pd.DataFrame({"counts": [total.tobytes()]})


def _commonness(summaries: DataFrame) -> np.ndarray:
    """For each bin, how far its count stands out, on a logarithmic scale.  A
    table of fixed size; the partitions' counts are added up in two steps."""
    counts = summaries.where("n_shingles = -1").select("counts", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(64)).alias("part"))
    partial = counts.groupBy("part").applyInPandas(lambda rows: _add_counts(rows), "counts binary")
    total = sum((np.frombuffer(row["counts"], np.uint64).astype(float) for row in partial.collect()), np.zeros(1 << BIN_BITS))
    usual = total.mean()
    return np.log2(np.maximum(1, total - usual - 4 * usual ** 0.5)).astype(np.uint8)


def _candidates(documents_: DataFrame, common: np.ndarray, ranges: int) -> DataFrame:
    """Groups of sets that share one of their first sketch words.

    Rows of ``group`` -1 are pairs ``a, b`` that connect each group, as far as
    sizes allow links in it; the others name the members ``a`` of groups of
    three and more.
    """
    entry = np.dtype([("word", "<u4"), ("node", "<i8")])

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for texts in slices(batch["text"]):
                words, nodes = [], []
                for shingles in shingle_sets(texts):
                    if not len(shingles) or (node := _set_key(shingles)) in seen:
                        continue
                    seen.add(node)
                    for found in _sketch_words(shingles):
                        needed = len(shingles) // 4 + 1
                        order = np.lexsort((found, common[(found >> _U(64 - BIN_BITS)).astype(np.int64)]))[:needed]
                        if len(order) < needed:  # then empty sketch words count, too
                            words.append(np.array([len(shingles).bit_length()], np.uint64))
                            nodes.append(np.array([node]))
                        words.append(found[order])
                        nodes.append(np.full(len(order), node))
                if not words:
                    continue
                word, node = np.concatenate(words), np.concatenate(nodes)
                to = (word % _U(ranges)).astype(np.int64)
                order = np.argsort(to, kind="stable")
                packed = np.empty(len(order), entry)
                packed["word"], packed["node"] = (word[order] >> _U(32)).astype(np.uint32), node[order]
                cuts = np.searchsorted(to[order], np.arange(ranges + 1))
                full = np.flatnonzero(np.diff(cuts))
                yield pd.DataFrame({"range": full, "entries": [packed[cuts[r]:cuts[r + 1]].tobytes() for r in full]})

    def grouped(rows: pd.DataFrame) -> pd.DataFrame:
        entries = np.unique(np.frombuffer(b"".join(rows["entries"]), entry))
        word, node = entries["word"], entries["node"]
        start = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        size = np.diff(np.append(start, len(word)))
        # Of the groups with the same members one is enough.
        members = np.add.reduceat(scramble(node.view(np.uint64)), start) if len(start) else np.zeros(0, np.uint64)
        first = np.zeros(len(start), bool)
        first[np.unique(members, return_index=True)[1]] = True
        kept = np.repeat(first & (size > 1), size)
        word, node = word[kept], node[kept]
        order = np.lexsort((node, node & 255, word))
        word, node = word[order], node[order]
        # Within a group, members of one size class meet their first, and these
        # each other where the classes are near enough.
        centre = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (node[1:] & 255 != node[:-1] & 255)])[:len(word)])
        # A pair is one number, made of the places of its ends among the nodes.
        nodes, place = np.unique(node, return_inverse=True)
        near = [np.repeat(place[centre], np.diff(np.append(centre, len(node)))) * len(nodes) + place]
        for step in range(1, CLASSES_APART + 1):
            one, other = centre[:-step], centre[step:]
            same = (word[one] == word[other]) & ((node[other] & 255) - (node[one] & 255) <= CLASSES_APART)
            near.append(place[one[same]] * len(nodes) + place[other[same]])
        one, other = np.divmod(np.unique(np.concatenate(near)), max(1, len(nodes)))
        a, b = nodes[one[one != other]], nodes[other[one != other]]
        more = np.repeat(size[first & (size > 1)] > 2, size[first & (size > 1)])[order]
        group = (int(rows["range"].iloc[0]) << 32) + word[more].astype(np.int64)
        return pd.DataFrame({"group": np.concatenate([np.full(len(a), -1), group]), "a": np.concatenate([a, node[more]]),
                             "b": np.concatenate([b, np.zeros(len(group), np.int64)])})

    return (documents_.select("text").mapInPandas(dealt, "range long, entries binary")
            .groupBy("range").applyInPandas(grouped, "group long, a long, b long"))


def _halved(bits: np.ndarray, width: int) -> np.ndarray:
    while bits.shape[1] > width:
        half = bits.shape[1] // 2
        bits = bits[:, :half] ^ bits[:, half:]
    return bits


def _may_link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose sizes and one-bit sketches don't rule a link out."""
    for batch in batches:
        total = (batch["n_a"] + batch["n_b"]).to_numpy()
        fits = 100 * np.minimum(batch["n_a"], batch["n_b"]) >= PERCENT * np.maximum(batch["n_a"], batch["n_b"])
        keep = np.zeros(len(batch), bool)
        widths = pd.DataFrame({"a": batch["bits_a"].str.len(), "b": batch["bits_b"].str.len()})
        for (wide_a, wide_b), rows in widths[fits.to_numpy()].groupby(["a", "b"]).indices.items():
            at = np.flatnonzero(fits.to_numpy())[rows]
            sketches = [np.frombuffer(b"".join(batch[c].to_numpy()[at]), np.uint8).reshape(len(at), -1) for c in ("bits_a", "bits_b")]
            a, b = (_halved(s, min(wide_a, wide_b)) for s in sketches)
            apart = np.bitwise_count(a ^ b).sum(1, dtype=np.int64)
            # shared >= PERCENT / (100 + PERCENT) * total, and what isn't shared differs
            keep[at] = (100 + PERCENT) * apart <= (100 - PERCENT) * total[at]
        yield batch.loc[keep, ["a", "b"]]


def _between_clusters(sets: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """``a, b`` for every two clusters of a large group with members that their
    one-bit sketches don't keep from being linked: one such pair of members."""
    sets = sets.sort_values("n")
    node, cluster, size = (sets[c].to_numpy() for c in ("a", "cluster", "n"))
    width = sets["bits"].str.len().to_numpy()
    for own in np.unique(width):
        # Sizes near enough for a link have sketches of the same width or twice it.
        rows, wider = np.flatnonzero(width == own), np.flatnonzero(width == 2 * own)
        both = np.concatenate([rows, wider])
        bits = np.concatenate([_halved(np.frombuffer(b"".join(sets["bits"].iloc[at]), np.uint8).reshape(len(at), -1), own)
                               for at in (rows, wider) if len(at)])
        words, sizes = np.ascontiguousarray(bits).view(np.uint64).T.copy(), size[both].astype(np.int64)
        for low in range(0, len(rows), ROWS_AT_ONCE):
            high = min(low + ROWS_AT_ONCE, len(rows))
            end = np.searchsorted(PERCENT * sizes, 100 * sizes[high - 1], "right")
            apart = np.zeros((high - low, end - low), np.uint32)
            for word in words:
                apart += np.bitwise_count(word[low:high, None] ^ word[None, low:end])
            mine, others = sizes[low:high, None], sizes[None, low:end]
            near = (100 + PERCENT) * apart <= (100 - PERCENT) * (mine + others)
            near &= (PERCENT * others <= 100 * mine) & (cluster[both[low:high], None] != cluster[None, both[low:end]])
            one, other = (both[low + at] for at in np.nonzero(near))
            ends = np.sort(np.stack([cluster[one], cluster[other]], 1), 1)
            first = np.unique(ends, axis=0, return_index=True)[1]
            yield pd.DataFrame({"a": node[one[first]], "b": node[other[first]]})


def _across(rows: pd.DataFrame) -> pd.DataFrame:
    """``a, b``: members of each group that lie in different clusters and may
    be linked by their one-bit sketches; of a large group, one pair for every
    two such clusters."""
    keys = ["group", "left", "right"]
    rows = rows.sort_values([*keys, "cluster"])
    size = rows.groupby(keys)["a"].transform("size").to_numpy()
    found = [pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})]
    for _, members in rows[size > PAIRED_AT_ONCE].groupby(keys, sort=False):
        found += _between_clusters(members)
    rows = rows[size <= PAIRED_AT_ONCE]
    group, node, cluster = (rows[c].to_numpy() for c in ("group", "a", "cluster"))
    _, place, which = np.unique(node, return_index=True, return_inverse=True)
    sets = rows.iloc[place][["a", "n", "bits"]].reset_index(drop=True)
    size_class = sets["a"].to_numpy() & 255
    pairs = np.zeros(0, np.int64)  # of places in sets, each pair one number
    waiting: list[np.ndarray] = []
    for step in range(1, min(PAIRED_AT_ONCE, len(group))):
        same = np.flatnonzero(group[step:] == group[:-step])
        if not len(same):
            break
        one, other = which[same], which[same + step]
        apart = (cluster[same] != cluster[same + step]) & (np.abs(size_class[one] - size_class[other]) <= CLASSES_APART)
        waiting.append((np.minimum(one, other) * len(sets) + np.maximum(one, other))[apart])
        if sum(map(len, waiting)) > PAIRS_WAITING:
            pairs, waiting = np.unique(np.concatenate([pairs, *waiting])), []
    pairs = np.unique(np.concatenate([pairs, *waiting]))
    for low in range(0, len(pairs), 1 << 15):
        one, other = (sets.iloc[side].reset_index(drop=True) for side in np.divmod(pairs[low:low + (1 << 15)], len(sets)))
        found += _may_link([pd.DataFrame({"a": one["a"], "b": other["a"], "n_a": one["n"], "n_b": other["n"], "bits_a": one["bits"], "bits_b": other["bits"]})])
    return pd.concat(found).drop_duplicates()


def _in_pairs_of_parts(rows: DataFrame, key: str, member: str, bins: int) -> DataFrame:
    """``rows`` with the ``bin`` to compare them in, and their ``left`` and
    ``right`` part there.  What has one part stays whole; else every two of its
    ``parts`` meet in a bin of their own."""
    part = F.pmod(F.xxhash64(member), F.col("parts")).cast("int")
    whole = F.col("parts") == 1
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: whole | (other != F.col("part")))
    return (rows.withColumn("part", part).withColumn("other", F.explode(others))
            .withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other"))
            .withColumn("bin", F.when(whole, F.pmod(F.xxhash64(key), F.lit(bins))).otherwise(F.xxhash64(key, "left", "right"))))


def _linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the index of the first set that links lead to."""
    sizes = np.array([len(s) for s in sets])
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    often = np.bincount(at) > 1
    column, owner = (np.cumsum(often) - 1)[at][often[at]], owner[often[at]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(often.sum()), 1024):
        rows = slice(*np.searchsorted(column, [low, low + 1024]))
        has = np.zeros((len(sets), min(1024, int(often.sum()) - low)), np.float32)
        has[owner[rows], column[rows] - low] = 1
        shared += has @ has.T
    link = np.empty(shared.shape, bool)
    for row, size in enumerate(sizes):
        link[row] = (100 + PERCENT) * shared[row].astype(np.int64) >= PERCENT * (size + sizes)
    del shared
    first = np.arange(len(sets))
    while True:
        lower = np.array([first[row].min(initial=len(sets)) for row in link])
        lower = np.minimum(lower, first)[np.minimum(lower, first)]
        if (lower == first).all():
            return first
        first = lower


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    links = []
    for _, group in rows.groupby(["cluster", "left", "right"], sort=False):
        nodes = group["node"].to_numpy()
        first = _linked([np.frombuffer(s, np.uint64) for s in group["shingles"]])
        links.append(np.stack([nodes, nodes[first]], 1)[first != np.arange(len(nodes))])
    both = np.concatenate(links)
    return pd.DataFrame({"a": both[:, 0], "b": both[:, 1]})


def _bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """Which of 2**BITMAP_BITS hash bins the keys fall into, a bit each.  Its
    size is fixed; full bins only let more texts through to the join."""
    bit = F.pmod(F.col(column), F.lit(1 << BITMAP_BITS))
    rows = keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bitmap = np.zeros((2 + (1 << BITMAP_BITS) // 32768, 4096), np.uint8)
    for row in rows:
        bitmap[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def _sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text_key, shingles`` of the wanted texts and few others, so that the
    join to the wanted keys moves only those."""
    shared = texts.sparkSession.sparkContext.broadcast(_bitmap(wanted, "text_key"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            # Bits are numbered from 1 in buckets counted from 1; bin 0 is the last bit of bucket 0.
            bins = batch["text_key"].to_numpy() % (1 << BITMAP_BITS)
            bucket, bit = np.where(bins > 0, 1 + (bins - 1) // 32768, 0), np.where(bins > 0, (bins - 1) % 32768, 0)
            rows = batch[(shared.value[bucket, bit // 8] >> (bit % 8) & 1).astype(bool) & ~batch["text_key"].isin(seen)].drop_duplicates("text_key")
            seen.update(rows["text_key"])
            sets = [s.tobytes() for run in slices(rows["text"]) for s in shingle_sets(run)]
            yield pd.DataFrame({"text_key": rows["text_key"].to_numpy(), "shingles": sets})

    return texts.select("text", "text_key").mapInPandas(read, "text_key long, shingles binary")


def _verified(texts: DataFrame, nodes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect what is linked within each cluster."""
    clusters = components(candidates).withColumnRenamed("root", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    members = stored(clusters.join(sizes, "cluster").join(nodes.select("node", "text_key"), "node"), "clusters")
    bins = max(1, members.count() // SETS_AT_ONCE)
    # Partitions that hold copies of a text each send its set; one is enough.
    sets = _sets(texts, members).join(members, "text_key").dropDuplicates(["node"])
    return _in_pairs_of_parts(sets, "cluster", "node", bins).groupBy("bin").applyInPandas(_compared, "a long, b long")


def _clustered(groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` whose clusters hold both ends of every possible link."""
    pairs = groups.where("group = -1").select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")), side)
    near = stored(pairs.mapInPandas(_may_link, "a long, b long"), "possible-links")
    clusters = components(near).select(F.col("node").alias("a"), "root")
    members = groups.where("group <> -1").join(clusters, "a", "left").select("group", "a", F.coalesce("root", "a").alias("cluster"))
    split = members.groupBy("group").agg(F.min("cluster").alias("least"), F.max("cluster").alias("most"),
                                         F.ceil(F.count(F.lit(1)) / GROUP_PART).cast("int").alias("parts")).where("least < most")
    members = stored(members.join(split.select("group", "parts"), "group"), "split-groups")
    bins = 1 + members.count() // MEMBERS_AT_ONCE
    sketched = members.join(nodes.select(F.col("node").alias("a"), "n", "bits"), "a")
    across = _in_pairs_of_parts(sketched, "group", "a", bins).groupBy("bin").applyInPandas(_across, "a long, b long")
    return near.unionByName(across)


def link_near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, group, text_key`` for every row of
    ``docs``.

    Two documents link when their sets of distinct five-word shingles have a
    Jaccard similarity of at least 0.8; a text of fewer words is one shingle.
    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's
    own included.  A text that is NULL, empty or only white space has no
    shingles and links with nothing.  Rows that repeat a ``doc_id`` count as
    separate documents.  A row without ``doc_id`` links like any other but
    never names a component.  ``group`` tells components apart even then; it is
    NULL without shingles.  An empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    summaries = stored(texts.mapInPandas(
        _summaries, "n_shingles long, node long, bits binary, doc_id long, text_key long, counts binary"), "summaries")
    rows = summaries.where("n_shingles >= 0")
    nodes = stored(rows.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("smallest"), F.first("n_shingles").alias("n"), F.first("bits").alias("bits"),
        F.min("text_key").alias("text_key")), "nodes")
    entries = nodes.agg(F.sum(F.col("n") / 3)).first()[0] or 0
    groups = stored(_candidates(texts, _commonness(summaries), 1 + int(12 * entries) // RANGE_BYTES), "groups")
    links = _verified(texts, nodes, _clustered(groups, nodes))
    grouped = nodes.join(components(links), "node", "left").select("node", "smallest", F.coalesce("root", "node").alias("group"))
    names = grouped.groupBy("group").agg(F.min("smallest").alias("component_id"))
    found = rows.join(grouped.select("node", "group").join(names, "group"), "node", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group", "text_key")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the
    smallest ``doc_id``; of rows that repeat it, one stays.  Rows without words
    all stay.  Columns may have any names."""
    found = link_near_copies(docs)
    copies = found.groupBy("group", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("copies"))
    first = copies.where("group is not null").groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "copies")).alias("first")).select("first.doc_id", "first.text_key", "first.copies")
    chosen = stored(first.unionByName(copies.where("group is null").select("doc_id", "text_key", F.lit(1).cast("bigint").alias("copies"))), "chosen")
    chosen = chosen.select(F.struct("doc_id", "text_key").alias("_row"), F.col("copies").alias("_copies"))
    kept = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text_key"))).join(chosen, F.col("_key").eqNullSafe(F.col("_row")))
    once = kept.where("_copies = 1")
    return once.unionByName(kept.where("_copies > 1").dropDuplicates(["_key"])).select(*docs.columns)


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among the documents, to keep one of each."""
    return link_near_copies(documents(spark, folder)).select("doc_id", "n_shingles", "component_id")
