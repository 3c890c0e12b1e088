"""Near-duplicate documents: a join on the Jaccard similarity of word n-gram sets.

Documents with equal sets are one class, so a group of copies weighs as much as one text. Classes
that share a pair of minimum hashes fall into a common bucket (24 pairs: two sets with a similarity of
0.75 miss all of them about twice in a billion). A bucket's members are first compared with its first one,
which settles nearly all groups in linear work. Where a bucket still holds documents that aren't linked, it is
cut into tiles of bounded size in order of set size. Only tiles whose sizes allow the similarity meet: hashed
bitmaps bound the overlap from above by counting bits, and only pairs that pass are intersected
exactly. At first each group proposes just its closest pair to another group, which joins large groups
in a few rounds of linear size; once that finds no more links, all pairs that still pass are intersected.
No pair is left out because a bucket is large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.words import gram_hash, mix, running_total, slices, words_of
from gavel.operators.graphs import connected_components
from gavel.sources.tables import new_output_path, write_table

BANDS = 24
TILE_ROWS = 2048
_HASHES = mix(np.arange(1, 2 * BANDS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND = mix(np.arange(1, BANDS + 1, dtype=np.uint64) + np.uint64(1 << 32))


def ngram_sets(texts: pa.Array, n: int):
    """The sorted n-gram hashes of each text, without repeats; a shorter text's words are one n-gram."""
    for i, j in slices(texts):
        words = words_of(texts.slice(i, j - i), fold_case=True)
        total = running_total(words.hashes)
        grams = gram_hash(total, np.arange(max(0, len(words.hashes) - n + 1)), n)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            yield np.unique(grams[a : b - n + 1]) if b - a >= n else gram_hash(total, np.array([a]), b - a) if b > a else grams[:0]


def _signatures(documents: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles, 128 bits that identify the set, and its bucket keys."""

    def run(batches):
        for batch in batches:
            sizes, codes, keys = [], [], []
            for own in ngram_sets(batch.column(1), n):
                sizes.append(len(own))
                codes.append((own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)))
                if len(own):
                    low = np.array([(own * h).min() for h in _HASHES]).reshape(BANDS, 2)
                    keys.append(mix(low[:, 0] ^ mix(low[:, 1] + _BAND)))
                else:
                    keys.append(own)
            codes = np.array(codes, np.uint64).reshape(-1, 2).view(np.int64)
            keys = pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32), np.concatenate([*keys, own[:0]]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(codes[:, 0]), pa.array(codes[:, 1]), keys],
                ["doc_id", "n_shingles", "a", "b", "keys"],
            )

    return documents.mapInArrow(run, "doc_id long, n_shingles long, a long, b long, keys array<long>")


def _whole_sets(documents: DataFrame, n: int) -> DataFrame:
    """doc_id, shingles (sorted hashes) and their bitmap of four to eight times as many bits."""

    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for i, j in slices(batch.column(1)):
                sets = list(ngram_sets(batch.column(1).slice(i, j - i), n))
                maps = []
                for own in sets:
                    bits = np.zeros(max(64, 1 << (8 * len(own) - 1).bit_length() - 1 if len(own) else 64), bool)
                    bits[own & np.uint64(len(bits) - 1)] = True
                    maps.append(np.packbits(bits).tobytes())
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([ids.slice(i, j - i), lists, pa.array(maps, pa.binary())], ["doc_id", "shingles", "bits"])

    return documents.mapInArrow(run, "doc_id long, shingles array<long>, bits binary")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (src, dst) whose whole sets reach the similarity."""
    left = sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "src").join(right, "dst").where(
        100 * both >= percent * (F.size("x") + F.size("y") - both)
    ).select("src", "dst")


def close_pairs(sizes: np.ndarray, maps: list[bytes], groups: np.ndarray, sides: np.ndarray, percent: int,
                closest: bool = False) -> np.ndarray:
    """Pairs of rows, of different groups (and sides, if a tile has two), that the bitmaps can't rule out.
    ``closest`` keeps one pair per group, that with the highest bound."""
    order = np.argsort(sizes, kind="stable")
    wide = np.array([len(m) for m in maps])
    by_width = {}
    for width in np.unique(wide):
        rows = order[wide[order] == width]
        by_width[int(width)] = rows, np.frombuffer(b"".join(maps[r] for r in rows), np.uint64).reshape(len(rows), -1)
    out, two = [], sides.min() != sides.max()
    for width, (rows, bits) in by_width.items():
        others = [(rows, bits, True)]
        if 2 * width in by_width:
            more, wider = by_width[2 * width]
            half = wider.shape[1] // 2
            others.append((more, wider[:, :half] | wider[:, half:], False))
        for to, their, same in others:
            last = np.searchsorted(sizes[to] * percent, sizes[rows] * 100, "right")
            for k, row in enumerate(rows):
                first = k + 1 if same else 0
                if last[k] <= first:
                    continue
                near, own = their[first : last[k]], bits[k]
                most = np.minimum(
                    sizes[row] - np.bitwise_count(own & ~near).sum(axis=1, dtype=np.int64),
                    sizes[to[first : last[k]]] - np.bitwise_count(near & ~own).sum(axis=1, dtype=np.int64),
                )
                found = to[first : last[k]]
                union = sizes[row] + sizes[found] - most
                passed = (100 * most >= percent * union) & (groups[found] != groups[row])
                if two:
                    passed &= sides[found] != sides[row]
                found = found[passed]
                bound = 1_000_000 * most[passed] // union[passed]
                if closest:  # the row's best pair per group is all that can matter
                    order_ = np.lexsort((-bound, groups[found]))
                    keep = order_[np.unique(groups[found][order_], return_index=True)[1]]
                    found, bound = found[keep], bound[keep]
                out.append(np.stack([np.full(len(found), row), found, bound]))
    pairs = np.concatenate(out, axis=1) if out else np.zeros((3, 0), int)
    if closest and pairs.size:
        own = np.concatenate([groups[pairs[0]], groups[pairs[1]]])
        best = np.lexsort((np.tile(-pairs[2], 2), own))
        pairs = pairs[:, np.unique(best[np.unique(own[best], return_index=True)[1]] % pairs.shape[1])]
    return pairs[:2]


def size_tiles(rows: DataFrame, percent: int, tile_rows: int) -> DataFrame:
    """Deals each bucket's rows (key, doc_id, n_shingles, ...) to tiles of about ``tile_rows`` in order of set size.

    Adds part, the row's own tile, and low and high, a pair of tiles to compare; a row is repeated for each pair
    that its tile is in. Tiles too far apart in size to hold a link make no pair.
    """
    sizes = rows.groupBy("key", "n_shingles").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("key").orderBy("n_shingles")) - F.col("n")
    place = F.col("before") + F.pmod(F.xxhash64("doc_id"), F.col("n"))
    dealt = rows.join(sizes.withColumn("before", before), ["key", "n_shingles"])
    dealt = dealt.withColumn("part", F.floor(place / tile_rows).cast("int")).drop("n", "before")
    dealt = write_table(dealt, new_output_path(rows.sparkSession, "tiles"))
    spans = dealt.groupBy("key", "part").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    lower = spans.select("key", F.col("part").alias("low"), "most")
    higher = spans.select("key", F.col("part").alias("high"), "least")
    pairs = lower.join(higher, "key").where((F.col("low") <= F.col("high")) & (100 * F.col("most") >= percent * F.col("least")))
    return dealt.join(pairs.select("key", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("part")), ["key", "part"])


def _tile_pairs(rows: DataFrame, sets: DataFrame, percent: int, closest: bool) -> DataFrame:
    """rows (key, doc_id, component, n_shingles) -> candidate pairs of different components in a bucket."""

    def compare(tile: pa.Table) -> pa.Table:
        sizes, groups, sides, ids = (tile[c].to_numpy() for c in ("n_shingles", "component", "part", "doc_id"))
        src, dst = close_pairs(sizes, tile["bits"].to_pylist(), groups, sides, percent, closest)
        return pa.table({"src": np.maximum(ids[src], ids[dst]), "dst": np.minimum(ids[src], ids[dst])})

    tiles = size_tiles(rows, percent, TILE_ROWS).join(sets.select("doc_id", "bits"), "doc_id")
    found = tiles.select("key", "low", "high", "part", "doc_id", "component", "n_shingles", "bits").groupBy("key", "low", "high")
    return found.applyInArrow(compare, "src long, dst long").distinct()


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Groups documents that are linked, directly or through others.

    documents (doc_id, text) -> doc_id, n_shingles, component_id. Two documents are linked where
    the sets of their distinct word n-grams (A-Z as a-z) share at least ``percent`` hundredths of
    their union. A text of fewer than n words has them all as its one n-gram. Null, empty and blank
    texts have no n-gram and stand alone. ``component_id`` is the smallest doc_id of the group. Other columns are
    ignored. Documents need distinct ids.
    """
    spark, documents = documents.sparkSession, documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def stored(df: DataFrame, what: str) -> DataFrame:
        return write_table(df, new_output_path(spark, what))

    signatures = stored(_signatures(documents, n), "signatures")
    classes = signatures.where("n_shingles > 0").groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    members = stored(signatures.join(classes, ["a", "b"], "left").select("doc_id", "n_shingles", "keys", "first"), "classes")
    buckets = members.where("doc_id = first").select(F.explode("keys").alias("key"), "doc_id", "n_shingles")
    heads = buckets.groupBy("key").agg(F.min(F.struct("doc_id", "n_shingles")).alias("head"), F.count("*").alias("n")).where("n > 1")
    shared = stored(buckets.join(heads, "key").select("key", "doc_id", "n_shingles", "head"), "buckets")
    sets = stored(_whole_sets(documents.join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), n), "shingles")
    smaller, larger = (f(F.col("n_shingles"), F.col("head.n_shingles")) for f in (F.least, F.greatest))
    pairs = shared.where((F.col("doc_id") != F.col("head.doc_id")) & (100 * smaller >= percent * larger)).select(
        F.col("doc_id").alias("src"), F.col("head.doc_id").alias("dst")
    ).distinct()
    links = stored(_linked(pairs, sets, percent), "links")
    nodes = shared.select(F.col("doc_id").alias("node"))
    closest = True
    while True:
        groups = stored(connected_components(nodes, links).withColumnRenamed("node", "doc_id"), "groups")
        placed = shared.join(groups, "doc_id").select("key", "doc_id", "n_shingles", F.col("component_id").alias("component"))
        # Near copies meet in many buckets; of those with the same members, one is enough.
        same = [F.count("*").alias("n"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.bit_xor(F.xxhash64("doc_id")).alias("c")]
        ends = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), *same)
        chosen = ends.where("x != y").groupBy("n", "a", "b", "c").agg(F.min("key").alias("key")).select("key")
        unsettled = placed.join(chosen, "key", "left_semi")
        more = stored(_linked(_tile_pairs(unsettled, sets, percent, closest), sets, percent), "links")
        links = links.unionByName(more)
        if not closest:
            break
        closest = not more.isEmpty()
    if not more.isEmpty():
        groups = connected_components(nodes, links).withColumnRenamed("node", "doc_id")
    found = groups.select(F.col("doc_id").alias("first"), "component_id")
    return members.join(found, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "first", "doc_id").alias("component_id")
    )
