"""Moves a sharded corpus to a new number of shards, or new shard sizes, with the fewest bytes moved.

The rows of each present shard fall into blocks. One aggregate gives the blocks' bytes; a
minimum-cost flow from present shard sizes to new capacities says how many bytes must go from
where to where, and blocks are picked to carry them. The driver sees blocks only, whose number
(shards x BLOCKS x PARTS) doesn't depend on the number of rows. Rows then take their block's new
shard from a broadcast table of that bounded size.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.sources.tables import write_table

BLOCKS = 64
PARTS = 16


def min_cost_transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to carry from each present shard to each new one, (i, i) being bytes that stay.

    The flow runs source -> present shard -> new shard -> sink. Staying costs 0 a byte, leaving
    costs 1 and passes through one exchange node, so the network has a few edges per shard.
    Cheapest paths are augmented until all bytes have a place. Capacities must sum to the sizes.
    """
    n, m = len(sizes), len(capacities)
    source, sink, exchange = n + m, n + m + 1, n + m + 2
    to, room, cost, edges = [], [], [], defaultdict(list)

    def link(a: int, b: int, most: int, price: int) -> None:
        for u, v, r, p in ((a, b, most, price), (b, a, 0, -price)):
            edges[u].append(len(to))
            to.append(v), room.append(r), cost.append(p)

    total = sum(sizes)
    for i, size in enumerate(sizes):
        link(source, i, size, 0)
        if i < m:
            link(i, n + i, total, 0)
        link(i, exchange, total, 1)
    for j, most in enumerate(capacities):
        link(exchange, n + j, total, 0)
        link(n + j, sink, most, 0)
    while True:
        best, via, queue, waiting = {source: 0}, {}, deque([source]), {source}
        while queue:
            u = queue.popleft()
            waiting.discard(u)
            for e in edges[u]:
                if room[e] and best[u] + cost[e] < best.get(to[e], 1 << 60):
                    best[to[e]], via[to[e]] = best[u] + cost[e], e
                    if to[e] not in waiting:
                        waiting.add(to[e])
                        queue.append(to[e])
        if sink not in via:
            break
        path, v = [], sink
        while v != source:
            path.append(via[v])
            v = to[via[v] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount
    flow = {(to[e ^ 1], to[e]): room[e ^ 1] for e in range(0, len(to), 2) if room[e ^ 1]}
    moves = {(i, i): flow[i, n + i] for i in range(min(n, m)) if (i, n + i) in flow}
    arriving = deque((j, flow[exchange, n + j]) for j in range(m) if (exchange, n + j) in flow)
    for i in range(n):
        leaving = flow.get((i, exchange), 0)
        while leaving:
            j, wanted = arriving.popleft()
            amount = min(leaving, wanted)
            moves[i, j] = moves.get((i, j), 0) + amount
            leaving -= amount
            if wanted > amount:
                arriving.appendleft((j, wanted - amount))
    return moves


def place_blocks(blocks: dict[tuple, int], moves: dict[tuple[int, int], int], shards: int) -> dict[tuple, int]:
    """New shard of each block, (present shard, ...) -> bytes: largest first to where its shard
    still owes most, then moves between the fullest and emptiest shard while that evens them."""
    owed = defaultdict(dict)
    for (i, j), amount in moves.items():
        owed[i][j] = amount
    held, load, place = defaultdict(dict), [0] * shards, {}
    for block, size in sorted(blocks.items(), key=lambda b: (-b[1], b[0])):
        quota = owed[block[0]]
        j = max(quota, key=lambda k: (quota[k], k == block[0], -k)) if quota else min(range(shards), key=load.__getitem__)
        quota[j] = quota.get(j, 0) - size
        held[j][block] = size
        load[j] += size
    while True:
        low, high = min(range(shards), key=load.__getitem__), max(range(shards), key=load.__getitem__)
        gap = load[high] - load[low]
        fits = [(abs(gap - 2 * size), size, block) for block, size in held[high].items() if 0 < size < gap]
        if not fits:
            break
        _, size, block = min(fits)
        held[low][block] = held[high].pop(block)
        load[low] += size
        load[high] -= size
    for j, own in held.items():
        place.update(dict.fromkeys(own, j))
    return place


def _measures() -> list[Column]:
    """A text's UTF-8 bytes plus 8, and its checksum."""
    return [
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    ]


def _place(documents: DataFrame, shards: int, old_shards: int, present: str | None) -> tuple[DataFrame, list[int]]:
    """Every document (``row``) with its block and new shard, and the shards that gain or lose a document."""
    spark = documents.sparkSession
    size, crc = _measures()
    lies_in = (crc % old_shards).cast("int")
    lies_in = F.coalesce(F.col(present).try_cast("int"), lies_in) if present else lies_in
    rows = documents.select(
        "doc_id", size, crc, lies_in.alias("old_shard"), F.struct(*documents.columns).alias("row"),
    ).withColumns({
        "block": F.pmod(F.xxhash64("text_crc32"), F.lit(BLOCKS)).cast("int"),
        "part": F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"),
    })
    found = rows.groupBy("old_shard", "block", "part").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    bytes_of, total = defaultdict(int), sum(r["size"] for r in found)
    for r in found:
        bytes_of[r["old_shard"], r["block"]] += r["size"]
    whole = {k for k, size in bytes_of.items() if size * shards <= total}
    unit = {(r["old_shard"], r["block"], r["part"]): (r["old_shard"], r["block"], -1 if (r["old_shard"], r["block"]) in whole else r["part"]) for r in found}
    units = defaultdict(int)
    for r in found:
        units[unit[r["old_shard"], r["block"], r["part"]]] += r["size"]
    sizes = [0] * (max((r["old_shard"] for r in found), default=-1) + 1)
    for (i, _), size in bytes_of.items():
        sizes[i] += size
    capacities = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    place = place_blocks(units, min_cost_transfers(sizes, capacities), shards)
    offset, table = [0] * shards, []
    for r in sorted(found, key=lambda r: (r["old_shard"], r["block"], r["part"])):
        key = r["old_shard"], r["block"], r["part"]
        j = place[unit[key]]
        table.append((*key, j, offset[j]))
        offset[j] += r["n"]
    moved = spark.createDataFrame(table, "old_shard int, block int, part int, shard int, first long")
    changed = {k for i, _, _, j, _ in table if i != j for k in (i, j) if k < shards}
    return rows.join(F.broadcast(moved), ["old_shard", "block", "part"]), sorted(changed)


def _with_slots(placed: DataFrame) -> DataFrame:
    order = Window.partitionBy("shard", "part", "old_shard", "block").orderBy("doc_id", "text_crc32", "size")
    return placed.withColumn("slot", F.col("first") + F.row_number().over(order) - 1)


COLUMNS = ["doc_id", "size", "text_crc32", "old_shard", "shard", "slot"]


def reshard(documents: DataFrame, shards: int = 24, old_shards: int = 16, present: str | None = None) -> DataFrame:
    """Spreads documents over ``shards`` shards of nearly equal bytes, moving the fewest.

    documents (doc_id, text) -> doc_id, size, text_crc32, old_shard, shard, slot. ``present`` names the
    column with each document's present shard. Without it, or where it holds no number, documents are taken
    to lie in ``old_shards`` shards by their text's checksum. ``size`` is the text's UTF-8 bytes (null: none) plus 8; ``slot`` numbers
    a shard's documents from 0 without gaps. Equal texts of one present shard stay together unless
    they outweigh a whole new shard. Other columns are ignored; repeated rows each get a slot.
    """
    return _with_slots(_place(documents, shards, old_shards, present)[0]).select(*COLUMNS)


def write_affected_shards(documents: DataFrame, path: str, shards: int = 24, old_shards: int = 16, present: str | None = None) -> DataFrame:
    """Places documents as ``reshard`` does and writes anew, under the new folder ``path``, the shards
    that gain or lose a document.

    Files lie in a folder per shard and hold all columns of the documents, their slot and their old
    shard. Columns of the documents with these names are written with ``document_`` before them. Returns the columns of ``reshard``, read from the files for the shards written; the
    others keep their present files. The texts are moved once, to the tasks that write them.
    """
    placed, changed = _place(documents, shards, old_shards, present)
    affected = F.col("shard").isin(changed)
    kept = _with_slots(placed).where(~affected).select(*COLUMNS)
    if not changed:
        return kept
    own = [F.col("row")[c].alias(f"document_{c}" if c in ("slot", "old_shard", "shard") else c) for c in documents.columns]
    moved = _with_slots(placed.where(affected).repartition("shard", "part")).select(*own, "old_shard", "slot", "shard")
    written = write_table(moved, path, ["shard"]).select("doc_id", *_measures(), "old_shard", "shard", "slot")
    return written if len(changed) == shards else written.unionByName(kept)
