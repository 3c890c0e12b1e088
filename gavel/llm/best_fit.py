"""Packs tokenised documents into as few training sequences as it can, by best fit decreasing.

Only documents longer than a sequence are cut. Pieces that fill a sequence need no packing. The others
are dealt to groups of bounded size, which tasks pack side by side: longest first, each piece into
the open sequence that it fills best. A segment tree over the room left finds that sequence. A
group leaves only its last few sequences part empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.packing import token_pieces
from gavel.sources.tables import new_output_path, write_table


class OpenSequences:
    """Open sequences by the room left in them. A node of the tree is true while any sequence with room in
    its range is open; leaf ``size + r`` stands for room r, so finding, opening and filling one take
    logarithmic time."""

    def __init__(self, length: int):
        self.length, self.size = length, 1 << length.bit_length()
        self.tree, self.open, self.count = bytearray(2 * self.size), [[] for _ in range(length + 1)], 0

    def tightest(self, piece: int) -> int | None:
        """The least room that holds the piece."""
        tree, node = self.tree, self.size + piece
        if tree[node]:
            return piece
        while node & 1 or not tree[node + 1]:  # up to the nearest range on the right that holds one
            node >>= 1
            if node <= 1:
                return None
        node += 1
        while node < self.size:
            node = 2 * node + (not tree[2 * node])
        return node - self.size

    def _mark(self, room: int, filled: bool) -> None:
        tree, node = self.tree, self.size + room
        while node and tree[node] != filled:
            tree[node] = filled
            node >>= 1
            filled = tree[2 * node] or tree[2 * node + 1] if node else 0

    def place(self, piece: int) -> tuple[int, int]:
        """Puts a piece where it leaves the least room: the sequence's number and the piece's offset there."""
        room = self.tightest(piece)
        if room is None:
            room, number = self.length, self.count
            self.count += 1
        else:
            number = self.open[room].pop()
            if not self.open[room]:
                self._mark(room, 0)
        left = room - piece
        if left:
            self.open[left].append(number)
            if len(self.open[left]) == 1:
                self._mark(left, 1)
        return number, self.length - room


def best_fit_documents(
    documents: DataFrame, ranks: dict[bytes, int], length: int = 1024, end_id: int = 2, group_rows: int = 1 << 15, keep_ids: bool = False
) -> DataFrame:
    """Packs all documents into few sequences of at most ``length`` tokens.

    documents (doc_id, text) -> doc_id, piece, start, length, ids_crc32, sequence_id, offset[, ids], one row
    per piece. ``ranks`` is a byte-level BPE vocabulary; ``end_id`` follows each document's ids. A
    document longer than a sequence is cut into whole sequences, and its first piece holds the rest. Sequences
    are filled gapless from offset 0; their ids are distinct, not consecutive. A null or empty text is its
    end token alone. Other columns are ignored; repeated rows are packed each; an empty table gives no
    rows. A task packs about ``group_rows`` pieces, whatever the number of documents.
    """
    spark = documents.sparkSession
    pieces = write_table(
        token_pieces(documents, ranks, length, end_id, keep_ids, short_first=True), new_output_path(spark, "best_fit_pieces")
    ).withColumn("row", F.monotonically_increasing_id())
    whole, rest = pieces.where(F.col("length") == length), pieces.where(F.col("length") < length)
    groups = -(-rest.count() // group_rows) or 1
    columns = ["doc_id", F.ceil(F.col("start") / length).cast("int").alias("piece"), "start", F.col("length").cast("long").alias("length"), "ids_crc32"]

    def pack(group: pa.Table) -> pa.Table:
        lengths, place = group["length"].to_numpy(), OpenSequences(length).place
        order = np.argsort(-lengths, kind="stable")
        places = np.empty((len(lengths), 2), np.int64)
        places[order] = [place(piece) for piece in lengths[order].tolist()]
        number = (group["group"].to_numpy().astype(np.int64) << 32) + places[:, 0]
        return group.drop_columns(["group"]).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(places[:, 1]))

    rest = rest.select(*columns, *["ids"] * keep_ids, F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
    schema = rest.drop("group").schema.add("sequence_id", "long").add("offset", "long")
    # A sequence that one piece fills has a negative id.
    alone = whole.select(*columns, *["ids"] * keep_ids, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return rest.groupBy("group").applyInArrow(pack, schema).unionByName(alone)
