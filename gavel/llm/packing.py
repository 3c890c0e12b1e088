"""Packs tokenised documents into training sequences of fixed length with little padding.

Documents are cut into pieces of the sequence length; what remains of each is shorter. Only the
histogram of remaining lengths, at most one count per length, decides how they are packed:
shortest-pack-first places lengths longest first, each count into the emptiest sequences that have
room, and records how many sequences follow which pattern of lengths. Pieces of one length are
then numbered in parallel and take the place that the patterns hold for their rank.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.byte_bpe import PATTERN
from gavel.llm.words import slices
from gavel.sources.tables import new_output_path, write_table


def pack_histogram(counts: dict[int, int], capacity: int) -> Counter:
    """Patterns (lengths in a sequence, longest first) and how many sequences follow each.

    Lengths are placed longest first, each piece into the sequence that is least full, the
    shortest pack; if even that has no room, a new one opens. All sequences of one pattern are
    handled together, so the work depends on the number of lengths, not of pieces.
    """
    packs: dict[int, Counter] = defaultdict(Counter)  # tokens in a sequence -> its patterns
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            shortest = min(packs, default=capacity)
            if shortest + length > capacity:
                most = capacity // length
                for each, n in ((most, left // most), (left % most, 1)):
                    if each and n:
                        packs[each * length][(length,) * each] += n
                break
            pattern, n = packs[shortest].popitem()
            placed = min(n, left)
            if n > placed:
                packs[shortest][pattern] = n - placed
            elif not packs[shortest]:
                del packs[shortest]
            packs[shortest + length][pattern + (length,)] += placed
            left -= placed
    return sum(packs.values(), Counter())


def token_pieces(documents: DataFrame, ranks: dict[bytes, int], length: int = 1024, end_id: int = 0, keep_ids: bool = False, short_first: bool = False) -> DataFrame:
    """Cuts tokenised texts: documents (doc_id, text) -> doc_id, start, length, ids_crc32,
    doc_tokens[, ids], one row per piece. ``ranks`` is a byte-level BPE vocabulary; ``end_id``
    follows each document's ids. Names of special tokens are ordinary text. The last piece of a document may be
    short, or the first one with ``short_first``."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    schema = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encode = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={}).encode_ordinary
        for batch in batches:
            for i, j in slices(batch.column(1)):
                part = batch.slice(i, j - i)
                out, held = [], []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = array("I", encode(text or "")).tobytes() + end
                    spare = -len(ids) % (4 * length) if short_first else 0
                    for end_at in range(4 * length - spare, len(ids) + 4 * length, 4 * length):
                        at = max(0, end_at - 4 * length)
                        piece = ids[at:end_at]
                        out.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                    held.append(ids)
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
                if keep_ids:
                    ends = np.cumsum([0, *(row[2] for row in out)], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(held), "<i4")))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][: 5 + keep_ids])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def pack_documents(documents: DataFrame, ranks: dict[bytes, int], length: int = 1024, group_rows: int = 1 << 16, keep_ids: bool = False) -> DataFrame:
    """Packs all documents into sequences of at most ``length`` tokens.

    documents (doc_id, text) -> doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset
    [, ids], one row per piece. A null or empty text is its end token alone. Other columns are
    ignored; repeated rows are packed each. An empty table gives no rows. Sequences are numbered
    from 0 without gaps and filled from offset 0. Pieces of one length are numbered in groups of about
    ``group_rows``, so a task's share doesn't grow with the table.
    """
    spark = documents.sparkSession
    pieces = write_table(token_pieces(documents, ranks, length, keep_ids=keep_ids), new_output_path(spark, "token_pieces"))
    groups = {row["length"]: -(-row["count"] // group_rows) for row in pieces.groupBy("length").count().collect()}
    split = F.array(*(F.lit(groups.get(own, 1)) for own in range(1, length + 1)))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), split[F.col("length") - 1]).cast("int"))
    counted = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).collect()
    counts, first = Counter(), []
    for row in sorted(counted, key=lambda r: (r["length"], r["part"])):
        first.append((row["length"], row["part"], counts[row["length"]]))
        counts[row["length"]] += row["n"]
    # Runs of sequences: in a pattern's sequences, each place of a length takes a run of its ranks.
    runs, taken, sequence = [], Counter(), 0
    for pattern, n in sorted(pack_histogram(counts, length).items()):
        offset = 0
        for own in pattern:
            runs.append((own, taken[own], taken[own] + n, sequence, offset))
            taken[own] += n
            offset += own
        sequence += n
    starts = F.broadcast(spark.createDataFrame(first, "length int, part int, first long"))
    places = defaultdict(list)
    for own, low, high, sequence, offset in runs:
        places[own].append((low, high, sequence, offset))
    table = F.broadcast(spark.createDataFrame(
        [(own, rows) for own, rows in places.items()],
        "length int, runs array<struct<low: long, high: long, sequence: long, offset: long>>",
    ))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(order) - 1).join(starts, ["length", "part"]).withColumn(
        "rank", F.col("rank") + F.col("first")
    )
    run = F.filter("runs", lambda r: (r["low"] <= F.col("rank")) & (F.col("rank") < r["high"]))[0]
    columns = ["doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens"]
    return ranked.join(table, "length").withColumn("run", run).select(
        *columns, (F.col("run.sequence") + F.col("rank") - F.col("run.low")).alias("sequence_id"),
        F.col("run.offset").alias("offset"), *["ids"] * keep_ids,
    )
