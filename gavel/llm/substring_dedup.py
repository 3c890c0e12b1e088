"""Removes passages of many words that occur more than once in a corpus.

Runs of ``window`` consecutive words are the edges of a de Bruijn graph over the corpus. There is
about one per word, so they are compacted before Spark moves them: every window has an anchor,
the leftmost of its short word runs with the smallest hash, and neighbouring windows with one
anchor form a path. Equal windows have equal anchors at equal places, so

- a path whose anchor occurs once is unique text;
- if all paths through an anchor are equal, none of them branches, and each of their windows
  occurs as often as the path (one row settles about a dozen windows);
- where paths through an anchor differ, the graph branches, and their single windows are
  compared, read again from the source text at the paths' coordinates.

Counts are aggregates with a partial step, so a passage found in a third of all documents is
combined before it is shuffled. Windows are compared by 128 bits of hash.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.words import Words, gram_hash, running_total, slices, words_of
from gavel.sources.tables import new_output_path, write_table

ANCHOR_WORDS = 12


def _window_starts(words: Words, window: int) -> np.ndarray:
    """Indices of the words at which a whole window of their text begins."""
    room = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(len(words.hashes))
    return np.flatnonzero(room >= window)


def _anchors(total: np.ndarray, starts: np.ndarray, window: int, short: int) -> np.ndarray:
    """For each window the index of its anchor. Hash bits stand above the index, so that the
    minimum takes the leftmost of equal short runs."""
    n = len(total) - short
    best = gram_hash(total, np.arange(n), short) >> np.uint64(26) << np.uint64(26) | np.arange(n, dtype=np.uint64)
    span, width = window - short + 1, 1
    while 2 * width <= span:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    return (np.minimum(best[starts], best[starts + span - width]) & np.uint64((1 << 26) - 1)).astype(np.int64)


def _paths(words: Words, window: int):
    """Paths of windows sharing an anchor: (text, first word in the text, windows, anchor hash, path hash)."""
    starts = _window_starts(words, window)
    if not len(starts):
        return None
    total, short = running_total(words.hashes), min(ANCHOR_WORDS, window)
    anchor = _anchors(total, starts, window, short)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    text = np.searchsorted(words.bounds, begin, "right") - 1
    return (
        text, begin - words.bounds[text], windows,
        gram_hash(total, anchor[first], short), gram_hash(total, begin, windows + window - 1),
    )


def window_paths(documents: DataFrame, window: int = 35) -> DataFrame:
    """documents (doc_id, text) -> doc_id, start, windows, anchor, path; one row per path."""

    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for i, j in slices(texts):
                found = _paths(words_of(texts.slice(i, j - i)), window)
                if found:
                    text, start, windows, anchor, path = found
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(text + i)), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)),
                         pa.array(anchor.view(np.int64)), pa.array(path.view(np.int64))],
                        ["doc_id", "start", "windows", "anchor", "path"],
                    )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start int, windows int, anchor long, path long"
    )


def _branching_windows(texts: DataFrame, window: int) -> DataFrame:
    """texts (doc_id, text, paths: start and windows) -> doc_id, start, and 128 bits of hash per window."""

    def run(batches):
        for batch in batches:
            ids, texts_, paths = batch.column(0), batch.column(1), batch.column(2)
            for i, j in slices(texts_):
                words = words_of(texts_.slice(i, j - i))
                rows = paths.slice(i, j - i)
                spans = rows.flatten()
                if not len(spans):
                    continue
                count = np.diff(rows.offsets.to_numpy())
                text = np.repeat(np.arange(j - i), count)
                start, windows = (spans.field(k).to_numpy() for k in ("start", "windows"))
                text, start = np.repeat(text, windows), np.repeat(start, windows)
                start = start + np.arange(len(start)) - np.repeat(np.cumsum(windows) - windows, windows)
                at = words.bounds[text] + start
                total = running_total(words.hashes)
                again = running_total(words.hashes ^ np.uint64(0x5851F42D4C957F2D))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(text + i)), pa.array(start.astype(np.int32)),
                     pa.array(gram_hash(total, at, window).view(np.int64)), pa.array(gram_hash(again, at, window).view(np.int64))],
                    ["doc_id", "start", "code", "code2"],
                )

    return texts.mapInArrow(run, "doc_id long, start int, code long, code2 long")


def repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Coordinates of repeated text: documents (doc_id, text) -> doc_id, start, windows.

    Each row says that the ``windows`` windows from word ``start`` on also begin elsewhere in the
    corpus, the same document included. Documents need distinct ids.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    paths = write_table(window_paths(documents, window), new_output_path(spark, "window_paths"))
    anchors = (
        paths.groupBy("anchor").agg(F.count("*").alias("n"), F.min("path").alias("a"), F.max("path").alias("b"))
        .where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("branches"))
    )
    shared = write_table(
        paths.join(anchors, "anchor").select("doc_id", "start", "windows", "branches"), new_output_path(spark, "shared_paths")
    )
    branching = shared.where("branches").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("paths")
    )
    windows = write_table(
        _branching_windows(documents.join(branching, "doc_id").select("doc_id", "text", "paths"), window),
        new_output_path(spark, "branching_windows"),
    )
    repeated = windows.groupBy("code", "code2").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    single = windows.join(repeated, ["code", "code2"], "left_semi").select("doc_id", "start", F.lit(1).alias("windows"))
    return shared.where(~F.col("branches")).select("doc_id", "start", "windows").unionByName(single)


def _cut(text: str, spans, window: int) -> tuple[list[bytes], int, str]:
    """Kept words, number of words, and the text without the removed words."""
    data = (text or "").encode()
    words = data.split()
    if not spans:
        return words, len(words), text
    keep = np.ones(len(words) + 1, np.int64)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.array([s["start"] for s in spans])
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + np.array([s["windows"] for s in spans]) + window - 1, -1)
    keep = np.cumsum(edges)[:-1] == 0
    kept = [w for w, k in zip(words, keep) if k]
    return kept, len(words), b" ".join(kept).decode()


def drop_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Removes every word covered by a window of words that also begins anywhere else.

    documents (doc_id, text) -> doc_id, n_words, n_removed, kept_sha256, text. Other columns are
    ignored. ``text`` is the input text where nothing was removed (null stays null), else the kept
    words joined by one space; ``kept_sha256`` is the hex digest of the kept words joined by one
    space. Texts shorter than a window, empty and null ones lose nothing. All copies of a repeated
    passage go, the first one included.
    """
    documents = documents.select("doc_id", "text")
    spans = repeated_passages(documents, window).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("spans")
    )

    def run(batches):
        for batch in batches:
            out = []
            texts = batch.column(1)
            for i, j in slices(texts, 8 << 20):
                part = batch.slice(i, j - i)
                for doc, text, found in zip(*(part.column(k).to_pylist() for k in range(3))):
                    kept, n, rest = _cut(text, found, window)
                    out.append((doc, n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest(), rest))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", "text"],
                )
                out = []

    return documents.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_sha256 string, text string"
    )
