"""The filter audit, best-fit packing and vector codes against brute force on small made-up rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import tiktoken

from gavel.llm.best_fit import OpenSequences, best_fit_documents
from gavel.llm.byte_bpe import PATTERN
from gavel.llm.filter_audit import audit_filters
from gavel.llm.vector_codes import CellCache, compress_vectors

RANKS = {bytes([i]): i for i in range(256)} | {b"wo": 256, b"rd": 257, b"word": 258, b" word": 259}


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {letter for letter, fails in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
    }.items() if fails}


def expected_audit(rows, labels):
    """rows (doc_id, text, lang) and labels {doc_id: (quality, toxic)} -> counts of every part, order and step."""
    least = {}
    for i, text, _ in rows:
        least[text or ""] = min(least.get(text or "", i), i)
    fails = [(lang or "", failed(text or "") | ({"E"} if i > least[text or ""] else set()), labels.get(i, (0, 0))) for i, text, lang in rows]
    found = {}
    for part in {p for p, *_ in fails}:
        own, shapley = [(f, label) for p, f, label in fails if p == part], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                out = [x for x in left if letter in x[0]]
                left = [x for x in left if letter not in x[0]]
                shapley[letter] += len(out)
                found[part, "".join(order), step] = [
                    len(left), len(out), sum(letter in f for f, _ in own) - len(out), sum(f == {letter} for f, _ in own),
                    sum(label[0] == 1 for _, label in out), sum(label[1] == 1 for _, label in out),
                ]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in found.items()}


def test_filter_audit_retracts_first_copies(spark, odd_texts, tmp_path):
    long = " ".join(f"w{i}" for i in range(150))
    texts = [*odd_texts.values(), long, long + " $", long.upper(), "same " * 200, "A&B", " lead and trail "]
    rows = [(1000 - k, text, ["en", "fr", None][k % 3]) for k, text in enumerate(texts * 3)] + [(2000, long, "en"), (2000, long, "en"), (7, None, "de")]
    labels = {i: (i % 2, int(i % 5 == 0)) for i, *_ in rows if i % 3}
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, fails string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(5, None, None)], "doc_id long, quality int, toxic int")
    want = expected_audit(rows, labels)
    for files in (1, 6):
        # Ids fall from file to file, so later batches displace what earlier ones counted.
        path = f"{tmp_path}/{files}.parquet"
        frame.repartitionByRange(files, -frame.doc_id).write.parquet(path)
        found = audit_filters(spark, path, marks, batches=files)
        assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == want
    frame.where("false").write.parquet(f"{tmp_path}/none.parquet")
    assert audit_filters(spark, f"{tmp_path}/none.parquet", marks).count() == 0


def test_segment_tree_finds_the_tightest_sequence():
    rng, length = np.random.default_rng(3), 37
    ours, room = OpenSequences(length), []
    for piece in rng.integers(1, length + 1, 3000).tolist():
        fitting = [left for left in room if left >= piece]
        assert ours.tightest(piece) == min(fitting, default=None)
        number, offset = ours.place(piece)
        if not fitting:
            assert number == len(room) and offset == 0
            room.append(length)
        assert room[number] == length - offset == min(fitting, default=length)
        room[number] -= piece


def test_best_fit_packs_every_token_once(spark, odd_documents, odd_texts, no_documents):
    encode = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={}).encode_ordinary
    for groups in (1 << 15, 4):
        pieces, sequences = defaultdict(list), defaultdict(list)
        for r in best_fit_documents(odd_documents, RANKS, length=64, group_rows=groups, keep_ids=True).collect():
            pieces[r.doc_id].append(r)
            sequences[r.sequence_id].append(r)
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
        for i, text in odd_texts.items():
            own = sorted(pieces[i], key=lambda r: r.piece)
            assert sum((r.ids for r in own), []) == encode(text or "") + [2]
            assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 64 for r in own[1:])
            assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        for own in sequences.values():
            own.sort(key=lambda r: r.offset)
            assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))] and sum(r.length for r in own) <= 64
    assert best_fit_documents(no_documents, RANKS).count() == 0


def test_repeated_documents_are_packed_each(spark):
    docs = spark.createDataFrame([(1, "x" * 30)] * 9, "doc_id long, text string")
    rows = best_fit_documents(docs, RANKS, length=64).collect()
    assert len(rows) == 9 and sorted(Counter(r.sequence_id for r in rows).values()) == [1, 2, 2, 2, 2]


def test_cells_keep_the_nearest_entry():
    rng = np.random.default_rng(4)
    for step in (1, 16, 500):
        entries = rng.integers(-300, 300, (50, 3))
        entries[7] = entries[30]  # a tie for everything near them
        parts = np.concatenate([rng.integers(-400, 400, (500, 3)), entries])
        apart = ((parts[:, None] - entries) ** 2).sum(axis=2)
        cache = CellCache(entries, step, cells=100)
        for half in (parts[:200], parts[200:], parts):
            found, least = cache.nearest(half)
            apart = ((half[:, None] - entries) ** 2).sum(axis=2)
            assert (found == apart.argmin(axis=1)).all() and (least == apart.min(axis=1)).all()


def expected_codes(rows, parts, entries, rounds):
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    own = np.array([[int(np.floor(1024 * float(np.float32(x)))) for x in v] for _, v, _ in kept]).reshape(len(kept), parts, -1)
    books = own[:entries].copy()
    assign = lambda: ((own[:, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(rounds):
        near = assign().argmin(axis=1)
        for k in range(len(books)):
            for p in range(parts):
                if (near[:, p] == k).any():
                    books[k, p] = np.floor_divide(own[near[:, p] == k, p].sum(axis=0), (near[:, p] == k).sum())
    apart = assign()
    error = apart.min(axis=1).sum(axis=1)
    label = Counter()
    for (_, _, name), e in zip(kept, error):
        label[name] += int(e)
    digest = hashlib.sha256(",".join(str(x) for x in books.transpose(1, 0, 2).ravel()).encode()).hexdigest()
    return {i: (bytes(c.tolist()).hex(), int(e), label[name], digest) for (i, _, name), c, e in zip(kept, apart.argmin(axis=1), error)}


def test_vector_codes_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist(), [None, 1, 2][i % 3]) for i, v in enumerate(rng.normal(0, 0.2, (400, 8)))]
    rows += [(500 + i, rows[3][1], 1) for i in range(50)]
    rows += [(900, None, 1), (-5, [float("nan")] * 8, 1), (901, [None] * 8, 2), (902, [float("inf")] * 8, 2), (-1, [0.0] * 8, 7)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string").repartition(5)
    for parts, entries, rounds in ((4, 256, 4), (2, 16, 3)):
        found = {r.vec_id: tuple(r[1:]) for r in compress_vectors(frame, parts, entries, rounds).collect()}
        assert found == expected_codes(rows, parts, entries, rounds)
    assert compress_vectors(frame.where("false")).count() == 0
    assert compress_vectors(frame.where("vec_id = 900")).count() == 0


def test_uneven_and_huge_vectors_have_codes(spark):
    frame = spark.createDataFrame([(1, [0.5], None), (2, [0.5, 0.0], None), (3, [], 1), (4, [1e30, -1e30, 1.0], 2), (None, [1.0], 2)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in compress_vectors(frame).collect()}
    assert len(found) == 5 and found[1].code == found[2].code and all(r.error == 0 for r in found.values())
