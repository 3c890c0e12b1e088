"""Text operators against brute force on small odd rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import tiktoken

from gavel.llm import jaccard_join
from gavel.llm.byte_bpe import PATTERN, encode_documents
from gavel.llm.fingerprints import fingerprint_edits, id_ranges, near_fingerprints, with_next_text
from gavel.llm.jaccard_join import near_duplicates, size_tiles
from gavel.llm.packing import pack_documents, pack_histogram
from gavel.llm.quality_rules import fit_rules, score_documents
from gavel.llm.substring_dedup import drop_repeated_passages

RANKS = {bytes([i]): i for i in range(256)} | {
    token: 256 + i for i, token in enumerate([b"wo", b"rd", b"word", b" word", b"on", b"one", b" t", b"ww", b"wwww", b"\xc3\xa9"])
}


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def sha(data):
    return hashlib.sha256(data).hexdigest()


def expected_ids(texts):
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
    return {i: encoding.encode_ordinary(t or "") for i, t in texts.items()}


def test_encoding_equals_the_library_and_decodes_back(odd_documents, odd_texts, no_documents):
    found = {r.doc_id: r for r in encode_documents(odd_documents, RANKS).collect()}
    for i, ids in expected_ids(odd_texts).items():
        assert found[i].ids == ids and found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == sha(np.array(ids, "<u4").tobytes())
        assert found[i].decoded_sha256 == sha((odd_texts[i] or "").encode())
    assert encode_documents(no_documents, RANKS).count() == 0


def test_packing_holds_every_token_once(odd_documents, odd_texts, no_documents):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(odd_documents, RANKS, length=64, keep_ids=True).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
    for i, ids in expected_ids(odd_texts).items():
        own = sorted(pieces[i], key=lambda r: r.start)
        assert sum((r.ids for r in own), []) == ids + [0] and {r.doc_tokens for r in own} == {len(ids) + 1}
    assert sorted(sequences) == list(range(len(sequences)))
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 64
    assert pack_documents(no_documents, RANKS).count() == 0


def test_patterns_use_up_the_histogram():
    counts = {1: 7, 5: 100, 31: 10, 33: 9, 64: 3}
    used = Counter()
    for pattern, n in pack_histogram(counts, 64).items():
        assert sum(pattern) <= 64
        used.update({k: v * n for k, v in Counter(pattern).items()})
    assert used == counts


def test_repeated_windows_are_removed(odd_documents, odd_texts, no_documents):
    for window in (5, 35):
        seen = Counter(tuple(w[i : i + window]) for t in odd_texts.values() for w in [words(t)] for i in range(len(w) - window + 1))
        found = {r.doc_id: r for r in drop_repeated_passages(odd_documents, window).collect()}
        for i, text in odd_texts.items():
            own = words(text)
            gone = {j for s in range(len(own) - window + 1) if seen[tuple(own[s : s + window])] > 1 for j in range(s, s + window)}
            kept = " ".join(w for j, w in enumerate(own) if j not in gone)
            assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (len(own), len(gone), sha(kept.encode()))
            assert found[i].text == (kept if gone else text)
    assert drop_repeated_passages(no_documents).count() == 0


def test_near_duplicates_equal_brute_force(odd_documents, odd_texts, no_documents):
    sets = {}
    for i, text in odd_texts.items():
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k : k + 5]) for k in range(len(own) - 4)} or ({tuple(own)} if own else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(odd_documents).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates(no_documents).count() == 0


def test_tiles_meet_where_sizes_allow_a_link(spark):
    every = [5] * 40 + [6, 7, 8] * 10 + list(range(10, 200, 3))
    sizes = {1: every, 2: every[:75]}
    rows = [(key, i, n) for key in sizes for i, n in enumerate(sizes[key])]
    tiles = defaultdict(list)
    for r in size_tiles(spark.createDataFrame(rows, "key long, doc_id long, n_shingles long"), 75, 16).collect():
        tiles[r.key, r.low, r.high].append(r)
    met = [(key, a.doc_id, b.doc_id) for (key, low, high), own in tiles.items() for a in own for b in own
           if a.doc_id < b.doc_id and (low == high or a.part != b.part)]
    assert len(met) == len(set(met))
    assert set(met) >= {(key, a, b) for key, own in sizes.items() for a, m in enumerate(own) for b, n in enumerate(own)
                        if a < b and 100 * min(m, n) >= 75 * max(m, n)}
    for (_, low, high), own in tiles.items():
        assert 100 * max(r.n_shingles for r in own if r.part == low) >= 75 * min(r.n_shingles for r in own if r.part == high)
    parts = 1 + max(high for key, _, high in tiles if key == 1)
    assert sum(key == 1 for key, *_ in tiles) < parts * (parts + 1) / 2


def test_near_duplicates_over_small_tiles(spark, monkeypatch):
    """Many texts with one opening, and a chain of texts each linked only to the next, in tiles of few rows."""
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 4)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {i: vocabulary[6 * i : 6 * i + 64] for i in range(50)} | {100 + i: vocabulary[: 5 + 9 * i] for i in range(30)}
    sets = {i: {tuple(own[k : k + 5]) for k in range(len(own) - 4)} for i, own in texts.items()}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(spark.createDataFrame([(i, " ".join(own)) for i, own in texts.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == group


def test_fingerprints_follow_texts(odd_documents, odd_texts, no_documents):
    found = {r.doc_id: r for r in fingerprint_edits(odd_documents).collect()}
    order = sorted(odd_texts, reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        text, half = odd_texts[i] or "", len(odd_texts[i] or "") // 2
        edited = text[: len(text) - half] + (odd_texts[following] or "")[:half]
        r = found[i]
        apart = lambda a, b: 1 - (int(a, 16) ^ int(b, 16)).bit_count() / 128
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(edited.encode()))
        assert r.near_edited == apart(r.fingerprint, r.edited_fingerprint)
        assert r.near_next == apart(r.fingerprint, found[following].fingerprint)
    assert found[10].fingerprint == found[11].fingerprint and found[1].fingerprint == "0" * 32
    assert sorted(fingerprint_edits(odd_documents.union(odd_documents)).collect()) == sorted(found.values())
    assert fingerprint_edits(no_documents).count() == 0


def test_ranges_of_ids_stay_even_beside_far_ids(spark):
    ids = spark.range(20_000).union(spark.createDataFrame([(2**61,), (-(2**61),), (10**12,)], "id long")).withColumnRenamed("id", "doc_id")
    sizes = [r["count"] for r in ids.groupBy(id_ranges(ids, rows_per_range=20)).count().collect()]
    assert max(sizes) < 200 and len(sizes) > 250
    texts = ids.where("doc_id % 50 = 0").selectExpr("doc_id", "concat('text ', doc_id) text")
    order = [r.doc_id for r in texts.orderBy("doc_id", ascending=False).collect()]
    found = {r.doc_id: r.next_text for r in with_next_text(texts).where("again = 0").collect()}
    assert found == {i: f"text {j}" for i, j in zip(order, order[1:] + order[:1])}


def test_block_tables_find_all_near_fingerprints(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-(2**63), 2**63, (40, 2))
    rows = {tuple(map(int, x)) for x in base}
    for a, b in base:
        for flips in range(1, 6):
            x, y = int(a), int(b)
            for bit in rng.choice(128, flips, replace=False):
                x, y = (x ^ (1 << int(bit)), y) if bit < 63 else (x, y ^ (1 << int(bit) % 63))
            rows.add((x, y))
    apart = lambda p, q: sum(((u ^ v) & (2**64 - 1)).bit_count() for u, v in zip(p, q))
    prints = spark.createDataFrame(sorted(rows), "a long, b long")
    found = {(tuple(r[:2]), tuple(r[2:4])) for r in near_fingerprints(prints, prints, 3).collect()}
    assert found == {(p, q) for p in rows for q in rows if apart(p, q) <= 3}


def test_quality_rules_tell_held_out_texts_apart(spark, odd_documents, odd_texts):
    good = [(i, f"This is text number {i} and it reads well, as texts do.") for i in range(60)]
    bad = [(100 + i, f"BUY{i} $$$ NOW!!! ### {i} %%% WIN!!!") for i in range(60)]
    documents = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = documents.selectExpr("doc_id", "case when doc_id < 100 then 1 else 0 end quality")
    model = fit_rules(documents, labels.where("doc_id % 3 > 0"))
    scores = {r.doc_id: r.quality_score for r in score_documents(documents, model).where("doc_id % 3 = 0").collect()}
    assert all((score >= 0.7) == (i < 100) for i, score in scores.items())
    odd = score_documents(odd_documents, model)
    assert odd.columns == [*odd_documents.columns, "quality_score"] and odd.where("quality_score between 0 and 1").count() == len(odd_texts)
    assert fit_rules(documents, labels.where("false")).rules == ()
