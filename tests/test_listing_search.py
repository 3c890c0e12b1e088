"""Listing search equals scoring every listing for every phrase."""

import math
import os
import re
import unicodedata
from collections import Counter

import pytest

from gavel.operators.search import leading_terms, listing_search
from gavel.plans import jobs

from compare import duck

ITEM, CATEGORY = "item_id long, title string, description string", "category_id long, category_name string, category_description string"


def words(*texts):
    text = unicodedata.normalize("NFKC", " ".join(t for t in texts if t is not None)).lower()
    return re.findall(r"[^\W_]+", "".join(c if unicodedata.category(c) == "Nd" or c.isalpha() else " " for c in text))


def brute_force(items, categories, k=10):
    held = {i: Counter(words(*texts)) for i, *texts in items}
    holders = Counter(t for terms in held.values() for t in terms)
    mean = sum(c.total() for c in held.values()) / max(1, len(held))
    out = []
    for category, *texts in categories:
        scores = []
        for item, terms in held.items():
            score = sum(
                math.log(1 + (len(held) - holders[t] + 0.5) / (holders[t] + 0.5)) * 2.2 * terms[t] / (terms[t] + 0.3 + 0.9 * terms.total() / mean)
                for t in set(words(*texts)) if t in terms)
            if round(score, 6) > 0:
                scores.append((-round(score, 6), item))
        out += [(category, n, item, -score) for n, (score, item) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def same(found, want):
    found = sorted(map(tuple, found))
    assert [r[:3] for r in found] == [r[:3] for r in want]
    assert all(abs(a[3] - b[3]) < 2e-6 for a, b in zip(found, want))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_scoring_all(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    items = duck(root).sql("SELECT item_id, title, description FROM item").fetchall()
    categories = duck(root).sql("SELECT category_id, category_name, category_description FROM category").fetchall()
    same(jobs.listing_search(spark, root).collect(), brute_force(items, categories))


def test_odd_texts_and_ties(spark):
    items = [(i, "red lamp", None) for i in range(30, 0, -1)] + [
        (31, None, None), (32, "", "  "), (33, "ＲＥＤ ﬁne-art", "x_1 café"), (34, "lamp " * 50_000, "red"), (35, "٣ lamps", "straße")]
    categories = [(1, "Red", "lamp LAMP"), (2, "fine art", None), (3, "café", "1"), (4, None, None), (5, "nothing like it", ""), (6, "٣", "STRASSE")]
    found = listing_search(spark.createDataFrame(items, ITEM), spark.createDataFrame(categories, CATEGORY)).collect()
    same(found, brute_force(items, categories))
    assert [r.item_id for r in sorted(found) if r.category_id == 1] == list(range(1, 11))
    assert {r.category_id for r in found} == {1, 2, 3, 6}


def test_no_listings(spark):
    none = spark.createDataFrame([], ITEM)
    assert listing_search(none, spark.createDataFrame([(1, "red", None)], CATEGORY)).collect() == []
    assert listing_search(spark.createDataFrame([(1, "red", None)], ITEM), spark.createDataFrame([], CATEGORY)).collect() == []


def test_common_terms_find_no_candidates(spark):
    gains = spark.createDataFrame([(i, "the", 0.1) for i in range(50)] + [(i, "lamp", 3.0) for i in range(12)], "item_id long, term string, gain double")
    phrases = spark.createDataFrame([(1, "the"), (1, "lamp"), (2, "the")], "category_id long, term string")
    assert sorted(map(tuple, leading_terms(phrases, gains, 10).collect())) == [(1, "lamp"), (2, "the")]
