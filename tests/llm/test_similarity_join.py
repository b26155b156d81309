"""Similarity join and comparison in buckets against brute force. All texts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm import bucket_links, near_dedup, similarity_join


def brute_force(rows: list[tuple], percent: int) -> set[tuple]:
    sets, first = {}, {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        first[i] = i
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(first[a], first[b])
            changed |= first[a] != low or first[b] != low
            first[a] = first[b] = low
    return {(i, len(sets[i]), first[i]) for i, _ in rows}


@pytest.fixture(scope="module")
def rows():
    """Copies with few and many changes, common passages, short and odd texts."""
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdef") for _ in range(r.randint(2, 6)))
    passage = [word() for _ in range(60)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(r.choice((8, 60, 200)))]
        for _ in range(r.randint(2, 9)):
            copy = list(base)
            for _ in range(r.randint(0, max(1, len(base) // 30))):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([*passage, *(word() for _ in range(r.choice((5, 12, 15, 40))))]) for _ in range(40)]
    texts += [texts[0].upper(), None, "", " \n", "one two", "One  two", "two one", "a b c d e", "a b c d e f"]
    return list(enumerate(texts))


def test_join_finds_every_link(spark, rows):
    docs = spark.createDataFrame([(*row, 5, "x") for row in rows], "doc_id long, text string, bucket int, prefix string").repartition(4)
    found = similarity_join.join_similar(docs)
    assert {tuple(row) for row in found.collect()} == brute_force(rows, 80)
    assert similarity_join.join_similar(docs.where("doc_id < 0")).count() == 0
    odd = spark.createDataFrame([*rows[:3], rows[0], (None, rows[0][1]), (None, None)], "doc_id long, text string")
    assert similarity_join.join_similar(odd).where("doc_id is null and component_id is null").count() == 2


def test_large_groups_lose_no_link(spark, monkeypatch):
    """Small blocks, so that groups are compared with one member first and then in blocks;
    many copies are too far from that member but near to others."""
    r = random.Random(9)
    monkeypatch.setattr(bucket_links, "BLOCK", 8)
    monkeypatch.setattr(bucket_links, "SPOKES", 16)
    base = [f"w{i}" for i in range(120)]
    made = []
    for i in range(90):
        copy = list(base)
        for at in r.sample(range(0, 120, 6), r.randint(0, 7)):
            copy[at] = f"new{r.randrange(4)}"
        made.append((i, " ".join(copy)))
    docs = spark.createDataFrame(made, "doc_id long, text string")
    for percent, find in ((80, similarity_join.join_similar), (85, near_dedup.near_duplicates)):
        found = {tuple(row) for row in find(docs).select("doc_id", "n_shingles", "component_id").collect()}
        assert found == brute_force(made, percent)


def test_number_of_orders_changes_no_result(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    ranks = similarity_join.shingle_ranks(docs)
    assert 50 < (ranks > 0).sum() < 5_000
    want = brute_force(rows, 80)
    for orders in (1, 4):
        assert {tuple(row) for row in similarity_join.join_similar(docs, orders=orders).collect()} == want
    assert similarity_join.join_similar(docs).agg(F.count_distinct("component_id")).first()[0] == len({c for *_, c in want})
