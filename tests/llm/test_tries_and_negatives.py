"""SimHash components, the prefix trie of conversations and hard negatives, against brute force.

All texts, chat turns and vectors here are made up for the tests.
"""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from kpiwatch.llm import hard_negatives, prefix_trie, simhash_trie
from kpiwatch.llm.tables import find_package, skewed_lookup


@pytest.fixture(autouse=True)
def package(spark):
    find_package(spark)


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_of(values):
    """Brute-force components of values that differ in at most three bits."""
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 3 and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_simhash_components_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("sun moon star cloud rain wind snow hail".split()) for _ in range(rng.choice([4, 80, 400])))
             for _ in range(25)]
    texts += [texts[0], texts[1].upper(), texts[2] + " end", None, "", " \t\n", "one", "two words", "É Ω 漢字 x", "a " * 70_000]
    rows = [(100 - i, t, "clash", "clash") for i, t in enumerate(texts)] + [(100, texts[0], "clash", "clash"), (None, texts[3], "", "")]
    found = simhash_trie.simhash_components(spark.createDataFrame(rows, "doc_id long, text string, bits string, root string")).collect()
    prints = [plain_simhash(t) for _, t, *_ in rows]
    least = defaultdict(lambda: 10**9)
    roots = roots_of(prints)
    for root, (doc_id, *_) in zip(roots, rows):
        least[root] = min(least[root], 10**9 if doc_id is None else doc_id)
    expected = sorted((str(d), f"{p:016x}", least[r]) for r, (d, *_), p in zip(roots, rows, prints))
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in found) == expected


@pytest.mark.parametrize("part", [1 << 18, 40])
def test_trie_join_links_all_near_fingerprints(spark, monkeypatch, part):
    """Also where parts of the trie are split into pairs of nodes."""
    monkeypatch.setattr(simhash_trie, "PART", part)
    rng = random.Random(part)
    values = {rng.getrandbits(64) for _ in range(100)} | {0, 2**64 - 1}
    for base in [rng.getrandbits(64), 0xFFFF << 48]:
        values |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(250)}
    values = sorted(values)
    signed = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "bits long")
    at = {v: i for i, v in enumerate(values)}
    root = list(range(len(values)))
    for a, b in simhash_trie.near_fingerprints(signed).collect():
        a, b = at[a % 2**64], at[b % 2**64]
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = [new if r == old else r for r in root]
    assert root == roots_of(values)


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []

    def visit(node):
        below = [visit(child) for child in children[node]]
        leaves = sum(n for n, _ in below) or 1
        saved = sum(s for _, s in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                     leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if conversations:
        visit(())
    return sorted(rows, key=lambda r: r[:2])


def test_prefix_trie_equals_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    rows = []
    for conv_id in [*range(-3, 60), 70_000, 10**12]:
        for turn in range(rng.randint(0, 5)):
            rows.append((conv_id, turn if turn else None, rng.choice(["user", None]), rng.choice(["hi", "漢字", "", None]), "clash"))
    rows += [rows[0], (None, 1, "user", "no id", "clash")] + [(99, i, "user", "on and on", "clash") for i in range(300)]
    conversations = defaultdict(list, {c: [] for c in (500, 501)})
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            key = hashlib.md5((hashlib.md5((role or "").encode()).hexdigest() + (text or "")).encode()).digest()
            conversations[conv_id].append((turn is not None, turn or 0, role or "", key, text or ""))
    conversations = {c: [(t[2], t[4]) for t in sorted(turns)] for c, turns in conversations.items()}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(500,), (501,), (500,), (99,)], "conv_id long")
    found = prefix_trie.prefix_trie(turns, ids).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == plain_trie(conversations)
    assert prefix_trie.prefix_trie(turns.limit(0)).collect() == []


def test_spilling_queue_keeps_its_order():
    rng = random.Random(2)
    items = [(rng.randint(0, 50), i) for i in range(2000)]
    queue = prefix_trie.SpillingQueue(held=100)
    for item in items:
        queue.push(item)
    assert len(queue.runs) > 10
    for key in range(51):
        assert sorted(queue.pop_with((key,))) == sorted(i for i in items if i[0] == key)


def plain_negatives(rows, anchors):
    """``rows``: id to (label, integer vector)."""
    dot = lambda a, b: sum(int(x) * int(y) for x, y in zip(rows[a][1], rows[b][1]))
    out = []
    for a in anchors:
        scored = sorted((-dot(a, b), b) for b in rows if b != a)
        for p, positive in [s for s in scored if rows[s[1]][0] == rows[a][0]][:5]:
            near = [s for s in scored if rows[s[1]][0] != rows[a][0] and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(a, positive, i + 1, n, -p, -s) for i, (s, n) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("size", [1, 1e5])
def test_hard_negatives_equal_brute_force(spark, size):
    rng = np.random.Generator(np.random.PCG64(4))
    centres = rng.normal(size=(6, 12))
    vectors = size * (centres[rng.integers(0, 6, 900)] + 0.3 * rng.normal(size=(900, 12)))
    rows = [(i, int(rng.integers(0, 3)), v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(1000 + i, 1, rows[0][2], "clash") for i in range(8)] + [rows[3], (2000, 0, [0.0] * 12, ""), (2100, 2, [5.0 * size], "")]
    odd = [(3000, None, rows[0][2], ""), (3100, 1, None, ""), (3200, 1, [1.0, None], ""), (3300, 1, [float("nan")] * 12, ""),
           (3400, 1, [1e300] * 12, ""), (None, 1, rows[0][2], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, length string")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 50 == 0, block_rows=300).collect()
    whole = {i: (label, np.floor(256 * np.pad(v, (0, 12 - len(v)))).astype(np.int64)) for i, label, v, _ in rows}
    assert sorted(map(tuple, found)) == plain_negatives(whole, [i for i in whole if i % 50 == 0])
    assert len(found) > 100
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 50 == 0).collect() == []


def test_skewed_lookup_finds_frequent_and_rare_keys(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") < 2000, 0).otherwise(F.col("id")).alias("key"))
    table = rows.groupBy("key").agg(F.count("*").alias("uses"), F.max("id").alias("last")).where("key != 4000")
    found = skewed_lookup(rows, table, "key", "uses")
    assert found.count() == 4999 and found.where("key = 0 AND last = 1999").count() == 2000
