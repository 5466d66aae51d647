"""Operators with exact results: tokens, shards, mixes, near-duplicates, neighbours and URL verdicts.

All texts, ids and addresses here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiwatch.llm import (
    chosen_path, histogram_shards, pruned_graph, rank_queue_bpe, source_mix, token_grammar, url_equivalence,
    weighted_fingerprints)
from kpiwatch.llm.tables import find_package

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, score string"


def row(doc_id, text, source="a"):
    return (doc_id, text, "en", source, 1, "clash", "clash", "clash")


@pytest.fixture(scope="module")
def words():
    rng = random.Random(3)
    return [" ".join(rng.choice("red green blue fast slow tree house river stone".split()) + str(rng.randint(0, 99))
                     for _ in range(60)) for _ in range(12)]


@pytest.fixture(scope="module")
def documents(spark, words):
    find_package(spark)
    near = words[0].replace(words[0].split()[30], "changed", 1)
    rows = [row(i, w, "ab"[i % 2]) for i, w in enumerate(words)]
    rows += [row(20, words[0]), row(21, near), row(21, near), row(22, None, None), row(23, ""), row(None, "no id here"),
             row(24, "short one"), row(25, "Ωmega 漢字 é́ \x1c\r\n  x" * 50), row(26, "a" * 30_000), row(27, "...")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_rank_queue_encodes_like_the_reference_library_and_back(documents, tokenizers):
    import tiktoken

    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=rank_queue_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = rank_queue_bpe.decode_documents(rank_queue_bpe.encode_documents(documents, path), path).collect()
    assert len(coded) == documents.count()
    for r in coded:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")


def test_separator_characters_stay_with_their_text(spark, tokenizers):
    """U+001C to U+001F are not white space for the split pattern, also where several texts are encoded together."""
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    texts = ["hello wor!", "\x1cfoo bar", "\x1d\x1e x", " \x1fa", "a \x1c", "\x1c"]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string").coalesce(1)
    coded = rank_queue_bpe.encode_documents(rows, path)
    assert [bytes(r.decoded).decode() for r in rank_queue_bpe.decode_documents(coded, path).orderBy("doc_id").collect()] == texts
    for r in rank_queue_bpe.token_checksums(coded, path).collect():
        assert r.n_tokens == len(r.token_ids) // 4
        assert r.ids_sha256 == hashlib.sha256(r.token_ids).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(r.text.encode()).hexdigest()


def test_token_files_give_back_every_token(documents, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in documents.collect()))
    read = token_grammar.read_token_files(token_grammar.write_token_files(documents, path, tokens=500)).collect()
    assert [r.doc_id for r in sorted(read, key=lambda r: r.start)] == [i if known else None for known, i, _ in texts]
    start = 0
    for r, (_, _, text) in zip(sorted(read, key=lambda r: r.start), texts):
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [token_grammar.END], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_new_words_are_encoded_together_and_like_the_library(tokenizers, monkeypatch):
    """Case, marks and accents in made-up odd places change no token; words of letters do not go the slow way one by one."""
    encoder = token_grammar.WordEncoder(os.path.join(tokenizers, "word_bpe_49k.json"), remembered=300)
    rng, apart = random.Random(4), []
    slow = encoder._words
    monkeypatch.setattr(encoder, "_words", lambda words: apart.extend(words) or slow(words))
    signs = "aAbTtIi\u0130\u017f\u00df\u03a3\u03c2\u00c5\u212b \n\t\x1c\x85\u2028.,;:!?|'\u2019\"-_<>/=09\u00b2\u6f22\u0307\u030a\u030c\u0338\u20ac"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    texts += ["", "\u0130? \u0130.", "It's. IT'S, x'll!", "<|endoftext|>. A</w> b", "J\u030c j\u030c"]
    for part in (texts[:700], texts[700:]):
        found = encoder.tokenizer.encode_batch(part, add_special_tokens=False)
        assert encoder(part) == [np.array(f.ids, "<u2").tobytes() for f in found]
    apart.clear()
    encoder(["Plain words, in Latin letters: déjà vu. Nothing else!\nNEW lines"])
    assert not any(word.isalpha() for word in apart)


def test_a_shard_decodes_any_stretch():
    ids = np.array([3, 4, 5, 3, 4, 5, 3, 3, 3, 3, 3, 9] * 40, "<u2")
    shard = token_grammar.Shard(token_grammar.Shard.pack([1, None], [ids[:99].tobytes(), ids[99:].tobytes()], 10))
    assert len(shard.rules) and len(shard.sequence) < len(ids) / 3
    assert all((shard.read(a, b) == ids[a:b]).all() for a, b in [(0, 480), (7, 8), (5, 5), (100, 333)])


def test_shards_are_even_and_slots_have_no_gaps(documents):
    placed = histogram_shards.shard_documents(documents.where("doc_id < 20 or doc_id is null"), 3).collect()
    sizes = {}
    for r in placed:
        assert r["size"] == len((r.text or "").encode()) + 16
        sizes.setdefault(r.shard, []).append((r.slot, r["size"]))
    assert all(sorted(s for s, _ in v) == list(range(len(v))) for v in sizes.values())
    sums = [sum(b for _, b in v) for v in sizes.values()]
    assert len(sums) == 3 and max(sums) - min(sums) <= 2 * max(r["size"] for r in placed)


def test_the_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [row(i, "w " * rng.randint(0, 30), "abcd"[min(3, i % 8)]) for i in range(4000)] + [row(4001, None, None)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA))
    by = mixed.groupBy("source").agg(F.max("source_size").alias("size"), F.max("target").alias("target"),
                                     F.sum("taken").alias("taken"), F.max("copies").alias("copies")).collect()
    assert sum(r.target for r in by) == pytest.approx(sum(r["size"] for r in by))
    for r in by:
        assert r.copies <= 3 and r.target <= 3 * r["size"] + 1e-6 and r.taken == pytest.approx(r.target, rel=0.05)
    assert mixed.exceptAll(mixed).isEmpty()


def test_near_duplicates_match_brute_force(documents):
    _compare_with_brute_force(documents)


def test_large_groups_of_near_duplicates_match_brute_force(spark, documents):
    """Groups beyond the size of a small bucket, whose members differ in up to four of 90 words."""
    rng, rows = random.Random(8), []
    for group in range(3):
        base = [f"w{rng.randint(0, 10**6)}" for _ in range(90)]
        for i in range(120):
            words = list(base)
            for at in rng.sample(range(90), rng.randint(0, 4)):
                words[at] = f"new{rng.randint(0, 10**6)}"
            rows.append(row(1000 * group + i, " ".join(words)))
    _compare_with_brute_force(spark.createDataFrame(rows, SCHEMA))


def _compare_with_brute_force(documents):
    rows = documents.collect()
    sets = [set(chosen_path.shingle_set(r.text or "").tolist()) for r in rows]
    links, group = [0] * len(rows), list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = sorted((str(r.doc_id), str(least[g]), n) for r, g, n in zip(rows, group, links))
    found = chosen_path.near_duplicates(documents).collect()
    assert sorted((str(r.doc_id), str(r.class_id), r.links) for r in found) == want


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[700:740] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    find_package(spark)
    found = {}
    for r in pruned_graph.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10, shard_rows=500).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = 0
    for q, answer in found.items():
        scores = vectors.astype(float) @ vectors[q].astype(float)
        scores[q] = -np.inf
        hits += len(set(np.lexsort([np.arange(1500), -scores])[:10]) & set(answer.values()))
    assert set(found) == set(range(0, 1500, 20)) and hits / (10 * len(found)) >= 0.9


def test_blocks_follow_redirects_but_an_allow_wins(spark):
    urls = ["http://one.org/x", "https://Two.COM/de/y?q#f", "http://three.org/z", "http://four.org/fr/a", None, "no address",
            "http://five.net", "http://alone.org/"]
    html = [None, "", "<link href='http://two.com/de/y?q' rel=x><LINK rel=\"canonical\" href=\"http://four.org/fr/a\">",
            *[""] * 5]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string")
    log = spark.createDataFrame([("http://one.org/x", "http://hop.org/"), ("http://hop.org/", "http://bad.net/"),
                                 ("http://three.org/z", "http://bad2.net/"), (None, "http://one.org/x")],
                                "from_url string, to_url string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_equivalence.judge_pages(pages, log).collect()}
    assert found[0] == ("one.org", None, "block")
    assert found[2] == ("three.org", None, "allow")  # blocked and allowed aliases
    assert found[3] == ("four.org", "org/fr/", "allow")
    assert found[4] == found[5] == ("", None, "allow")
    assert found[6] == ("five.net", None, "allow") and found[7][2] == "allow"


def test_relative_links_are_resolved_against_their_page(spark):
    cases = [("/en/1", "http://a.net/en/1"), ("//b.org/x?y#z", "http://b.org/x?y#z"), ("2", "http://a.net/fr/2"),
             ("../de/./3?u=http://c", "http://a.net/de/3?u=http://c"), ("../../..", "http://a.net/"), ("?p=2", "http://a.net/fr/1?p=2"),
             ("HTTPS://c.com/1", "HTTPS://c.com/1")]
    pages = spark.createDataFrame([("http://a.net/fr/1?q", f'<link rel="canonical" href="{link}">') for link, _ in cases]
                                  + [("http://a.net/fr/1", '<base href="/es/"><link rel=canonical href="4">'),
                                     ("no address", '<link rel=canonical href="/5">')], "url string, html string")
    found = [r.to_url for r in url_equivalence.page_links(pages).collect()]
    assert sorted(found, key=str) == sorted([*(url for _, url in cases), "http://a.net/es/4", None], key=str)


def test_fingerprints_estimate_similarity(documents):
    found = weighted_fingerprints.compare_neighbours(documents, pieces=4).collect()
    assert sorted(r.n_chars for r in found) == sorted(len(r.text or "") for r in documents.collect())
    by_id = {r.doc_id: r for r in found}
    assert by_id[20].fingerprint == by_id[0].fingerprint
    assert by_id[5].near_edited > 0.2 > by_id[5].near_next
    assert all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in found)


def test_fingerprints_of_unrelated_long_texts_differ():
    rng = random.Random(5)
    one, other = (weighted_fingerprints.fingerprint(" ".join(str(rng.randint(0, 9999)) for _ in range(100_000)))
                  for _ in range(2))
    assert weighted_fingerprints.likeness(one, other) < 0.03


def test_fingerprints_weigh_repeated_passages():
    rng, errors = random.Random(6), []
    for _ in range(100):
        passages = [[str(rng.randint(0, 9999)) for _ in range(12)] for _ in range(8)]
        texts = [" ".join(word for p in passages for word in p * rng.choice((1, 2, 9))) for _ in range(2)]
        one, other = (dict(zip(*(part.tolist() for part in weighted_fingerprints.terms(t)))) for t in texts)
        weights = [(one.get(k, 0), other.get(k, 0)) for k in one.keys() | other.keys()]
        errors.append(weighted_fingerprints.likeness(*map(weighted_fingerprints.fingerprint, texts))
                      - sum(map(min, weights)) / sum(map(max, weights)))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.06


def test_empty_tables_give_empty_results(documents, tokenizers):
    none = documents.limit(0)
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    for result in (chosen_path.near_duplicates(none), histogram_shards.shard_documents(none, 4), source_mix.mix_sources(none),
                   weighted_fingerprints.compare_neighbours(none),
                   token_grammar.read_token_files(token_grammar.write_token_files(none, path))):
        assert result.count() == 0
