"""SimHash groups, vector codes and ranked search against brute force, with odd rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cinelake.llm import ranked_search, simhash, vector_codes
from cinelake.sources.lake import read_table
from tests.oracle import data_dir

SCHEMA = "doc_id long, text string, id string, terms string, print string"


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)
    words = [f"Wörd{i}" for i in range(40)] + ["the", "of", "a_b", "x-1"]
    base = [draw.choices(words, k=draw.choice([3, 30, 90])) for _ in range(60)]
    near = [[*b[:-1], "changed"] for b in base[:25]]
    made = [" ".join(b) for b in [*base, *near, *base[:10]]]
    return [None, "", " \n\t", "one", "One", "two words", "\x1c\x85", *made, " ".join(draw.choices(words, k=30_000))]


def _print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def _groups(prints, radius):
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(prints):
            for j, y in enumerate(prints):
                if (x ^ y).bit_count() <= radius and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


@pytest.mark.parametrize("radius,tile", [(2, 2048), (6, 5)])
def test_simhash_groups_match_all_pairs(spark, texts, radius, tile):
    prints = [_print(t) for t in texts]
    got = {r.id: (r.print % 2**64, r.component_id) for r in simhash.simhash_components(_frame(spark, texts), radius=radius, tile=tile).collect()}
    assert got == dict(enumerate(zip(prints, _groups(prints, radius))))


def test_registered_fingerprints_match_all_pairs(spark):
    folder = data_dir("sf0.001")
    docs = read_table(spark, folder, "documents").select("doc_id", "text").orderBy("doc_id").collect()
    prints = [_print(r.text) for r in docs]
    want = {(r.doc_id, f"{p:016x}", docs[g].doc_id) for r, p, g in zip(docs, prints, _groups(prints, 2))}
    got = simhash.document_fingerprints(spark, folder)
    assert got.columns == ["doc_id", "fingerprint", "component_id"] and {tuple(r) for r in got.collect()} == want


def test_exact_products_of_large_integers():
    draw = np.random.default_rng(2)
    x, y = draw.integers(-(2**29), 2**29, (2, 50, 7))
    assert (vector_codes.exact_products(x, y) == x @ y.T).all()
    x[0], y[0] = -(2**29), 2**29
    assert (vector_codes.exact_products(x, y) == x @ y.T).all()


def _codes(rows, parts, entries, rounds):
    """Plain integer k-means; rows are (id, vector, label) in the order of their ids."""
    ints = [[math.floor(256 * x) for x in v] for _, v, _ in rows]
    width = len(ints[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for v in ints]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    near = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut:
                groups.setdefault(near(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(book)]
    found = [[near(v[p], books[p]) for p in range(parts)] for v in cut]
    sums = Counter()
    for (_, _, label), f in zip(rows, found):
        sums[label] += sum(d for d, _ in f)
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {(i, "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f), sums[label], digest) for (i, _, label), f in zip(rows, found)}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_codes_match_plain_k_means(spark, scale):
    folder = data_dir(scale)
    table = read_table(spark, folder, "embeddings").orderBy("vec_id").collect()
    rows = [(r.vec_id, r.embedding, r.label) for r in table if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    got = vector_codes.embedding_codes(spark, folder)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted(_codes(rows, 16, 64, 2))


def test_codes_of_few_and_odd_vectors(spark):
    rows = [(1, [0.5, -0.3, 9e5, 1.0], "a"), (2, [0.5, -0.3, 9e5, 1.1], None), (2, [0.5, -0.3, 9e5, 1.1], None), (3, [-7e5, 0.1, 0.0, 0.0], "a")]
    odd = [(0, None, "a"), (4, [], "a"), (5, [1.0, None, 1.0, 1.0], "a"), (6, [float("inf")] * 4, "a"), (7, [1.0, 2.0], "a"), (None, [1.0] * 4, "a")]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label string, code string")
    coded, _ = vector_codes.encode_vectors(table, parts=2, entries=3, rounds=2)
    got = sorted((r.id, r.code.hex(), r.error, r.label_error) for r in coded.collect())
    assert sorted(set(got)) == sorted({r[:4] for r in _codes(rows, 2, 3, 2)}) and len(got) == 4


def _ranked(docs, items, k):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    bags = {i: Counter(split(t)) for i, t in docs}
    total, terms = sum(1 for b in bags.values() if b), sum(b.total() for b in bags.values())
    holding = Counter(t for b in bags.values() for t in b)
    weight = lambda t: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
    out = set()
    for item, text in items:
        scores = []
        for doc, bag in bags.items():
            m = 100 - 50 + (50 * bag.total() * total) // max(terms, 1)
            score = sum(weight(t) * ((10**9 * bag[t]) // (1000 * bag[t] + 20 * m)) for t in set(split(text)))
            scores += [(-score, doc)] * (score > 0)
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("block_bytes", [8_000_000, 40])
def test_search_matches_scores_of_all_documents(spark, texts, block_bytes):
    items = [(1, "wörd3 WÖRD3 wörd7 the"), (2, "one"), (3, None), (4, "absent"), (None, "of of b x")]
    table = spark.createDataFrame([(*i, 7) for i in items + items[:1]], "item_id long, text string, rank int")
    got = ranked_search.ranked_documents(_frame(spark, texts), table, k=7, block_bytes=block_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(_ranked(enumerate(texts), items, 7), key=str)


def test_registered_search_matches_scores_of_all_documents(spark):
    folder = data_dir("odd")
    docs, items = ([tuple(r) for r in read_table(spark, folder, t).select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = ranked_search.benchmark_documents(spark, folder)
    assert got.columns == ["item_id", "rank", "doc_id", "score"] and sorted(map(tuple, got.collect())) == sorted(_ranked(docs, items, 50))


def test_empty_tables(spark):
    none = _frame(spark, []).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert simhash.simhash_components(none).count() == 0
    assert ranked_search.ranked_documents(none, items).count() == 0
    assert ranked_search.ranked_documents(_frame(spark, ["a"]), items).count() == 0
    assert vector_codes.encode_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))[0].count() == 0
