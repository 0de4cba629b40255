import re
from itertools import combinations

import numpy as np
import xxhash

from ingestgate.llm import simhash
from ingestgate.llm.components import connected_components
from ingestgate.llm.simhash import bit_planes, close_lanes, linked_fingerprints, near_duplicates


def brute_fingerprint(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [words[i : i + shingle] for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values, radius):
    label = {v: v for v in values}

    def root(v):
        while label[v] != v:
            v = label[v]
        return v

    for a, b in combinations(label, 2):
        if (a ^ b).bit_count() <= radius:
            a, b = sorted((root(a), root(b)))
            label[b] = a
    return {v: root(v) for v in label}


def test_bit_sliced_distances():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 128, dtype=np.uint64)
    query = base[:2].copy()
    for i, v in enumerate(base):
        base[i] = query[i % 2] ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, i % 9, replace=False)))
    planes = bit_planes(base)
    for radius in (1, 2, 3, 4, 5, 7):
        blocks, queries = np.array([0, 1, 0, 1]), np.repeat(query, 2)
        found = np.zeros((4, 64), bool)
        alive, close = close_lanes(planes, blocks, queries, np.full(4, 2**64 - 1, np.uint64), radius)
        for i, lanes in zip(alive, close, strict=True):
            found[i] = [int(lanes) >> k & 1 for k in range(64)]
        expected = [[(int(base[64 * b + k]) ^ int(q)).bit_count() <= radius for k in range(64)] for b, q in zip(blocks, queries, strict=True)]
        assert (found == expected).all()


def test_components_of_fingerprints_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 30)
    monkeypatch.setattr(simhash, "TASK_ROWS", 500)
    rng = np.random.default_rng(5)
    values = {int(v) for v in rng.integers(0, 2**64, 150, dtype=np.uint64)}
    for centre in list(values)[:4]:  # dense groups, chains and single copies
        for _ in range(70):
            centre ^= sum(1 << int(b) for b in rng.choice(12, rng.integers(1, 3), replace=False))
            values.add(centre)
        for _ in range(15):
            centre ^= sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            values.add(centre)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    distinct = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    root = {r.node: r.root for r in connected_components(linked_fingerprints(distinct, 3)).collect()}
    expected = brute_components(values, 3)
    groups, got = {}, {}
    for v, s in zip(values, signed, strict=True):
        groups.setdefault(expected[v], set()).add(s)
        got.setdefault(root.get(s, s), set()).add(s)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, got.values()))


def test_documents(spark, odd_texts):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(3000)]
    long = list(rng.choice(words, 900))
    texts = odd_texts + [" ".join(long), " ".join(long[:-1] + ["Changed"]), "\n".join(long).upper(), " ".join(rng.choice(words, 900))]
    docs = spark.createDataFrame([(100 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string").repartition(3)
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {100 - i: brute_fingerprint(t) for i, t in enumerate(texts)}
    assert {d: r.fingerprint for d, r in rows.items()} == {d: f"{v:016x}" for d, v in prints.items()}
    roots = brute_components(prints.values(), 3)
    assert {d: r.component_id for d, r in rows.items()} == {d: min(e for e, w in prints.items() if roots[w] == roots[v]) for d, v in prints.items()}


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i * 7 % 101, (i + 1) * 7 % 101) for i in range(100)] + [(200, 201), (300, 300)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {i: 0 for i in range(1, 101)} | {201: 200}
