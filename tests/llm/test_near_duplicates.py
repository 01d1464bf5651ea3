"""Near-duplicate texts and vectors against comparisons of all pairs."""

import re

import numpy as np
import pytest
import xxhash

from receivo.llm.components import connected_components
from receivo.llm.simhash import close_pairs, fingerprint, near_duplicates
from receivo.llm.vector_dedup import near_duplicate_vectors


def smallest_reachable(ids, pairs):
    label = {i: i for i in ids}
    moved = True
    while moved:
        moved = False
        for a, b in pairs:
            low = min(label[a], label[b])
            moved |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_fingerprint_matches_bit_by_bit_votes():
    for text in [None, "", " \n", "One", "one two", "a b c", "A b c d É é\x85x \x1c y", "w " * 500]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_trie_walk_finds_exactly_the_close_pairs():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2**63, 40, dtype=np.uint64)[rng.integers(0, 40, 900)]
    for _ in range(4):
        values ^= np.where(rng.random(900) < 0.6, np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64), np.uint64(0))
    values = np.unique(values)
    found = [p for i, j in close_pairs(values, 3) for p in zip(i.tolist(), j.tolist())]
    n = range(len(values))
    assert len(found) == len(set(found))
    assert set(found) == {(i, j) for i in n for j in n if i < j and (int(values[i]) ^ int(values[j])).bit_count() <= 3}


def test_near_duplicate_texts(spark):
    rng = np.random.default_rng(2)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 5000, 300)) for _ in range(12)]
    texts = [b.replace(b.split()[k], "other", 1) for b in base for k in range(5)] + base + ["", None, " ", "short", "short"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string, bits int")
    bits = [plain_fingerprint(t) for t in texts]
    pairs = [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 3]
    got = {r.id: r.component for r in near_duplicates(docs).collect()}
    assert got == smallest_reachable(range(len(bits)), pairs)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chain_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(500, 700)] + [(3, 3), (None, 5), (2, 1), (1, 2), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == smallest_reachable({x for p in real for x in p}, real)


@pytest.mark.parametrize("group_limit", [4096, 16])
def test_vectors_against_all_cosines(spark, group_limit):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((15, 32))
    x = (base[rng.integers(0, 15, 300)] + 0.12 * rng.standard_normal((300, 32))).astype(np.float32)
    x[100:160] = x[100]
    rows = [(i, v.tolist(), i % 2, 0) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32]
    rows += [(300 + k, v, 0, 0) for k, v in enumerate(odd)] + [(400, x[0].tolist(), None, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, n_links int")
    got = {r.id: (r.n_links, r.component) for r in near_duplicate_vectors(vectors, group_limit=group_limit).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.98
    near &= (np.arange(300)[:, None] - np.arange(300)) % 2 == 0
    np.fill_diagonal(near, False)
    linked = sum(got[i][0] for i in range(300))
    assert all(got[i][0] <= near[i].sum() for i in range(300))
    assert linked >= 0.98 * near.sum() > 0
    if linked == near.sum():
        assert {i: got[i][1] for i in range(300)} == smallest_reachable(range(300), np.argwhere(near).tolist())
    assert all(got[i] == (0, i) for i in [*range(300, 306), 400])
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0
