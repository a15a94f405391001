"""Fingerprints and groups against a plain reading of their definition."""

from __future__ import annotations

import random
import re

import xxhash

from triagekit.llm import simhash


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", text)
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The smallest reachable id of each id, comparing all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            low = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            if low < group[i]:
                group[i], changed = low, True
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    words = ["Alpha", "beta", "É", "gamma x", "delta", "\x85", "eps"]
    texts = [None, "", " \t\n", "one", "one two", "ONE two", "one two three"]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(150)]
    for _ in range(25):  # long texts and copies with one or two words changed
        base = rng.choices(words, k=1) + [str(rng.random()) for _ in range(300)]
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(300)] = "changed"
            texts.append("  ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bits string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_groups(prints)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert len(set(groups.values())) < len(texts) - 20


def test_links_at_two_bits_form_chains(spark):
    bits = [0, 0b11, 0b1111, 0b111111, 1 << 63, (1 << 63) | 0b111 << 40, 0b101 << 20]
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(bits)]
    links = simhash.close_fingerprints(spark.createDataFrame(rows, "node long, bits long"))
    joined = simhash.connected_components(links)
    assert {r.node: r.component for r in joined.collect()} == {1: 0, 2: 0, 3: 0, 4: 0, 6: 0}


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
