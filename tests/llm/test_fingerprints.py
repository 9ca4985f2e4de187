"""Fingerprints and their search against plain Python, on made-up texts."""

import random

import xxhash

from storeledger.llm import fingerprints as FP


def fingerprint(text):
    words, votes = (text or "").lower().split(), [0] * 64
    for a, b in zip(words, [*words[1:], None], strict=False):
        h = xxhash.xxh64_intdigest(a, 42)
        h = h if b is None else xxhash.xxh64_intdigest(b, h)
        for i in range(64):
            votes[i] += (len(a) + len(b or "")) * (1 if h >> i & 1 else -1)
    return FP.signed(sum(1 << i for i in range(64) if votes[i] > 0))


def test_fingerprints_match_plain_voting(spark):
    rng = random.Random(14)
    texts = [" ".join("".join(rng.choices("abcdeÉ中", k=rng.randint(1, 7))) for _ in range(n)) for n in (1, 2, 3, 8, 40, 400, 20_000)]
    texts += [None, "", " \n\t", "\n one  two\tTHREE ", texts[4], texts[4].upper()]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, votes int")
    got = {r["doc_id"]: r["fingerprint"] for r in FP.fingerprints(docs, "doc_id").collect()}
    assert got == {i: fingerprint(t) for i, t in enumerate(texts)}
    assert FP.fingerprints(docs.limit(0), "doc_id").count() == 0


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(15)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for base in prints[:40]:
        prints += [base ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (0, 1, 2, 3, 3, 4, 5)]
    rows = [(FP.signed(p),) for p in prints] + [(None,)]
    table = spark.createDataFrame(rows, "fingerprint long")
    for radius, blocks in ((3, 6), (2, 4)):
        got = {r["fingerprint"]: r["n_near"] for r in FP.near_counts(table, table, radius, blocks).collect()}
        assert got == {FP.signed(p): sum((p ^ q).bit_count() <= radius for q in prints) for p in prints}


def test_likeness_is_the_share_of_equal_bits(spark):
    table = spark.createDataFrame([(0, 0), (0, -1), (0, 0b1111), (-1, None)], "a long, b long")
    assert [r[0] for r in table.select(FP.likeness("a", "b")).collect()] == [1.0, 0.0, 60 / 64, None]
