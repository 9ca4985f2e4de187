"""Phrase mining against a count of all phrases, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

from storeledger.llm import collocations
from storeledger.llm.collocations import mine_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows, min_count, top, longest):
    """The same by counting every phrase of every text."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], a)
        found = []
        for p, a in candidates.items():
            if 100 * inside[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, p.decode(), -a, l, r, totals[lang], -score


def made_up_rows():
    rng = random.Random(13)
    words = ["a", "B", "é", "ab", "中", "w\x1c", " x", "É", *[f"w{i}" for i in range(30)]]
    weights = [60, 40, 30, 20, 9, 9, 9, 9, *[3] * 30]
    for i in range(300):
        text = "".join(w + rng.choice([" ", " ", " ", " ", "  ", "\t", ". ", "\n", ",", "?!"]) for w in rng.choices(words, weights, k=rng.randint(0, 60)))
        yield rng.choice(["x", "x", "x", "y", None]), text
    yield from [("z", None), ("z", ""), ("x", " ."), ("x", "long phrase here " * 3000)]


def test_phrases_match_a_count_of_all(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 5000)  # several parts
    rows = list(made_up_rows())
    docs = spark.createDataFrame([(i, lang, text, 1) for i, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string, n int").repartition(7)
    for longest, top in ((3, 2000), (4, 25)):
        got = [tuple(r) for r in mine_collocations(docs, max_words=longest, top=top).collect()]
        expected = list(counted(rows, 10, top, longest))
        assert len(expected) > 40 and sorted(got) == sorted(expected)
    assert mine_collocations(docs.limit(0)).count() == 0


def test_slots_shared_by_many_phrases_change_nothing(spark):
    rows = list(made_up_rows())
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    full = {tuple(r) for r in collocations.frequent_phrases(docs, slot_bits=15).collect()}
    assert full == {tuple(r) for r in collocations.frequent_phrases(docs).collect()}


def test_scores_beyond_64_bits_are_exact(spark):
    a, l, r = 10**12 + 7, 3 * 10**12 + 1, 2 * 10**12 + 9
    rows = [("x", "", 10**14), ("x", "p", l), ("x", "q", r), ("x", "p q", a)]
    got = collocations.collocations(spark.createDataFrame(rows, "lang string, phrase string, n long")).first()
    assert got["score"] == 1_000_000 * a * a // (l * r)
