"""The text jobs from stored tables to their results, against plain patterns and plain Python on made-up documents."""

import hashlib
import random
import re

import pytest

import corpus_pipeline
from storeledger.common import new_run_dir
from storeledger.llm import personal_data, queries, secret_scan
from storeledger.llm.tokens import BYTE_VOCABULARY, byte_encoder, vocabulary_path


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def n_digits(text):
    return sum(c.isdigit() for c in text)


#: Kind: pattern, and the test that a match has to pass.
SECRETS = {
    "assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= n_digits(m[0]) <= 19 and luhn(re.sub(r"\D", "", m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= n_digits(m[0]) <= 15),
}


def spans(text, rules):
    found = [(m.start(), order, m.end(), kind) for order, (kind, (pattern, passes)) in enumerate(rules.items()) for m in re.finditer(pattern, text, re.ASCII) if passes(m)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def made_up_strings(parts, n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, 24))) for _ in range(n)]


def test_known_secrets_are_those_of_plain_patterns():
    # All credentials here are made up for the test.
    parts = ["password", "API_KEY", "apikey", "Token", "=", ":", " ", '"', "'", "AKIA", "ABC123", "deadbeef", "0123", "x", "é", "ſ", "/", "."]
    encode = byte_encoder(vocabulary_path(BYTE_VOCABULARY)).encode_ordinary
    for text in made_up_strings(parts, 20_000, 19):
        found = sorted((s.start, list(secret_scan.KINDS).index(s.kind), s.end, s.kind) for s in secret_scan.secrets_in(text, encode) if s.kind in SECRETS)
        assert [(kind, start, end) for start, _, end, kind in found] == spans(text, SECRETS)


def test_cards_and_phones_are_those_of_plain_patterns():
    # All personal data here is made up for the test.
    parts = ["4111", "1111", "42", "5", "0", " ", "-", "+", "(", ")", ".", "+49", "x", "@", "٣"]
    for text in made_up_strings(parts, 40_000, 20):
        found = [(s.kind, s.start, s.end) for s in personal_data.personal_data_in(text) if s.kind in ("card", "phone")]
        assert sorted(found) == sorted(s for s in spans(text, PERSONAL) if s[0] in ("card", "phone"))


@pytest.fixture(scope="module")
def root(spark):
    # Made-up documents: shared lines, copies, credentials, a benchmark text and odd rows.
    rng = random.Random(21)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))
    leak = " ".join(word() for _ in range(60))
    texts = [f"{' '.join(word() for _ in range(80))}\nan ordinary line of page {i % 3} that many share" for i in range(30)]
    alone = " ".join(word() for _ in range(50))
    texts += [alone, f"{texts[1]} {leak}", None, "", "token=abcdefghijkl0 mail a.b@example.com", "12 34", alone]
    folder = new_run_dir(spark, "text-jobs-test")
    docs = [(i, text, ["en", "de", None][i % 3], "web", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_digests_and_listings(spark, root):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for job, rules in ((queries.secrets, SECRETS), (queries.personal_data_spans, PERSONAL)):
        for r in job(spark, root).collect():
            found = spans(texts[r.doc_id], rules)
            listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)
            assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and set(filter(None, listed.split(","))) <= set(r.spans.split(","))
            assert [r[f"n_{kind}"] for kind in rules] == [sum(f[0] == kind for f in found) for kind in rules]
    kept = {r.doc_id: r for r in queries.common_lines_dropped(spark, root).collect()}
    assert kept[0].n_lines == 2 and kept[0].n_dropped == 1
    assert kept[0].kept_sha256 == hashlib.sha256(texts[0].split("\n")[0].encode()).hexdigest()
    groups = {r.doc_id: r for r in queries.near_duplicate_documents(spark, root).collect()}
    assert groups[36].component_id == 30 and groups[33].fingerprint == "0" * 16
    assert {r.doc_id: r.lang_pred for r in queries.document_languages(spark, root).collect()}[35] == "und"
    assert [r.doc_id for r in queries.benchmark_leaks(spark, root).collect()] == [31]


def test_the_pipeline_packs_what_its_stages_keep(spark, root):
    packed = corpus_pipeline.run(spark, root)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    # Gone are a copy, the leak, and texts without a letter.
    assert kept == set(range(35)) - {31, 32, 33}
    assert packed.agg({"length": "sum"}).first()[0] == sum(r.doc_tokens for r in packed.select("doc_id", "doc_tokens").distinct().collect())
