"""Spans, runs and ranked search against plain Python. All personal data and credentials are made up."""

import hashlib
import math
import random
import re
import time
from collections import Counter

import pytest

from tests.conftest import data_dir
from tidemark.llm import lexical_search, periodic_runs, personal_data, secret_scan

ODD = "doc_id long, text string, spans int, start string"


def frame(spark, texts):
    """Documents with columns that clash with the operators' own, and with repeated rows."""
    rows = [(i, text, 1, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:2]], ODD)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
}
SECRETS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def base(text, forms):
    found = sorted(
        (m.start(), kind, m.end(), name)
        for kind, (name, (pattern, good)) in enumerate(forms.items()) for m in re.finditer(pattern, text or "") if good(m)
    )
    counts = Counter(name for *_, name in found)
    text = ",".join(f"{name}:{start}:{end}" for start, _, end, name in found)
    return [counts[name] for name in forms], hashlib.sha256(text.encode()).hexdigest(), set(filter(None, text.split(",")))


@pytest.mark.parametrize(("job", "forms"), [(personal_data.personal_spans, PERSONAL), (secret_scan.secret_spans, SECRETS)])
def test_counts_digests_and_spans_of_all_documents(spark, job, forms):
    documents = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").collect()
    rows = {r[0]: r for r in job(spark, data_dir("odd")).collect()}
    assert len(rows) == len(documents) and any(sum(r[1 : len(forms) + 1]) for r in rows.values())
    for doc_id, text in documents:
        counts, digest, spans = base(text, forms)
        row = rows[doc_id]
        assert [*row[1 : len(forms) + 1]] == counts and row.base_sha256 == digest
        assert spans <= set(row.spans.split(","))


NO_MODEL = personal_data.Model([], [math.inf] * 3)


def test_certain_forms_match_plain_patterns(spark):
    pieces = ["a.b@c.de", "@x.y", "a@b.co_x@y.zz", "1.2.3.4", "1.2.3.4.5.6.7.256", "999.1.1.1", "007.0.00.1", "+1 (017) 555-7713",
              "+12 3", "4111 1111 1111 1111", "4111-1111--1111", "12 34 56", "é", "\n", " ", "x", "+", "0000000000000", "(", "-"]
    draw = random.Random(4)
    texts = [None, "", " ", *("".join(draw.choices(pieces, k=draw.randint(1, 12))) for _ in range(400))]
    rows = personal_data.find_personal_data(frame(spark, texts), NO_MODEL).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        found = {f"{personal_data.KINDS[s.kind]}:{s.start}:{s.end}" for s in r.spans}
        assert found == base(texts[r.doc_id], PERSONAL)[2], texts[r.doc_id]


def test_likely_numbers_are_learnt_from_certain_ones(spark):
    draw = random.Random(7)
    number = lambda: f"({draw.randint(100, 999)}) 555-{draw.randint(1000, 9999)}"
    texts = [f"words and phone +1 {number()} or order 12-{draw.randint(10**6, 10**7)} here" for _ in range(300)]
    model = personal_data.fit(personal_data.training_counts(frame(spark, texts)))
    new = ["my phone (212) 555-0199 rings", "order 12-3456789 is late", None]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model).collect()
    found = {r.doc_id: [(personal_data.KINDS[s.kind], new[r.doc_id][s.start : s.end]) for s in r.spans] for r in rows}
    assert found == {0: [("local", "(212) 555-0199")], 1: [], 2: []}
    empty = personal_data.fit(personal_data.training_counts(frame(spark, texts).limit(0)))
    assert empty.thresholds == [math.inf] * 3


def test_many_matches_in_one_text_take_seconds(spark):
    texts = ["token=abcdefgh a@b.co " * 100_000, "1 2 " * 50_000, "9" * 200_000, "a." * 100_000]
    ratios = secret_scan.log_ratios(secret_scan.training_samples(frame(spark, ["some words here"])))
    start = time.monotonic()
    secrets = secret_scan.find_secrets(frame(spark, texts), ratios).collect()
    personal = personal_data.find_personal_data(frame(spark, texts), NO_MODEL).collect()
    assert {len(r.spans) for r in secrets if r.doc_id == 0} == {len(r.spans) for r in personal if r.doc_id == 0} == {100_000}
    assert time.monotonic() - start < 120


def plain_runs(words):
    """Every stretch of four or more shortest periods that no neighbour extends, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_all_periods(spark):
    draw = random.Random(2)
    texts = [None, "", "\t\n", "a", "a " * 6, "a A " * 9, "ab " * 20_000, "x\x0by " * 40]
    for _ in range(1_500):
        words = draw.choices("abcé"[: draw.randint(1, 4)], k=draw.randint(0, 70))
        start, period = draw.randint(0, len(words)), draw.randint(1, 15)
        for i in range(start + period, draw.randint(start, len(words))):
            words[i] = words[i - period]
        texts.append(" ".join(words))
    rows = periodic_runs.periodic_runs(frame(spark, texts)).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", texts[r.doc_id] or "")
        runs = plain_runs(words) if len(words) < 1_000 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in r.runs] == runs and r.n_words == len(words)
        assert r.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)
    assert periodic_runs.periodic_runs(frame(spark, texts).limit(0)).count() == 0


def plain_search(documents, items):
    counts = {i: Counter(lexical_search.terms(text)) for i, text in documents}
    sizes = {i: sum(count.values()) for i, count in counts.items() if count}
    n_docs, n_terms = len(sizes), sum(sizes.values())
    holders = Counter(term for count in counts.values() for term in count)
    found = []
    for item, text in items:
        scores = []
        for i, size in sizes.items():
            m = 100 - 25 + 25 * size * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1))) * (1_000_000_000 * tf // (1000 * tf + 12 * m))
                for term in lexical_search.terms(text) if (tf := counts[i][term])
            )
            scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:20], 1) if score]
    return sorted(found)


@pytest.mark.parametrize("block", [lexical_search.BLOCK_CHARS, 60])
def test_search_matches_plain_scores(spark, block):
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abéD1", k=draw.randint(1, 3))) for _ in range(80)]
    text = lambda n: draw.choice([" ", "-", "\n"]).join(draw.choices(vocabulary, k=n))
    documents = [(i, text(draw.randint(1, 60))) for i in range(700)]
    documents += [(700 + i, documents[5][1]) for i in range(40)] + [(800, None), (801, ""), (802, "-- !"), (803, text(20_000))]
    items = [(i, text(draw.randint(1, 12))) for i in range(9)] + [(20, None), (21, "?"), (22, "unknownword")]
    make = lambda rows, name: spark.createDataFrame([(*row, 1) for row in rows], f"{name} long, text string, score int")
    rows = lexical_search.best_documents(make(documents, "doc_id").repartition(5), make([*items, items[0]], "item_id"), block).collect()
    assert sorted(map(tuple, rows)) == plain_search(documents, items)
    assert lexical_search.best_documents(make(documents, "doc_id").limit(0), make(items, "item_id")).count() == 0
    assert lexical_search.best_documents(make(documents, "doc_id"), make(items, "item_id").limit(0)).count() == 0
