"""The filter audit, the toxicity model and lexical search against brute force, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from math import floor, log

import pytest
from pyspark.sql import functions as F

from melodex.llm import audit, lexical, toxicity

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, key string, score double, term string"


def _docs(spark, texts, langs=("en", None, "de")):
    """Rows with extra columns whose names the operators use too."""
    return spark.createDataFrame([(k, t, langs[k % len(langs)], "kept", 0.5, "x") for k, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    made = [" ".join(rng.choices(words[:rng.choice([30, 400])], k=rng.choice([5, 99, 100, 150]))) for _ in range(40)]
    made += [made[0], made[0], None, "", "", " \t", "ABC " * 120, "$ " + made[1], " ".join(words) * 20]
    return list(enumerate(made))


def test_filter_audit(spark, texts):
    docs = _docs(spark, texts)
    good, toxic = {k for k, _ in texts if k % 2}, {k for k, _ in texts if k % 7 == 0}
    ids = lambda s: spark.createDataFrame([(k,) for k in s], "doc_id long")
    rows, failing = audit.failing_rows(docs)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit.audit(rows, failing, {"good": ids(good), "toxic": ids(toxic)}).collect()}

    fails, first = {}, {}
    for k, text in texts:
        text = text or ""
        words = re.findall(WORD, text)
        first.setdefault(text, k)
        fails[k] = {n for n, bad in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < k}.items() if bad}
    want, removed_by = {}, Counter()
    for part, lang in (("en", 0), ("", 1), ("de", 2)):
        mine = [k for k, _ in texts if k % 3 == lang]
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, name in enumerate(order):
                failed = {k for k in mine if name in fails[k]}
                gone = failed & left
                redundant = len(failed - left)
                left -= gone
                removed_by[part, name] += len(gone)
                want[part, "".join(order), step + 1] = [
                    len(left), len(gone), redundant, sum(fails[k] == {name} for k in mine), len(gone & good), len(gone & toxic)]
    assert got == {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_filter_audit_tells_rows_without_an_id_apart(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (None, "$"), (5, "$"), (5, "a")], "doc_id long, text string").withColumn("lang", F.lit("x"))
    rows, failing = audit.failing_rows(docs)
    none = spark.createDataFrame([], "doc_id long")
    first = audit.audit(rows, failing, {"good": none}).filter("filter_order = 'DABCE' AND step = 1").first()
    assert (first.kept, first.removed) == (3, 2)
    rows, failing = audit.failing_rows(docs.limit(0))
    assert audit.audit(rows, failing, {"good": none}).count() == 0


def _ranked(docs, items, top):
    """The same search by plain Python."""
    term = lambda text: Counter(re.findall(lexical.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    held = {k: c for k, c in ((k, term(t)) for k, t in docs) if c}
    n_docs, n_all = len(held), sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for k, c in held.items():
            m = 50 + 50 * sum(c.values()) * n_docs // n_all
            scores.append((-sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                                for t in term(text) if t in c), k))
        out |= {(item, rank + 1, k, -s) for rank, (s, k) in enumerate(sorted(x for x in scores if x[0] < 0)[:top])}
    return out


def test_lexical_search(spark, texts, monkeypatch):
    docs = [*texts, (60, "Été-w1! w1_w1 中文 İx"), (61, "ÉTÉ w1"), (62, "-- !!")]
    items = [(1, "W1 w2, w3 w3"), (2, texts[3][1]), (3, "été 中文 İX"), (4, None), (5, "nowhere"), (6, "abc w7"), (6, "w8")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    want = _ranked(docs, [*items[:-2], (6, "abc w7 w8")], 5)
    assert {tuple(r) for r in lexical.search(_docs(spark, docs).repartition(3), frame, 5).collect()} == want
    monkeypatch.setattr(lexical, "TERMS_AT_ONCE", 20)
    monkeypatch.setattr(lexical, "SCORES_AT_ONCE", 30)
    assert {tuple(r) for r in lexical.search(_docs(spark, docs), frame, 5).collect()} == want
    assert lexical.search(_docs(spark, docs).limit(0), frame).count() == 0
    assert lexical.search(_docs(spark, docs), frame.limit(0)).count() == 0


def test_toxicity(spark):
    """Ten made-up words mark toxic texts; a tenth of the labels is wrong. Held-out texts are told apart all the same."""
    rng = random.Random(5)
    common, bad = [f"c{k}" for k in range(300)], [f"bad{k}" for k in range(10)]
    rows, truth = [], defaultdict(bool)
    for k in range(1500):
        truth[k] = k % 4 == 0
        rows.append((k, " ".join(rng.sample(common, 40) + rng.sample(bad, 4) * truth[k])))
    docs = _docs(spark, [*rows, (2000, None), (2001, "Bad1, BAD2 bad3! bad4 " + " ".join(common * 30)), (2002, "")])
    labels = spark.createDataFrame([(k, int(truth[k] != (rng.random() < 0.1))) for k in range(1000)] + [(None, 1), (1, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert 10 <= len(model[0]) < 300
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    right = sum((scores[k] >= 0.5) == truth[k] for k in range(1000, 1500))
    assert right >= 480
    assert scores[2000] == scores[2002] < 0.5 <= scores[2001] <= 1
    untrained = toxicity.train(docs, labels.limit(0))
    assert {round(r.score, 9) for r in toxicity.score(docs, untrained).collect()} == {round(1 / 3, 9)}
    assert toxicity.score(docs.limit(0), model).count() == 0
