"""Corpus operators against brute-force versions and exact round trips, on small texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from melodex.llm import bpe, chat, katz, lines, mixing, packing, quality, search, simhash, urls, warc

WORD = r"[^\x20\x09-\x0D]+"
LONG = " ".join(f"w{k * 7919 % 30011}" for k in range(3000))
#: Odd rows: null, empty, white space only, copies, a very long text, repeated lines.
TEXTS = [None, "", " \n\t", "The cat sat on a mat.\nThe cat sat on a mat.", "The cat sat on a mat.\nA dog ran by.", "a  b", LONG, LONG,
         LONG + " end", "café ünï 中文 'tis don't", "x " * 80, "\n".join(["one two three four five six"] * 4)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "kept") for k, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")


def empty(spark, schema="doc_id long, text string"):
    return spark.createDataFrame([], schema)


def test_quality(spark, docs):
    rows = {r.doc_id: r for r in quality.measure(docs).collect()}
    for k, text in enumerate(TEXTS):
        words = re.findall(WORD, text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        assert (rows[k].n_words, rows[k].n_repeat_words) == (len(words), len(inside))
        assert rows[k].word_chars == sum(map(len, words))
    assert rows[10].base_failed and rows[11].n_dup_lines == 3 and rows[8].kept
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {k for k in rows if rows[k].kept}
    assert quality.measure(empty(spark)).count() == 0


def test_line_dedup(spark, docs):
    seen, want = [], defaultdict(list)
    for k, text in enumerate(TEXTS):
        for n, line in enumerate((text or "").split("\n")):
            words = set(line.lower().split())
            if words and any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                want[k].append(n)
            seen += [words] * bool(words)
    assert {r.doc_id: r.lines for r in lines.later_copies(docs).collect()} == dict(want)
    assert lines.later_copies(empty(spark)).count() == 0


def test_lines_go_if_any_earlier_one_is_similar(spark):
    """Copies that drift from their source: some resemble only a line in between, some only a removed one."""
    rng = random.Random(5)
    rows, seen, want = [], [], {}
    for k in range(300):
        words = set(rng.choice(seen[-40:])) if seen and k % 10 else {f"w{rng.randrange(400)}" for _ in range(rng.randrange(4, 40))}
        words = {w for w in words if rng.random() > 0.12} | {f"w{rng.randrange(400)}" for _ in range(rng.randrange(3))}
        if words and any(len(words & x) * 5 >= len(words | x) * 4 for x in seen):
            want[k] = [0]
        rows.append((k, " ".join(sorted(words, key=lambda _: rng.random()))))
        seen.append(words)
    assert 50 < len(want) < 250
    assert {r.doc_id: r.lines for r in lines.later_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == want


def test_lines_that_only_share_a_word_are_not_compared(spark):
    """Made-up lines with one common word, the rarest of each, and a similar pair among them."""
    rows = [(k, "common " + " ".join(f"w{(k * 7 + j * j) % 997} " * 2 for j in range(9))) for k in range(200)]
    rows.append((200, rows[3][1] + " more"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    order = np.array([], np.uint64), np.array([], np.int64)
    sets = lines.line_sets(docs, order).select(F.struct("doc_id", "line").alias("first"), "neighbours")
    groups = [lines.neighbour_groups(sets, k) for k in range(lines.PARTS)]
    met = {(r.earliest.doc_id, r.first.doc_id) for g in groups for r in g.collect()}
    assert (3, 200) in met and len(met) < 100
    assert {r.doc_id: r.lines for r in lines.later_copies(docs).collect()} == {200: [0]}


def test_lines_go_whatever_the_ids_and_columns(spark):
    """Made-up rows: one without a doc_id, two that share one, and columns named like those of the operator."""
    first, other = "one two three four five", "six seven eight nine ten"
    rows = [(None, first, "x"), (1, first, "x"), (2, first + " five\n" + other, "x"), (3, "a b", "x"), (3, "c d e\n" + other + " ten", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    assert {r.doc_id: r.lines for r in lines.later_copies(docs).collect()} == {2: [0], 3: [1]}
    kept = Counter(map(tuple, lines.drop_copies(docs.withColumn("_doc", F.lit(1))).collect()))
    assert kept == Counter([(*r, 1) for r in (rows[0], rows[1], (2, other, "x"), rows[3], (3, "c d e", "x"))])


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(1, "http://a.example.net/en/1"), (2, "http://B.example.net/fr?x"), (3, None), (4, "no scheme"),
                                   (5, "https://bad.site.org/1"), (6, "https://good.site.org")], "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.site.org", True)] * 60 + [("good.site.org", False)] * 60 + [("x.com", None)],
                                     "host string, bad boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, outcomes).collect()}
    assert got[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2][0] == "b.example.net" and got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5][3] == "block" and got[6][3] == "allow"


def test_registered_domains_follow_the_suffix_list(spark):
    domains = lambda hosts, *suffixes: [r.domain for r in urls.with_levels(
        spark.createDataFrame([(h,) for h in hosts], "host string").coalesce(1), *suffixes).collect()]
    assert domains(["a.shop.com.mx", "b.co.za", "x.tax.gov.uk", "a.b.org", "uk", ""]) == [
        "shop.com.mx", "b.co.za", "tax.gov.uk", "b.org", "uk", ""]
    rules = ["// a comment", "", "ck", "*.ck", "!www.ck", "city.kobe.jp", "jp"]
    assert domains(["a.b.c.ck", "a.www.ck", "x.y.city.kobe.jp", "a.b.jp", "a.b.com.mx"], rules) == [
        "b.c.ck", "www.ck", "y.city.kobe.jp", "b.jp", "com.mx"]


@pytest.mark.parametrize("block", [10**6, 1])
@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_katz_adds_up_to_the_brute_force_score(spark, docs, monkeypatch, order, block):
    monkeypatch.setattr(katz, "BLOCK_TOKENS", block)
    train = lambda k: k % 3 != 0
    rows = {r.doc_id: r for r in katz.score_texts(docs, F.col("doc_id") % 3 != 0, order).collect()}
    tokens = {k: [None] + re.findall(WORD, (t or "").lower()) + [None] for k, t in enumerate(TEXTS)}
    c = [Counter() for _ in range(order + 1)]  # by length
    for ws in (tokens[k] for k in tokens if train(k)):
        for n in range(1, order + 1):
            c[n].update(tuple(ws[i - n + 1:i + 1]) for i in range(max(1, n - 1), len(ws)))
    kept = [None, *(katz.discounts([0] + [sum(v == r for v in x.values()) for r in range(1, 8)]) for x in c[1:])]
    total = sum(c[1].values())
    after = defaultdict(list)
    for gram in (g for x in c[2:] for g in x):
        after[gram[:-1]].append(gram[-1])
    seen = lambda g: kept[len(g)][min(c[len(g)][g], 6)] * c[len(g)][g] / ((c[len(g) - 1][g[:-1]] if g[1:] else total) + 1)
    unknown = 1 - sum(map(seen, c[1]))

    @cache
    def weight(h):
        return (1 - sum(seen((*h, w)) for w in after[h])) / (1 - sum(chance((*h[1:], w)) for w in after[h])) if h in after else 1

    def chance(g):
        return seen(g) if c[len(g)][g] else weight(g[:-1]) * chance(g[1:]) if g[1:] else unknown

    for k, ws in tokens.items():
        want = sum(log10(chance(tuple(ws[max(0, i - order + 1):i + 1]))) for i in range(1, len(ws)))
        assert rows[k].score == pytest.approx(want) and rows[k].held_out != train(k)


def test_scores_depend_on_more_than_the_word_before(spark):
    texts = ["a b c", "d b e"] * 9 + ["a b c", "a b e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.score for r in katz.score_texts(docs, F.col("doc_id") < 18).collect()}
    assert rows[18] > rows[19] + 0.5


def test_sums_pass_32_bits(spark):
    keys = np.array([5, 1 << 40], np.uint64)
    rows = [tuple(r.values()) for b, n in ((1, 3_000_000_000), (2, 5_000_000_000))
            for r in packing.requests(b, 1, keys, np.array([[1, n], [n, 0]]), 1)]
    answers = packing.sum_by_key(spark.createDataFrame(rows, packing.REQUEST)).where("block = 1").toArrow()
    assert packing.answered(answers, 1)[0].tolist() == [[2, 8_000_000_000], [8_000_000_000, 0]]


def test_encoded_texts_are_stored_before_they_are_decoded(spark, docs):
    plan = corpus_pipeline.encode_texts(spark, docs, "")._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "CoGroups" not in plan


def test_archives_give_back_what_was_stored(spark, tmp_path):
    html = ["a" * 2000, "a" * 2000, "short", "short", None] + [f"<p>{k} {LONG[:3000]}</p>" for k in range(20)]
    pages = spark.createDataFrame([(k, f"http://x.org/{k}", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, str(tmp_path))).collect()}
    assert (rows[0].record_type, rows[0].refers_to, rows[0].payload) == ("revisit", 1, None)
    for k, h in enumerate(html):
        body = (h or "").encode()
        assert (rows[k].payload_bytes, rows[k].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert k == 0 or (rows[k].record_type == "response" and bytes(rows[k].payload) == body)


def test_pages_without_an_id_and_small_archives(spark, tmp_path):
    html = ["b" * 1500, "b" * 1500, "c" * 1500]
    pages = spark.createDataFrame([(None, None, html[0]), (4, None, html[1]), (None, None, html[2])], "page_id long, url string, html string")
    manifest = warc.write_archives(pages.coalesce(1), str(tmp_path))
    rows = {(r.page_id, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in warc.read_archives(manifest).collect()}
    assert rows == {(None, "revisit", 4, None), (4, "response", None, html[1].encode()), (None, "response", None, html[2].encode())}
    for path in tmp_path.glob("*.zst"):
        assert path.read_bytes()[:4] == (0x184D2A5D).to_bytes(4, "little")


def test_simhash_components(docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    mark = {k: int(r.fingerprint, 16) for k, r in rows.items()}
    group = {k: k for k in mark}
    for _ in mark:
        for a in mark:
            for b in mark:
                if (mark[a] ^ mark[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: r.component_id for k, r in rows.items()} == group and group[2] == 0 and group[7] == 6


def test_near_copies_go_whatever_their_ids(spark):
    rows = [(1, "one two three four"), (1, "one two three four"), (2, "one two three four"), (3, "five six seven"),
            (None, "one two three four"), (None, "eight nine ten"), (None, "eight nine ten"), (None, "quite another text")]
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, document string, nth int")
    kept = simhash.keep_first(docs).collect()
    assert Counter(map(tuple, kept)) == Counter((*rows[k], "x", 7) for k in (0, 3, 5, 7))


def test_bpe_equals_the_tokenizer_library(spark, docs):
    ranks = bpe.read_ranks(bpe.rank_file())
    library = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    assert bpe.encode(empty(spark), ranks).count() == 0


def test_encoded_texts_carry_the_digest_of_their_decoded_bytes(spark, docs, monkeypatch, tmp_path):
    ranks = tmp_path / "byte_bpe_50k.tiktoken"
    ranks.write_bytes(b"".join(base64.b64encode(bytes([k])) + b" %d\n" % k for k in range(256)))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    got = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.encode_texts(spark, docs, "").collect()}
    assert got == {k: hashlib.sha256((t or "").encode()).hexdigest() for k, t in enumerate(TEXTS)}


def test_chat_masks_cover_the_speakers_own_turns(spark):
    said = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|im_end|>"), (1, 3, None, None)]
    rows = {r.speaker: r for r in chat.rotate(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).collect()}
    assert set(rows) == {"ann", "bob"} and "user name=bob" in rows["ann"].text
    assert [rows["ann"].text[m.start:m.end] for m in rows["ann"]["mask"]] == ["Hi<|im_end|>\n"]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(size=(60, 8)), np.ones((40, 8))])  # many equal vectors
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(500, None), (510, [None] * 8), (520, [float("nan")] * 8)]
    got = search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=5).collect()
    whole, want = np.floor(x * 1024).astype(int), set()
    for q in range(0, 100, 10):
        score = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(100), -score)) if k != q][:5]
        want |= {(q, n + 1, int(k), int(score[k])) for n, k in enumerate(best)}
    assert {tuple(r) for r in got} == want


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 300)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 900)
    rows = [(k, "w " * (k % 7), [None, "a", "b", "c"][k % 4]) for k in range(400)]
    sized = mixing.with_size(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    plan = mixing.plan_mix(sized)
    taken, target = Counter(), {}
    for r in mixing.draws(sized, plan).collect():
        taken[r.doc.source] += r.doc["size"] * (r.draw is not None)
        target[r.doc.source] = r.target
        assert (r.draw is None) == (r.shard is None)
    assert all(abs(taken[s] - t) <= 6 for s, t in target.items())
