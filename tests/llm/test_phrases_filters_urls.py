"""Phrases, the filter audit and url verdicts against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from postpulse.llm import filter_audit, phrases, url_filter

TEXTS = "doc_id long, text string, lang string, score string, n string, failed string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["New", "york", "city", "is", "a", "hot", "dog", "état", "A\u00a0b", "x\x00y"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(40))) + draw.choice([".", "\t", "\n", "!\r\n", ""])
             + "new york City; is\thot  dog" * draw.randrange(3) for _ in range(300)]
    texts += [None, "", " \n", "one two three four five six " * 150, "A" * 70_000, "# " * 200, "word " * 199 + "WORD"]
    texts += texts[:40] + texts[-3:]
    return [(i, t, draw.choice(["en", "en", "fr", None]), "x", "x", "x") for i, t in enumerate(texts)]


def expected_phrases(rows, least, top):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = Counter()
        for p, c in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], c)
        ranked = []
        for p, a in found.items():
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if inside[p] < a:
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, n, -score


@pytest.mark.parametrize("shard_words", [1 << 21, 50])
def test_phrases_equal_brute_force(spark, rows, shard_words):
    documents = spark.createDataFrame([*rows, rows[3]], TEXTS).repartition(3)
    got = phrases.top_phrases(documents, least=8, top=60, shard_words=shard_words)
    want = sorted(expected_phrases([*rows, rows[3]], 8, 60))
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want


def test_no_phrases_without_documents(spark):
    assert phrases.top_phrases(spark.createDataFrame([], TEXTS)).count() == 0
    assert phrases.top_phrases(spark.createDataFrame([(1, None, None, "", "", "")], TEXTS)).count() == 0


def test_phrase_scores_beyond_64_bits(spark):
    big = 3 * 10**12
    rows = [("en", "", 10**13), ("en", "a", big), ("en", "b", big + 1), ("en", "a b", big - 7)]
    row = phrases.scored_phrases(spark.createDataFrame(rows, phrases.WEIGHTS)).first()
    assert row.score == 1000 * (big - 7) * 10**13 // (big * (big + 1))


def failures(rows):
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": first[text] < i}
        yield i, lang or "", {f for f, failed in fails.items() if failed}


def test_filter_orders_equal_applying_them(spark, rows):
    labels = [(i, i % 3 and 1, i % 5 == 0 and 1 or None) for i in range(0, len(rows), 2)] + [(0, None, 1), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    want, removed_by = {}, Counter()
    documents = list(failures([*rows, rows[1]]))
    for part in {p for _, p, _ in documents}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in documents if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                out = [(i, f) for i, f in left if name in f]
                left_after = [(i, f) for i, f in left if name not in f]
                removed_by[part, name] += len(out)
                want[part, "".join(order), step] = [
                    len(left_after), len(out), sum(name in f for _, f in gone), sum(f == {name} for _, f in left + gone),
                    sum(i in good for i, _ in out), sum(i in toxic for i, _ in out)]
                left, gone = left_after, gone + out
    counts = filter_audit.failure_counts(spark.createDataFrame([*rows, rows[1]], TEXTS),
                                         spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): (list(r[3:9]), r.shapley) for r in filter_audit.audit_orders(counts).collect()}
    assert got == {k: (v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in want.items()} and len(got) == 3 * 600


def test_no_filter_report_without_documents(spark):
    counts = filter_audit.failure_counts(spark.createDataFrame([], TEXTS),
                                         spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_audit.audit_orders(counts).count() == 0


PAGES = "page_id long, url string, html string, host string, path string, n long"


def verdicts(spark, urls, labels=()):
    pages = spark.createDataFrame([(i, u, None, "x", "x", 1) for i, u in enumerate(urls)], PAGES)
    labels = spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int")
    return {r.page_id: r for r in url_filter.judge_urls(pages, labels).collect()}


def test_longest_rule_decides(spark):
    urls = ["http://www.Example.ORG/es/1", "http://example.org/en/17?x", "http://example.org/en/2#a", "https://a.com/de/",
            "https://a.com/fr/x", "https://com/de/x", "http://xample.org", "http://myexample.org/es/", None, "no url", "x://y?://org/"]
    got = verdicts(spark, urls)
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(len(urls))] == [
        ("www.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/17", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("a.com", "/de/", "com/de/", "block"),
        ("a.com", "/fr/x", "com/fr/", "allow"), ("com", "/de/x", "com/de/", "block"), ("xample.org", "", None, "allow"),
        ("myexample.org", "/es/", "org/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("y", "", None, "allow")]


def test_hosts_are_judged_by_their_outcomes(spark):
    hosts = {"bad.site.net": (40, 38), "good.site.net": (40, 2), "once.site.net": (1, 1), "free-casino.net": (30, 0),
             "shop.co.uk": (50, 3), "none.site.net": (0, 0)}
    urls, labels = [], []
    for host, (n, bad) in hosts.items():
        for k in range(max(n, 1)):
            if n:
                labels.append((len(urls), 1, 1) if k < bad else (len(urls), 1, 0))
            urls.append(f"http://{host}/en/{len(urls)}" + ["", "/", ".html", "?a=1"][k % 4])
    got = verdicts(spark, urls, labels)
    assert {r.host for r in got.values() if r.verdict == "block"} == {"bad.site.net", "free-casino.net"}
    # The estimates again, step by step.
    outcomes = {h: (n, n if h == "free-casino.net" else bad) for h, (n, bad) in hosts.items()}
    level = {"": ("", *map(sum, zip(*outcomes.values())))}
    risk = {"": (level[""][2] + 1) / (level[""][1] + 2)}
    domain = {h: "shop.co.uk" if "uk" in h else ".".join(h.split(".")[-2:]) for h in hosts}
    suffix = {d: "co.uk" if "uk" in d else "net" for d in domain.values()}
    for members in ({s: ("", [h for h in hosts if suffix[domain[h]] == s]) for s in suffix.values()},
                    {d: (suffix[d], [h for h in hosts if domain[h] == d]) for d in suffix},
                    {h: (domain[h], [h]) for h in hosts}):
        groups = {m: (risk[up], sum(outcomes[h][0] for h in own), sum(outcomes[h][1] for h in own))
                  for m, (up, own) in members.items()}
        told = [(p, n, bad) for p, n, bad in groups.values() if n]
        pairs = sum(n - 1 for _, n, _ in told)
        excess = sum((bad - n * p) ** 2 / (n * p * (1 - p)) - 1 for p, n, bad in told)
        strength = 1 / min(max(excess / pairs, 0.001), 0.9) - 1
        risk = {m: (bad + strength * p) / (n + strength) for m, (p, n, bad) in groups.items()}
        spread = {m: (risk[m] * (1 - risk[m]) / (n + strength + 1)) ** 0.5 for m, (_, n, _) in groups.items()}
    for r in got.values():
        assert r.least_risk == pytest.approx(risk[r.host] - 1.645 * spread[r.host])


def test_no_pages_no_verdicts(spark):
    assert verdicts(spark, []) == {}
