"""Hashtag topics against planted groups and restarts, misspelt words against brute force. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

from pyspark.sql import functions as F

from postpulse.operators import spelling, topics
from postpulse.plans import topic_jobs as J

POSTS = "id long, hashtags array<string>"


def weights_of(posts):
    pairs = {(i, p) for i, tags in posts for p in combinations(sorted({t.lower() for t in tags or [] if t is not None}), 2)}
    return Counter(p for _, p in pairs)


def modularity(weights, topic):
    total, strength = 2 * sum(weights.values()), Counter()
    for (a, b), w in weights.items():
        strength[topic[a]] += w
        strength[topic[b]] += w
    inside = 2 * sum(w for (a, b), w in weights.items() if topic[a] == topic[b])
    return inside / total - sum((s / total) ** 2 for s in strength.values())


def best_of_restarts(weights, restarts=200):
    draw, near = random.Random(3), defaultdict(dict)
    for (a, b), w in weights.items():
        near[a][b] = near[b][a] = w
    strength, total, best = {a: sum(n.values()) for a, n in near.items()}, 2 * sum(weights.values()), -1
    for _ in range(restarts):
        k = draw.choice([2, 3, 4, 6, len(near)])
        topic, moved = {a: draw.randrange(k) for a in near}, True
        held = Counter()
        for a in near:
            held[topic[a]] += strength[a]
        while moved:
            moved = False
            for a in draw.sample(sorted(near), len(near)):
                links = Counter({topic[a]: 0})
                for b, w in near[a].items():
                    links[topic[b]] += w
                held[topic[a]] -= strength[a]
                to = max(links, key=lambda t: (links[t] - strength[a] * held[t] / total, t == topic[a]))
                held[to] += strength[a]
                moved |= to != topic[a]
                topic[a] = to
        best = max(best, modularity(weights, topic))
    return best


def test_planted_topics_are_found_again(spark):
    draw = random.Random(4)
    groups = [[f"{name}{i}" for i in range(6)] for name in ("İst", "b", "c")]
    posts = [(i, draw.sample(draw.choice(groups), 3)) for i in range(300)]
    posts += [(1000 + i, [a[0], b[0]]) for i, (a, b) in enumerate(combinations(groups, 2))]
    posts += [(2000, ["Alone", "alone", None]), (2001, None), (2002, []), (2003, ["x", "y"]), *posts[:50]]
    one = topics.hashtag_topics(spark.createDataFrame(posts, POSTS).coalesce(1)).collect()
    many = topics.hashtag_topics(spark.createDataFrame(posts[::-1], POSTS).repartition(7)).collect()
    assert sorted(one) == sorted(many)
    found = defaultdict(set)
    for r in one:
        found[r.topic].add(r.hashtag)
    assert {frozenset(f) for f in found.values()} == {*(frozenset(t.lower() for t in g) for g in groups),
                                                      frozenset(["alone"]), frozenset("xy")}
    used = Counter(t for i, tags in {(i, frozenset(t.lower() for t in tags or [] if t)) for i, tags in posts} for t in tags)
    assert {r.hashtag: r.n_posts for r in one} == used
    assert all(topic == min(f, key=lambda t: (-used[t], t)) for topic, f in found.items())


def test_topics_are_close_to_the_best_division(spark, sf0001):
    found = {r.hashtag: r.topic for r in J.hashtag_topics(spark, sf0001).collect()}
    weights = weights_of(spark.read.parquet(os.path.join(sf0001, "scored_posts.parquet")).select("id", "hashtags").collect())
    assert modularity(weights, found) >= best_of_restarts(weights) - 0.02


def test_no_topics_without_tags(spark):
    assert topics.hashtag_topics(spark.createDataFrame([(1, None)], POSTS)).count() == 0
    assert topics.hashtag_topics(spark.createDataFrame([(1, ["a"])], POSTS)).collect() == [("a", "a", 1)]


def one_change(token, word):
    cuts = [(token[:i], token[i:]) for i in range(len(token) + 1)]
    return any(word == x + y[1:] or len(y) > 1 and word == x + y[1] + y[0] + y[2:] or len(word) >= len(token)
               and (re.fullmatch(re.escape(x) + "." + re.escape(y[1:]), word) or re.fullmatch(re.escape(x) + "." + re.escape(y), word))
               for x, y in cuts if x + y != word)


def expected_matches(counts, lexicon):
    for token, n in counts.items():
        runs = [m.group() for m in re.finditer(r"(.)\1*", token)]
        cut = {"".join(c) for c in product(*[(r[0], 2 * r[0]) if len(r) > 2 else (r,) for r in runs])} \
            if any(len(r) > 2 for r in runs) else set()
        for word, rating in lexicon.items():
            if token in lexicon or not token.isalpha() or not word.isalpha():
                continue
            if word in cut:
                yield token, word, "stretched", rating, n
            elif min(len(token), len(word)) >= 5 and one_change(token, word):
                yield token, word, "misspelt", rating, n


def test_misspelt_words_equal_brute_force(spark):
    draw = random.Random(6)
    lexicon = {"good": 3, "god": 1, "great": 3, "greet": 1, "happy": 3, "sadly": -2, "école": 1, "can't": -1, "good day": 2, "𝒜bcde": 1}
    texts = ["goood GOOOD gooodd gGreat graet grea greatt great grrreat haaappyyy hapy hapyp sadley ecole 𝒜𝒜𝒜bcde abcde 𝒜bdce good goo0od", None, ""]
    letters = "aeghprty"
    for word in ["great", "happy", "sadly", "good"] * 400:
        for _ in range(draw.randrange(1, 3)):
            i = draw.randrange(len(word))
            word = draw.choice([word[:i] + word[i + 1:], word[:i] + draw.choice(letters) * draw.randrange(1, 4) + word[i:],
                                word[:i] + draw.choice(letters) + word[i + 1:], word[:i] + word[i:i + 2][::-1] + word[i + 2:]])
        texts.append(word)
    counts = Counter(t for text in texts for t in (text or "").lower().split())
    got = spelling.misspelt_words(spark.createDataFrame([(t,) for t in texts], "text string"),
                                  spark.createDataFrame(list(lexicon.items()), "word string, rating int"))
    want = sorted(expected_matches(counts, lexicon))
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want


def test_misspelt_words_of_real_tables(spark, sf0001):
    found = J.misspelt_lexicon_words(spark, sf0001)
    assert found.groupBy("token", "word").count().where("count > 1").count() == 0
    assert found.where(~F.col("kind").isin("stretched", "misspelt") | F.col("n").isNull()).count() == 0
