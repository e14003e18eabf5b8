"""Corpus operators against brute force, the tokenizer libraries and round trips. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from postpulse.llm import chat, decontaminate, html_text, licenses, mixing, near_dedup, quality, token_counts, token_files, vector_dedup

DOCUMENT = "doc_id long, text string, source string, n_chars long, row string, component string"


@pytest.fixture(scope="module")
def words():
    draw = random.Random(1)
    return ["".join(draw.choices("abcdefgé", k=5)) for _ in range(3000)]


@pytest.fixture(scope="module")
def texts(words):
    draw = random.Random(2)
    base = [draw.choices(words, k=200) for _ in range(8)]
    near = [b[:i * 9] + ["changed"] + b[i * 9 + 1:] for i, b in enumerate(base)]
    return [" ".join(t) for t in base + near + base[:2]] + [None, "", " \n", "one", "ONE", "long " * 30_000]


@pytest.fixture
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", i, "extra", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None)], DOCUMENT)


def shingles(text, n):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_equal_brute_force(documents, texts, n):
    sets = [shingles(t, n) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(documents, n).collect()}
    assert got.pop(None)[1] is None
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}


def test_one_document_of_each_group_stays(documents):
    kept = near_dedup.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(0) == 1 and ids.count(None) == 1 and 8 not in ids and 16 not in ids


def test_texts_that_share_an_id_are_told_apart(spark, texts):
    unique, copied, other = texts[0], texts[1], texts[2]
    rows = [(1, copied), (5, copied), (5, unique), (5, other), (7, texts[10])]  # the last is near to ``other``
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {(r.doc_id, r.text) for r in near_dedup.keep_one_of_each(documents).collect()}
    assert kept == {(1, copied), (5, unique), (5, other)}


def test_benchmark_windows_and_short_items(spark, documents, texts):
    passage = texts[1].split()[50:75]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "One!"), (3, None), (4, "?"), (1, " ".join(passage))],
                                  "item_id long, text string")
    hits = {r.doc_id: r for r in decontaminate.benchmark_hits(documents, items).collect()}
    assert (hits[1].n_hit, hits[1].item_ids, hits[1].n_words) == (25, ["1"], 200)
    assert (hits[21].n_hit, hits[21].item_ids) == (1, ["2"]) and hits[18].n_words == 0
    cut = {r.doc_id: r.text for r in decontaminate.drop_spans(documents, items).collect()}
    assert cut[1].split() == texts[1].split()[:50] + texts[1].split()[75:] and cut[2] == texts[2]
    left = decontaminate.drop_contaminated(documents, items)
    assert left.columns == documents.columns and not {1, 21, 22} & {r.doc_id for r in left.collect()}


def test_benchmark_hits_equal_brute_force(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choices("ab", k=draw.choice([0, 1, 5, 13, 14, 60, 300]))) for _ in range(60)] + [None, "A-b", "ab " * 50]
    items = [(i, " ".join(draw.choices("ab", k=k))) for i, k in enumerate([3, 4, 9, 13, 13, 14, 15, 20, 40])] + [(9, None), (10, "!"), (11, "ab")]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    want = []
    for doc_id, text in enumerate(texts):
        words, hits, found = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            length = min(13, len(item))
            for window in {tuple(item[i:i + length]) for i in range(len(item) - length + 1)} if item else ():
                for at in range(len(words) - length + 1):
                    if tuple(words[at:at + length]) == window:
                        hits |= set(range(at, at + length))
                        found.add(str(item_id))
        want.append((doc_id, len(words), sorted(hits), sorted(found)))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontaminate.benchmark_hits(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.hits, r.item_ids) for r in got) == want


def test_equal_rows_are_taken_as_often_as_asked(spark):
    rows = [(1, "a b c d e f g h i j", "one")] * 100 + [(2, "x " * 400, "two")]  # made up: source one gets 1500 words
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    plan = mixing.mix_sizes(documents).where("source = 'one'").collect()
    taken = sum(r.taken for r in plan)
    assert (round(plan[0].target), taken) == (1500, 1500)
    path = mixing.mix_documents(documents.checkpoint()).where("source = 'one'")
    assert path.count() * 10 == taken


def test_mix_meets_targets_and_repeats(documents):
    rows = mixing.mix_sizes(documents).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sizes(documents).collect()))
    assert all(0 <= r.taken <= 2 * r.size and r.target <= 2 * r.source_size + 1e-6 for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * sum(r.size for r in rows)) < 1e-3


def test_budget_fit_equals_brute_force():
    draw = random.Random(3)
    for _ in range(100):
        sizes = np.array(sorted(draw.sample(range(1, 30), 4)))
        counts, budget = np.array(draw.choices(range(1, 4), k=4)), draw.randint(0, 100)
        sums = {0}
        for size, count in zip(sizes, counts):
            sums = {s + k * int(size) for s in sums for k in range(count + 1)}
        taken = mixing.fit_budget(sizes, counts, budget)
        assert (taken <= counts).all() and taken @ sizes == max(s for s in sums if s <= budget)


def test_prefix_counts_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        counter = token_counts.PrefixCounter(file.read())
    draw = random.Random(4)
    for text in ["", " a  b ", "▁a▁▁ b", "<s> 日本語 \x00", *("".join(draw.choices("aethé ▁\n.日1", k=40)) for _ in range(200))]:
        assert counter.counts(text).tolist() == [len(counter._apart._model.encode(text[:i + 1])) for i in range(len(text))]


def test_token_files_round_trip(spark, documents, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(documents, str(tmp_path / "ids"), path, 2)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    library, given, at = Tokenizer.from_file(path), {r.doc_id: r.text for r in documents.collect()}, 0
    assert [r.doc_id is None or r.doc_id for r in rows] == sorted([r.doc_id is None or r.doc_id for r in rows], key=lambda i: (i is not True, i))
    for row in rows:
        assert row.start == at and list(row.ids) == library.encode(given[row.doc_id] or "", add_special_tokens=False).ids + [2]
        at += row.n_tokens


def test_forms_of_a_word_are_encoded_once():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    before = set(encoder._words)
    encoder.encode("Élan élan, ÉLAN. élan*** Élan\nélan?! ")
    assert set(encoder._words) - before <= {"élan", ",", ".", "***", "?!", ""}
    # Made-up texts of letters, marks, the tokenizer's control strings and characters beyond Latin-1.
    parts = ["a", "É", "ß", "s", "'", "'s", ".", "...", "*", "<|endoftext|>", "<|EndOfText|>", "|>", " ", " ", "\n", "\t", "1", "½", "«", "–", "Σ", "\x01", "\xa0"]
    draw = random.Random(4)
    for text in ("".join(draw.choices(parts[:draw.choice((13, 23))], k=8)) for _ in range(3000)):
        assert encoder.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes(), text


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(300, 16))
    vectors[100:200] = vectors[0] + draw.normal(size=(100, 16)) * 0.15
    rows = [(i, [float(x) for x in v], i % 2 if i < 100 else 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, rows[0][1], None), (904, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    got = {r.vec_id: r for r in vector_dedup.near_vectors(table).collect()}
    assert [got[i].n_links for i in range(300)] == (linked.sum(1) - 1).tolist()
    group = np.arange(300)
    vector_dedup.unite(group, *np.argwhere(linked).T)
    assert [got[i].component_id for i in range(300)] == group.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


class Blind:
    """A graph whose search reaches no near vector."""

    def search(self, queries, width):
        return np.zeros((len(queries), width), dtype=int), np.full((len(queries), width), -1.0)


def brute_force_links(left, right):
    return {(int(a), int(b)) for a, b in np.argwhere(left @ right.T >= 0.93)}


def test_links_come_from_the_graph_where_few_vectors_have_any():
    vectors = np.random.default_rng(3).normal(size=(3000, 32))
    vectors[:40] = vectors[2000:2040] + np.random.default_rng(4).normal(size=(40, 32)) * 0.3
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for exact, queries in ((vectors, vectors), (vectors[:1500], vectors[1500:])):
        want = brute_force_links(queries, exact)
        query, node, dense = vector_dedup.find_links(vector_dedup.SmallWorldGraph(exact), exact, queries, 0.93)
        assert set(zip(query.tolist(), node.tolist())) == want and len(want) > 30 and not len(dense)
        query, node, _ = vector_dedup.find_links(Blind(), exact, queries, 0.93)
        assert (query == node).all()


@pytest.mark.parametrize("own", [True, False])
def test_links_in_large_groups_are_counted_without_pairs(own):
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(1600, 16))
    vectors[:900] = vectors[0] + draw.normal(size=(900, 16)) * 0.25 * draw.random((900, 1))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[draw.permutation(1600)]
    copies = draw.integers(1, 4, size=1600)
    exact, queries, asking = (vectors, vectors, copies) if own else (vectors[:800], vectors[800:], copies[800:])
    links, root = vector_dedup.count_links(vector_dedup.SmallWorldGraph(exact), exact, queries, copies[:len(exact)], asking, 0.93)
    near = queries @ exact.T >= 0.93
    want = near @ copies[:len(exact)] if own else np.concatenate((near @ copies[:800], asking @ near))
    assert near.sum(axis=1).max() > vector_dedup.WIDEST_BEAM and (links == want).mean() > 0.999
    group = np.arange(len(links))
    vector_dedup.unite(group, *(np.argwhere(near) + (0, 0 if own else 800)).T)
    assert (root == group).all()


def test_an_id_on_several_labels_links_each_for_itself(spark):
    rows = [(1, [1.0, 0.0], "a"), (5, [1.0, 0.01], "a"), (5, [0.0, 1.0], "b"), (7, [0.01, 1.0], "b"), (7, [0.01, 1.0], "b"), (5, [-1.0, 0.0], "a")]
    got = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 1, 1), (5, 0, 5), (5, 1, 1), (5, 2, 5), (7, 2, 5), (7, 2, 5)]


def test_chat_escapes_and_spans(spark):
    draw = random.Random(6)
    for _ in range(5000):
        text = "".join(draw.choices(["<|", "turn", "|>", "~", "</s>", "[INST]", "<<SYS>>", "<", "[", "s>", "x"], k=6))
        assert chat.unescape(chat.escape(text)) == text and "</s>" not in chat.escape(text)
    turns = [("user", "a"), ("assistant", "b")]
    assert chat.turn_spans(turns, lambda t: f"{len(t)}" + "".join(x for _, x in t))[1] is None
    rows = spark.createDataFrame([(1, 1, "assistant", "</s>b"), (1, 0, "user", None)], "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(rows).first()
    assert (row.n_turns, row.loss_chars) == (2, 5)


def test_page_layout():
    page = ("<p>Hi <b>you</b><p>two<ul><li>a<li>b</ul><table><tr><th>n<th>long<tr><td>wide<td>2</table>"
            "<div style='display:none'>no</div><script>no</script>")
    assert html_text.page_text(page) == "Hi you\n\ntwo\n\n- a\n- b\n\nn    | long\nwide | 2"
    assert html_text.page_text(None) == "" and html_text.page_text("<div>" * 3000 + "deep") == "deep"


@pytest.mark.parametrize("start", ["<body>", "<p>", "", "</head>", "</head><body>"])
def test_a_head_may_lack_its_end_tag(start):
    page = f"<html><head>\n<meta charset=utf-8><title>T</title><style>p {{}}</style><script>x()</script>\n{start}All <b>text</b>"
    assert html_text.page_text(page) == "All text"


@pytest.mark.parametrize("table, text", [
    ("<td>text</td>", "text"),
    ("<tr><td>a</td></tr><td>b</td></tr>", "a\nb"),
    ("<tbody><td>a<td>b<tbody><th>c", "a | b\nc"),
    ("<colgroup><col><tr><td>a</td></tr>", "a"),
    ("<thead><tr><th>a<tfoot><tr><td>b<table><td>c</table>", "a\nb\n\nc"),
])
def test_table_cells_may_lack_their_row(table, text):
    assert html_text.page_text(f"<table>{table}</table>") == text


@pytest.mark.parametrize("part, text", [
    ("<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>", "x=2"),
    ("<svg><title>t</title><defs/><desc>d</desc><metadata>m</metadata><g><text>Jan</text><text>Feb</text></g></svg>", "Jan Feb"),
    ("<svg><defs><text>no</text></defs><foreignObject><div>yes<br/></div></foreignObject></svg>", "yes"),
    ("<select><option>a<option selected>b<option>c</select>", "b"),
    ("<select><option disabled>a<optgroup label=g><option>b</optgroup></select>", "b"),
    ("<select disabled><option>a<option>b</select>", "a"),
    ("<select multiple><option>a<option>b</select>", "a\nb"),
    ("<select></select><desc>d</desc>", "d"),
])
def test_formulas_drawings_and_menus_show_their_text(part, text):
    assert html_text.page_text(f"so {part} holds").replace("\n", " ") == f"so {text} holds".replace("\n", " ")


def test_licence_inheritance(spark):
    files = spark.createDataFrame([("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "print"), ("d/y.py", None),
                                   ("a/b/z.py", "x\nLicensed under CC BY-NC 4.0.\ny"), (None, "")], "path string, text string")
    got = {r.path: (r.license, r.inherited_from) for r in licenses.resolve_licenses(files).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/c/x.py": ("MIT", "a"), "d/y.py": (None, None),
                   "a/b/z.py": ("CC-BY-NC-4.0", None), None: (None, None)}


GNU_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version."""
CC_NOTICE = "This work is licensed under a Creative Commons Attribution{} International License."
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.

2. Redistributions in binary form must reproduce the above copyright notice.
"""
ISC = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"


@pytest.mark.parametrize("text, license", [
    ("Licensed under CC BY 4.0.", "CC-BY-4.0"), ("Licensed under CC BY-SA 3.0.", "CC-BY-SA-3.0"),
    (CC_NOTICE.format(" 4.0"), "CC-BY-4.0"), (CC_NOTICE.format("-NonCommercial 4.0"), "CC-BY-NC-4.0"),
    (CC_NOTICE.format("-ShareAlike 4.0"), "CC-BY-SA-4.0"), (CC_NOTICE.format("-NoDerivatives 4.0"), "CC-BY-ND-4.0"),
    (CC_NOTICE.format("-NonCommercial-ShareAlike 4.0"), "CC-BY-NC-SA-4.0"),
    (CC_NOTICE.format("-NonCommercial-NoDerivatives 4.0"), "CC-BY-NC-ND-4.0"),
    ("Creative Commons Legal Code\n\nCC0 1.0 Universal", "CC0-1.0"), ("Released under CC0.", "CC0-1.0"),
    (GNU_HEADER.format("", 2), "GPL-2.0"), (GNU_HEADER.format("", 3), "GPL-3.0"), (GNU_HEADER.format("Lesser ", 2.1), "LGPL-2.1"),
    (GNU_HEADER.format("Lesser ", 3), "LGPL-3.0"), (GNU_HEADER.format("Affero ", 3), "AGPL-3.0"),
    ("GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991", "GPL-2.0"), ("Licensed under the GPL.", "GPL"),
    (BSD, "BSD-2-Clause"), (BSD + "\n3. Names may not be used to endorse or promote products.", "BSD-3-Clause"),
    (ISC + ", provided that the above\ncopyright notice appears in all copies.", "ISC"), (ISC + ".", "0BSD"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("Released under the MIT License.", "MIT"), ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("SPDX-License-Identifier: MPL-2.0", "MPL-2.0"), ("Released under the Unheard-of License.", None),
])
def test_each_licence_is_named_by_its_version_and_variant(text, license):
    assert licenses.NoticeIndex(licenses.NOTICES, {}, 1000).best(f"Some words.\n\n{text}\n\nMore words.", 0.7)[0] == license


def test_quality_agrees_with_held_out_labels(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").withColumnRenamed("quality", "good")
    rows = quality.with_quality(documents).join(labels, "doc_id").collect()
    assert sum((r.quality >= 0.5) == bool(r.good) for r in rows) > 0.95 * len(rows)


def test_columns_named_like_results(spark):
    """Made-up documents whose columns have the names of results."""
    names = "quality string, own_license string, License string, inherited_from string"
    rows = [(i, f"a/{i}", "This is the good text of a page, and it is about the sea. " * 9 if i % 2 else "x " * 40, f"q{i}", "x", "x", "x")
            for i in range(40)]
    documents = spark.createDataFrame(rows, f"doc_id long, path string, text string, {names}")
    kept = quality.keep_good(documents)
    assert kept.columns == documents.columns and {tuple(r) for r in kept.collect()} <= set(rows)
    found = licenses.resolve_licenses(documents)
    assert found.columns == ["doc_id", "path", "quality", "own_license", "similarity", "license", "inherited_from"]
    assert found.where("license is not null or own_license is not null").count() == 0 and found.count() == 40
