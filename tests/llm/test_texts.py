"""Phrase search, line templates, licences, quality and language of texts."""

import re
import time
from pathlib import Path

import numpy as np

from receivo.llm import language_id, license_scan, license_texts, line_quality, line_templates, phrase_index
from receivo.session import shared_dir


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_against_every_window(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vocabulary = ["the", "of", "Ça", "x1", "end"]
    text = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(1, text(14)), (2, text(3)), (2, text(12)), (3, None), (4, "?!"), (None, text(11)), (10, text(10))]
    docs = [(i, text(200)) for i in range(20)] + [(20, items[0][1] + ", " + items[0][1]), (21, None), (22, ""), (23, items[5][1]), (20, "the")]
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", 300)
    monkeypatch.setattr(phrase_index, "PASS_WORDS", 20)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("none", "n_hit")
    found = phrase_index.contamination(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = []
    for i, body in docs:
        w, hit, ids = words(body), set(), set()
        for item, t in items:
            p = words(t)
            n = min(10, len(p))
            for a in range(len(p) - n + 1 if n else 0):
                for b in range(len(w) - n + 1):
                    if w[b : b + n] == p[a : a + n]:
                        hit |= set(range(b, b + n))
                        ids |= {str(item)} - {"None"}
        want.append((i, len(w), len(hit), sorted(ids)))
    assert sorted((r.id, r.n_words, r.n_hit, r.items) for r in found) == sorted(want)


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "the quick brown fox"), (2, "quick the very brown fox"), (3, "fox")], "doc_id int, text string")
    index = phrase_index.build_index(docs)
    item = spark.createDataFrame([(1, "the quick brown fox")], "item_id int, text string")
    count = lambda slop: phrase_index.find_passages(index, item, slop=slop).select("block", "doc").distinct().count()
    assert (count(0), count(2)) == (1, 2)


def test_recurring_lines_go_and_copies_stay(spark):
    own = [f"{a} goes to the {b} market with {a} and {b} today" for a, b in zip("abcdefgh", "stuvwxyz")]
    docs = [(i, f"{line}\nPage {i} of 90\n\n{line} again") for i, line in enumerate(own)]
    docs += [(20 + i, "A copied text of one line\nand one more line in it") for i in range(9)] + [(40, None), (41, ""), (42, "Page 3 of 4")]
    table = spark.createDataFrame([(*d, 5) for d in docs], "doc_id int, text string, dropped_lines int")
    got = {r.doc_id: (r.text, r.dropped_lines) for r in line_templates.drop_recurring_lines(table).collect()}
    for i, text in docs:
        kept = text and "\n".join(line for line in text.split("\n") if not line.startswith("Page"))
        assert got[i] == (kept, int("Page" in (text or "")))
    assert line_templates.drop_recurring_lines(table.limit(0)).count() == 0


def test_boilerplate_goes_however_often_one_page_is_copied(spark):
    rng = np.random.default_rng(3)
    prose = lambda: " ".join("".join(rng.choice(list("aeinrst"), 6)) for _ in range(30))
    frame = ["Welcome to our site", "Read more about the things we sell", "Contact us by letter or phone"]
    page = [prose(), prose()]
    texts = [[*frame[:2], prose(), frame[2]] for _ in range(6)] + [[*page, frame[2]]] * 40
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: r.text.split("\n") for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {i: [line for line in t if line not in frame] for i, t in enumerate(texts)}


def made_up_words(rng, n):
    return " ".join("".join(rng.choice(list("aeinrstlou"), 6)) for _ in range(n))


def test_frames_of_short_pages_go_and_edited_copies_stay(spark):
    rng = np.random.default_rng(6)
    frame = [made_up_words(rng, 14) for _ in range(5)]
    pages = [[*frame[:3], made_up_words(rng, 8), *frame[3:]] for _ in range(200)]
    article = [made_up_words(rng, 40).split() for _ in range(12)]
    copies = []
    for _ in range(60):
        copy = [list(line) for line in article]
        for _ in range(8):
            copy[rng.integers(12)][rng.integers(40)] = "edited"
        copies.append([" ".join(line) for line in copy])
    rows = [(i, "\n".join(t), "k", 1, 2) for i, t in enumerate([*pages, *copies])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, doc string, drop int, row int")
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert all(got[i].text == pages[i][3] and got[i].dropped_lines == 5 for i in range(200))
    assert all(got[200 + k].text.split("\n") == c for k, c in enumerate(copies))
    assert tuple(got[0])[2:5] == ("k", 1, 2)


def test_a_footer_of_three_pages_goes_from_a_corpus_of_any_size(spark):
    rng = np.random.default_rng(8)
    pages = [f"{made_up_words(rng, 12)}\nWrite to the editors of this page" for _ in range(3)]
    others = [made_up_words(rng, 12) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(pages + others)), "doc_id int, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {i: t.split("\n")[0] for i, t in enumerate(pages + others)}


def test_few_lines_are_joined_as_many_are(spark):
    docs = spark.createDataFrame([(i, f"text {'abcdefgh'[i]} stands here\nPage {i} of 9") for i in range(8)], "doc_id int, text string")
    plan = line_templates.drop_recurring_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_join_by_hashes_finds_every_partner(spark):
    rows = spark.range(3000).selectExpr("id", "if(id % 10 = 0, null, xxhash64(id % 700)) as h")
    per_key = spark.range(0, 900, 3).selectExpr("xxhash64(id) as h", "5L as n")
    found = line_templates._join_hashes(rows, per_key, "h", "n", "hashes").select("id", "n").collect()
    assert sorted(tuple(r) for r in found) == [(i, 5) for i in range(3000) if i % 10 and i % 700 % 3 == 0]


def test_the_lines_are_not_left_on_disk(spark):
    before = set(Path(shared_dir(spark).removeprefix("file:")).iterdir())
    docs = spark.createDataFrame([(i, f"{w} stands here alone\nCall {i} now") for i, w in enumerate("abcde")], "doc_id int, text string")
    found = line_templates.drop_recurring_lines(docs)
    left = set(Path(shared_dir(spark).removeprefix("file:")).iterdir()) - before
    assert [p.name.rsplit("-", 1)[0] for p in left] == ["lines_to_drop"]
    assert [r.dropped_lines for r in found.collect()] == [1] * 5


def test_a_very_long_line_and_a_very_long_token(spark):
    texts = ["a1 " * 300_000 + "\nCall 5 now", "x" * 2_000_000 + "\nCall 6 now", "y " * 9 + "\nCall 7 now", "One more text here\n Call  8\tnow\r"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {i: t.split("\n")[0] for i, t in enumerate(texts)}


def test_templates_have_fields_where_most_other_tokens_agree(spark):
    names = ["Ada", "Ben", "Cleo", "Dov", "Eve"]
    towns = ["Bonn", "Cork", "Graz", "Lund", "Oslo"]
    endings = ["what he said", "where she went", "how they won", "if it rains", "who you are"]
    texts = [f"This text was written by {n} in the town of {t} for our readers\nI do not know {e}" for n, t, e in zip(names, towns, endings)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {i: f"I do not know {e}" for i, e in enumerate(endings)}


def test_license_notices(spark):
    # Made up around common notices.
    texts = [
        "A story.\nReleased under the MIT License.\nThe end.", "This work is licensed under the GNU General Public License, version 2.",
        "I lost my driving licence.", None, "", "Licensed under CC BY 4.0.\n\nReleased under the MIT License.",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = sorted((r.id, r.license, r.changed_words) for r in license_scan.license_notices(table).collect())
    assert got == [(0, "MIT", 0), (1, "GPL-2.0", 0), (5, "CC-BY-4.0", 0), (5, "MIT", 0)]


def test_wrapped_and_double_licenses():
    # Common notices, put together for the test.
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"""
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    both = "Released under the MIT License.\nThis program is licensed under the GNU General Public License, version 3."
    names = lambda text: [(f["line"], f["license"]) for f in license_scan.scan(text)]
    assert names("Title\n\n" + mit) == [(2, "MIT")]
    assert names(bsd) == [(0, "BSD-3-Clause")]
    assert names(both) == [(0, "MIT"), (1, "GPL-3.0")]


def test_standard_license_texts():
    # The usual headers and clauses, put together for the test.
    clauses = [
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n",
        "* Redistributions of source code must retain the above copyright notice, this\n  list of conditions and the following disclaimer.\n",
        "* Redistributions in binary form must reproduce the above copyright notice,\n  this list of conditions and the following disclaimer in the documentation\n"
        "  and/or other materials provided with the distribution.\n",
        "* Neither the name of the copyright holder nor the names of its\n  contributors may be used to endorse or promote products derived from\n"
        "  this software without specific prior written permission.\n",
    ]
    gnu = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    texts = {"BSD-2-Clause": "\n".join(clauses[:3]), "BSD-3-Clause": "\n".join(clauses), "ISC": isc}
    texts |= {"GPL-3.0": gnu.format("", 3), "GPL-2.0": gnu.format("", 2), "LGPL-3.0": gnu.format("Lesser ", 3), "AGPL-3.0": gnu.format("Affero ", 3)}
    assert {name: [f["license"] for f in license_scan.scan(t)] for name, t in texts.items()} == {name: [name] for name in texts}
    apache = "Terms of use and the grant of rights in this license.\n" * 300 + "Licensed under the Apache License, Version 2.0"
    assert [f["license"] for f in license_scan.scan(apache)] == ["Apache-2.0"]
    assert all(license_scan._KEYWORD.search(t) for texts in license_scan.NOTICES.values() for t in texts)


def test_common_short_notices():
    want = {
        "Licensed under the MIT license.": ["MIT"],
        "This project is licensed under the MIT License - see the LICENSE file": ["MIT"],
        "Distributed under the Apache License 2.0": ["Apache-2.0"],
        "MIT License\n\nCopyright (c) 2020 Somebody": ["MIT"],
        "# MIT License": ["MIT"],
        "SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
        "// SPDX-License-Identifier: GPL-2.0-only\nint x;": ["GPL-2.0"],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache-2.0", "MIT"],
        "We discussed whether the MIT License or ISC suits us.": [],
        "The license was lost.": [],
    }
    assert {text: [f["license"] for f in license_scan.scan(text)] for text in want} == want


def test_the_wording_that_saves_most_wins(monkeypatch):
    # The text with three clauses holds every word of the one with two.
    text = license_texts.NOTICES["BSD-3-Clause"][2]
    assert [f["license"] for f in license_scan.scan(text)] == ["BSD-3-Clause"]
    ranked = license_scan.ranked
    monkeypatch.setattr(license_scan, "ranked", lambda block: sorted(ranked(block), key=lambda f: f[1].license))
    assert [f["license"] for f in license_scan.scan(text)] != ["BSD-3-Clause"]


def test_chain_marginals_against_all_labellings():
    rng = np.random.default_rng(0)
    count = np.array([4, 1, 3])
    evidence, to_good, to_bad = rng.standard_normal(8), -0.7, -1.1
    forward, backward = line_quality._chains(evidence, count, to_good, to_bad)
    at = 0
    for n in count:
        weight = np.zeros((n, 2))
        for code in range(2**n):
            y = [code >> t & 1 for t in range(n)]
            score = sum(e for e, good in zip(evidence[at:], y) if good)
            score += sum({(0, 1): to_good, (1, 0): to_bad}.get(p, 0) for p in zip(y, y[1:]))
            for t in range(n):
                weight[t, y[t]] += np.exp(score)
        assert np.allclose((forward + backward)[at : at + n], np.log(weight[:, 1] / weight[:, 0]))
        at += n


def test_quality_on_held_out_texts(spark):
    rng = np.random.default_rng(6)
    word = lambda: "".join(rng.choice(list("aeinrst"), rng.integers(2, 8)))
    good = lambda: "\n".join(" ".join(word() for _ in range(rng.integers(8, 20))) + "." for _ in range(rng.integers(1, 6)))
    bad = lambda: "\n".join(" ".join(word() + "$$%" for _ in range(rng.integers(8, 20))) for _ in range(rng.integers(1, 6)))
    rows = [(good(), 1) if i % 3 else (bad(), 0) for i in range(300)]
    model = line_quality.train(spark.createDataFrame([*rows[:200], ("x", None)], "text string, quality int"))
    scores = line_quality.text_scores([t for t, _ in rows[200:]], model)
    assert np.mean((scores >= 0.7) == [y == 1 for _, y in rows[200:]]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), (" \n",)], "text string")
    assert all(0 <= r.q <= 1 for r in odd.select(line_quality.quality("text", model).alias("q")).collect())
    assert line_quality.train(odd.selectExpr("text", "1 as quality").limit(0)).weights.any() == np.False_


def test_language_by_compression(spark):
    rng = np.random.default_rng(8)
    vocabulary = {lang: ["".join(rng.choice(list(letters), 6)) for _ in range(80)] for lang, letters in (("xx", "abcdefg"), ("yy", "tuvwxyz"))}
    text = lambda lang: " ".join(rng.choice(vocabulary[lang], 40))
    rows = [(text(lang), lang) for lang in vocabulary for _ in range(60)] + [("abc", None), (None, "xx")]
    samples = language_id.language_samples(spark.createDataFrame(rows, "text string, lang string"))
    new = [(text(lang), lang) for lang in vocabulary for _ in range(30)] + [(None, "und"), ("", "und"), ("12 !?", "und")]
    found = spark.createDataFrame(new, "text string, want string").select("want", language_id.language("text", samples).alias("l"))
    assert all(r.l.nearest == r.want and 0 <= r.l.margin <= 1 for r in found.collect())


def test_texts_without_a_letter_have_no_language():
    by_language = language_id.compressors({"en": b"the cat and the dog", "de": b"die katze und der hund"})
    for text in (None, "", "12 !?", "\u00bd \u00b2 \u2460 _"):
        assert language_id.classify(text, by_language) == ("und", 0.0)
    assert language_id.classify("2 \u00e9", by_language)[0] != "und"


def test_quality_learns_from_a_very_long_text_in_seconds(spark):
    long = "\n".join(f"A good line of text, number {k}, ends here." for k in range(100_000))
    table = spark.createDataFrame([(long, 1), ("$$ %% ## @@", 0), (None, 1), ("", 0)], "text string, quality int")
    begin = time.time()
    model = line_quality.train(table)
    assert time.time() - begin < 60
    good, bad = line_quality.text_scores([long, "%% $$ @@ ##"], model)
    assert good > 0.7 > bad


def test_language_samples_count_copies_once(spark):
    rows = [(f"tekst {i}", "xx") for i in range(300)] + [("same", "xx")] * 3000 + [("other", "yy"), (None, "yy"), ("no language", None)]
    found = language_id.language_samples(spark.createDataFrame(rows, "text string, lang string"), texts=50)
    assert set(found) == {"xx", "yy"} and found["yy"] == b"other"
    starts = found["xx"].split(b"\n")
    assert len(starts) == len(set(starts)) == 50
    whole = language_id.language_samples(spark.createDataFrame(rows, "text string, lang string"), texts=999)
    assert len(whole["xx"].split(b"\n")) == 301
