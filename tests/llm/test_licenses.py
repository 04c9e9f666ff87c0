"""The licence scan against a search word by word. All texts in here are made up for the tests."""

import re

from mutascreen.llm import licenses

TEXTS = [
    None, "", " \n", "Licensed under the Apache License, Version 2.0.", "MIT License\nmit-license, MIT license!",
    "Work under CC BY-NC 4.0 and cc-by.", "the GNU Lesser General Public License v2.1", "SPDX-License-Identifier: BSD-3-Clause",
    "GNU General Public Licence version 3", "a gnu general public license", "mit licenses, apacheé license, éMIT license",
    "word " * 500_000 + "mit license", "mit license " * 20_000, "no such thing here", "Mozilla Public License 2.0 or MIT License",
]


def searched(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (k, label) for phrase, label in licenses.PHRASES.items() for k, word in enumerate(words)
        if word == phrase.split()[0] and words[k : k + len(phrase.split())] == phrase.split()
    ]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def scanned(spark, texts):
    rows = [(k if k % 5 else None, text, "own", "own") for k, text in enumerate(texts)]
    return licenses.scan(spark.createDataFrame(rows, "doc_id long, text string, words string, label string"))


def test_phrases_are_found_where_a_word_by_word_search_finds_them(spark):
    rows = scanned(spark, [*TEXTS, *TEXTS]).select("n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, map(searched, [*TEXTS, *TEXTS])))


def test_longer_statements_suppress_those_within(spark):
    rows = {r["doc_id"]: r for r in scanned(spark, TEXTS).where("doc_id IS NOT NULL").collect()}
    assert rows[3]["labels"] == "apache,apache-2.0" and rows[3]["score"] == 0.95
    assert rows[6]["labels"] == "lgpl-2.1" and rows[7]["labels"] == "bsd-3-clause" and rows[7]["score"] == 0.99
    assert rows[8]["labels"] == "gpl-3.0" and rows[14]["labels"] == "mit,mpl-2.0"
    assert rows[13]["labels"] == "" and rows[13]["score"] == 0


def test_every_rule_matches_only_texts_with_its_keyword():
    for label, keyword, expression, _, _ in licenses.signature_rules():
        plain = re.sub(r"\((?:[^()]|\([^()]*\))*\)\?", "", expression)
        assert keyword[:3] in plain or keyword.split()[0][:3] in expression, (label, keyword, expression)


def test_an_empty_table_gives_no_rows(spark):
    assert scanned(spark, []).count() == 0
