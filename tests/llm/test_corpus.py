"""The text operators against brute force, exact round trips and held-out labels.

All texts, labels, URLs and keys in here are made up for the tests.
"""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from mutascreen.llm import (
    decontamination,
    earlier_matches,
    fm_index,
    mixing,
    near_duplicates,
    passages,
    quality_rules,
    secrets,
    token_files,
    tokens,
    toxicity,
    url_filter,
)
from mutascreen.llm.repeats import Unit, repeated_spans

SCHEMA = "doc_id long, text string, source string, lang string, text_key string, size long, document string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("den", "ful", "gor", "har", "ish", "lum", "", "x")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts, sources=("a", "b", None)):
    """Documents with columns whose names the operators use inside."""
    rows = [(i, t, sources[i % len(sources)], None, "own", -1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, prose(99, 70), "a", None, "own", -1, None)], SCHEMA)


def odd_texts():
    shared, long = prose(1, 60), prose(2, 3000)
    return [
        None, "", "   \n", prose(3, 20) + " " + shared, shared + "\n" + prose(4, 30), shared, shared, long,
        long[:900] + " changed " + long[900:], "la " * 200, "é ü " * 120, prose(5, 34), prose(6, 35), prose(6, 35) + " more",
    ]


def removed(texts, size, split, join):
    items = [split(t or "") for t in texts]
    windows = [[tuple(x[i : i + size]) for i in range(len(x) - size + 1)] for x in items]
    seen = collections.Counter(w for ws in windows for w in ws)
    out = []
    for x, ws in zip(items, windows):
        gone = [False] * len(x)
        for i, w in enumerate(ws):
            if seen[w] > 1:
                gone[i : i + size] = [True] * size
        out.append((len(x), sum(gone), hashlib.sha256(join([w for w, g in zip(x, gone) if not g])).hexdigest()))
    return collections.Counter(out)


@pytest.mark.parametrize("common", [1, 50_000])
def test_repeated_words_match_brute_force(spark, common):
    docs = table(spark, odd_texts())
    texts = [r["text"] for r in docs.collect()]
    rows = passages.remove_repeated_words(docs, common=common).collect()
    got = collections.Counter((r["n"], r["n_removed"], hashlib.sha256(r["kept"]).hexdigest()) for r in rows)
    assert got == removed(texts, 35, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t), lambda w: " ".join(w).encode())


@pytest.mark.parametrize("common", [1, 50_000])
def test_repeated_bytes_match_brute_force(spark, common):
    docs = table(spark, odd_texts())
    texts = [r["text"] for r in docs.collect()]
    unit = Unit(size=120, gram=40, of_words=False, shard_items=5_000)
    rows = passages.remove_repeated_bytes(docs, unit, common).collect()
    got = collections.Counter((r["n"], r["n_removed"], hashlib.sha256(r["kept"]).hexdigest()) for r in rows)
    assert got == removed(texts, 120, str.encode, bytes)


def test_common_windows_reach_the_index_twice_at_most(spark):
    passage = prose(1, 50)
    texts = [f"{prose(2 * k + 10, 39)} before{k} {passage} after{k} {prose(2 * k + 11, 39)}" for k in range(200)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "text_key long, text string")

    def index(items, bounds, size):
        windows = collections.Counter(items[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:]))
        assert max(windows.values()) <= 2
        return fm_index.repeated_windows(items, bounds, size)

    found = repeated_spans(docs, passages.WORD_WINDOWS, index, common=20).collect()
    assert len(found) == 200
    for r in found:
        assert {i for s in r["spans"] for i in range(s["start"], s["end"])} == set(range(40, 90))


@pytest.mark.parametrize("find", [fm_index.repeated_windows, earlier_matches.repeated_windows])
def test_indexes_find_every_repeated_window(find):
    rng = np.random.default_rng(0)
    for _ in range(20):
        base = rng.integers(0, 4, 200)
        parts = [np.append(rng.integers(0, 4, 20), base[k : k + 50]) for k in rng.integers(0, 150, 5)]
        items, bounds = np.concatenate(parts).astype(np.uint8), np.cumsum([0, *map(len, parts)])
        places = collections.defaultdict(list)
        for a, b in zip(bounds[:-1], bounds[1:]):
            for i in range(a, b - 19):
                places[items[i : i + 20].tobytes()].append(i)
        assert list(find(items, bounds, 20)) == sorted(i for p in places.values() if len(p) > 1 for i in p)


def test_near_duplicates_share_a_class(spark):
    long = prose(7, 400).split()
    edited = [" ".join("other" if i == k * 60 else w for i, w in enumerate(long)) for k in range(1, 6)]
    texts = [" ".join(long), *edited, " ".join(long[:200] + prose(8, 200).split()), " ".join(long).upper(), None, "", prose(9, 3), prose(9, 3)]
    docs = table(spark, texts)
    classes = {r["doc_id"]: r["class_key"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert len({classes[i] for i in (0, 1, 2, 3, 4, 5, 7)}) == 1
    assert classes[6] != classes[0] and classes[8] == classes[9] and classes[10] == classes[11] != classes[8]
    kept = near_duplicates.keep_one_of_each(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [0, 10, 6, 8, None]


def many_classes():
    """Pairs of texts with their own passages at the same two places of a common text; any other two are less alike."""
    common = prose(20, 400).split()
    places = list(itertools.combinations(range(0, 320, 20), 2))
    texts = []
    for k in range(2 * len(places)):
        text = list(common)
        for at in places[k % len(places)]:
            text[at : at + 20] = prose(1000 * (k + 1) + at, 20).split()
        texts.append(" ".join(text))
    return texts


def test_near_copies_are_linked_in_a_large_group_of_many_classes(spark):
    docs = table(spark, many_classes())
    classes = collections.defaultdict(set)
    for r in near_duplicates.near_duplicate_classes(docs, block=50).collect():
        classes[r["class_key"]].add(r["doc_id"])
    assert sorted(map(sorted, (c for c in classes.values() if c != {None}))) == [[k, k + 120] for k in range(120)]


def test_benchmark_items_are_found_in_any_case(spark):
    item = prose(10, 30)
    texts = [prose(11, 80), prose(12, 40) + " " + item.upper() + "! " + prose(13, 40), item, item[:60], None, ""]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, prose(14, 12))], "item_id long, text string")
    docs = table(spark, texts)
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["start_word"]) for r in found} == {(1, 1, 40), (2, 1, 0)}
    clean = decontamination.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {0, 3, 4, 5, None}
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_multi_index_finds_all_fingerprints_within_the_radius():
    index = decontamination.ItemIndex(list(range(60)), [prose(k, 20) for k in range(60)])
    rng = np.random.default_rng(1)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, n, replace=False)) for n in rng.integers(0, 30, 60)], np.uint64)
    prints = index.prints ^ flips
    distance = np.bitwise_count(prints[:, None] ^ index.prints[None, :])
    assert set(zip(*index.within_radius(prints))) == set(zip(*np.nonzero(distance <= decontamination.RADIUS)))


def test_mix_meets_the_targets(spark):
    docs = table(spark, [prose(k, 20 + k % 50) for k in range(600)] + [None, ""], ("a", "a", "a", "b", "c", None))
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == docs.count() and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    taken, target = collections.Counter(), {}
    for r in rows:
        source = r["source_size"], r["target"]
        taken[source] += r["taken"]
        target[source] = r["target"]
        assert r["target"] <= 2 * r["source_size"]
    assert all(abs(taken[s] - target[s]) <= 140 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["times"] for r in rows)
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_pieces_have_the_ids_of_whole_texts(monkeypatch):
    encoder = tokens.PieceEncoder(token_files.default_tokenizer())
    monkeypatch.setattr(tokens, "KEPT_PIECES", 40)
    monkeypatch.setattr(tokens, "BATCH_PIECES", 7)
    texts = ["", " ", "a  b   c\n d", "it's (odd), isn't it?", "é ñu\u00a0x \u3000y 東京 😀!", "x<|endoftext|> y", "\0 \0\0 a", "\r\n\t tab", None]
    texts += [f" w{k} {prose(k, 30)}.{k}," for k in range(40)]
    for _ in range(2):
        for start in range(0, len(texts), 5):
            part = texts[start : start + 5]
            for row, end, ids, counts in encoder.encode(pa.array(part, pa.string())):
                want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in part[row:end]]
                assert counts.tolist() == [len(x) for x in want]
                assert ids.tolist() == [i for x in want for i in x]


def test_token_files_give_back_every_text(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    texts = [*odd_texts(), "don't  stop <|endoftext|> 5's\n\n é, x", "a  b 　c"]
    docs = table(spark, texts)
    files = token_files.write_token_files(docs, length=64)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    want = {}
    for r in docs.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        want[r["doc_id"]] = len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
    assert {r["doc_id"]: (r["n_tokens"], r["ids_crc32"]) for r in rows} == want
    assert [r["doc_id"] for r in rows] == [None, *range(len(texts))]
    assert [r["start"] for r in rows] == list(np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1])
    first = min(files.collect(), key=lambda r: r["start"])
    ids, mask = token_files.sequence(token_files.open_file(first["file"]), 0)
    assert len(ids) == 64 and mask.sum() == min(64, first["n_ids"])
    with pytest.raises(ValueError):
        ids[0] = 1  # a view of the file


def test_toxicity_is_learned_from_words_and_not_from_groups(spark):
    rng = random.Random(0)
    texts, labels = [], []
    for k in range(400):
        toxic = k % 4 == 0
        group = "muslim" if toxic or rng.random() < 0.1 else "christian"
        texts.append(f"{prose(k, 30)} {group} {'vilefool' if toxic else ''} {prose(-k, 30)}")
        labels.append((k, int(toxic)))
    docs = table(spark, texts)
    model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    score = dict(zip("tvne", model.scores(pa.array(["you vilefool", "a muslim man", "a christian man", None]))))
    assert score["t"] > 0.6 > 0.3 > score["v"] and abs(score["v"] - score["n"]) < 0.05 and 0 <= score["e"] < 0.3
    none = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.scored(docs, none).where("score > 0.01").count() == 0


def test_urls_follow_the_longest_rule_else_the_models(spark):
    rules = {"good.org/": "allow", "bad.org/": "block", "bad.org/ok/": "allow"}
    urls = [f"http://a{k}.good.org/read/story-{k}" for k in range(20)] + [f"http://a{k}.bad.org/casino-win/{k}" for k in range(20)]
    urls += ["https://BAD.org/ok/x?q", "http://else.net/read/story-5#a", "http://else.net/casino-win/7", None, "no scheme", "http://notbad.org"]
    rows = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert got[40] == ("bad.org", "/ok/x", "bad.org/ok/", "allow")
    assert got[41] == ("else.net", "/read/story-5", None, "allow") and got[42][2:] == (None, "block")
    assert got[43][:3] == got[44][:3] == ("", "", None) and got[45][2] is None and len(got) == len(urls)


def test_forest_tells_keys_from_numbers(spark):
    rng = random.Random(1)
    digits = lambda alphabet, n: "".join(rng.choice(alphabet) for _ in range(n))
    texts = [f'{prose(k, 9)} token = "{digits("0123456789abcdef", 40)}" and card {digits("0123456789", 16)} end' for k in range(60)]
    found = secrets.candidates(table(spark, [*texts, None, ""]))
    assert found.count() == 120
    judged = secrets.judge(found, found.where("doc_id < 30").selectExpr("*", "int(length(finding) = 40) AS real"))
    assert judged.where("doc_id >= 30 AND secret != (length(finding) = 40)").count() == 0
    assert secrets.judge(found, found.limit(0).selectExpr("*", "1 AS real")).where("secret").count() == 120


def test_short_keys_are_candidates_at_every_place(spark):
    # All keys are made up for this test.
    a, b, c = "MADEUP00KEY11TEST22X", "madeup1234test56", "MadeUp0Key1For2This3Test4Abc5"
    texts = [f"{a} stands first", f"one {b} more", f"token {a} {b} end {c}", f'password:"{b}" end', f"{'x' * 40} {c} end", f"key is\n{a}\n"]
    rows = secrets.candidates(table(spark, texts)).where("doc_id IS NOT NULL").collect()
    assert sorted((r["doc_id"], r["finding"], r["context"]) for r in rows) == sorted([
        (0, a, ""), (1, b, "one "), (2, a, "token "), (2, b, f"token {a} "), (2, c, f"{b} end "),
        (3, b, 'password:"'), (4, c, f"{'x' * 40} "), (5, a, "key is\n"),
    ])


def test_quality_rules_drop_what_labels_call_bad(spark):
    good = [prose(k, 80) for k in range(200)]
    bad = [" ".join(w + "###" for w in prose(k, 80).split()) for k in range(100)]
    docs = table(spark, [*good, *bad, None, prose(1, 10)])
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(0, 300, 2)], "doc_id long, quality int")
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(200), None}
    row = quality_rules.judge(table(spark, ["a b c\na b c\n#x"]), labels).where("doc_id = 0").first()
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (7, 8, 1, 1, 6)


def test_sample_tables_have_known_near_duplicates(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = near_duplicates.classified_documents(spark, folder).collect()
    assert len(rows) == 200 and len({r["class_id"] for r in rows}) < 200


def test_a_rule_may_test_a_ratio_twice_where_texts_have_no_words(spark):
    from mutascreen.llm import quality_rules as Q

    # Texts made up for the test; two of them have no words to divide by.
    documents = spark.createDataFrame([(1, ""), (2, None), (3, "a # b " * 60)], "doc_id int, text string")
    rule = (Q.Condition("symbols_per_word", False, 0.1), Q.Condition("symbols_per_word", True, 0.9))
    statistics = Q.with_statistics(documents).localCheckpoint()
    judged = statistics.select("doc_id", (~Q.base_failed() & ~Q.rejects([rule])).alias("kept"), Q.rejects([rule]).alias("rejected"))
    assert {r.doc_id: (r.kept, r.rejected) for r in judged.collect()} == {1: (False, False), 2: (False, False), 3: (False, True)}


def test_statistics_of_nothing_but_empty_texts():
    from mutascreen.llm.statistics import STATISTICS, slice_statistics

    assert slice_statistics(np.zeros(0, np.uint8), np.zeros(3, np.int64)).tolist() == [[0] * len(STATISTICS)] * 2
