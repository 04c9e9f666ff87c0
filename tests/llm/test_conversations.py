"""The conversation operators against brute force. All turns in here are made up for the tests."""

import collections
import hashlib
import heapq
import random

import numpy as np
import pytest

from mutascreen.llm import ordering, prefix_trie, turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, id string, at string, step string"
SPACE = " \t\n\x0b\x0c\r"


def made_up(seed, conversations, longest=9):
    """Turns with few roles and texts, so that faults, ties and shared beginnings are common."""
    rng = random.Random(seed)
    for c in range(conversations):
        for turn in range(rng.randrange(longest)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "and then", "ok. \n", "", "  ", None, f"{c} {turn}.", "é?"])
            yield c, rng.choice([turn, turn, turn, turn + 3, None, 0]), role, text


def table(spark, rows):
    """The turns with columns whose names the operators use inside, and one turn of no conversation."""
    return spark.createDataFrame([(*row, "own", "own", "own") for row in [*rows, (None, 1, "user", "Lost.")]], SCHEMA)


def in_turn_order(rows):
    turns = collections.defaultdict(list)
    for c, turn, role, text in rows:
        turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: sorted(t) for c, t in turns.items()}


def faults_of(turns):
    found, seen = [], set()
    for *_, role, text in turns:
        last = text.strip(SPACE)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "none" if last in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns, faults):
    """Cost, initials and mended turns, by Dijkstra's search over single edits."""
    answer = {"": "u", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, last, mended = heapq.heappop(queue)
        if k == len(turns) and last in ("", "a"):
            return cost, audit, mended
        if (k, last) in done:
            continue
        done.add((k, last))
        new = answer[last]
        name = {"u": "user", "a": "assistant"}[new]
        heapq.heappush(queue, (cost + 3, audit + "I", k, new, (*mended, (name, ""))))
        if k < len(turns):
            *_, role, text = turns[k]
            heapq.heappush(queue, (cost + 4, audit + "D", k + 1, last, mended))
            if faults[k] in ("none", "truncated"):
                extra = 3 * (faults[k] == "truncated")
                if (role[:1], last) == ("s", "") or role[:1] == new:
                    heapq.heappush(queue, (cost + extra, audit + "K", k + 1, role[0], (*mended, (role, text))))
                heapq.heappush(queue, (cost + 3 + extra, audit + "R", k + 1, new, (*mended, (name, text))))


def test_repair_equals_search_over_single_edits(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "BLOCK", 4)
    rows = list(made_up(5, 150))
    want = {}
    for c, turns in in_turn_order(rows).items():
        faults = faults_of(turns)
        cost, audit, mended = cheapest(turns, faults)
        numbers = [t for known, t, *_ in turns if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        initials = [role[:1] for *_, role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in mended).encode()).hexdigest()
        want[c] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    got = turn_repair.repair_report(table(spark, rows)).select("conv_id", *columns).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_long_runs_cost_what_single_turns_cost():
    rng = random.Random(3)
    for _ in range(60):
        symbols = "".join(rng.choice("012369cde") * rng.choice([1, 2, 3, 17]) for _ in range(5))
        turns = [(True, 0, turn_repair.ROLES[int(s, 16) % 4], "") for s in symbols]
        cost, audit, _ = cheapest(turns, [turn_repair.FAULTS[int(s, 16) // 4] for s in symbols])
        got, edits = turn_repair.cheapest_edits([symbols[:7], symbols[7:]])
        assert (got, "".join(edits).translate(str.maketrans(turn_repair.EDITS, turn_repair.INITIALS))) == (cost, audit)
    cost, (edits,) = turn_repair.cheapest_edits(["1" * 1_000_000])
    assert cost == 3 * 500_000 and edits == "ka" * 500_000


def test_repair_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_report(empty).count() == 0
    assert prefix_trie.prefix_tree(prefix_trie.numbered_turns(empty)).count() == 0


def tree(conversations):
    """Every prefix by its smallest member and depth, from all members of all prefixes."""
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for p, m in members.items():
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += not children[p]
            saved[p[:depth]] += (len(m) - 1) * len(p[-1][1]) if p else 0
    out = {}
    for p, m in members.items():
        ends = ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p))
        parent = min(members[p[:-1]]) if p else None
        out[min(m), len(p)] = (parent, len(m), children[p], leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("block", [3, 4_000])
def test_prefix_tree_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    rng = random.Random(block)
    rows = [(c, t, rng.choice("ab"), rng.choice(["x", "yy", "é"]) if t % 4 else "same") for c in range(120) for t in range(c % 11)]
    rows += [(200 + c, 0, None, None) for c in range(3)]
    turns = prefix_trie.numbered_turns(table(spark, rows))
    turnless = spark.createDataFrame([(500, None, None, None, None)], "conv_id long, at long, high long, low long, length long")
    got = prefix_trie.prefix_tree(turns.unionByName(turnless)).collect()
    want = tree({c: [t[2:] for t in turns] for c, turns in in_turn_order(rows).items()} | {500: []})
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_fat_search_finds_the_edges_a_plain_search_finds():
    rng = random.Random(8)
    for above in range(40):
        for to in range(above + 1, 41):
            assert prefix_trie.fattest(above, to) == max(range(above + 1, to + 1), key=lambda n: n & -n)
    trie, paths = prefix_trie.ZFastTrie(), collections.Counter()
    for c in range(400):
        word = "".join(rng.choice("ab") for _ in range(rng.randrange(40))) + "z" * rng.randrange(3)
        path = [(d, hash(word[:d]), 0) for d in range(1, len(word) + 1)]
        trie.insert((0, 0, 0), path, [1] * len(path), np.array([1]), c)
        paths.update([(0, 0, 0), *path])
    assert {prefix: int(sums[0]) for prefix, _, _, _, sums in trie.expanded()} == paths


def test_places_run_on_where_a_group_is_split(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = table(spark, [(7, turn, "user", str(turn)) for turn in range(500)]).repartition(4)
    ordered = ordering.in_order(rows.select("conv_id", "turn", "role", "text"), ["conv_id", "turn", "role"], "text", "places")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert ordered.select((ordered["id"] / 2**33).cast("int")).distinct().count() > 1
    got = ordering.numbered(ordered, "conv_id").where("conv_id = 7").select("turn", "at").collect()
    assert all(r["turn"] == r["at"] for r in got) and len(got) == 500
