"""Pair sums in many small blocks, and components of long chains. All names are made up for the tests."""

import random

import numpy as np

from mutascreen.operators.components import connected


def test_a_long_chain_has_one_root(spark):
    names = [f"n{k:04}" for k in range(700)]
    random.Random(2).shuffle(names)
    links = [*zip(names, names[1:]), ("z2", "z1"), ("z2", "z3"), ("self", "self"), (None, "half"), ("n0001", "n0002")]
    got = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == dict.fromkeys(names, "n0000") | {"z1": "z1", "z2": "z1", "z3": "z1", "self": "self", "half": "half"}
