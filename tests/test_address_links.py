"""Linked spellings of addresses against a comparison of every pair."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from parcelflow import jobs
from parcelflow.operators.address_links import address_links

COLUMNS = ["postcode", "paon", "saon"]


def _one_letter_apart(a: str, b: str) -> bool:
    if min(len(a), len(b)) < 5 or re.search(r"\d", a + b) or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _plain_links(addresses: list[tuple]) -> dict[tuple, tuple]:
    sales = Counter(addresses)
    words = lambda t: [w for w in re.findall(r"[^\W_]+", (t or "").upper()) if w not in ("FLAT", "APARTMENT", "UNIT")]
    known = [(a, (a[0] or "").replace(" ", ""), words(a[2]) + words(a[1])) for a in sales]
    home = {a: a for a in sales}

    def root(a):
        while home[a] != a:
            a = home[a]
        return a

    by_code: dict[str, list] = {}
    for a, code, w in known:
        if code and w:
            for b, v in by_code.setdefault(code, []):
                apart = [(x, y) for x, y in zip(w, v) if x != y]
                if len(w) == len(v) and (not apart or len(apart) == 1 and _one_letter_apart(*apart[0])):
                    home[root(a)] = root(b)
            by_code[code].append((a, w))
    members: dict[tuple, list] = {}
    for a in sales:
        members.setdefault(root(a), []).append(a)
    main = {r: min(m, key=lambda a: (-sales[a], *[(x is None, x or "") for x in a])) for r, m in members.items()}
    return {a: main[root(a)] for a in sales}


def _made_up_addresses() -> list[tuple]:
    rng = random.Random(4)
    names = ["ROSEWOOD", "ROSEWOD", "ROSEWOODS", "RASEWOOD", "ROSE", "ROSA", "LODGE", "LODGES", "DODGE", "HOUSE5", "HOUSE6", "STABLE", "TABLES", "10", "11"]
    fields = lambda: " ".join(rng.choices(names, k=rng.randint(0, 2))) or None
    rows = [(rng.choice(["AA1 1AA", "AA11AA", "BB2 2BB", None, " "]), fields(), fields()) for _ in range(900)]
    return rows + [("C1", "10", "FLAT 3"), ("C1", "3", "10"), ("C1", "Flat 3, 10", None), ("C1", "10", "3"), ("C1", "10", "3")]


def _assert_links(found, addresses):
    got = found.collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == _plain_links(addresses)
    assert len(got) == len(set(addresses))


def test_links_of_made_up_addresses(spark):
    rows = _made_up_addresses()
    _assert_links(address_links(spark.createDataFrame(rows, "postcode string, paon string, saon string")), rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_links_of_sold_homes(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = [tuple(r) for r in jobs.enrich_transactions(spark, d).select(*COLUMNS).collect()]
    _assert_links(jobs.address_links(spark, d), rows)
