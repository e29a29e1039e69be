from __future__ import annotations

import random
import re

import numpy as np
import pytest
from made_documents import documents, ordered, pairs, sentence

from swipeguard.llm import shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_set(text: str) -> frozenset:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def slow_groups(rows: list[tuple[int | None, str]]) -> list[tuple]:
    sets = [slow_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for x, one in enumerate(sets):
        for y, other in enumerate(sets[:x]):
            if one and other and 100 * len(one & other) >= 90 * len(one | other) and group[x] != group[y]:
                group = [group[y] if g == group[x] else g for g in group]
    smallest = {
        g: min((i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None), default=None) for g in group
    }
    return [(i, len(s), smallest[g]) for (i, _), s, g in zip(rows, sets, group, strict=True)]


def near_copies(rng: random.Random) -> list[tuple[int, str]]:
    """Copies of one text with a few words changed, about as many links as not,
    and copies of short texts."""
    base = sentence(rng, 330).split()
    rows = []
    for k in range(50):
        words = list(base)
        for place in rng.sample(range(len(words)), rng.randint(1, 9)):
            words[place] = f"changed{k}x{place}"
        rows.append((1000 + k, " ".join(words)))
    for k, size in enumerate((1, 2, 3, 11, 12, 13, 21, 22, 31)):
        words = sentence(rng, size).split()
        rows += [(1100 + 10 * k, " ".join(words)), (1101 + 10 * k, " ".join(words).upper()), (1102 + 10 * k, " ".join([*words, "more"]))]
    return rows


@pytest.mark.parametrize("part", [shingle_join.PART, 4])
def test_groups_equal_comparing_all_pairs(spark, part):
    docs = documents(spark, near_copies(random.Random(5)))
    got = shingle_join.similar_documents(docs, part=part).collect()
    wanted = slow_groups(pairs(docs))
    assert len({c for *_, c in wanted if c and 1000 <= c < 1050}) > 1
    assert ordered(got) == ordered(wanted)


def test_linked_sets_share_a_tile_and_pass_the_bound():
    rng = np.random.default_rng(3)
    for _ in range(3000):
        union = int(np.exp(rng.uniform(0, 7)))
        hashes = np.unique(rng.integers(0, 2**63, union).astype(np.uint64) * np.uint64(2))
        union = len(hashes)
        apart = int(rng.integers(0, union - -(-90 * union // 100) + 1))
        gone = rng.permutation(union)[:apart]
        cut = int(rng.integers(0, apart + 1))
        one, other = np.delete(hashes, gone[:cut]), np.delete(hashes, gone[cut:])
        assert set(shingle_join.tile_keys(one).tolist()) & set(shingle_join.tile_keys(other).tolist())
        p, q = shingle_join._folded([shingle_join.parity_bits(s) for s in (one, other)])
        assert shingle_join._may_link(np.bitwise_count(p ^ q).sum(), np.array(len(one) + len(other)), (90, 100))


def test_empty_table(spark):
    assert shingle_join.similar_documents(documents(spark).where("false")).count() == 0
