from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from made_documents import documents, ordered, pairs
from tokenizers import Tokenizer

from swipeguard.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tokens_of():
    """Ids and end offsets of both tokenizers, or nothing."""
    tokenizer = Tokenizer.from_file(FILES[0])
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = {letter: byte for letter, byte in token_alignment._byte_level_letters().items()}

    def piece(i: int) -> bytes:
        text = pieces.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if pieces.is_byte(i) else text.replace("▁", " ").encode()

    def tokens(text: str):
        if not text:
            return None
        a, b = tokenizer.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)
        bytes_a = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
        bytes_b = [piece(i) for i in b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            return None
        return a, list(accumulate(map(len, bytes_a))), b, list(accumulate(map(len, bytes_b)))

    return tokens


def slow_alignment(a, ends_a, b, ends_b):
    """Links and groups by comparing all byte ranges."""
    cuts = sorted(set(ends_a) & set(ends_b))
    groups = []
    for start, end in zip([0, *cuts[:-1]], cuts, strict=True):
        sides = [[str(i) for i, e in zip(x, ends, strict=True) if start < e <= end] for x, ends in ((a, ends_a), (b, ends_b))]
        groups.append("|".join(map(",".join, sides)))
    ranges = [list(zip(x, [0, *ends[:-1]], ends, strict=True)) for x, ends in ((a, ends_a), (b, ends_b))]
    links = [(i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if s < f and t < e]
    return links, groups


@pytest.mark.parametrize("sent", [token_alignment.SENT_PAIRS, 40, 0])
def test_alignment_equals_comparing_all_byte_ranges(spark, tokens_of, sent):
    odd = [(900, "a▁b is not given back"), (901, " leading  double \n blanks "), (902, "<|endoftext|> <s> plain"), (903, "\t")]
    docs = documents(spark, odd)
    found = {}
    counts: Counter = Counter()
    for i, text in pairs(docs):
        tokens = tokens_of(text)
        found[i, text] = (tokens, *slow_alignment(*tokens)) if tokens else None
        counts.update(found[i, text][1] if tokens else [])
    best: dict = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    wanted = []
    for i, text in pairs(docs):
        if found[i, text] is None:
            wanted.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        (a, _, b, _), links, groups = found[i, text]
        n_best = sum(counts[link] == best[link[1]] for link in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        wanted.append((i, len(a), len(b), len(groups), len(links), n_best, sum(counts[k] for k in links), digest))
    assert found[900, odd[0][1]] is None
    assert ordered(token_alignment.align_documents(docs, *FILES, sent).collect()) == ordered(wanted)


ends = st.lists(st.integers(1, 400), max_size=60, unique=True)


@given(ends, ends)
def test_any_two_lists_of_ends(x, y):
    x, y = sorted([*x, 500]), sorted([*y, 500])
    a, b = list(range(len(x))), list(range(1000, 1000 + len(y)))
    got = token_alignment.align(a, x, b, y)
    links, groups = slow_alignment(a, x, b, y)
    assert sorted(got.pairs) == sorted(i << 32 | j for i, j in links)
    assert got.groups == ";".join(groups)


def test_empty_table(spark):
    assert token_alignment.align_documents(documents(spark).where("false"), *FILES).count() == 0
