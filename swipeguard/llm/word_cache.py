"""Whole texts to token ids with a tokenizers file, remembering words.

A blank before a non-space character always begins a new pre-token of a
byte-level vocabulary, and what stands before it is tokenised as if the text
ended there.  So the ids of a text are those of its first word and of every
later word with its blank, and a word met before need not be encoded again.
Texts where a blank is followed by white space or by nothing are encoded whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

_ODD_BLANK = re.compile(r" (?=\s|$)")
#: Words remembered in a Python worker (about 100 MB), texts taken at once and
#: the longest word worth remembering.
_WORDS = 600_000
_CHARS = 500_000
_LONGEST = 60


class WordCachedEncoder:
    def __init__(self, tokenizer_file: str):
        # Spark already keeps every core busy.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        #: Tokens that begin with a blank, which byte-level files write as this letter.
        self.highest_id = max(vocabulary.values())
        self.after_blank = np.zeros(self.highest_id + 1, bool)
        self.after_blank[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, nothing remembered."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [e.ids for e in found]
        flat = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = np.cumsum([0, *map(len, ids)]) * 4
        return [flat[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a blank before it.  Many words are encoded as
        one text and told apart by their blanks."""
        if not words:
            return []
        joined = ["".join(f" {w}" for w in words[k : k + 1000]) for k in range(0, len(words), 1000)]
        flat = np.frombuffer(b"".join(self.encode_whole(joined)), "<u4")
        starts = np.flatnonzero(self.after_blank[flat]) * 4
        data = flat.tobytes()
        ends = [*starts[1:].tolist(), len(data)]
        return [data[a:b] for a, b in zip(starts.tolist(), ends, strict=True)]

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        whole = [i for i, t in enumerate(texts) if _ODD_BLANK.search(t)]
        out: list[bytes] = [b""] * len(texts)
        for i, ids in zip(whole, self.encode_whole([texts[i] for i in whole]), strict=True):
            out[i] = ids
        odd = set(whole)
        rest = {i: t.split(" ") for i, t in enumerate(texts) if i not in odd}
        firsts = self.encode_whole([words[0] for words in rest.values()])
        wanted = set(chain.from_iterable(words[1:] for words in rest.values()))
        new = [w for w in wanted if w not in self.words]
        self.words.update(zip(new, self.encode_words(new), strict=True))
        for (i, words), first in zip(rest.items(), firsts, strict=True):
            out[i] = first + b"".join(map(self.words.__getitem__, words[1:]))
        # Frequent words come early; once there are enough, later ones go again.
        kept = max(0, _WORDS - (len(self.words) - len(new)))
        for w in new[kept:]:
            del self.words[w]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        out: list[bytes] = []
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size > _CHARS:
                out += self._encode_some(group)
                group, size = [], 0
        return out + self._encode_some(group)


@lru_cache(maxsize=2)
def word_cached_encoder(tokenizer_file: str) -> WordCachedEncoder:
    """One encoder per Python worker and file."""
    return WordCachedEncoder(tokenizer_file)
