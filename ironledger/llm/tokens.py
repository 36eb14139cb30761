"""Whole texts as token ids of a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np

KNOWN_PIECES = 1_000_000  # pieces whose ids a worker remembers (about 200 MB); others are encoded again
TOGETHER = 256  # new pieces encoded in one call
_INSIDE_RUN = re.compile(r"\s \s|\s \Z")


class Encoder:
    """Encodes texts, remembering the ids of pieces between spaces.

    Most running text repeats its words, so the library encodes each new piece once and
    the rest are looked up. That is exact where no token can reach across the cut:

    * byte-level vocabularies keep a space with the word after it, so texts are cut before
      each space; a text with a space inside or at the end of a run of white space is
      encoded whole, because such a run forms tokens of its own;
    * vocabularies that drop white space are cut at every space.

    Any other vocabulary gets whole texts, and so does a text that holds the string of an added
    token, such as an end mark: it becomes that token, as in a plain call of the library.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        parts = json.loads(definition)
        self.added = [t["content"] for t in parts.get("added_tokens") or []]
        first = parts.get("pre_tokenizer") or {}
        steps = first.get("pretokenizers", [first])
        self.keeps_space = (first.get("type") == "ByteLevel" and first.get("use_regex")
                            and not first.get("add_prefix_space"))
        self.drops_space = (steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed"
                            and steps[0].get("invert") and r"\s" in str(steps[0]["pattern"]))
        self.known: dict[str, bytes] = {}
        vocabulary = self.library.get_vocab()
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if self.keeps_space:  # the byte-level alphabet writes a space as U+0120
            self.opens[[i for token, i in vocabulary.items() if token[0] == "\u0120"]] = True
        elif self.drops_space:
            self.drops_space = "0</w>" in vocabulary
            self.opens[vocabulary.get("0</w>", 0)] = True

    def _has_added(self, text: str) -> bool:
        return any(t in text for t in self.added)

    def _pieces(self, text: str) -> list[str]:
        if self._has_added(text):
            return [text]
        if self.drops_space:
            return text.replace("\n", " ").split(" ")
        if self.keeps_space and not _INSIDE_RUN.search(text):
            first, *rest = text.split(" ")
            return [first, *[" " + x for x in rest]]
        return [text]

    def _encode_new(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces not seen before, many in one text, told apart by a token that opens each.

        That token is the one with the piece's own leading space or, where white space is
        dropped, a ``0`` put before the piece: a digit is always a token of its own there.
        """
        if self.keeps_space:
            # A text encoded whole may look like a word with its space: only pieces without further space are joined.
            joint = [p for p in pieces if p[:1] == " " and len(p[1:].split()) == 1 and p[1:] == p[1:].strip()]
        else:
            joint = [p for p in pieces if p and "0" not in p and not p.isspace()] if self.drops_space else []
        joint = [p for p in joint if not self._has_added(p)]
        rest = list(set(pieces).difference(joint))
        found = self.library.encode_batch_fast(rest, add_special_tokens=False) if rest else []
        out = {p: np.array(e.ids, self.dtype).tobytes() for p, e in zip(rest, found, strict=True)}
        groups = [joint[i:i + TOGETHER] for i in range(0, len(joint), TOGETHER)]
        texts = ["".join(g) if self.keeps_space else "0 " + " 0 ".join(g) for g in groups]
        skip = 0 if self.keeps_space else self.dtype.itemsize
        for group, e in zip(groups, self.library.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(e.ids, self.dtype)
            cuts = (np.append(np.flatnonzero(self.opens[ids]), len(ids)) * self.dtype.itemsize).tolist()
            packed = ids.tobytes()
            out.update((p, packed[a + skip:b]) for p, (a, b) in zip(group, pairwise(cuts), strict=True))
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as packed little-endian integers of ``dtype``; null counts as empty."""
        rows = [self._pieces(x or "") for x in texts]
        known = self.known
        fresh = self._encode_new(list(set().union(*rows).difference(known)))
        if len(known) + len(fresh) <= KNOWN_PIECES:
            known.update(fresh)
            return [b"".join([known[p] for p in row]) for row in rows]
        return [b"".join([known[p] if p in known else fresh[p] for p in row]) for row in rows]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The worker's encoder for a vocabulary, kept between tasks."""
    return Encoder(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def portions(texts, size: int = 1 << 20):
    """Cut an Arrow column of texts into ``(first row, texts)`` of about ``size`` characters."""
    first, held, length = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text := text.as_py())
        length += len(text or "")
        if length >= size:
            yield first, held
            first, held, length = i + 1, [], 0
    if held:
        yield first, held
