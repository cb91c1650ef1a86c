"""Token ids of whole texts, encoded word by word with a bounded memory of words.

A byte-level BPE tokenizer first cuts a text into pretokens and merges only
inside them.  It always cuts in front of a single space that stands between two
other characters, so the words between such spaces encode on their own.  A
worker remembers the words it has met and encodes each of them once.  Texts are
encoded whole where the tokenizer cuts in another way, or where they hold one of
its added tokens.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import regex

#: Words remembered by a Python worker before it starts afresh (about 200 bytes each).
REMEMBERED_WORDS = 1_500_000

#: How byte-level BPE vocabularies of this family cut a text into pretokens.
PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _stands_alone(word: str) -> bool:
    """Whether the text may be cut on both sides of ``word`` (a space and what follows it)."""
    inner = word[1:] if word[:1] == " " else word
    return bool(inner) and not inner[0].isspace() and not inner[-1].isspace()


def _cuts_words(tokenizer) -> bool:
    """Whether the tokenizer cuts texts as ``PRETOKEN`` does, and changes nothing before."""
    rules = json.loads(tokenizer.to_str())
    cut = rules["pre_tokenizer"] or {}
    return (
        (cut.get("type"), cut.get("use_regex"), cut.get("add_prefix_space")) == ("ByteLevel", True, False)
        and rules["normalizer"] is rules["post_processor"] is None
        and rules["model"]["type"] == "BPE"
    )


class Encoder:
    """Encodes texts with one tokenizer file, as the library does without special tokens around a text.

    With ``starts`` it gives the position of every token's first character
    instead of its id.
    """

    def __init__(self, path: str, starts: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.starts = starts
        self.by_word = _cuts_words(self.tokenizer)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.attached: set[str] = set()

    def _join(self, pieces: list[str]) -> bytes:
        parts = [self.known[p] for p in pieces]
        if not self.starts or len(parts) < 2:
            return b"".join(parts)
        at = np.cumsum([0, *map(len, pieces[:-1])], dtype=np.uint32)
        counts = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        return (np.frombuffer(b"".join(parts), np.uint32) + np.repeat(at, counts)).tobytes()

    def _learn_pretokens(self, pretokens: set[str]) -> None:
        new = [p for p in pretokens if p not in self.known]
        if self.starts:
            for p, e in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
                self.known[p] = array("I", [a for a, _ in e.offsets]).tobytes()
        else:
            for p, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self.known[p] = array("I", e.ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """One string of unsigned 32-bit integers for each text."""
        whole = {i: t for i, t in enumerate(texts) if not self.by_word or any(a in t for a in self.added)}
        ids = self._encode_words(["" if i in whole else t for i, t in enumerate(texts)] if whole else texts)
        for i, found in zip(whole, self.tokenizer.encode_batch(list(whole.values()), add_special_tokens=False)):
            ids[i] = array("I", [a for a, _ in found.offsets] if self.starts else found.ids).tobytes()
        return ids

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.attached = {}, set()
        cut = [[] if "\0" in t else t.replace(" ", "\0 ").split("\0") for t in texts]
        new = {w for words in cut for w in words if w not in self.known} - self.attached
        self.attached.update(w for w in new if not _stands_alone(w))
        pretokens = {w: PRETOKEN.findall(w) for w in new - self.attached}
        for i, words in enumerate(cut):
            if not words or not self.attached.isdisjoint(words):
                cut[i] = PRETOKEN.findall(texts[i])
                pretokens |= {p: [p] for p in cut[i]}
        self._learn_pretokens({p for pieces in pretokens.values() for p in pieces})
        for word, pieces in pretokens.items():
            if word not in self.known:
                self.known[word] = self._join(pieces)
        return [self._join(words) for words in cut]


@lru_cache(maxsize=2)
def encoder(path: str, starts: bool = False) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path, starts)
