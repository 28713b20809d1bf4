"""Fast token ids for tokenizers that mark the ends of words.

Such a tokenizer lower-cases text, parts it into runs of letters, single
digits and runs of signs, and merges bytes within each.  For texts of common
Latin letters and signs this is done here with NumPy and a merging library;
all other texts go through the tokenizer's own library.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np

# Characters whose lower case, normal form and kind are beyond doubt: ASCII, Latin-1 letters and signs, general punctuation.
_OTHER = re.compile("[^\t\n\r -~¡-©«-¬®-±´¶-¸»¿-ÖØ-öø-ÿ‐-‧‰-⁞]").search
# A contraction's apostrophe starts a word of its own; after other signs it belongs to them.
_CONTRACTION = re.compile(r"'(?<![^\x02\sa-zß-öø-ÿ0-9]')([stmd]|re|ve|ll)").sub
APOSTROPHE, TEXT_END, WORD_END = "\x03", "\x02", "\x01"
_SPACE, _LETTER, _DIGIT, _SIGN, _END, _NEXT = range(6)


def _kinds() -> np.ndarray:
    """What each byte of a text belongs to; further bytes of a character take the kind of the one before."""
    kinds = np.full(256, _SIGN, dtype=np.uint8)
    kinds[list(b"\t\n\r ")] = _SPACE
    kinds[list(b"abcdefghijklmnopqrstuvwxyz\x03\xc3")] = _LETTER
    kinds[list(b"0123456789")] = _DIGIT
    kinds[0x80:0xC0] = _NEXT
    kinds[ord(TEXT_END)] = _END
    return kinds


_KINDS = _kinds()


def mark_words(texts: list[str]) -> list[str]:
    """Lower-cased texts without white space, each word followed by ``WORD_END``."""
    lowered = _CONTRACTION(f" {APOSTROPHE}\\1 ", TEXT_END.join(texts).lower())
    raw = np.frombuffer(lowered.encode(), dtype=np.uint8)
    kinds = _KINDS[raw]
    later = np.flatnonzero(kinds == _NEXT)
    for _ in range(2):
        kinds[later] = kinds[later - 1]
    raw = np.where(raw == ord(APOSTROPHE), np.uint8(ord("'")), raw)
    ends = np.append(kinds[1:] != kinds[:-1], True) | (kinds == _DIGIT)
    ends &= (kinds != _SPACE) & (kinds != _END)
    kept = kinds != _SPACE
    places = np.cumsum(kept + ends.astype(np.int64)) - ends - 1
    marked = np.full(int(kept.sum() + ends.sum()), ord(WORD_END), dtype=np.uint8)
    marked[places[kept]] = raw[kept]
    return marked.tobytes().decode().split(TEXT_END)


@cache
def word_encoder(tokenizer: str) -> Callable[[list[str]], list[bytes]]:
    """Token ids of many texts as little-endian 32-bit integers, the same as the library gives without special tokens added."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tiktoken
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    library, model = Tokenizer.from_str(tokenizer), json.loads(tokenizer)["model"]
    suffix, vocabulary = model["end_of_word_suffix"], model["vocab"]
    merged = ("".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"])
    if any(vocabulary[token] != 512 + k for k, token in enumerate(merged)):
        raise ValueError("the tokenizer's ids don't follow its merges")
    letters = byte_letters()
    if set(letters) != set(ByteLevel.alphabet()):
        raise ValueError("the library shows bytes in another way")

    def content(token: str) -> bytes:
        word = token.removesuffix(suffix)
        return bytes(map(letters.__getitem__, word)) + (WORD_END.encode() if word != token else b"")

    ranks = {content(t): i for t, i in vocabulary.items() if i < 512 + len(model["merges"])}
    merger = tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={})
    special = tuple(t["content"] for t in json.loads(tokenizer)["added_tokens"])

    def encode(texts: list[str]) -> list[bytes]:
        plain = [not _OTHER(t) and not any(s in t for s in special) for t in texts]
        marked = iter(mark_words([t for t, p in zip(texts, plain) if p]))
        return [
            merger.encode_to_numpy(next(marked), disallowed_special=()).astype("<u4").tobytes() if p
            else np.array(library.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes()
            for t, p in zip(texts, plain)]

    return encode


def byte_letters() -> dict[str, int]:
    """How byte-level tokenizers show bytes: those that print as themselves, the others, in order, as the letters from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
