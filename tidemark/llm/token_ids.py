"""Token ids of whole batches of texts, each distinct word encoded once.

Subword tokenizers split a text into words first and never merge across them. So a task splits its texts at blanks,
looks the words up in a table that it fills with the tokenizer itself, and joins their ids with numpy. The ids are
those of encoding each text alone, several times faster.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

END_ID = 1
MOST_WORDS = 800_000
MOST_IDS = 4_000_000
INNER_BLANK = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that the variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_units() -> dict[int, str]:
    """The characters that byte-level vocabularies write for bytes: visible Latin-1 ones stand for themselves, the
    others follow from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_UNITS = byte_units()


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for; ``new`` lists those without ids yet."""

    def __init__(self):
        super().__init__({None: 0})
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class WordTableTokenizer:
    """Encodes texts as ``tokenizers`` does without special tokens, and adds ``end_id`` to each.

    Two kinds of tokenizer files gain from the word table: those whose words drop white space, and byte-level ones
    whose words carry one leading blank. Others encode each text as one word, which is as right but slower.
    """

    def __init__(self, path: str, end_id: int = END_ID):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = spec.get("pre_tokenizer") or {}
        steps = steps.get("pretokenizers", [steps])
        plain = all(not (t["lstrip"] or t["rstrip"] or " " in t["content"]) for t in spec.get("added_tokens", []))
        self.bare = plain and any(s.get("type") == "Split" and s["behavior"] == "Removed" and s["invert"] and r"[^\s" in s["pattern"].get("Regex", "") for s in steps)
        self.blanks = plain and spec.get("normalizer") is None and len(steps) == 1 and steps[0].get("type") == "ByteLevel" \
            and steps[0]["use_regex"] and not steps[0]["add_prefix_space"]
        self.tails = {c: self.tokenizer.encode(c, add_special_tokens=False).ids for c in ".,"}
        self._reset()

    def _reset(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.ends, self.loose = array("I", [self.end_id]), array("q", [0, 1]), bytearray(1)

    def _encode_new(self) -> None:
        words, self.numbers.new = self.numbers.new, []
        if self.blanks:  # a key with a leading blank stands at the start of a text, any other one follows a blank
            asked = [w[1:] if w[:1] == " " else " " + w for w in words]
            self.loose.extend(w == "" or w == " " or w[-1].isspace() or (w[0] != " " and w[0].isspace()) for w in words)
        else:
            asked = words
            self.loose.extend(bytes(len(words)))
        found = [self._plain_word(w) for w in asked] if self.bare or self.blanks else [None] * len(asked)
        others = [i for i, ids in enumerate(found) if ids is None]
        for low in range(0, len(others), 1000):
            part = others[low:low + 1000]
            for i, encoded in zip(part, self.tokenizer.encode_batch_fast([asked[i] for i in part], add_special_tokens=False), strict=True):
                found[i] = encoded.ids
        for ids in found:
            self.ids.extend(ids)
            self.ends.append(len(self.ids))

    def _plain_word(self, word: str) -> list[int] | None:
        """Ids of letters up to U+00FF with at most a full stop or comma behind them, straight from the merge table.

        Such a word needs no normalization but lower case, and its letters are one unit of the split pattern.
        """
        letters, tail = (word[:-1], self.tails[word[-1]]) if word[-1:] in self.tails else (word, [])
        if not letters.lstrip(" ").isalpha() or (not letters.isascii() and max(letters) > "\xff"):
            return None
        if self.bare:
            letters = letters.lower()
        units = letters.encode().decode("latin-1").translate(BYTE_UNITS)
        return [t.id for t in self.tokenizer.model.tokenize(units)] + tail

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end (null counts as empty) and the n + 1 offsets of the texts."""
        if len(self.numbers) > MOST_WORDS or len(self.ids) > MOST_IDS:
            self._reset()
        words: list[str | None] = []
        first = [0]
        for text in texts:
            words += self._split(text or "", str.split)
            words.append(None)
            first.append(len(words))
        number = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self._encode_new()
        first = np.array(first)
        if self.blanks and (odd := np.frombuffer(bytes(self.loose), np.uint8)[number]).any():
            loose = np.flatnonzero(np.add.reduceat(odd, first[:-1], dtype=np.int64))  # blanks beside other white space
            parts, at = [], 0
            for i in loose:
                again = [*self._split(texts[i] or "", lambda text, _: INNER_BLANK.split(text)), None]
                parts += [number[at:first[i]], np.fromiter(map(self.numbers.__getitem__, again), np.int64, len(again))]
                at = first[i + 1]
            sizes = np.diff(first)
            sizes[loose] = [len(p) for p in parts[1::2]]
            number, first = np.concatenate([*parts, number[at:]]), np.append(0, np.cumsum(sizes))
            self._encode_new()
        ends, ids = np.frombuffer(self.ends, np.int64), np.frombuffer(self.ids, np.uint32)
        sizes = ends[number + 1] - ends[number]
        upto = np.append(0, np.cumsum(sizes))
        out = ids[np.repeat(ends[number] - upto[:-1], sizes) + np.arange(upto[-1])]
        del ends, ids
        return out, upto[first]

    def _split(self, text: str, split) -> list[str]:
        if self.bare:
            return text.split(" ")
        if self.blanks:
            words = split(text, " ")
            words[0] = " " + words[0]
            return words
        return [text]


@lru_cache(maxsize=2)
def shared_tokenizer(path: str, end_id: int = END_ID) -> WordTableTokenizer:
    """The tokenizer of this process, whose word table serves all tasks that run in it."""
    return WordTableTokenizer(path, end_id)
