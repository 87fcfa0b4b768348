"""Token ids of many texts, with every distinct word encoded once."""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex

from tabula.llm.batches import utf8, word_hashes, words

CACHED_WORDS = 1 << 20
_CUTS = np.zeros(256, bool)
_CUTS[[0x0A, 0x20]] = True


def _byte_letters() -> dict[int, str]:
    """The printable stand-in that byte-level tokenizers use for each byte: itself if it has one, else the next from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in shown else next(rest)) for b in range(256)}


class Pool:
    """Many short id lists in one array."""

    def __init__(self) -> None:
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, lists: list[list[int]]) -> None:
        flat: list[int] = []
        for ids in lists:
            flat += ids
        self.add_flat(np.array(flat, np.uint32), np.fromiter(map(len, lists), np.int64, len(lists)))

    def add_flat(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def take(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists at these places one after the other, and their lengths."""
        lengths = self.lengths[places]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(self.starts[places] - ends + lengths, lengths) + np.arange(total)], lengths


class WordEncoder:
    """Encodes texts with a lower-casing byte-level tokenizer that never joins text across blanks.

    Texts are cut at spaces and line feeds, and distinct words are kept with their ids until
    the cache is full; it then starts anew, which bounds its memory. Words of plain Latin
    text are split by the tokenizer's own pattern and handed to its model part by part;
    all others, special tokens included, go through the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts = regex.compile(f"\n|{pattern}").findall
        special = "|".join(regex.escape(x["content"]) for x in spec["added_tokens"])
        self.odd = regex.compile(f"[^\n!-~\u00a1-\u00ac\u00ae-\u024f]|{special}" if special else "[^\n!-~\u00a1-\u00ac\u00ae-\u024f]").search
        self.letters = _byte_letters()
        self.clear()

    def clear(self) -> None:
        self.places = {"\n": 0}  # of the parts of words; a line feed ends a word and has no ids
        self.part_ids = Pool()
        self.part_ids.add([[]])
        self.hashes = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.word_ids = Pool()

    def _parts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that are plain Latin text, and how many each word has."""
        parts = self.parts("\n".join([*words, ""]).lower())
        unseen = list(set(parts).difference(self.places))
        shown = [x if x.isascii() else "".join(map(self.letters.__getitem__, x.encode())) for x in unseen]
        self.places.update(zip(unseen, range(len(self.places), len(self.places) + len(unseen))))
        self.part_ids.add([[t.id for t in self.tokenizer.model.tokenize(x)] for x in shown])
        place = np.fromiter(map(self.places.__getitem__, parts), np.int64, len(parts))
        ids, lengths = self.part_ids.take(place)
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)[place == 0]]))

    def _learn(self, hashes: np.ndarray, unseen: list[bytes]) -> None:
        words = unicodedata.normalize("NFC", b"\n".join(unseen).decode()).split("\n")
        odd = np.zeros(len(words), bool)
        if self.odd("\n".join(words)):
            odd = np.fromiter((self.odd(w) is not None for w in words), bool, len(words))
        place = np.empty(len(words), np.int64)
        place[~odd] = len(self.word_ids.lengths) + np.arange((~odd).sum())
        self.word_ids.add_flat(*self._parts([w for w, o in zip(words, odd.tolist()) if not o]))
        place[odd] = len(self.word_ids.lengths) + np.arange(odd.sum())
        self.word_ids.add([self.tokenizer.encode(words[i], add_special_tokens=False).ids for i in np.flatnonzero(odd)])
        order = np.argsort(merged := np.concatenate([self.hashes, hashes]), kind="stable")
        self.hashes, self.at = merged[order], np.concatenate([self.at, place])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has. Null is empty."""
        if len(self.hashes) > CACHED_WORDS:
            self.clear()
        data, starts = utf8(texts)
        first, end, own = words(data, starts, _CUTS)
        hashes, at, place = np.unique(word_hashes(data, first, end), return_index=True, return_inverse=True)
        cached = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = cached < len(self.hashes)
        new[inside] = self.hashes[cached[inside]] != hashes[inside]
        if new.any():
            text = data.tobytes()
            self._learn(hashes[new], [text[a:b] for a, b in zip(first[at[new]].tolist(), end[at[new]].tolist())])
            cached = np.searchsorted(self.hashes, hashes)
        ids, lengths = self.word_ids.take(self.at[cached][place])
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[own])
