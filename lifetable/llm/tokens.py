"""Token ids of whole text columns from a public tokenizer file."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from lifetable.llm.text import column_bytes

MAX_KNOWN = 600_000  # words whose ids one Python worker remembers
BREAK = np.uint32(0xFFFFFFFF)  # no token's id; parts the ids of words
PLAIN = regex.compile("[!-~¡-ɏ]*")  # Latin text without combining marks, white space or controls


class ColumnTokenizer:
    """Encodes text columns with a tokenizer from its file; the ids are those of the tokenizer itself.

    Where the tokenizer drops white space and splits text by one pattern, a word's ids do not depend on
    the text around it. Each distinct word is then encoded once and its ids are looked up after that.
    Any other tokenizer, and any word outside plain Latin text, is encoded as it stands.
    """

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.by_word = self._word_rule(spec)
        self.known: dict[str, bytes] = {}

    def _word_rule(self, spec: dict) -> bool:
        """Set up encoding by word if the file's rules allow it."""
        normal = [x["type"] for x in (spec.get("normalizer") or {}).get("normalizers", [])]
        split = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if normal != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in split] != ["Split", "ByteLevel"]:
            return False
        if split[0]["behavior"] != "Removed" or not split[0]["invert"] or split[1]["add_prefix_space"]:
            return False
        self.pattern = regex.compile(f"\n|{split[0]['pattern']['Regex']}")
        self.special = [x["content"] for x in spec["added_tokens"]]
        self.words = Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "pre_tokenizer": split[1], "post_processor": None, "added_tokens": []}))
        return True

    def _chunk_ids(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the chunks somewhere in one array, and where each chunk's begin and how many they are."""
        odd = [k for k, x in enumerate(chunks) if not PLAIN.fullmatch(x) or "<|" in x and any(s in x for s in self.special)]
        full = [self.full.encode(chunks[k], add_special_tokens=False).ids for k in odd]
        for k in odd:
            chunks[k] = ""
        words = self.pattern.findall("\n".join(chunks).lower())
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        self.known["\n"] = BREAK.tobytes()
        new = list(set(words) - self.known.keys())
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            self.known.update(zip(part, (np.array(e.ids, np.uint32).tobytes() for e in self.words.encode_batch(part, add_special_tokens=False))))
        flat = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)
        breaks = np.concatenate([[-1], np.flatnonzero(flat == BREAK), [len(flat)]])
        firsts, sizes = breaks[:-1] + 1, np.diff(breaks) - 1
        sizes[odd] = [len(ids) for ids in full]
        firsts[odd] = len(flat) + np.cumsum(sizes[odd]) - sizes[odd]
        return np.concatenate([flat, np.fromiter(chain.from_iterable(full), np.uint32)]), firsts, sizes

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column, one text after another, and each text's offsets in them; null reads as empty."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        if not self.by_word:
            found = [e.ids for e in self.full.encode_batch(column.to_pylist(), add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum([0, *map(len, found)])
        chunks = pc.split_pattern(pc.replace_substring(column, "\n", " "), " ")
        coded = chunks.flatten().dictionary_encode()
        if not len(coded):
            return np.zeros(0, np.uint32), np.zeros(len(column) + 1, np.int64)
        flat, firsts, sizes = self._chunk_ids(coded.dictionary.to_pylist())
        codes = np.asarray(coded.indices)
        counts = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        where = np.arange(ends[-1]) + np.repeat(firsts[codes] - ends[:-1], counts)
        rows = np.asarray(chunks.offsets) - np.asarray(chunks.offsets)[0] if len(chunks) else np.zeros(1, np.int64)
        return flat[where], ends[rows]


def text_slices(column: pa.Array, size: int):
    """Runs of rows of about ``size`` bytes of text, as (first row, column slice)."""
    _, offsets = column_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = min(max(int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1, first + 1), rows)
        yield first, column.slice(first, last - first)
        first = last
