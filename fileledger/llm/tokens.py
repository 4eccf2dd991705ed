"""Encoding texts with a tokenizer file, each distinct word only once.

Tokenizers of the byte-pair kind cut a text into words before they look for ids, and
white space begins a word. So a text may be cut before single spaces and before line ends, and
its words' ids looked up. Most tokenizers also end a word before punctuation; for these a text is
cut there too, which leaves fewer distinct words. A batch is cut and its distinct words are found by
Arrow; words not met before are encoded by the tokenizer itself, many in one text, and the ids of a
worker's recent words stay in memory.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fileledger.llm.common import each_start, process_store

#: Distinct words whose ids a worker keeps before it starts afresh.
KNOWN_WORDS = 700_000

#: Bytes of text to encode at a time, about.
ENCODED_BYTES = 2 << 20

#: Stands before a word that follows no space.
JOINED = "\x01"
#: ASCII punctuation after a letter or digit. An apostrophe may belong to the word.
PUNCTUATION = r"([\pL\pN])([!-&(-/:-@\[-`{-~])"

#: A word that is put between others to tell their ids apart, and how many go into one text.
BETWEEN = "~"
GROUPED_WORDS = 64

#: Texts in which a space stands next to other white space, or with control characters or white
#: space other than spaces and line ends, are not cut.
UNCUT = "  |\n | \n|[\x01\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


class WordEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers, with the ids
    that the tokenizer gives without special tokens around a text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Strings that the tokenizer looks for before it cuts words.
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([UNCUT, *added])
        self.known: dict[str, bytes] = {}
        self.between = self.encode_whole([" " + BETWEEN])[0]
        self.cuts_punctuation = self._ends_words_before_punctuation()

    def _ends_words_before_punctuation(self) -> bool:
        """Whether the tokenizer never joins a letter or digit and the punctuation after it."""
        if self.tokenizer.pre_tokenizer is None:
            return False
        marks = [chr(code) for code in range(33, 127) if not chr(code).isalnum() and chr(code) != "'"]
        return all(len(self.tokenizer.pre_tokenizer.pre_tokenize_str(first + mark)) == 2
                   for first in "a1" for mark in marks)

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Encodes each text in one piece."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encodes words, several in one text where their ids can be told apart."""
        spaced = [word[1:] if word.startswith(JOINED) else word if word.startswith("\n") else " " + word
                  for word in words]
        ids: list[bytes] = [b""] * len(words)
        alone, grouped = [], []
        for i, word in enumerate(words):
            apart = word.startswith(JOINED) or BETWEEN in word or not word or word.endswith("\n")
            (alone if apart or len(self.between) != 4 else grouped).append(i)
        groups = [grouped[i:i + GROUPED_WORDS] for i in range(0, len(grouped), GROUPED_WORDS)]
        texts = ["".join([f"{spaced[i]} {BETWEEN}" for i in group]) for group in groups]
        for group, found in zip(groups, self.encode_whole(texts)):
            ends = np.flatnonzero(np.frombuffer(found, "<u4") == np.frombuffer(self.between, "<u4")[0]) * 4
            if len(ends) != len(group):  # A word has the same id.
                alone += group
                continue
            start = 0
            for i, end in zip(group, ends.tolist()):
                ids[i] = found[start:end]
                start = end + 4
        for i, found in zip(alone, self.encode_whole([spaced[i] for i in alone])):
            ids[i] = found
        return ids

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of words that follow a space, begin with line ends or are marked as joined."""
        ids = list(map(self.known.get, words))
        new = [i for i, found in enumerate(ids) if found is None]
        names = [words[i] for i in new]
        encoded = self._encode_words(names)
        for i, found in zip(new, encoded):
            ids[i] = found
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            names, encoded = words, ids
        self.known.update(zip(names, encoded))
        return ids

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if not len(texts):
            return []
        whole = pc.match_substring_regex(texts, self.uncut)
        parted = pc.replace_substring_regex(pc.if_else(whole, "", texts), r"(\n+)", r" \1")
        if self.cuts_punctuation:
            parted = pc.replace_substring_regex(parted, PUNCTUATION, rf"\1 {JOINED}\2")
        cut = pc.split_pattern(parted, " ")
        bounds = cut.offsets.to_numpy().astype(np.int64)
        firsts = cut.flatten().take(pa.array(bounds[:-1]))
        begins = self.encode_whole(pc.if_else(whole, texts, firsts).to_pylist())
        words = cut.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        which = words.indices.to_numpy()
        counts = sizes[which]
        counts[bounds[:-1]] = 0  # First words follow no space.
        every = np.frombuffer(b"".join(ids), "<u4")[each_start((np.cumsum(sizes) - sizes)[which], counts)]
        ends = np.concatenate([[0], np.cumsum(counts)])[bounds]
        return [begin + every[first:last].tobytes()
                for begin, first, last in zip(begins, ends[:-1].tolist(), ends[1:].tolist())]


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    store = process_store()
    if path not in store:
        store[path] = WordEncoder(path)
    return store[path]
