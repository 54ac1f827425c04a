"""Token ids of whole texts, each distinct word encoded once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer


class WordEncoder:
    """Encodes texts with a tokenizer file whose tokens never reach over white space.

    Such a tokenizer gives a text the ids of its words one after the other, so every distinct
    word is encoded once and remembered. No begin, end or other special token is added.
    """

    remembered = 1 << 20  # distinct words whose ids are kept at a time
    longest_remembered = 64

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, np.ndarray] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins: text ``i`` has
        ``ids[at[i]:at[i + 1]]``. A null text has none."""
        # Marks after plain letters are tokens of their own, with or without a space before them.
        spaced = pc.replace_substring_regex(texts.fill_null("").cast(pa.large_string()), r"([A-Za-z0-9])([.,;:!?])", r"\1 \2")
        words = pc.ascii_split_whitespace(spaced)
        firsts = np.append(0, np.cumsum(np.asarray(words.value_lengths(), np.int64)))
        coded = words.flatten().dictionary_encode()
        found = self._ids_of(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = np.cumsum(sizes) - sizes
        index = np.asarray(coded.indices)
        lengths = sizes[index]
        ends = np.append(0, np.cumsum(lengths))
        place = np.arange(ends[-1]) + np.repeat(starts[index] - ends[:-1], lengths)
        return np.concatenate([np.zeros(0, np.uint32), *found])[place], ends[firsts]

    def _ids_of(self, words: list[str]) -> list[np.ndarray]:
        known = self._known
        found = [known.get(word) for word in words]
        new = [i for i, ids in enumerate(found) if ids is None]
        if len(known) + len(new) > self.remembered:
            known.clear()
        encoded = self._tokenizer.encode_batch_fast([words[i] for i in new], add_special_tokens=False)
        for i, encoding in zip(new, encoded):
            found[i] = np.array(encoding.ids, np.uint32)
            if len(words[i]) <= self.longest_remembered:
                known[words[i]] = found[i]
        return found
