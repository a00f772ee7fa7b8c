"""Token ids of many texts at once, equal to what the tokenizer file gives text by text.

The tokenizer drops white space and treats each word on its own, so a slice
of texts is split into words, each different word is encoded once, and the
ids are put back in order. Words of Latin letters, digits and punctuation go
through a byte-pair encoder built from the same vocabulary, in one call for
all of them; any other word goes through the tokenizer itself.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrow import spread

END = "\x01"
# Stands in for the end of a word, as a byte no ordinary word contains.
PIECES = r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)"
# Special tokens, white space beyond ASCII, and letters whose lower case or
# normal form takes more than a look at the one letter.
UNUSUAL = r"[\x01\x{85}\x{a0}\x{130}]|[^\x00-\x{24f}]|<\|"


class WordTokenizer:
    """Encodes texts with a word-level BPE tokenizer file (lower case, word ends)."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            if token in special:
                continue
            ends = token.endswith("</w>")
            piece = bytes(letters[c] for c in (token[:-4] if ends else token))
            ranks[piece + END.encode() * ends] = rank
        self.newline = ranks[b"\n"]
        self.fast = tiktoken.Encoding(
            "words", pat_str=f"[^{END}\n]+{END}|\n", mergeable_ranks=ranks, special_tokens={}
        )

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words back to back, and the number of ids of each word."""
        unusual = pc.match_substring_regex(words, UNUSUAL).to_numpy(zero_copy_only=False)
        lengths = np.zeros(len(words), np.int64)
        usual = words.filter(pa.array(~unusual))
        lower = pc.utf8_lower(usual)
        plain = pc.match_substring_regex(lower, r"^\p{L}+$")
        marked = pc.if_else(
            plain,
            pc.binary_join_element_wise(lower, pa.scalar(END, lower.type), pa.scalar("", lower.type)),
            pa.scalar(None, lower.type),
        )
        rest = pc.replace_substring_regex(lower.filter(pc.invert(plain)), pattern=PIECES, replacement=rf"\1{END}")
        marked = pc.replace_with_mask(marked, pc.invert(plain), rest)
        ids = self.fast.encode_to_numpy("\n".join(marked.to_pylist()) + "\n")
        ends = np.flatnonzero(ids == self.newline)
        ids_usual = np.delete(ids, ends)
        lengths[~unusual] = np.diff(ends, prepend=-1)[: len(usual)] - 1
        if not unusual.any():
            return ids_usual, lengths
        others = self.exact.encode_batch_fast(words.filter(pa.array(unusual)).to_pylist(), add_special_tokens=False)
        lengths[unusual] = [len(e.ids) for e in others]
        out = np.empty(lengths.sum(), np.uint32)
        starts = np.cumsum(lengths) - lengths
        out[spread(starts[~unusual], lengths[~unusual])] = ids_usual
        out[spread(starts[unusual], lengths[unusual])] = [i for e in others for i in e.ids]
        return out, lengths

    def texts(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, and the number of ids of each text.

        ``end_id`` is appended to every text if given. An empty text has no
        other ids.
        """
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten()
        words = words.filter(pc.not_equal(words, "")) if len(words) else words
        per_text = _words_per_text(split)
        coded = words.dictionary_encode()
        ids, lengths = self.words(coded.dictionary)
        order = coded.indices.to_numpy().astype(np.int64)
        if end_id is not None:
            order = np.insert(order, np.cumsum(per_text), len(lengths))
            per_text = per_text + 1
            ids, lengths = np.append(ids, np.uint32(end_id)), np.append(lengths, 1)
        starts = np.cumsum(lengths) - lengths
        word_lengths = lengths[order]
        out = ids[spread(starts[order], word_lengths)]
        done = np.concatenate([[0], np.cumsum(word_lengths)])
        return out, np.diff(done[np.concatenate([[0], np.cumsum(per_text)])])


def _words_per_text(split: pa.Array) -> np.ndarray:
    """Non-empty words of each text (white space at either end gives empty ones)."""
    offsets = split.offsets.to_numpy().astype(np.int64)
    words = split.flatten()
    filled = np.concatenate([[0], np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False) > 0)])
    return np.diff(filled[offsets - offsets[0]])


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the letters from U+0100 on, in order.
    """
    itself = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(itself)]
    return {chr(b): b for b in itself} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per process."""
    return WordTokenizer(path)
