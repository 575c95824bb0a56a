"""Fast encoding of many texts with a byte-level BPE vocabulary of the ``tokenizers`` library.

A byte-level BPE never merges across the border between a non-space and a following white-space
character, so a text's ids are the ids of its words (each with the white space before it) put
together. Words repeat a lot; each worker encodes a word once and keeps its ids, also for its next
tasks. Words and ids stay in Arrow arrays, which are smaller than Python objects and faster to search.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Unicode White_Space, the characters that the vocabulary's splitting rule calls space.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORDS = re.compile(f"[{SPACES}]*+[^{SPACES}]++|[{SPACES}]+")

#: Texts to encode at once; the more, the fewer times a frequent word is looked up.
TEXTS_AT_ONCE = 2048

#: New words to encode at once; the vocabulary's library takes about 1 kB for each meanwhile.
WORDS_AT_ONCE = 20_000

#: Words kept per worker, about 50 bytes each.
CACHED_WORDS = 1_000_000


class WordwiseEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, the same ids as ``Tokenizer.encode``."""

    def __init__(self, tokenizer_file: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        # in the vocabulary, a space is spelled as this letter
        self.begins = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(self.tokenizer.get_vocab_size())])
        self.cached_words = cached_words
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.uses = np.zeros(0, np.int32)

    def encode(self, texts: list[str | None] | pa.Array) -> list[bytes]:
        """The ids of each text as bytes, none for a null; special tokens' strings are ordinary text."""
        if isinstance(texts, list):
            texts = pa.array(texts, pa.large_string())
        if not len(texts):
            return []
        starts, words = _words(texts.cast(pa.large_string()).fill_null(""))
        words = words.dictionary_encode()
        places = self._places(words.dictionary)
        ids = self.ids.take(places).take(words.indices)
        self._forget()
        _, ends, data = ids.buffers()
        # the words' ids lie one after another, so a text's ids reach from its first word to the next text's
        return _binary(np.frombuffer(ends, np.int64, len(ids) + 1)[starts], data).to_pylist()

    def _places(self, words: pa.Array) -> pa.Array:
        """Where distinct words are among the kept ones; new words are encoded and kept."""
        places = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(places < 0)
        if len(new):
            alone = pc.match_substring_regex(words.take(new), "^[\\x00\\n]").to_numpy(zero_copy_only=False)
            new = np.concatenate([new[~alone], new[alone]])
            places[new] = len(self.words) + np.arange(len(new))
            spaced, other = words.take(new[:len(new) - alone.sum()]), words.take(new[len(new) - alone.sum():])
            self.words = pa.concat_arrays([self.words, spaced, other])
            self.ids = pa.concat_arrays([self.ids, *(
                encode(some.slice(first, WORDS_AT_ONCE))
                for encode, some in ((self._encode_spaced, spaced), (self._encode_other, other))
                for first in range(0, len(some), WORDS_AT_ONCE))])
            self.uses = np.append(self.uses, np.zeros(len(new), np.int32))
        self.uses[places] += 1
        return pa.array(places)

    def _encode_spaced(self, words: pa.Array) -> pa.Array:
        """The ids of words that follow a space."""
        # only a word's first token begins with a space, so the ids of many words can be told apart
        line = " " + " ".join(words.to_numpy(zero_copy_only=False))
        ids = np.array(self.tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids, "<u4")
        return _binary(4 * np.append(np.flatnonzero(self.begins[ids]), len(ids)), pa.py_buffer(ids))

    def _encode_other(self, words: pa.Array) -> pa.Array:
        """The ids of words that stand as they are."""
        spelled = [word.removeprefix("\0") for word in words.to_pylist()]
        encoded = self.tokenizer.encode(spelled, is_pretokenized=True, add_special_tokens=False)
        starts = np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(words) + 1))
        return _binary(4 * starts, pa.py_buffer(np.array(encoded.ids, "<u4")))

    def _forget(self) -> None:
        """Drop the words that were used least once there are too many; half of the room stays taken."""
        if len(self.words) > self.cached_words:
            kept = np.sort(np.argsort(-self.uses, kind="stable")[:self.cached_words // 2])
            self.words, self.ids, self.uses = self.words.take(pa.array(kept)), self.ids.take(pa.array(kept)), self.uses[kept]


def _binary(cuts: np.ndarray, data: pa.Buffer) -> pa.Array:
    """The bytes from each cut to the next one."""
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), data])


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All texts' words as keys, and the place of each text's first word, with the number of words at the end.

    Keys are ``word`` after one space, and ``\\0word`` or ``\\nword`` as it stands, white space included.
    Plain prose is cut at its single spaces and line breaks. Where other white-space characters meet,
    or a text holds rare ones or the marker itself, the slower exact pattern does the cutting.
    """
    marker, nothing = (pa.scalar(part, texts.type) for part in ("\0", ""))
    words = pc.split_pattern(pc.binary_join_element_wise(marker, pc.replace_substring(texts, "\n", " \n"), nothing), " ")
    rare = np.flatnonzero(pc.match_substring_regex(texts, RARE))
    if len(rare):
        exact = [["\0" + word for word in WORDS.findall(text)] for text in texts.take(rare).to_pylist()]
        places = np.arange(len(texts))
        places[rare] = len(texts) + np.arange(len(rare))
        words = pa.concat_arrays([words, pa.array(exact, words.type)]).take(places)
    return np.asarray(words.offsets) - words.offsets[0].as_py(), words.flatten()


#: Texts that can't be cut at single spaces and line breaks. One empty line between others can.
RARE = (r" \z|\n\n\z|\n\n\n|  | \n|\n |"
        r"[\x00\t\v\f\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> WordwiseEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    return WordwiseEncoder(tokenizer_file)
