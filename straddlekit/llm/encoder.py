"""Encoding text with a word-level BPE tokenizer file, one piece of a word at a time.

The tokenizer drops white space, so no token crosses it, and the tokens of a
text are those of its words in order.  Corpora repeat their words: each distinct
piece goes through the tokenizers library once a worker, and the rest is lookups.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# How the tokenizer splits a lower-case word of ASCII characters and these Western European letters.
LETTERS = "a-zß-öø-ÿ"
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^ \t-\r0-9{LETTERS}]+")
WESTERN = re.compile(r"[\0-\x7fÀ-ÖØ-öø-ÿ]*")
# What the tokenizer may split otherwise: other characters, and special tokens.
UNUSUAL = r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]|<\|"
# Bytes of lower-case texts without such characters: white space, letters, digits and others.
SPACE, LETTER, DIGIT, OTHER = range(4)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[[*b" \t\n\v\f\r"]] = SPACE
KINDS[[*b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = LETTER
KINDS[[*b"0123456789"]] = DIGIT
SHORT_FORMS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
MOST_KNOWN = 300_000
SLICE_BYTES = 4 << 20
# Pieces of letters go through the library as one text of so many words.
GROUP = 300
# The library's result for a piece takes far more memory than the ids taken from it.
BATCH = 2_000
# Spark runs a task for each core, so threads of the library would only get in their way.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """First and last row of runs of texts that hold about ``size`` bytes; a longer text is a run of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + size)))
        yield at, end
        at = end


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """What ``PIECES`` finds in lower-case texts of Western characters, and how many pieces end with each text."""
    raw = np.frombuffer("\n".join([*texts.to_pylist(), "\n"]).encode(), np.uint8)
    kinds = KINDS[raw]
    begins = kinds != SPACE
    begins[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
    marks = np.flatnonzero(begins & (raw == ord("'")))
    for form in SHORT_FORMS:
        found = marks[(raw[marks + 1] == form[1]) & (raw[marks + len(form) - 1] == form[-1])]
        begins[found + 1] = False
        begins[found + len(form)] = kinds[found + len(form)] != SPACE
    solid = np.flatnonzero(kinds)
    offsets = np.append(np.flatnonzero(begins[solid]), len(solid)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(raw[solid]))
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    return pieces, np.searchsorted(np.flatnonzero(begins), ends)


class Recent:
    """Values by key, of which the latest 300,000 to 600,000 are kept."""

    def __init__(self) -> None:
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def missing(self, keys: Iterable[str]) -> list[str]:
        """The distinct keys without a value; the others keep theirs until the next call."""
        if len(self.new) > MOST_KNOWN:
            self.new, self.old = {}, self.new
        return [k for k in dict.fromkeys(keys) if k not in self.new and k not in self.old]

    def get(self, keys: Iterable[str]) -> list[bytes]:
        new, old = self.new, self.old
        return [new[k] if k in new else old[k] for k in keys]


class WordEncoder:
    """Token ids of texts, equal to the library's ``encode`` without special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Pieces of letters are lowered and split already, so spaces alone part them.
        self.split_tokenizer = Tokenizer.from_file(path)
        self.split_tokenizer.no_truncation()
        self.split_tokenizer.no_padding()
        self.split_tokenizer.normalizer = None
        self.split_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.pieces = Recent()
        # The vocabulary marks the tokens that end a word.
        suffix = self.tokenizer.model.end_of_word_suffix
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.ends_word = np.array([bool(suffix) and (name or "").endswith(suffix) for name in names])

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces and keep their ids."""
        groups, rest = [], pieces
        if self.ends_word.any():
            groups = list(batched([p for p in pieces if p.isalpha() and WESTERN.fullmatch(p) and p.islower()], GROUP))
            grouped = set(chain.from_iterable(groups))
            rest = [p for p in pieces if p not in grouped]
        for group in groups:
            ids = np.array(self.split_tokenizer.encode_batch_fast([" ".join(group)], add_special_tokens=False)[0].ids, np.uint32)
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            raw = ids.tobytes()
            self.pieces.new.update(zip(group, [raw[a:b] for a, b in zip([0, *ends], ends)], strict=True))
        for some in batched(rest, BATCH):
            for piece, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.pieces.new[piece] = array("I", found.ids).tobytes()

    def words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit numbers; a word holds no space or line break."""
        # Special tokens are matched before lowering, and accents may combine differently after it.
        split = [PIECES.findall(w.lower()) if WESTERN.fullmatch(w) and "<|" not in w else [w] for w in words]
        self._learn(self.pieces.missing(chain.from_iterable(split)))
        ids = iter(self.pieces.get(chain.from_iterable(split)))
        return [next(ids) if len(parts) == 1 else b"".join(islice(ids, len(parts))) for parts in split]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null is empty."""
        texts = pc.fill_null(texts, "")
        for at, end in slices(texts):
            yield from self._encode_slice(texts.slice(at, end - at))

    def _encode_slice(self, texts: pa.Array) -> list[np.ndarray]:
        unusual = pc.match_substring_regex(texts, UNUSUAL)
        found = {}
        for chosen, encode in ((pc.invert(unusual), self._by_pieces), (unusual, self._by_words)):
            rows = np.flatnonzero(chosen.to_numpy(zero_copy_only=False)).tolist()
            if rows:
                found.update(zip(rows, encode(texts.filter(chosen)), strict=True))
        return [found[row] for row in range(len(texts))]

    def _by_pieces(self, texts: pa.Array) -> list[np.ndarray]:
        """Split whole texts as :meth:`words` splits a word, so that only distinct pieces become Python strings."""
        pieces, ends = split_pieces(pc.utf8_lower(texts))
        pieces = pc.dictionary_encode(pieces)
        names = pieces.dictionary.to_pylist()
        self._learn(self.pieces.missing(names))
        return _joined(ends, pieces.indices, self.pieces.get(names))

    def _by_words(self, texts: pa.Array) -> list[np.ndarray]:
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = pc.dictionary_encode(split.flatten())
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        return _joined(ends, words.indices, self.words(words.dictionary.to_pylist()))


def _joined(ends: np.ndarray, indices: pa.Array, ids: list[bytes]) -> list[np.ndarray]:
    """The ids of each text from those of the distinct parts; ``ends`` counts the parts up to each text's end."""
    flat = np.frombuffer(b"".join(ids), np.uint32)
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    starts = np.cumsum(lengths) - lengths
    index = indices.to_numpy(zero_copy_only=False)
    counts = lengths[index]
    upto = np.cumsum(counts)
    tokens = flat[np.repeat(starts[index] - upto + counts, counts) + np.arange(upto[-1] if len(upto) else 0)]
    return np.split(tokens, np.concatenate(([0], upto))[ends[:-1]])


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    return WordEncoder(path)
