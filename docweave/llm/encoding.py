"""Token ids of texts, with the encodings of repeated words kept in memory."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Latin letters in composed form, then ASCII punctuation that starts no special token
# and no contraction: both parts are encoded alike wherever they stand.
_PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:;=?@]*)$"


class TextEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library.

    The ids equal ``Tokenizer.encode(text, add_special_tokens=False).ids``. Tokenizers that
    lower-case and drop white space never join text across a space, so for them each distinct
    word of a batch is encoded once, which is many times faster; the first ``remembered``
    distinct words are kept for later batches. Null texts count as empty.
    """

    def __init__(self, path: str, remembered: int = 200_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._by_word = _splits_at_space(spec)
        self._remembered = remembered
        self._known: dict[str, bytes] = {}
        #: Smallest unsigned type that holds every id.
        self.id_type = np.uint16 if self._tokenizer.get_vocab_size() <= 2**16 else np.uint32
        if self._by_word:
            self._ends = np.zeros(self._tokenizer.get_vocab_size(), bool)
            suffix = spec["model"]["end_of_word_suffix"]
            for token, i in spec["model"]["vocab"].items():
                self._ends[i] = token.endswith(suffix)

    def encode(self, texts: pa.Array, chars: int = 2_000_000) -> Iterator[np.ndarray]:
        """Yield the ids of each text in turn; about ``chars`` bytes are encoded at a time."""
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + chars)))
            part = texts.slice(start, stop - start)
            yield from self._words(part) if self._by_word else self._whole(part.to_pylist())
            start = stop
        pa.default_memory_pool().release_unused()

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32)
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, texts: pa.Array) -> Iterator[np.ndarray]:
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        plain = pc.extract_regex(words.dictionary, _PLAIN_WORD)
        # A word is its letters and then its marks, or else one piece as it stands.
        letters = pc.if_else(plain.is_valid(), pc.utf8_lower(plain.field("letters")), words.dictionary)
        marks = pc.if_else(plain.is_valid(), plain.field("marks"), "")
        alone = pc.if_else(plain.is_valid(), False, True).to_numpy(zero_copy_only=False)
        pieces = pa.chunked_array([letters, marks]).combine_chunks().dictionary_encode()
        codes = pieces.indices.to_numpy().reshape(2, -1)
        whole = np.zeros(len(pieces.dictionary), bool)
        whole[codes[0][alone]] = True
        ids = self._encodings(pieces.dictionary.to_pylist(), whole)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        flat = np.frombuffer(b"".join(ids), np.uint32)
        order = codes.T[words.indices.to_numpy()].reshape(-1)
        counts = sizes[order]
        ends = np.cumsum(counts)
        out = flat[np.repeat(starts[order] - ends + counts, counts) + np.arange(counts.sum())]
        at = np.concatenate([[0], ends])[2 * (lists.offsets.to_numpy() - lists.offsets[0].as_py())]
        for a, b in zip(at[:-1], at[1:], strict=True):
            yield out[a:b]

    def _encodings(self, pieces: list[str], whole: np.ndarray) -> list[bytes]:
        """Ids of each piece as bytes. whole: pieces that may hold any characters."""
        found = list(map(self._known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        odd = [i for i in missing if whole[i] or not pieces[i]]
        even = [i for i in missing if not whole[i] and pieces[i]]
        for part, ids in ((odd, [x.tobytes() for x in self._whole([pieces[i] for i in odd])]),
                          (even, self._one_piece_each([pieces[i] for i in even]))):
            for i, x in zip(part, ids, strict=True):
                found[i] = x
                if len(self._known) < self._remembered and len(pieces[i]) <= 64:
                    self._known[pieces[i]] = x
        return found

    def _one_piece_each(self, words: list[str]) -> list[bytes]:
        """Encode many words in one call; the ids of each end at an end-of-word token."""
        if not words:
            return []
        joined = self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(joined[0].ids, np.uint32)
        ends = (np.flatnonzero(self._ends[ids]) + 1).tolist()
        if len(ends) != len(words):
            return [x.tobytes() for x in self._whole(words)]
        raw = ids.tobytes()
        return [raw[4 * a:4 * b] for a, b in zip([0, *ends], ends, strict=False)]


def _splits_at_space(spec: dict) -> bool:
    """Whether the tokenizer lower-cases, and its words hold no white space."""
    normal, split = (spec.get(k) or {} for k in ("normalizer", "pre_tokenizer"))
    steps = [s.get("type") for s in normal.get("normalizers", [normal])]
    first = split.get("pretokenizers", [split])[0]
    pattern = (first.get("pattern") or {}).get("Regex", "")
    return ("Lowercase" in steps and first.get("behavior") == "Removed"
            and first.get("invert") is True and bool(spec["model"].get("end_of_word_suffix"))
            and pattern.endswith(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"))


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, one per Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
