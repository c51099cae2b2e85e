"""Normalise words and split them into pre-tokens, the units within which BPE merges are applied.

The tokenizers library is the source of truth, as the result depends on its own Unicode tables. Calling it per word
is slow, so results are cached per character, and only words with context-dependent characters fall back to it.
"""

import json
import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import PreTokenizedString, Tokenizer

from tillroll.llm.texts import Texts, sizes_to_offsets, split_into_lists

# With this configuration a pre-token is a contraction, a run of letters, one numeric character or a run of symbols.
_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_UNSEEN, _LETTER, _NUMBER, _SIGN, _DEPENDENT = range(5)
# Higher code points share this lookup entry. Unicode never assigns U+FFFF to a character.
_MAX_LOOKUP_CODE_POINT = 0xFFFF
_COMPOSING_JAMO = range(0x1100, 0x1200)
_SPLIT_BYTES = 4096


class PreTokenizer:
    """Applies the normaliser and the first pre-tokenizer from a tokenizer file's ``config``."""

    def __init__(self, config: dict):
        model = config["model"] | {"vocab": {}, "merges": []}
        self._rules_only = json.dumps(config | {"model": model, "added_tokens": []})
        split_config = config["pre_tokenizer"]["pretokenizers"][0]
        self._goes_by_character = (
            config["normalizer"] == _NORMALIZER and split_config == _SPLIT
        )
        self._classes = np.zeros(_MAX_LOOKUP_CODE_POINT + 1, np.int8)
        self._normal_forms = np.zeros(_MAX_LOOKUP_CODE_POINT + 1, "<u4")

    @cached_property
    def _rules(self) -> Tokenizer:
        return Tokenizer.from_str(self._rules_only)

    def split(self, words: Texts) -> pa.ListArray:
        """Return the normalised pre-tokens of each word as UTF-8 bytes."""
        code_points = np.frombuffer(
            words.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        code_points = np.minimum(code_points, _MAX_LOOKUP_CODE_POINT)
        for code_point in np.unique(
            code_points[self._classes.take(code_points) == _UNSEEN]
        ):
            self._classes[code_point], self._normal_forms[code_point] = self._describe(
                chr(code_point)
            )
        word_ids = words.row_of_byte()[words.data & 0xC0 != 0x80]
        use_fast_path = np.ones(len(words), bool)
        use_fast_path[word_ids[self._classes.take(code_points) == _DEPENDENT]] = False

        fast_mask = use_fast_path[word_ids]
        fast_tokens, fast_word_ids = self._split_by_class(
            code_points[fast_mask], word_ids[fast_mask]
        )
        fallback_tokens, counts = self._split_by_library(
            Texts.of(words.to_arrow().filter(~use_fast_path))
        )
        word_ids = np.concatenate(
            (fast_word_ids, np.repeat(np.flatnonzero(~use_fast_path), counts))
        )
        pre_tokens = pa.concat_arrays([fast_tokens, fallback_tokens]).take(
            np.argsort(word_ids, kind="stable")
        )
        return split_into_lists(pre_tokens, np.bincount(word_ids, minlength=len(words)))

    def _describe(self, character: str) -> tuple[int, int]:
        """Return a character's class and its normalised code point."""
        may_compose = (
            unicodedata.category(character) in ("Mn", "Mc", "Me", "Cn")
            or ord(character) in _COMPOSING_JAMO
        )
        if not self._goes_by_character or may_compose or character == "'":
            return _DEPENDENT, 0
        normalized = self._rules.normalizer.normalize_str(character)
        pre_tokenize = self._rules.pre_tokenizer[0].pre_tokenize_str
        if (
            len(normalized) != 1
            or normalized != character.lower()
            or not pre_tokenize(normalized)
        ):
            return _DEPENDENT, 0
        if len(pre_tokenize("a" + normalized)) == 1:
            return _LETTER, ord(normalized)
        return _SIGN if len(pre_tokenize("!" + normalized)) == 1 else _NUMBER, ord(
            normalized
        )

    def _split_by_class(
        self, code_points: np.ndarray, word_ids: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Split code points by word and character class, returning the pre-tokens and the word index of each."""
        classes = self._classes.take(code_points)
        is_start = np.ones(len(code_points), bool)
        is_start[1:] = (
            (word_ids[1:] != word_ids[:-1])
            | (classes[1:] != classes[:-1])
            | (classes[1:] == _NUMBER)
        )
        data = np.frombuffer(
            self._normal_forms.take(code_points).tobytes().decode("utf-32-le").encode(),
            np.uint8,
        )
        starts = np.flatnonzero(data & 0xC0 != 0x80)[is_start]
        return Texts(data, np.append(starts, len(data))).to_arrow(), word_ids[is_start]

    def _split_by_library(self, words: Texts) -> tuple[pa.Array, np.ndarray]:
        """Split arbitrary ``words`` with the tokenizers library, returning the pre-tokens and their count per word."""
        pre_tokens = []
        starts = []
        offsets = sizes_to_offsets(np.diff(words.bounds) + 1)
        for rows, chunk in words.slices(_SPLIT_BYTES):
            line = PreTokenizedString(b" ".join(chunk.to_arrow().to_pylist()).decode())
            if self._rules.normalizer is not None:
                line.normalize(self._rules.normalizer.normalize)
            self._rules.pre_tokenizer[0].pre_tokenize(line)
            splits = line.get_splits("original", "byte")
            pre_tokens += [split[0] for split in splits]
            starts.append(
                np.array([split[1][0] for split in splits], np.int64)
                + offsets[rows.start]
            )
        return pa.array(pre_tokens, pa.large_binary()), np.diff(
            np.searchsorted(np.concatenate(starts), offsets)
        )
