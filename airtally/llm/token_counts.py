"""Exact BPE token counts that skip the merges for pre-tokens known to be a single token."""

import json
import re
import unicodedata
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import filterfalse
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from airtally.llm.inputs import use_small_batches, to_utf8_bytes

MERGE_CACHE_SIZE = 1 << 18

# Byte-level BPE maps printable bytes to themselves and the others to code points from U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(0x100)) - set(_PRINTABLE))
_BYTE_TO_CHAR = "".join(
    chr(b if b in _PRINTABLE else 0x100 + _UNPRINTABLE.index(b)) for b in range(0x100)
)
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}
# The byte-level pre-tokenizer's built-in split pattern.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin and Cyrillic letters, common punctuation and the euro sign, which are stable across Unicode versions.
STABLE_CHARACTERS = "".join(
    map(chr, [*range(0x250), *range(0x400, 0x460), *range(0x2010, 0x2028), 0x20AC])
)
_VERSION_DEPENDENT = re.compile(f"[^{re.escape(STABLE_CHARACTERS)}]")


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, each text's token count under the byte-level BPE tokenizer at ``tokenizer_path``.

    No extra tokens are added and texts are not truncated. A special token in the text counts as one token.
    Null and empty texts have 0 tokens, and duplicate rows are preserved. Does not shuffle.
    """
    use_small_batches(docs.sparkSession)
    counter = TokenCounter(Path(tokenizer_path).read_text(encoding="utf-8"))

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merged_length = lru_cache(MERGE_CACHE_SIZE)(counter.merged_length)
        for batch in batches:
            texts = (value.as_py().decode(errors="replace") for value in batch)
            yield pa.array(
                [counter.count(text, merged_length) for text in texts], pa.int64()
            )

    return docs.withColumn("n_tokens", n_tokens(to_utf8_bytes(text_col)))


class TokenCounter:
    """Counts tokens with a fast path for ``whole_tokens``, the pre-tokens verified to encode as one token.

    Vocabulary membership is not enough, since the merge order can still split a vocabulary string into
    several tokens. Each vocabulary string is therefore tokenized once at initialization.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if spec["model"]["type"] != "BPE" or spec["model"].get("dropout"):
            raise ValueError("Only BPE models without dropout have fixed token counts.")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._specials = _compile_special_token_pattern(spec["added_tokens"])
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_component_steps(spec["normalizer"], "normalizers")
        ]
        self._pattern = _compile_split_pattern(
            _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
        )

        suffix = spec["model"].get("end_of_word_suffix") or ""
        vocab_tokens = (
            token.removesuffix(suffix)
            for token in spec["model"]["vocab"]
            if token.endswith(suffix)
        )
        strings = (
            s.translate(_CHAR_TO_BYTE).encode("latin-1").decode(errors="replace")
            for s in vocab_tokens
        )
        self.whole_tokens = frozenset(
            string for string in strings if self.merged_length(string) == 1
        )

    def count(
        self, text: str, merged_length: Callable[[str], int] | None = None
    ) -> int:
        """Count the tokens in a text. Pass ``merged_length`` to use a cached version of that method."""
        parts = self._specials.split(text)
        total = len(parts) - 1
        for part in parts:
            pre_tokens = self._pre_tokens(part)
            to_merge = list(filterfalse(self.whole_tokens.__contains__, pre_tokens))
            total += (
                len(pre_tokens)
                - len(to_merge)
                + sum(map(merged_length or self.merged_length, to_merge))
            )
        return total

    def merged_length(self, pre_token: str) -> int:
        """Return the number of tokens in a pre-token after all BPE merges."""
        return len(
            self._tokenizer.model.tokenize(
                charmap_decode(pre_token.encode(), "strict", _BYTE_TO_CHAR)[0]
            )
        )

    def _pre_tokens(self, text: str) -> list[str]:
        if _VERSION_DEPENDENT.search(text):
            # This fallback is several times slower as it tracks offsets, but uses the tokenizer's own Unicode tables.
            text = (
                self._tokenizer.normalizer.normalize_str(text)
                if self._normalizers
                else text
            )
            return [
                text[start:end]
                for _, (start, end) in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                    text
                )
            ]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._pattern.findall(text)


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _compile_special_token_pattern(tokens: list[dict]) -> re.Pattern:
    if any(
        token[flag]
        for token in tokens
        for flag in ("single_word", "lstrip", "rstrip", "normalized")
    ):
        raise ValueError("Added tokens must be matched literally.")
    longest_first = sorted(
        (token["content"] for token in tokens), key=len, reverse=True
    )
    return re.compile("|".join(map(re.escape, longest_first)) or "(?!)")


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(_compile_stable_pattern(r"\s(?:\s+|(?<! ))").sub, " ")
    raise ValueError(f"Unsupported normalizer: {step}")


def _compile_split_pattern(steps: list[dict]) -> re.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _compile_stable_pattern(_BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return _compile_stable_pattern(pattern)
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")


def _compile_stable_pattern(pattern: str) -> re.Pattern:
    """Compile the pattern with its Unicode classes expanded over ``STABLE_CHARACTERS``, for much faster matching."""

    def expand_class(character_class: re.Match) -> str:
        members = regex.findall(
            character_class[0], STABLE_CHARACTERS + STABLE_CHARACTERS.lower()
        )
        return f"[{re.escape(''.join(members))}]" if members else "(?!)"

    return re.compile(
        re.sub(r"\[(?:\\.|[^\]\\])+\]|\\p\{\w+\}|\\[sS]", expand_class, pattern)
    )
