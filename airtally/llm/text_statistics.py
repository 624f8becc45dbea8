"""Surface-level statistics that distinguish prose from low-quality text in any space-delimited language."""

from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from airtally.llm.inputs import to_utf8_bytes
from airtally.llm.stop_words import STOP_WORDS

# Each byte class yields one statistic: its share of the text's bytes.
_BYTE_CLASSES = {
    "upper_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit_share": b"0123456789",
    "punctuation_share": b"\"'(),-.:;",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
STATISTICS = (
    *_BYTE_CLASSES,
    "n_words",
    "word_length",
    "words_per_line",
    "stop_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_line_share",
    "finished_line_share",
)
# Count distinct words per chunk of this size; otherwise every long text would look repetitive.
_CHUNK_WORDS = 200
_MEMBERSHIP = np.array(
    [np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES.values()],
    np.int64,
)
_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)


def statistics_column(text_col: str) -> Column:
    """Return a struct of ``STATISTICS`` computed over the full text. All fields are 0 for null and empty texts."""

    @arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def text_statistics(texts: pa.Array) -> pa.Array:
        values = np.array(
            [compute_statistics(value.as_py()) for value in texts], float
        ).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays(list(values.T), STATISTICS)

    return text_statistics(to_utf8_bytes(text_col))


def compute_statistics(text: bytes) -> list[float]:
    """Compute the ``STATISTICS`` of one text. ``stutter_share`` is the share of words that repeat the previous word."""
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    chunks = (
        words[start : start + _CHUNK_WORDS]
        for start in range(0, len(words), _CHUNK_WORDS)
    )
    return [
        *_MEMBERSHIP
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1),
        len(words),
        sum(map(len, words)) / n_words,
        len(words) / n_lines,
        sum(map(counts.get, _STOP_WORDS.intersection(counts))) / n_words,
        sum(len(set(chunk)) for chunk in chunks) / n_words,
        max(counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line[-1] in b'.!?"' for line in lines) / n_lines,
    ]
