"""Detect licence notices and SPDX tags with a single Aho-Corasick pass over the words of each text."""

import re
from collections.abc import Iterator, Mapping
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    flatten,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from airtally.llm.inputs import use_small_batches, to_utf8_bytes
from airtally.llm.license_expressions import (
    RESTRICTION_SCORES,
    LicenseTerms,
    evaluate_expression,
)

# Common notice phrases, as lower-case words, mapped to their licence family.
NOTICE_PHRASES = {
    "affero general public license": "agpl",
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "public-domain",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public license": "gpl",
    "gnu gpl": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit licence": "mit",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "the public domain": "public-domain",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
}
SPDX_TAG = "spdx license identifier"

# Lower-case A-Z and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_AFTER_TAG = re.compile(rb"[ \t]*:?[ \t]*([^\r\n]*)")
_NOTICES_SCHEMA = "array<struct<word: long, phrase: string, expression: string, labels: array<string>, restriction: double>>"


def scan_licenses(
    docs: DataFrame, text: str = "text", phrases: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Add ``n_words``, the detected ``notices``, their distinct sorted ``labels`` and their maximum ``restriction``.

    Each notice has the zero-based index of its first ``word`` and the matched ``phrase``. Phrases match
    whole words regardless of separators and may overlap. For an SPDX tag, ``expression`` is the rest of
    the line, up to the next tag; unparseable expressions are labelled ``unknown``. Null and empty texts
    have no notices and restriction 0. Duplicate rows are preserved. Does not shuffle.
    """
    use_small_batches(docs.sparkSession)
    schema = DataType.fromDDL(f"n_words long, notices {_NOTICES_SCHEMA}")
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(phrases)
        for batch in batches:
            yield pa.array([scanner.scan(value.as_py()) for value in batch], arrow_type)

    scanned_df = docs.withColumn("notices", scan_udf(to_utf8_bytes(text)))
    return scanned_df.withColumns(
        {"n_words": col("notices.n_words"), "notices": col("notices.notices")}
    ).withColumns(
        {
            "labels": array_sort(array_distinct(flatten("notices.labels"))),
            "restriction": coalesce(array_max("notices.restriction"), lit(0.0)),
        }
    )


class LicenseScanner:
    """Aho-Corasick matcher for licence notice phrases and the SPDX tag."""

    def __init__(self, phrases: Mapping[str, str] = NOTICE_PHRASES):
        self._labels = phrases
        self._automaton = ahocorasick.Automaton()
        for phrase in (*phrases, SPDX_TAG):
            words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
            self._automaton.add_word(_join_and_pad(words), (phrase, len(words)))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the notices, ordered by start position."""
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        padded_text, matches = _join_and_pad(words), []
        offset, words_seen = 1, 0
        for end, (phrase, size) in self._automaton.iter(padded_text):
            words_seen += padded_text.count(" ", offset, end + 1)
            offset = end + 1
            matches.append((words_seen - size, words_seen, phrase))

        notices, max_stop = [], 0
        for start, stop, phrase in sorted(
            matches, key=lambda match: (match[0], -match[1])
        ):
            if phrase != SPDX_TAG:
                # A phrase nested in a longer match, as in "lesser general public license", adds no restriction.
                restriction = (
                    RESTRICTION_SCORES.get(
                        self._labels[phrase], RESTRICTION_SCORES["unknown"]
                    )
                    if stop > max_stop
                    else 0.0
                )
                notices.append(
                    (start, phrase, None, [self._labels[phrase]], restriction)
                )
                max_stop = max(max_stop, stop)
        tag_spans = [
            (start, stop) for start, stop, phrase in matches if phrase == SPDX_TAG
        ]
        return len(words), (
            _add_spdx_notices(notices, tag_spans, text, normalized)
            if tag_spans
            else notices
        )


def _add_spdx_notices(
    notices: list[tuple],
    tag_spans: list[tuple[int, int]],
    text: bytes,
    normalized: bytes,
) -> list[tuple]:
    """Add a notice per SPDX tag. Phrases inside its expression score 0 if the expression covers their family."""
    words = re.finditer(rb"[^ ]+", normalized)
    words_consumed = 0
    byte_spans = []
    for start, stop in tag_spans:
        tag_words = list(islice(words, start - words_consumed, stop - words_consumed))
        byte_spans.append((tag_words[0].start(), tag_words[-1].end()))
        words_consumed = stop

    all_notices, families_by_word = [], {}
    limits = [byte_start for byte_start, _ in byte_spans[1:]] + [len(text)]
    for (start, stop), (_, byte_end), limit in zip(tag_spans, byte_spans, limits):
        line = _AFTER_TAG.match(text, byte_end, limit)[1]
        expression = line.decode(errors="replace").strip()
        try:
            terms = evaluate_expression(expression)
        except ValueError:
            terms = LicenseTerms(frozenset(["unknown"]), RESTRICTION_SCORES["unknown"])
        all_notices.append(
            (start, SPDX_TAG, expression, sorted(terms.families), terms.restriction)
        )
        families_by_word |= dict.fromkeys(
            range(stop, stop + len(line.translate(_NORMALIZATION_TABLE).split())),
            terms.families,
        )
    for start, phrase, _, labels, restriction in notices:
        all_notices.append(
            (
                start,
                phrase,
                None,
                labels,
                0.0 if labels[0] in families_by_word.get(start, ()) else restriction,
            )
        )
    return sorted(all_notices, key=lambda notice: notice[0])


def _join_and_pad(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "
