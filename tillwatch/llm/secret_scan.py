"""Detect secrets with regex patterns and a compression-based novelty score.

Candidates are strings in a sensitive context, such as after ``password:`` or ``Bearer``. The surrounding text
is compressed with and without the candidate, using Zstandard with a dictionary of the corpus's common
identifiers. Ordinary names and words match the dictionary or the context and add few bytes, while a random key
adds about one byte per character.
"""

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, log2

from tillwatch.llm.batches import map_slices, apply_batch_udf
from tillwatch.llm.documents import text_bytes, valid_text
from tillwatch.storage.scratch import materialize

# (kind, regex, minimum length of the ``value`` group). Shorter matches are consumed but not reported.
_PATTERNS = (
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[a-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(?P<value>AKIA[A-Z0-9]+)", 20),
    ("hex", r"(?P<value>[0-9a-f]{24,})", 24),
)
PATTERN_KINDS = tuple(kind for kind, _, _ in _PATTERNS)
NOVEL = "novel"

# Sensitive contexts: after a credential name, in the password part of a URL, or at a well-known key prefix.
_CREDENTIAL_WORDS = (
    "pass",
    "pwd",
    "secret",
    "token",
    "key",
    "auth",
    "bearer",
    "basic",
    "credential",
    "signature",
)
_KEY_PREFIXES = ("akia", "sk-", "sk_live_", "ghp_", "glpat-", "xoxb-", "xoxp-", "eyj")
_HINTS = (*_CREDENTIAL_WORDS, *_KEY_PREFIXES, "://")
_VALUE_PATTERN = r"(?P<value>[\w+/.=~!@#$%^&*-]{12,})"
_SENSITIVE_CONTEXT_PATTERNS = (
    rf"""(?ai)(?:{"|".join(_CREDENTIAL_WORDS)})[\w-]{{0,32}}+["']?(?: *+(?:=>|:=|[:=]) *+| is | )["']?{_VALUE_PATTERN}""",
    r"(?a)://[\w.%-]*+:(?P<value>[\w+.=~!$%^&*-]{12,})@",
    rf"(?ai)\b(?={'|'.join(_KEY_PREFIXES)}){_VALUE_PATTERN}",
)

# Common source code words, included so that the dictionary covers them even if the corpus has little code.
_CODE_WORDS = (
    "access account address application authentication authorization certificate changeme client configuration "
    "connection context credentials current database default encryption environment example expiration getenv "
    "handler header identifier instance manager options parameter password placeholder private process production "
    "properties provider public refresh replace request response secret service session settings signature "
    "storage string timeout token username validation value variable"
)
_IDENTIFIER_PART = rb"[A-Za-z][a-z]{3,23}"
_ZSTD_LEVEL = 19
_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int, novelty: double>>"


def scan_secrets(
    docs: DataFrame,
    min_novelty: float = 0.7,
    context_chars: int = 96,
    dictionary_words: int = 8192,
) -> DataFrame:
    """Add a ``secrets`` column with each finding's kind, start, end and novelty, sorted by start and then kind.

    Offsets are in code points, with an exclusive end. ``PATTERN_KINDS`` findings cover the full regex match,
    are matched left to right without overlap within a kind, and have null novelty. ``NOVEL`` findings cover a
    candidate that adds at least ``min_novelty`` compressed bytes per character, given ``context_chars`` on each
    side and the top ``dictionary_words`` identifier parts by document frequency. ``value_start`` is the offset
    of the secret itself, which follows the name in an assignment.

    Texts are never truncated. Every row is scanned regardless of its id, including duplicates; null or empty
    text has no findings. An existing ``secrets`` column is overwritten and all other columns are preserved.
    """
    dictionary = build_identifier_dictionary(docs, dictionary_words)

    def scan_batch(texts: pa.Array) -> list[list[tuple]]:
        scorer = NoveltyScorer(dictionary, context_chars)
        return [_find_secrets(text, scorer, min_novelty) for text in texts.to_pylist()]

    return docs.withColumn(
        "secrets", apply_batch_udf(scan_batch, _FINDINGS_SCHEMA, valid_text())
    )


def build_identifier_dictionary(docs: DataFrame, max_words: int) -> bytes:
    """Build a compression dictionary from the identifier parts with the highest document frequency.

    The most frequent parts go last, where matches are cheapest to encode. Parts are short runs of letters, so a
    key cannot evade detection by appearing in many documents.
    """

    def count_parts(texts: pa.Array) -> Iterator[tuple]:
        doc_counts = Counter()
        for text in texts.to_pylist():
            doc_counts.update(set(re.findall(_IDENTIFIER_PART, text)))
        yield list(doc_counts), list(doc_counts.values())

    counts = map_slices(
        docs.select(text_bytes()), count_parts, "part string, uses long"
    )
    totals = materialize(counts.groupBy("part").agg(F.sum("uses").alias("uses")))
    # Derive a frequency cutoff from a histogram to avoid collecting a full top-k from every partition.
    frequency_bucket = floor(log2("uses"))
    histogram = dict(totals.groupBy(frequency_bucket).count().collect())
    cutoffs = (
        cutoff
        for cutoff in histogram
        if sum(n for bucket, n in histogram.items() if bucket >= cutoff) >= max_words
    )
    candidates = totals.filter(frequency_bucket >= max(cutoffs, default=0))
    top_parts = (
        candidates.orderBy(desc("uses"), "part")
        .limit(max_words)
        .toArrow()["part"]
        .to_pylist()
    )
    return " ".join([*reversed(top_parts), _CODE_WORDS]).encode()


class NoveltyScorer:
    """Scores a substring by how much it increases the compressed size of its context."""

    def __init__(self, dictionary: bytes, context_chars: int):
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compress = zstandard.ZstdCompressor(
            level=_ZSTD_LEVEL, dict_data=zstd_dict
        ).compress
        self._context_chars = context_chars

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character of ``text[start:end]``, ignoring copies of it in the context."""
        candidate = text[start:end]
        window = self._context_chars
        before = text[max(start - window - len(candidate), 0) : start].replace(
            candidate, ""
        )[-window:]
        after = text[end : end + window + len(candidate)].replace(candidate, "")[
            :window
        ]
        # Zstandard stores short input raw unless compression saves space; the dictionary words ensure that it does.
        context = f"{_CODE_WORDS}\n{after}\n{before}".encode()
        return (
            len(self._compress(context + candidate.encode()))
            - len(self._compress(context))
        ) / len(candidate)


def _find_secrets(text: str, scorer: NoveltyScorer, min_novelty: float) -> list[tuple]:
    findings = [
        (kind, *match.span(), match.start("value"), None)
        for kind, pattern, min_length in _PATTERNS
        for match in re.finditer(pattern, text)
        if len(match["value"]) >= min_length
    ]
    for start, end in _find_candidate_spans(text):
        if (novelty := scorer.novelty(text, start, end)) >= min_novelty:
            findings.append((NOVEL, start, end, start, novelty))
    return sorted(findings, key=lambda finding: finding[1])


def _find_candidate_spans(text: str) -> list[tuple[int, int]]:
    lowercased = text.lower()
    if not any(hint in lowercased for hint in _HINTS):
        return []
    return sorted(
        {
            match.span("value")
            for regex in _SENSITIVE_CONTEXT_PATTERNS
            for match in re.finditer(regex, text)
        }
    )
