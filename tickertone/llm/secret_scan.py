"""Secret detection and masking using three regexes, plus a conditional random field (CRF) for what they miss.

The CRF assigns each token a BIO (begin, inside, outside) tag. It is trained on a bounded sample of the corpus,
labelled by the regexes and augmented with synthetic credentials and hard negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, regexp_instr, substring

from tickertone.llm.arrays import find_true_runs, group_start_offsets
from tickertone.llm.crf import BEGIN, INSIDE, OUTSIDE, Tagger, fit_tagger
from tickertone.llm.runtime import Columns, add_columns, as_strings, sample_by_hash
from tickertone.llm.secret_examples import Example, ExampleGenerator, join_examples
from tickertone.llm.secret_tokens import extract_tokens

# Match an assigned value, an access key ID or a long hexadecimal string. Group 1 captures the secret.
PATTERNS = {
    "assign": re.compile(
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
TAGGED = "tagged"

_MIN_SECRET_LENGTH = 6
_PADDING = re.compile(r"(?:==?(?![\w=]))?")
_EXCERPT_CHARS = 100
_MIN_EXAMPLES = 3000


class Secret(NamedTuple):
    """A detected secret spanning ``[start, end)``, in code points."""

    kind: str
    start: int
    end: int


def match_patterns(text: str, whole_matches: bool = False) -> list[Secret]:
    """Return each pattern's leftmost non-overlapping matches, skipping values too short to be a secret.

    An assignment span covers only the value, or with ``whole_matches`` everything from the name through the value.
    """
    return [
        Secret(kind, *match.span(0 if whole_matches else 1))
        for kind, pattern in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= _MIN_SECRET_LENGTH
    ]


def _predict_spans(
    tagger: Tagger, texts: Sequence[str]
) -> Iterator[tuple[int, int, int]]:
    """Yield the text index, start and end of each token span that the tagger predicts to be a secret."""
    tokens = extract_tokens(texts)
    tags = tagger.tag(tokens.features, tokens.counts)
    doc_indices = np.repeat(np.arange(len(texts)), tokens.counts)
    is_secret = tags != OUTSIDE
    continues_span = (
        is_secret[:-1] & (tags[1:] == INSIDE) & (doc_indices[1:] == doc_indices[:-1])
    )
    is_first = is_secret & ~np.r_[False, continues_span]
    is_last = is_secret & ~np.r_[continues_span, False]
    for row, start, end in zip(
        doc_indices[is_first].tolist(),
        tokens.starts[is_first].tolist(),
        tokens.ends[is_last].tolist(),
    ):
        yield row, start, _PADDING.match(texts[row], end).end()


def find_secrets(
    tagger: Tagger, texts: Sequence[str], whole_matches: bool = False
) -> list[list[Secret]]:
    """Return each text's secrets sorted by start, then kind, omitting tagger spans fully covered by regex matches."""
    findings = [match_patterns(text, whole_matches) for text in texts]
    regex_coverage = [
        _coverage_mask(text, secrets) for text, secrets in zip(texts, findings)
    ]
    for row, start, end in _predict_spans(tagger, texts):
        if (
            end - start >= _MIN_SECRET_LENGTH
            and not regex_coverage[row][start:end].all()
        ):
            findings[row].append(Secret(TAGGED, start, end))
    return [sorted(secrets, key=lambda secret: secret.start) for secrets in findings]


def _coverage_mask(text: str, secrets: Sequence[Secret]) -> np.ndarray:
    mask = np.zeros(len(text), bool)
    for secret in secrets:
        mask[secret.start : secret.end] = True
    return mask


def _generate_examples(excerpts: Sequence[str], seed: int) -> Iterator[Example]:
    """Yield excerpts with one synthetic statement inserted, plus a statements-only example for every fifth one."""
    generator = ExampleGenerator(
        [word for excerpt in excerpts for word in excerpt.split() if word.isalpha()],
        seed,
    )
    for i in range(max(len(excerpts), _MIN_EXAMPLES)):
        words = excerpts[i % len(excerpts)].split(" ")[1:-1] if excerpts else []
        split_index = generator.random.randint(0, len(words))
        segments = " ".join(words[:split_index]), " ".join(words[split_index:])
        prefix, suffix = (
            Example(segment, [secret[1:] for secret in match_patterns(segment)])
            for segment in segments
        )
        parts = [part for part in (prefix, generator.statement(), suffix) if part.text]
        yield join_examples(parts, generator.random.choice("   \n"))
        if i % 5 == 0:
            yield join_examples(
                [generator.statement() for _ in range(generator.random.randint(1, 5))],
                "\n",
            )


def train_secret_tagger(
    docs: DataFrame, max_excerpts: int = 3000, seed: int = 0
) -> Tagger:
    """Fit the tagger on 100-character excerpts from at most ``max_excerpts`` texts, sampled by hash.

    Each excerpt is taken around the text's first digit, if any, since hard negatives tend to occur there. Null
    texts are skipped. If the input is empty, the tagger is trained on synthetic statements only.
    """
    start = greatest(regexp_instr("text", lit("[0-9]")) - _EXCERPT_CHARS // 3, lit(1))
    excerpt = substring("text", start, _EXCERPT_CHARS).alias("excerpt")
    sample = sample_by_hash(
        docs.filter(col("text").isNotNull()), max_excerpts, col("text"), excerpt
    ).toArrow()
    examples = list(_generate_examples(as_strings(sample["excerpt"]), seed))
    tokens = extract_tokens([example.text for example in examples])
    tags = np.full(len(tokens.starts), OUTSIDE)
    for example, offset, count in zip(
        examples, group_start_offsets(tokens.counts), tokens.counts
    ):
        token_slice = slice(offset, offset + count)
        for start, end in example.spans:
            indices = offset + np.flatnonzero(
                (tokens.starts[token_slice] < end) & (tokens.ends[token_slice] > start)
            )
            tags[indices], tags[indices[:1]] = INSIDE, BEGIN
    return fit_tagger(tokens.features, tags, tokens.counts)


def with_secrets(
    docs: DataFrame, tagger: Tagger, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of each secret in ``text``.

    Offsets are in code points. The kinds are ``assign`` (the value only), ``access``, ``hex`` and ``tagged``, and
    ties on ``start`` are broken in that order. Spans of different kinds may overlap. With ``whole_matches``, an
    ``assign`` span starts at the name.

    Null and empty texts get an empty list. Each row, including duplicates, is scanned independently and in full,
    without a shuffle. An existing ``secrets`` column is overwritten.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    schema = "secrets array<struct<kind: string, start: int, end: int>>"

    def scan_batch(column: pa.Array) -> Columns:
        return [find_secrets(broadcast_tagger.value, as_strings(column), whole_matches)]

    return add_columns(docs, ["text"], scan_batch, schema)


def mask_secrets(
    docs: DataFrame, tagger: Tagger, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each contiguous run of secrets in ``text`` with ``mask``. Nulls and all other content are unchanged."""
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def redact_text(text: str, secrets: Sequence[Secret]) -> str:
        starts, ends = (
            find_true_runs(_coverage_mask(text, secrets)) if secrets else ((), ())
        )
        return mask.join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )

    def redact_batch(column: pa.Array) -> Columns:
        texts = as_strings(column)
        redacted = list(
            map(redact_text, texts, find_secrets(broadcast_tagger.value, texts))
        )
        return [pa.array(redacted, pa.string(), mask=np.asarray(column.is_null()))]

    return add_columns(docs, ["text"], redact_batch, "text string")
