"""Find and redact personal data.

Fixed patterns find the well-formed e-mail addresses, IP addresses, card and phone numbers. A
conditional random field over word shapes adds what they miss, such as names, street addresses,
secrets, local phone numbers and spelled-out addresses.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wardlight.llm.batches import SLICE_BYTES, per_text, share, whole_text
from wardlight.llm.characters import Characters
from wardlight.llm.crf import OUTSIDE, ChainModel, train_chain
from wardlight.llm.samples import hash_sample
from wardlight.llm.word_shapes import FEATURE_BITS, tokenize

# A very long text is tagged in windows, each read with this many characters of its neighbours.
_WINDOW, _CONTEXT = SLICE_BYTES // 2, 4096
_SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPANS_IN_ARROW = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """Personal data from code point `start` up to, but without, `end`."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def _digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_address(match: str) -> bool:
    return all(int(part.lstrip("0")[:4] or 0) <= 255 for part in match.split("."))


def _is_card(match: str) -> bool:
    digits = _digits(match)
    luhn = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn % 10 == 0


# Each kind's pattern, and the test that a match must pass. (*SKIP) keeps a failed run of characters
# from being tried again at each of its positions, which would take quadratic time.
PATTERNS: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(*SKIP)(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _is_address),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_digits(match)) <= 15,
    ),
}


@dataclass(frozen=True)
class Tagger:
    """A trained field, and the kinds of span that its tags stand for."""

    kinds: tuple[str, ...]
    chain: ChainModel

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Each text's spans by start and kind: all of the patterns, and those that the field adds."""
        rank = {kind: i for i, kind in enumerate(self.kinds)}
        return [
            sorted(
                matched + _uncovered(tagged, matched),
                key=lambda span: (span.start, rank[span.kind], span.end),
            )
            for matched, tagged in zip(match_patterns(texts), self.tag(texts))
        ]

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Each text's spans according to the field alone."""
        if len(texts) == 1 and len(text := texts[0].as_py()) > SLICE_BYTES:
            return [
                [
                    span
                    for start in range(0, len(text), _WINDOW)
                    for span in self._tag_window(text, start)
                ]
            ]
        characters = Characters.of(texts)
        tokens = tokenize(characters)
        tags = self.chain.decode(tokens.features, tokens.offsets)
        begins, inside = tags % 2 == 1, tags != OUTSIDE
        starts = tokens.starts[begins]
        ends = tokens.ends[inside & np.roll(begins | ~inside, -1)]
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for owner, tag, start, end in zip(
            characters.text_of(starts), tags[begins], starts, ends
        ):
            first = characters.offsets[owner]
            last = characters.offsets[owner + 1] - 1
            if start < last:
                spans[owner].append(
                    Span(
                        self.kinds[tag // 2],
                        int(start - first),
                        int(min(end, last) - first),
                        False,
                    )
                )
        return spans

    def _tag_window(self, text: str, start: int) -> list[Span]:
        first = max(start - _CONTEXT, 0)
        (spans,) = self.tag(pa.array([text[first : start + _WINDOW + _CONTEXT]]))
        moved = [
            span._replace(start=first + span.start, end=first + span.end)
            for span in spans
        ]
        return [span for span in moved if start <= span.start < start + _WINDOW]


def train_tagger(examples: DataFrame, max_examples: int = 10_000) -> Tagger:
    """Fit the field on a table of short passages (text, spans), each span a struct (kind, start, end).

    At most `max_examples` distinct rows are used, chosen by hash. A null text is empty, and null
    spans or spans with a null field mark nothing. Without examples, only the patterns find spans.
    """
    marked = F.filter(
        "spans",
        lambda span: span.kind.isNotNull()
        & (span.start >= 0)
        & (span.start < span.end),
    )
    rows = examples.select(
        whole_text("text").alias("text"), marked.alias("spans")
    ).distinct()
    sample = hash_sample(rows, max_examples, "text", "spans").toArrow()
    labelled = [spans or [] for spans in sample["spans"].to_pylist()]
    kinds = (
        *PATTERNS,
        *sorted({span["kind"] for spans in labelled for span in spans} - set(PATTERNS)),
    )
    characters = Characters.of(sample["text"])
    tokens = tokenize(characters)
    tags = np.full(len(tokens.starts), OUTSIDE)
    for offset, following, spans in zip(
        characters.offsets, characters.offsets[1:], labelled
    ):
        for span in spans:
            first = np.searchsorted(tokens.ends, offset + span["start"], "right")
            covered = tags[
                first : np.searchsorted(
                    tokens.starts, min(offset + span["end"], following - 1)
                )
            ]
            covered[:] = 2 * kinds.index(span["kind"]) + 2
            covered[:1] -= 1
    return Tagger(
        kinds,
        train_chain(
            tokens.features, tags, tokens.offsets, 1 << FEATURE_BITS, len(kinds)
        ),
    )


def find_personal_data(
    docs: DataFrame,
    tagger: Tagger,
    text_column: str = "text",
    result_column: str = "spans",
) -> DataFrame:
    """Add or replace `result_column` with the spans (kind, start, end, by_pattern) of each whole text.

    Spans of different kinds may overlap. A null or empty text has none. All rows and the other
    columns are kept.
    """
    shared = share(docs.sparkSession, tagger)
    spans = per_text(
        lambda texts: pa.array(shared.value.find(texts), _SPANS_IN_ARROW),
        _SPANS,
        text_column,
    )
    return docs.withColumn(result_column, spans)


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, text_column: str = "text"
) -> DataFrame:
    """Replace each span in the text by its kind, as in `[EMAIL]`; overlapping spans become one.

    A null text stays null. All rows and the other columns are kept.
    """
    shared = share(docs.sparkSession, tagger)

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redacted, texts.to_pylist(), shared.value.find(texts)), pa.string()
        )

    redacted = per_text(redact, "string", text_column)
    return docs.withColumn(text_column, when(col(text_column).isNotNull(), redacted))


def match_patterns(texts: pa.Array) -> list[list[Span]]:
    """Each text's leftmost, non-overlapping matches per kind, without those that fail their test."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, passes) in PATTERNS.items():
        # Arrow's engine gives no positions, but quickly rules out the texts without a match.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.replace("(*SKIP)", ""))
        ).to_pylist():
            matches = regex.finditer(pattern, texts[row].as_py())
            spans[row] += [
                Span(kind, *match.span(), True) for match in matches if passes(match[0])
            ]
    return spans


def _uncovered(tagged: list[Span], matched: Sequence[Span]) -> list[Span]:
    """The tagged spans that reach beyond what the patterns matched."""
    if not tagged or not matched:
        return tagged
    covered = np.zeros(max(span.end for span in tagged), bool)
    for span in matched:
        covered[span.start : span.end] = True
    return [span for span in tagged if not covered[span.start : span.end].all()]


def _redacted(text: str, spans: Sequence[Span]) -> str:
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])
