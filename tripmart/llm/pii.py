"""PII detection using regex matching, validators and context-based scoring.

Everything runs as built-in Spark functions in one pass. The patterns use possessive quantifiers and
lookbehinds, so very long runs of digits or letters take linear time and cannot overflow the stack.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tripmart.llm import spans
from tripmart.llm.arrays import let
from tripmart.llm.corpus import text_or_empty, expand_struct

MIN_SCORE = 0.5
CONTEXT_LENGTH = 40
_CONTEXT_BONUS = 0.35
_NEGATIVE_CONTEXT_PENALTY = 0.25

# Context words that suggest a nearby number is not personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "build commit invoice isbn order release serial sku tracking version"
)

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY DO HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``confirm`` validates a match of ``pattern``. A valid match gets the base ``score``, which is
    boosted if one of the space-separated context words in ``cues`` is nearby. An ``unconditional``
    kind is reported regardless of score. ``trigger`` is a prefilter regex used to skip texts that
    cannot match.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    cues: str
    unconditional: bool = False
    trigger: str = "[0-9]"


def passes_luhn(value: Column) -> Column:
    """Return whether the digits of ``value`` end in a valid Luhn check digit."""

    def luhn_term(digit: Column, i: Column) -> Column:
        doubled = when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return when(i % 2 == 1, doubled).otherwise(digit)

    return _array_sum(transform(reverse(_extract_digits(value)), luhn_term)) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Return whether an IBAN, with or without spaces, has valid ISO 7064 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(translate(value, " ", ""), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(regexp_replace(value, "[^0-9]+", "")).between(
        min_digits, max_digits
    )


def _is_card(value: Column) -> Column:
    return when(_digit_count_between(value, 14, 19), passes_luhn(value)).otherwise(
        False
    )


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


def _is_routing_number(value: Column) -> Column:
    weighted = transform(
        _extract_digits(value), lambda digit, i: digit * lit([3, 7, 1])[i % 3]
    )
    return _array_sum(weighted) % 10 == 0


def _with_word_boundaries(pattern: str) -> str:
    return f"(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])"


_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_CARD_CONTEXT_WORDS = "amex card credit cvv debit expires mastercard visa"
_PHONE_CONTEXT_WORDS = "call cell fax mobile phone tel telephone"

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        0.85,
        "contact email mail write",
        unconditional=True,
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.6,
        "address client host ip login server",
        unconditional=True,
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.6,
        _CARD_CONTEXT_WORDS,
        unconditional=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _digit_count_between(value, 10, 15),
        0.6,
        _PHONE_CONTEXT_WORDS,
        unconditional=True,
    ),
    Recognizer(
        "iban",
        _with_word_boundaries(f"(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN})"),
        passes_mod97,
        0.8,
        "account bank iban transfer",
    ),
    # A card number followed by other digits, such as its expiry date.
    Recognizer(
        "pan",
        _with_word_boundaries("[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}"),
        passes_luhn,
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        _with_word_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _is_ssn,
        0.4,
        "social ssn taxpayer",
    ),
    Recognizer(
        "routing",
        _with_word_boundaries("[0-9]{9}"),
        _is_routing_number,
        0.2,
        "aba bank routing",
    ),
    # A North American number without its country code.
    Recognizer(
        "telephone",
        _with_word_boundaries(
            r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}"
        ),
        isnotnull,
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    context_length: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Add ``personal_data``: spans with ``kind`` and ``score``, sorted by start, then recognizer.

    The candidates for each kind are its leftmost non-overlapping matches. A candidate that fails
    validation is dropped, and its substrings are not retried. A context word within
    ``context_length`` code points raises the score, and a negative one such as "invoice" lowers it.
    Unless its kind is unconditional, a span must meet ``min_score`` and end after all earlier spans.

    Use ``spans.redact`` to mask the spans. Null or empty text yields no spans. Rows are scanned
    independently, empty input gives empty output, and an existing ``personal_data`` is overwritten.
    """
    text = text_or_empty()

    def run_recognizer(order: int, recognizer: Recognizer, chunks: Column) -> Column:
        def score_match(match: Column) -> Column:
            start, end = match["start"], match["end"]
            left_context = spans.slice_chunks(
                chunks, greatest(start - context_length, lit(0)), start
            )
            context = concat_ws(
                " ", left_context, spans.slice_chunks(chunks, end, end + context_length)
            )
            return struct(
                start.alias("start"),
                lit(order).alias("order"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                let(context, lambda ctx: _score(recognizer, ctx)).alias("score"),
            )

        candidates = spans.find_match_spans(text, recognizer.pattern)
        return transform(
            F.filter(candidates, lambda m: recognizer.confirm(m["value"])), score_match
        )

    def is_unconditional(span: Column) -> Column:
        return span["order"].isin(
            [i for i, r in enumerate(recognizers) if r.unconditional]
        )

    def detect_spans(chunks: Column) -> Column:
        valid_spans = concat(
            *(run_recognizer(i, r, chunks) for i, r in enumerate(recognizers))
        )
        return F.filter(
            valid_spans, lambda s: is_unconditional(s) | (s["score"] >= min_score)
        )

    def drop_nested_spans(sorted_spans: Column) -> Column:
        return let(
            spans.running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda s, i: is_unconditional(s) | (s["end"] > max_ends[i]),
            ),
        )

    pii_spans = let(
        sort_array(let(spans.split_into_chunks(text), detect_spans)), drop_nested_spans
    )
    has_trigger = text.rlike("|".join(dict.fromkeys(r.trigger for r in recognizers)))
    result = when(
        has_trigger, transform(pii_spans, lambda span: span.dropFields("order"))
    )
    return expand_struct(docs, struct(result.otherwise(array()).alias("personal_data")))


def _score(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: str) -> Column:
        return context.rlike(
            f"(?i)(?<![a-z])(?:{'|'.join(words.split())})(?![a-z])"
        ).cast("int")

    adjustment = _CONTEXT_BONUS * contains_any(
        recognizer.cues
    ) - _NEGATIVE_CONTEXT_PENALTY * contains_any(_NEGATIVE_CONTEXT_WORDS)
    return F.round(least(recognizer.score + adjustment, lit(1.0)), 2)
