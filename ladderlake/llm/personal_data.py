"""Finding and masking personal data. Built-in functions only.

For each kind, a regular expression proposes spans, a validator confirms them, and the words around
a span raise or lower its score. The patterns are possessive and start only where a match can, so
long runs of letters or digits neither overflow Java's stack nor take quadratic time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    format_string,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from ladderlake.functions.binding import evaluate_once
from ladderlake.llm.columns import (
    extract_span_texts,
    null_to_empty,
    restore_input_columns,
    prefix_scan,
    nest_input_columns,
    span_struct,
)
from ladderlake.operators.frames import with_column_once

# Context is so many code points on either side, or less where another candidate comes first.
_CONTEXT_CHARS = 40
_CONTEXT_POINTS = 30


def _extract_digits(candidate: Column) -> Column:
    return regexp_replace(candidate, "[^0-9]+", "")


def passes_luhn(candidate: Column, shortest: int, longest: int) -> Column:
    """Whether there are that many digits, and their Luhn checksum holds."""

    def term(digit: Column, place: Column) -> Column:
        return when(place % 2 == 0, digit).otherwise(
            translate(digit, "0123456789", "0246813579")
        )

    def holds(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), term).cast("array<int>")
        total = aggregate(terms, lit(0), lambda so_far, one: so_far + one)
        return when(
            length(digits).between(shortest, longest), total % 10 == 0
        ).otherwise(False)

    return evaluate_once(_extract_digits(candidate), holds)


def passes_mod_97(candidate: Column) -> Column:
    """Whether capitals and digits, spaces aside, have an IBAN's length and its ISO 7064 checksum."""

    def carry(rest: Column, value: Column) -> Column:
        return (rest * when(value < 10, 10).otherwise(100) + value) % 97

    def holds(account: Column) -> Column:
        rotated = split(regexp_replace(account, "^(.{4})(.*)", "$2$1"), "")
        values = transform(rotated, lambda sign: conv(sign, 36, 10).cast("int"))
        return length(account).between(15, 34) & (aggregate(values, lit(0), carry) == 1)

    return evaluate_once(replace(candidate, lit(" ")), holds)


def _has_valid_octets(candidate: Column) -> Column:
    return forall(split(candidate, r"\."), lambda part: part.try_cast("int") <= 255)


@dataclass(frozen=True)
class Recognizer:
    """How one kind of personal data is found. Scores run from 0 to 100.

    ``needs`` is a cheap pattern without which a text is not searched. ``supporting`` and
    ``opposing`` are patterns of context words. A ``certain`` kind is reported whatever its score.
    """

    kind: str
    pattern: str
    score: int
    supporting: str
    opposing: str = "order|invoice|serial|isbn|sku|tracking"
    validator: Callable[[Column], Column] | None = None
    needs: str = "[0-9]"
    certain: bool = False


_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta"
_PHONE_WORDS = "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono"

HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=70,
        supporting="e-?mail|mail|mailto|contact|courriel|correo",
        opposing="placeholder|noreply",
        needs="@",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=60,
        supporting="ip|address|host|client|server|login",
        opposing="version|release|build|section",
        validator=_has_valid_octets,
        certain=True,
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        score=70,
        supporting=_CARD_WORDS,
        validator=lambda candidate: passes_luhn(candidate, 14, 19),
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=60,
        supporting=_PHONE_WORDS,
        validator=lambda candidate: length(_extract_digits(candidate)).between(10, 15),
        certain=True,
    ),
)

# The last two also find the cards and phones that the greedy patterns above run together with a
# neighbouring number.
SCORED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z]?[0-9]{1,3})?)\b",
        score=80,
        supporting="iban|account|bank|transfer|konto|compte|cuenta",
        validator=passes_mod_97,
    ),
    Recognizer(
        "ssn",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=40,
        supporting="ssn|social security|taxpayer",
        validator=lambda candidate: ~candidate.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    Recognizer(
        "issued_card",
        r"\b[2-6][0-9]{3}(?:([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|([ -]?)[0-9]{6}\2[0-9]{5})\b",
        score=60,
        supporting=_CARD_WORDS,
        validator=lambda candidate: passes_luhn(candidate, 15, 16),
    ),
    Recognizer(
        "local_phone",
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|(?<![0-9-])[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?!-?[0-9])",
        score=50,
        supporting=_PHONE_WORDS,
    ),
)

RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + SCORED_RECOGNIZERS


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    def points(context: Column) -> Column:
        supported, opposed = (
            context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")
            for words in (recognizer.supporting, recognizer.opposing)
        )
        score = recognizer.score + _CONTEXT_POINTS * (supported - opposed)
        return greatest(lit(0), least(lit(100), score))

    width = lit(_CONTEXT_CHARS)
    return evaluate_once(
        concat_ws(" ", right(before, width), left(after, width)), points
    )


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """The valid matches, placed by the lengths of all matches and of the gaps between them."""

    def located(matches: Column, gaps: Column) -> Column:
        def confirmed(end: Column, at: Column) -> Column:
            match = get(matches, at)
            found = struct(
                (end - length(match)).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                _score_with_context(recognizer, get(gaps, at), get(gaps, at + 1)).alias(
                    "score"
                ),
            )
            return (
                when(recognizer.validator(match), found)
                if recognizer.validator
                else found
            )

        steps = transform(
            matches, lambda match, at: length(get(gaps, at)) + length(match)
        )
        return array_compact(transform(prefix_scan(steps, add), confirmed))

    def spans(matches: Column) -> Column:
        found = evaluate_once(
            split(text, recognizer.pattern), lambda gaps: located(matches, gaps)
        )
        return when(size(matches) > 0, found).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(recognizer.pattern), 0), spans)


def find_pii_spans(
    text: Column, recognizers: Sequence[Recognizer] = RECOGNIZERS, min_score: int = 50
) -> Column:
    """An array of ``kind``, ``start``, ``end`` and ``score``, by start and then in the recognizers' order.

    Each kind's matches are leftmost and don't overlap, and one that fails its validator is not tried
    again. A span of an uncertain kind needs ``min_score``, and must reach beyond the spans before it.
    """
    text = null_to_empty(text)
    by_need: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        by_need.setdefault(recognizer.needs, []).append(
            _find_validated_spans(text, recognizer, rank)
        )
    found = concat(
        *[
            when(text.rlike(need), concat(*spans)).otherwise(array())
            for need, spans in by_need.items()
        ]
    )
    kinds = lit([recognizer.kind for recognizer in recognizers])
    certain = lit([recognizer.certain for recognizer in recognizers])

    def uncovered(spans: Column) -> Column:
        def adds(reach: Column, one: Column, at: Column) -> Column:
            return certain[one["rank"]] | (at == 0) | (one["end"] > get(reach, at - 1))

        reaches = prefix_scan(spans["end"], greatest)
        return evaluate_once(
            reaches, lambda reach: F.filter(spans, lambda one, at: adds(reach, one, at))
        )

    def named(one: Column) -> Column:
        fields = [one[name].alias(name) for name in ("start", "end", "score")]
        return struct(kinds[one["rank"]].alias("kind"), *fields)

    likely = F.filter(
        found, lambda one: certain[one["rank"]] | (one["score"] >= min_score)
    )
    return transform(evaluate_once(sort_array(likely), uncovered), named)


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` for each span. Overlapping spans become one mask, named after the first."""

    def rebuilt(reach: Column) -> Column:
        def mask(one: Column, done: Column) -> Column:
            return when(one["start"] >= done, format_string("[%s]", upper(one["kind"])))

        starts = array_append(spans["start"], length(text))
        gaps = zip_with(
            reach, starts, lambda done, start: span_struct(done, greatest(done, start))
        )
        masks = zip_with(spans, reach, mask)
        return array_join(
            flatten(
                zip_with(
                    extract_span_texts(text, gaps), masks, lambda a, b: array(a, b)
                )
            ),
            "",
        )

    reaches = prefix_scan(array_prepend(spans["end"], 0), greatest)
    return when(size(spans) > 0, evaluate_once(reaches, rebuilt)).otherwise(text)


def _with_pii_spans(
    documents: DataFrame, text: str, recognizers: Sequence[Recognizer], min_score: int
) -> DataFrame:
    spans = find_pii_spans(col("text"), recognizers, min_score)
    return with_column_once(
        nest_input_columns(documents, text=col(text).cast("string")), "spans", spans
    )


def find_personal_data(
    documents: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = 50,
) -> DataFrame:
    """Add the ``spans`` of each whole text to every row, repeated ones included. Nothing is shuffled.

    A null or empty text has no spans.
    """
    return restore_input_columns(
        _with_pii_spans(documents, text, recognizers, min_score), "spans"
    )


def mask_personal_data(
    documents: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = 50,
) -> DataFrame:
    """The same rows and columns, with all personal data in the text masked. Null stays null."""
    rows = _with_pii_spans(documents, text, recognizers, min_score)
    changed = col("input").withField(f"`{text}`", mask_spans(col("text"), col("spans")))
    return rows.select(changed.alias("input")).select("input.*")
