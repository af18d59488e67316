"""Detect PII with weak supervision, using only DataFrame functions.

Loose patterns generate candidate spans. Labeling functions vote on each candidate based on its
format, gazetteers and context, and ``weak_labels`` trains a classifier from the votes across the
corpus. Well-formed email addresses, IP addresses, card numbers and international phone numbers are
base spans, which are reported regardless of the classifier's prediction.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    coalesce,
    col,
    concat,
    desc,
    forall,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
    zeroifnull,
)

from tillhouse.llm import gazetteers
from tillhouse.llm.columns import DOCUMENT_KEY
from tillhouse.llm.spans import SPAN_COLUMNS, Pattern, find_matches
from tillhouse.llm.weak_labels import SpanClassifier, train
from tillhouse.session import materialize

_LOCAL_PART_REGEX = "[A-Za-z0-9._%+-]"
_CAPITALISED_WORD_REGEX = r"\p{Lu}\p{Ll}{1,20}+"
_OBFUSCATED_AT_REGEX = r" ?[\[(]at[\])] ?"
_DOT_VARIANTS_REGEX = r"(?: ?[\[(]dot[\])] ?|\.)"
_NATIONAL_PHONE_SUFFIX_REGEX = r"\d{2,3}+\)?[ .-]\d{3}[ .-]\d{4}(?![\w-])"
_STREET_TYPES = "Street|Avenue|Road|Lane|Drive|Boulevard|St|Ave|Rd"

# These use possessive quantifiers and start only at the beginning of a run or the end of a match.
# They match the same as the plain regexes, in linear time and constant stack depth on any run.
_BASE_PATTERNS = [
    Pattern(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_REGEX})){_LOCAL_PART_REGEX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    Pattern("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"),
    Pattern("card", "[0-9](?:[ -]?[0-9]){13,}+"),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", needs="+"),
]
# Lookbehinds are placed after the first character of the match, which is several times faster.
# The card and phone formats also recover numbers that a base pattern merged with an adjacent one.
_LOOSE_PATTERNS = [
    Pattern(
        "email",
        rf"(?<![\w.])[\w.]++{_OBFUSCATED_AT_REGEX}\w++(?:{_DOT_VARIANTS_REGEX}\w++)++",
        needs="[(",
    ),
    Pattern("card", r"\d(?<!\d.)\d{3}([ -]?)\d{4}\1\d{4}\1\d{3,4}(?!\d)"),
    Pattern(
        "phone",
        rf"\+\d{{1,3}}[ .-]?\(?\d{_NATIONAL_PHONE_SUFFIX_REGEX}|[(\d](?<![\w.-].){_NATIONAL_PHONE_SUFFIX_REGEX}",
    ),
    Pattern("national_id", r"\d(?<![\w-].)\d\d-\d\d-\d{4}(?![\w-])", needs="-"),
    Pattern("iban", r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){3,7}+(?: ?\d{1,3})?\b"),
    Pattern("birth_date", r"\d(?<![\w./-].)\d{0,3}+([./-])\d\d?\1\d{2,4}(?!\1?\w)"),
    Pattern(
        "address",
        rf"\d(?<!\w.)\d{{0,4}}+(?: {_CAPITALISED_WORD_REGEX}){{1,3}}? (?:{_STREET_TYPES})\b",
    ),
    Pattern(
        "name",
        rf"\p{{Lu}}(?<!\pL.)\p{{Ll}}{{1,20}}+(?: {_CAPITALISED_WORD_REGEX}){{1,3}}+(?!\pL)",
    ),
]
BASE_KINDS = [pattern.kind for pattern in _BASE_PATTERNS]

# Prior probability that a candidate of each kind is PII.
_CLASS_PRIORS = {
    "email": 0.9,
    "ip": 0.5,
    "card": 0.6,
    "phone": 0.6,
    "national_id": 0.6,
    "iban": 0.6,
    "birth_date": 0.2,
    "address": 0.6,
    "name": 0.2,
}
_PROXIMITY_CHARS = 200


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return one row for each base span and each other candidate that is likely PII.

    Spans include the classifier's ``probability``. Non-base candidates are excluded if they lie
    within a base span or have no positive vote. Null and empty texts have no spans. Rows with the
    same id and text have their spans listed once, and null is treated as a regular id. Pass the
    result to ``spans.with_spans`` or ``spans.mask_spans``.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        classifier: A classifier from ``train_classifier``. By default one is trained on ``docs``.
    """
    candidates = materialize(label_candidates(docs))
    classifier = classifier or train_classifier(candidates)
    scored = candidates.withColumn("probability", classifier.probability())
    is_likely_pii = (col("probability") > 0.5) & (
        greatest(*_build_labeling_functions()) > 0
    )
    pii_spans = scored.filter(col("is_base") | is_likely_pii)
    # Deduplicate, since two patterns of the same kind can match the same span.
    return pii_spans.groupBy(
        *(name for name in SPAN_COLUMNS if name != "priority")
    ).agg(
        F.min("priority").alias("priority"), F.max("probability").alias("probability")
    )


def train_classifier(candidates: DataFrame) -> SpanClassifier:
    """Train a span classifier on the full output of ``label_candidates``."""
    return train(
        candidates,
        _CLASS_PRIORS,
        list(_build_labeling_functions()),
        list(_build_features()),
    )


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return candidate spans with their labeling function votes and features, without text."""
    matches = find_matches(docs, [*_BASE_PATTERNS, *_LOOSE_PATTERNS])
    digits = regexp_replace("value", "[^0-9]", "")
    validated = (
        matches.withColumn("digits", digits)
        .withColumn("is_valid", _is_valid())
        .withColumn(
            "is_base", (col("priority") < len(_BASE_PATTERNS)) & col("is_valid")
        )
    )

    # Look ahead with a descending window: Spark recomputes an unbounded following frame per row.
    asc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "priority")
    desc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        desc("start"), desc("priority")
    )
    preceding, following = (
        w.rowsBetween(Window.unboundedPreceding, -1) for w in (asc_window, desc_window)
    )
    last_end = F.max(when(col("is_base"), col("end"))).over(preceding)
    next_start = F.min(when(col("is_base"), col("start"))).over(following)
    distance_to_base = least(col("start") - last_end, next_start - col("end"))
    with_distances = validated.withColumns(
        {"last_end": last_end, "to_base": distance_to_base}
    )

    candidates = with_distances.filter("is_base OR end > zeroifnull(last_end)")
    return candidates.select(
        *SPAN_COLUMNS,
        *(
            zeroifnull(vote).alias(name)
            for name, vote in _build_labeling_functions().items()
        ),
        *(
            feature.cast("int").alias(name)
            for name, feature in _build_features().items()
        ),
    )


def _is_valid() -> Column:
    """Validate the range, length or check digit of the base kinds. Return null for other kinds."""
    kind = col("kind")
    num_digits = length("digits")
    octet_regex = "^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return (
        when(kind == "email", True)
        .when(
            kind == "ip",
            forall(split("value", r"\."), lambda octet: octet.rlike(octet_regex)),
        )
        .when(
            kind == "card",
            when(num_digits.between(14, 19), _passes_luhn()).otherwise(False),
        )
        .when(kind == "phone", num_digits.between(10, 15))
    )


def _passes_luhn() -> Column:
    """Check whether ``digits`` has a valid Luhn checksum."""
    values = transform(
        split(reverse("digits"), ""),
        lambda digit, index: when(index % 2 == 0, digit)
        .otherwise(translate(digit, "0123456789", "0246813579"))
        .cast("int"),
    )
    return aggregate(values, lit(0), lambda acc, x: acc + x) % 10 == 0


def _build_labeling_functions() -> dict[str, Column]:
    """Return each labeling function's vote: 1 for PII, -1 for non-PII, and null to abstain."""
    kind, value = col("kind"), col("value")
    before = lower("before")
    after = lower("after")
    words = split(lower(value), r"[^\p{L}]+")
    standard_formats = {
        "email": r"[.\])] ?[a-z]{2,}$",
        "card": r"^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        "phone": r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}$|^[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$",
        "national_id": "^(?!000|666|9)...-(?!00)..-(?!0000)",
        "iban": "^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        "address": "^[1-9]",
    }
    matches_format = coalesce(
        *(when(kind == k, value.rlike(v)) for k, v in standard_formats.items())
    )
    # A name match can start with a capitalised title, so also search its first word for keywords.
    left_context = when(kind == "name", concat(before, words[0])).otherwise(before)
    has_pii_keyword = coalesce(
        *(
            when(kind == k, _has_trailing_keyword(left_context, keywords))
            for k, keywords in gazetteers.PII_CONTEXT_KEYWORDS.items()
        )
    )

    def matches_gazetteer(entries: list[str]) -> Column:
        return arrays_overlap(words, split(lit(" ".join(entries)), " "))

    return {
        "checks": when(col("is_valid"), 1).when(~col("is_valid"), -1),
        "layout": when(matches_format, 1),
        "filler": when(col("digits").rlike(r"^(.)\1*+$|^0?12345678"), -1),
        "given_name": when(matches_gazetteer(gazetteers.GIVEN_NAMES), 1),
        "family_name": when(matches_gazetteer(gazetteers.FAMILY_NAMES), 1),
        "provider": when(
            (kind == "email") & matches_gazetteer(gazetteers.MAIL_PROVIDERS), 1
        ),
        "institution": when(
            (kind == "name") & matches_gazetteer(gazetteers.NON_PII_WORDS), -1
        ),
        "cue": when(has_pii_keyword, 1).when(
            _has_trailing_keyword(before, gazetteers.NON_PII_CONTEXT_KEYWORDS), -1
        ),
        "unit": when(after.rlike(rf"^ ?(?:{'|'.join(gazetteers.UNITS)})\b"), -1),
        "beside_base": when((kind != "name") & (col("to_base") <= _PROXIMITY_CHARS), 1),
    }


def _build_features() -> dict[str, Column]:
    """Return the features the classifier uses in addition to the votes."""
    return {
        "is_field": col("before").rlike(r"[:=] ?\z"),
        "is_enclosed": col("before").rlike(r"""[<("']\z"""),
    }


def _has_trailing_keyword(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether any keyword is among the last three words of the text."""
    return text.rlike(
        rf"(?<!\p{{L}})(?:{'|'.join(keywords)})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"
    )
