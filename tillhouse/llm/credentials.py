"""Detect secrets by pairing the parts of credentials, using only DataFrame functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Some patterns are
specific enough to be reported alone. Others, such as a username, a host or a random-looking string,
are mostly harmless. These weak matches are reported only when an interval join finds a
complementary part nearby in the same scope.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    length,
    regexp_extract,
    when,
)

from tillhouse.llm.columns import DOCUMENT_KEY
from tillhouse.llm.spans import SPAN_COLUMNS, Pattern, find_matches
from tillhouse.operators.joins import null_safe_join
from tillhouse.session import materialize

PROXIMITY_CHARS = 200

_ASSIGNMENT_OPERATOR_REGEX = r"""["']? *+[:=] *+["']?"""
_ASSIGNMENT_REGEX = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_REGEX}([A-Za-z0-9+/_.=-]+)"
_VALUE_REGEX = r"""[^\s"',;]{3,}+"""
_MIN_SECRET_CHARS = 6

_BASE_PATTERNS = [
    Pattern("assign", _ASSIGNMENT_REGEX, needs=":="),
    Pattern("access", "AKIA[A-Z0-9]{16,}", needs=["AKIA"]),
    Pattern("hex", "[0-9a-f]{24,}"),
]
_WEAK_PATTERNS = [
    Pattern(
        "identifier",
        rf"(?i)(?:user(?:_?name)?|login|account|(?:client|app|key|tenant)_?id){_ASSIGNMENT_OPERATOR_REGEX}{_VALUE_REGEX}",
        needs=":=",
    ),
    Pattern(
        "passphrase",
        rf"(?i)(?<![a-z])(?:pwd|pass(?:phrase)?|auth|key){_ASSIGNMENT_OPERATOR_REGEX}{_VALUE_REGEX}",
        ":=",
    ),
    Pattern("random", "[A-Za-z0-9+/_-]{32,}+={0,2}"),
    Pattern("userinfo", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", needs=["://"]),
    Pattern("url", r"""(?<![a-z0-9+])[a-z][a-z0-9+]*+://[^\s"'<>]++""", needs=["://"]),
    Pattern(
        "host",
        rf"(?i)(?:host(?:_?name)?|server|endpoint){_ASSIGNMENT_OPERATOR_REGEX}{_VALUE_REGEX}",
        needs=":=",
    ),
]
# A scope ends at a blank line, an INI-style section header or a YAML document marker.
_SCOPE_END_PATTERN = Pattern("scope", r"\n(?:[ \t\r]*+|\[[^\]\n]++\]\r?|---\r?)(?=\n)")

BASE_KINDS = [pattern.kind for pattern in _BASE_PATTERNS]
_KINDS_BY_ROLE = {
    "identifier": ["access", "identifier"],
    "secret": ["assign", "short_assign", "hex", "passphrase", "random", "userinfo"],
    "endpoint": ["url", "host"],
}


def find_secrets(docs: DataFrame, reach: int = PROXIMITY_CHARS) -> DataFrame:
    """Return one row per detected span, with its ``role`` in a credential.

    Base spans are always reported: an assignment of six or more characters to a password, secret,
    token or API key (including its name), an access key id, and 24 or more hex digits. A weak secret
    is reported near an identifier or endpoint, and a weak identifier or endpoint near a secret. Near
    means at most ``reach`` code points apart, in the same paragraph or section.

    Null and empty texts have no spans. Spans are listed once for rows with the same id and text, and
    null is treated as a regular id. Pass the result to ``spans.with_spans`` or ``spans.mask_spans``.
    """
    matches = find_matches(docs, [*_BASE_PATTERNS, *_WEAK_PATTERNS, _SCOPE_END_PATTERN])
    kind, value = col("kind"), col("value")
    is_short = length(regexp_extract(value, _ASSIGNMENT_REGEX, 2)) < _MIN_SECRET_CHARS
    looks_random = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
    scope = count_if(kind == "scope").over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    )
    role = coalesce(
        *(when(kind.isin(kinds), name) for name, kinds in _KINDS_BY_ROLE.items())
    )
    candidates = materialize(
        matches.withColumn("scope", scope)
        .filter((kind != "scope") & ((kind != "random") | looks_random))
        .withColumn(
            "kind", when((kind == "assign") & is_short, "short_assign").otherwise(kind)
        )
        .withColumns({"role": role, "is_base": kind.isin(BASE_KINDS)})
        .select(*SPAN_COLUMNS, "role", "scope")
    )
    return (
        candidates.filter("is_base")
        .unionByName(_filter_paired_weak_matches(candidates, reach))
        .drop("scope")
    )


def _filter_paired_weak_matches(candidates: DataFrame, reach: int) -> DataFrame:
    """Keep the weak matches that are within ``reach`` of a complementary match.

    Scopes are split into bins of width ``reach``, which turns the interval join into an equi-join.
    A match's search range is wider than a bin, so it always covers one end of each bin it overlaps.
    Checking each bin's minimum start and maximum end is therefore enough, and avoids a pairwise join.
    """
    bin_width = max(reach, 1)

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin = f"floor((start - {margin}) / {bin_width})"
        last_bin = f"floor((end + {margin}) / {bin_width})"
        return df.withColumn(
            "stretch", expr(f"explode(sequence({first_bin}, {last_bin}))")
        )

    join_keys = [*DOCUMENT_KEY, "scope", "stretch", "is_secret"]
    is_secret = col("role") == "secret"
    bin_bounds = (
        explode_bins(candidates.withColumn("is_secret", is_secret), 0)
        .groupBy(*join_keys)
        .agg(F.min("start").alias("first_start"), F.max("end").alias("last_end"))
    )
    weak_matches = explode_bins(
        candidates.filter("NOT is_base").withColumn("is_secret", ~is_secret), reach
    )
    in_range = f"first_start <= end + {reach} AND last_end >= start - {reach}"
    paired = null_safe_join(weak_matches, bin_bounds, join_keys, "inner").filter(
        in_range
    )
    return paired.select(*candidates.columns).distinct()
