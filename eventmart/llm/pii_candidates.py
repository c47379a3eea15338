"""Generate candidate PII spans and the features used to score them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    expr,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from eventmart.llm.expressions import let, text_or_empty

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans of one kind from the leftmost non-overlapping `pattern` matches.

    `trigger` is a prefilter regex: only texts that match it are searched, so it must match whenever
    `pattern` does. Setting `valid`, a SQL predicate on `value` and its `digits`, makes this a base
    rule: matches that pass are accepted without the model, and the rest are dropped.
    """

    kind: str
    trigger: str
    pattern: str
    valid: str | None = None


_LUHN_CHECK_SQL = """aggregate(
    transform(split(reverse(digits), ''), (d, i) ->
        int(IF(i % 2 = 0, d, translate(d, '0123456789', '0246813579')))),
    0, (total, d) -> total + d) % 10 = 0"""
_OCTET_CHECK_SQL = r"forall(split(value, '\\.'), part -> coalesce(try_cast(part AS DOUBLE) <= 255, false))"

_DIGIT = "[0-9]"
_AT = r"[@\[(]"
_ASSIGNMENT = "[=:]"
_ACCESS_KEY = "A[KS]IA"
_CREDENTIAL_KEYWORDS = "password|passwd|pwd|secret|token|key"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_LABEL = r"[\p{L}\p{N}_%+-]++"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?)"

# Possessive quantifiers and lookbehinds do not change the matches. They keep matching linear and
# prevent stack overflows on very long runs of digits or letters.
GENERATORS = (
    CandidateGenerator(
        "email",
        _AT,
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _OCTET_CHECK_SQL
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"[0-9](?:[\x20-]?[0-9]){13,}+",
        f"IF(length(digits) BETWEEN 14 AND 19, {_LUHN_CHECK_SQL}, false)",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "length(digits) BETWEEN 10 AND 15",
    ),
    CandidateGenerator(
        "email",
        _AT,
        rf"(?<![\p{{L}}\p{{N}}._%+-])[\p{{L}}\p{{N}}._%+-]++ ?(?:@|[\[(](?i:at)[\])]) ?"
        rf"{_LABEL}(?:{_DOT}{_LABEL})*+",
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<!\d)\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)"
    ),
    CandidateGenerator(
        "ip",
        _ASSIGNMENT,
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"(?<!\d)(?:\d{13,19}|\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<!\d)(?:\+?1[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<!\d)[+(]?\d(?:(?:[ ()/-]{0,2}\d){7,14}|\d(?:\.\d\d){4})(?!\.?\d)",
    ),
    CandidateGenerator("ssn", _DIGIT, r"(?<!\d)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\d)"),
    CandidateGenerator(
        "iban", _DIGIT, r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "secret",
        _DIGIT,
        r"(?<![\w+-])(?=[A-Za-z_+-]*+\d)(?=[\d_+-]*+[A-Za-z])[\w+-]{16,}+",
    ),
    CandidateGenerator("secret", _ACCESS_KEY, rf"{_ACCESS_KEY}[A-Z0-9]{{16}}\b"),
    CandidateGenerator(
        "secret",
        _ASSIGNMENT,
        rf"""(?<=[=: "'])(?<=(?i:{_CREDENTIAL_KEYWORDS})["']? ?[=:] ?["']?)"""
        r"""(?:(?!!{2,9}(?!\S))[^\s"',;)]){6,}(?<!\.)""",
    ),
)

# Context keywords that indicate each kind of PII, followed by those for non-PII codes and numbers.
_CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|from",
    "ip": "ip|host|server|client|address",
    "card": "card|visa|amex|pay|charge",
    "phone": "tel|phone|call|mobile|fax",
    "ssn": "ssn|social",
    "iban": "iban|account|bank",
    "secret": f"{_CREDENTIAL_KEYWORDS}|apikey|bearer",
}
_NON_PII_KEYWORDS = (
    "(order|invoice|isbn|version|release|commit|sha|hash|checksum|tracking|serial|part"
    "|timestamp|id)(?![a-z])"
)


def _regexp_count_sql(pattern: str) -> str:
    return f"regexp_count(value, '{pattern}')"


def _preceded_by_sql(keywords: str) -> str:
    return f"lower(before) RLIKE '(?<![a-z])({keywords})'"


FEATURES = {
    **{f"is_{kind}": f"kind = '{kind}'" for kind in KINDS},
    "length": "length(value)",
    "n_digits": "length(digits)",
    "n_letters": _regexp_count_sql("[A-Za-z]"),
    "n_capitals": _regexp_count_sql("[A-Z]"),
    "n_digit_groups": _regexp_count_sql("[0-9]+"),
    "n_dots": _regexp_count_sql("[.]"),
    "n_dashes": _regexp_count_sql("[-_/]"),
    "n_spaces": _regexp_count_sql(" "),
    "n_colons": _regexp_count_sql(":"),
    "n_brackets": _regexp_count_sql(r"[()\\[\\]]"),
    "first_group": "length(regexp_extract(value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(value), '[0-9]+', 0))",
    "dialling_prefix": "value RLIKE '^[+0(]'",
    "passes_luhn": f"IF(length(digits) BETWEEN 13 AND 19, {_LUHN_CHECK_SQL}, false)",
    "has_octets": _OCTET_CHECK_SQL.replace("value", "translate(value, '[]', '')"),
    "ends_in_domain": r"right(value, 16) RLIKE '[.\\])] ?[A-Za-z]{2,}$'",
    "vendor_prefix": f"value RLIKE '^({_ACCESS_KEY}|AIza|gh[opsu]_|[sr]k[-_]|xox[abp]-|eyJ)'",
    "announced": "CASE kind "
    + " ".join(
        f"WHEN '{kind}' THEN {_preceded_by_sql(keywords)}"
        for kind, keywords in _CONTEXT_KEYWORDS.items()
    )
    + " END",
    "announced_as_other": _preceded_by_sql(_NON_PII_KEYWORDS),
    "assigned": r"""before RLIKE '(= ?["\']?|: ?["\'])\\z'""",
    "continues_left": r"before RLIKE '([\\p{L}\\p{N}/_+]|[\\p{L}\\p{N}][-.,])\\z'",
    "continues_right": r"after RLIKE '^([\\p{L}\\p{N}_]|[-.,:/][0-9])'",
    "number_before": r"before RLIKE '[0-9)] \\z'",
    "number_after": "after RLIKE '^ [0-9]'",
}


def generate_candidates(docs: DataFrame, key: Column) -> DataFrame:
    """Return all candidate spans in `docs`, deduplicated per `key`, which must be named `doc_key`.

    Each row has `kind`, `start` and `end` in code points, `value`, its `digits`, the context
    `before` and `after` it, and `is_base`. Candidates from different generators may overlap.
    """
    text = text_or_empty()
    matches_by_trigger = [
        when(text.rlike(trigger), concat(*_extract_matches(text, trigger)))
        for trigger in dict.fromkeys(generator.trigger for generator in GENERATORS)
    ]
    nested_matches = docs.select(key, array(*matches_by_trigger).alias("matches"))
    exploded = nested_matches.withColumn("matches", explode_outer("matches"))
    matches = (
        exploded.select("doc_key", inline("matches")).distinct().repartition("doc_key")
    )

    match_window = Window.partitionBy("doc_key", "generator").orderBy("number")
    end = F.sum(col("skipped") + length("value")).over(match_window)
    validation_cases = " ".join(
        f"WHEN {i} THEN {g.valid}" for i, g in enumerate(GENERATORS) if g.valid
    )
    return (
        matches.withColumns(
            {
                "kind": lit([generator.kind for generator in GENERATORS])[
                    col("generator")
                ],
                "start": end - length("value"),
                "end": end,
                "digits": regexp_replace("value", "[^0-9]", ""),
            }
        )
        .withColumn("is_base", expr(f"CASE generator {validation_cases} END"))
        .filter(~col("is_base").eqNullSafe(False))
        .fillna(False, "is_base")
        .drop("number", "skipped")
    )


def with_features(spans: DataFrame) -> DataFrame:
    """Add a numeric column for each of `FEATURES` to the output of `generate_candidates`."""
    return spans.selectExpr(
        "*", *(f"double({sql}) AS {name}" for name, sql in FEATURES.items())
    )


def _extract_matches(text: Column, trigger: str) -> list[Column]:
    """Return an array of matches for each generator that uses `trigger`.

    `skipped` is the number of characters since that generator's previous match.
    """

    def build_match_structs(generator_index: int, pattern: str, gaps: Column) -> Column:
        values = when(size(gaps) > 1, regexp_extract_all(text, lit(pattern), 0))
        return transform(
            values.otherwise(array()),
            lambda value, i: struct(
                lit(generator_index).alias("generator"),
                i.alias("number"),
                length(gaps[i]).alias("skipped"),
                value.alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def find_matches(generator_index: int, pattern: str) -> Column:
        return let(
            split(text, pattern),
            lambda gaps: build_match_structs(generator_index, pattern, gaps),
        )

    return [
        find_matches(i, g.pattern)
        for i, g in enumerate(GENERATORS)
        if g.trigger == trigger
    ]
