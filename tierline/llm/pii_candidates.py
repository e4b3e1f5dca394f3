"""Generate candidate PII spans and extract their format and context features.

Every regex runs in time linear in the text length: a match can start only at the beginning of a run of matching
characters, and unbounded group repetitions never backtrack.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.names import text_literal
from tierline.llm.arrays import running

KINDS = ("email", "ip", "card", "phone")

_CHARACTERS_BEFORE = 40
_CHARACTERS_AFTER = 16
_DIGITS = "regexp_count(span.match, '[0-9]')"


def luhn_sum(text_sql: str) -> str:
    """Build SQL for the Luhn checksum of the digits in `text_sql`. A valid card number's sum is a multiple of 10."""
    return f"""
        aggregate(
            transform(reverse(regexp_extract_all({text_sql}, '[0-9]', 0)),
                      (digit, n) -> int(if(n % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))),
            0, (total, term) -> total + term)"""


_IS_CARD_NUMBER = (
    f"if({_DIGITS} BETWEEN 12 AND 19, {luhn_sum('span.match')} % 10 = 0, false)"
)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates the leftmost non-overlapping matches of `pattern` in texts that pass the cheap prefilter `needs`.

    A match that satisfies the `certain` predicate is treated as PII regardless of the model score.
    """

    kind: str
    pattern: str
    needs: str = "has_digit"
    certain: str = "false"


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(text, '@')",
        certain="true",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        certain="forall(split(span.match, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", certain=_IS_CARD_NUMBER),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", certain=f"{_DIGITS} BETWEEN 9 AND 15"
    ),
    # Email addresses in any Unicode script, or obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++(?i: ?@ ?| ?[\[(]at[\])] ?| at )"
        r"[\p{L}\p{N}-]++(?:(?i:\.| ?[\[(]dot[\])] ?| dot )[\p{L}\p{N}-]++)++",
        needs=r"text RLIKE r'\.[\p{L}\p{N}-]|(?i:dot[\]) ])'",
    ),
    # Defanged IPv4 addresses (bracketed dots) and IPv6 addresses.
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}+){3}(?![0-9])",
        needs="contains(text, '[.]')",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])\p{XDigit}{0,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        needs="contains(text, ':')",
    ),
    # Card numbers with other separators, or with unrelated digits nearby.
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ ./-][0-9]{4}){3}|[0-9]{4} [0-9]{6} [0-9]{5})(?![0-9])",
    ),
    # Phone numbers in national formats.
    CandidateGenerator(
        "phone", r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"
    ),
)

# Skip feature extraction for matches shorter than the shortest possible email address.
_MIN_LENGTH = len("a@b.c")

# Keywords that signal each PII kind, or a non-personal number, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "email": "e?-?mail|contact|write|reach|courriel|correo|kontakt",
    "ip": "ip|ipv6|host|server|client|address|login|adresse|dirección",
    "card": "card|visa|mastercard|amex|payment|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|fax|dial|telefon|téléphone|teléfono|móvil",
    "other": "order|invoice|isbn|issn|version|build|serial|ref|tracking|sku|id|total|price|code|no|nr|pages|visit|see",
}
_UNITS = "%|[$€£]|(usd|eur|km|kg|bytes|ms|units|people|views)\\b"


def _matches(field: str, pattern: str) -> str:
    return f"int(span.{field} RLIKE {text_literal(pattern)})"


# Features are encoded as small non-negative integers for the trees to split on.
FEATURES = {
    "generator": "span.generator",
    "length": "least(length(span.match), 48)",
    "digits": f"least({_DIGITS}, 32)",
    "groups": r"least(regexp_count(span.match, r'[\p{L}\p{N}]+'), 12)",
    "first_group": "least(length(regexp_extract(span.match, '[0-9]+', 0)), 20)",
    "last_group": "least(length(regexp_extract(reverse(span.match), '[0-9]+', 0)), 20)",
    "dots": "least(regexp_count(span.match, '[.]'), 8)",
    "spaces": "least(regexp_count(span.match, ' '), 8)",
    "is_card_number": f"int({_IS_CARD_NUMBER})",
    "has_dialling_prefix": _matches("match", r"^[+0]|\("),
    "has_at_sign": _matches("match", r"(?i)@|[\[(]at"),
    "has_spelled_dot": _matches("match", r"(?i)\bdot\b"),
    "has_double_colon": _matches("match", "::"),
    "is_like_date": _matches(
        "match", r"^((19|20)\d\d[-./ ]\d|\d\d?[-./]\d\d?[-./](19|20)\d\d)"
    ),
    "joins_before": _matches("before", r"[\p{L}\p{N}][-./]?\z"),
    "joins_after": _matches("after", r"^[-./]?[\p{L}\p{N}]"),
    "unit_after": _matches("after", f"(?i)^ ?({_UNITS})"),
} | {
    f"{name}_cue": _matches("before", rf"(?iU)\b({keywords})\b")
    for name, keywords in _CONTEXT_KEYWORDS.items()
}


def with_candidates(df: DataFrame) -> DataFrame:
    """Replace the `text` column, which must not be null, with a `candidates` array.

    Each candidate has a `kind` (an index into `KINDS`), `start` and `end` code point offsets, `is_certain`, and the
    `FEATURES`. Candidates from different generators may overlap.
    """
    match_cols, generator_exprs = {}, []
    for i, generator in enumerate(CANDIDATE_GENERATORS):
        pattern = text_literal(generator.pattern)
        match_cols[f"matches_{i}"] = F.expr(
            f"if({generator.needs}, regexp_extract_all(text, {pattern}, 0), array())"
        )
        struct_sql = f"struct({i} AS generator, matches_{i} AS matches, split(text, {pattern}) AS gaps)"
        generator_exprs.append(f"if(size(matches_{i}) > 0, {struct_sql}, NULL)")
    # Derive offsets and context from the gaps between matches to avoid rescanning the text for each match.
    end_offsets_sql = running(
        "transform(found.matches, (match, n) -> length(found.gaps[n]) + length(match))"
    )
    spans_sql = f"""
        flatten(transform(array_compact(array({", ".join(generator_exprs)})), found -> transform({end_offsets_sql}, (stop, n) -> struct(
            found.generator AS generator,
            stop AS end,
            found.matches[n] AS match,
            right(found.gaps[n], {_CHARACTERS_BEFORE}) AS before,
            left(found.gaps[n + 1], {_CHARACTERS_AFTER}) AS after))))"""
    kind_indices_sql = ", ".join(
        str(KINDS.index(generator.kind)) for generator in CANDIDATE_GENERATORS
    )
    certain_cases_sql = " ".join(
        f"WHEN {i} THEN {generator.certain}"
        for i, generator in enumerate(CANDIDATE_GENERATORS)
    )
    candidates_sql = f"""
        transform(filter({spans_sql}, span -> length(span.match) >= {_MIN_LENGTH}), span -> struct(
            array({kind_indices_sql})[span.generator] AS kind,
            span.end - length(span.match) AS start,
            span.end AS end,
            CASE span.generator {certain_cases_sql} END AS is_certain,
            {", ".join(f"{sql} AS {name}" for name, sql in FEATURES.items())}))"""
    matches_df = df.withColumn("has_digit", F.col("text").rlike("[0-9]")).withColumns(
        match_cols
    )
    return matches_df.withColumn("candidates", F.expr(candidates_sql)).drop(
        "text", "has_digit", *match_cols
    )
