"""PII patterns: strict rules, high-recall candidate generators and candidate features.

All patterns use bounded or possessive quantifiers to avoid catastrophic backtracking and stack
overflows.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm import spans

PII_KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

# A pattern only runs on texts that match its much cheaper prefilter regex (``Pattern.sign``).
_DIGIT, _AT_SIGN = "[0-9]", "@"
_OBFUSCATED_EMAIL_HINT = r"[\[(](?:at|AT)[\])]| (?:dot|DOT) "

_CONTEXT_BEFORE, _CONTEXT_AFTER = 32, 12


class Pattern(NamedTuple):
    """A regex for one PII kind. Rules can validate matches with ``accepts``; generators keep all."""

    kind: str
    sign: str
    regex: str
    accepts: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]+"), 0)


def _has_valid_octets(value: Column) -> Column:
    return F.forall(_extract_numbers(value), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    """Check whether a value has 13 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit(_DIGIT), 0)), luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), passes_luhn
    ).otherwise(False)


# Rule matches are always treated as PII, regardless of the model's prediction.
RULES = (
    Pattern(
        "email",
        _AT_SIGN,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Pattern(
        "ip", _DIGIT, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets
    ),
    Pattern("card", _DIGIT, r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Pattern(
        "phone",
        _DIGIT,
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)

_LOCAL = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+"
_LABEL = r"[\p{L}0-9-]{1,63}+"
_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| (?:at|AT) )"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) |\.)"

# Generators are tuned for recall. Their matches overlap, and many are dates, prices or versions.
GENERATORS = (
    Pattern("email", _AT_SIGN, rf"{_LOCAL} ?@ ?{_LABEL}(?:{_DOT}{_LABEL}){{0,6}}"),
    Pattern(
        "email",
        _OBFUSCATED_EMAIL_HINT,
        rf"{_LOCAL}{_AT}{_LABEL}(?:{_DOT}{_LABEL}){{1,6}}",
    ),
    Pattern("ip", _DIGIT, r"\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}"),
    Pattern(
        "ip", ":", r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}"
    ),
    Pattern(
        "card", _DIGIT, r"\d{4}(?:(?:[ .-]\d{4}){3}|[ .-]\d{6}[ .-]\d{5}|\d{9,15})"
    ),
    Pattern(
        "phone", _DIGIT, r"(?=[+(\d])(?:\+?1[ .-])?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}"
    ),
    Pattern("phone", _DIGIT, r"[+(\d]\d{1,5}+(?:(?:\) ?| \(|[ ./-])\d{1,8}+){1,5}"),
    Pattern(
        "iban", _DIGIT, r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?"
    ),
    Pattern("ssn", _DIGIT, r"\d{3}[ -]?\d{2}[ -]?\d{4}"),
)

# English, German, French and Spanish keywords that indicate each PII kind or a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "mail e-mail email contact write courriel correo".split(),
    "ip": "ip host client address login adresse dirección".split(),
    "card": "card visa mastercard amex credit karte kreditkarte carte tarjeta".split(),
    "phone": "phone tel call mobile cell fax telefon handy téléphone teléfono móvil".split(),
    "iban": "iban account bank konto compte cuenta".split(),
    "ssn": "ssn social security taxpayer".split(),
}
NON_PII_KEYWORDS = (
    "order invoice tracking isbn ean sku serial part version build release commit ref ticket "
    "timestamp total price bestellung rechnung commande facture pedido factura"
).split()

# Regexes for boolean features of a candidate and its left and right context.
_VALUE_PATTERNS = (
    r"^\+",
    r"^\(?0",
    r"^[2-6]",
    r"^(?:(?:19|20)\d\d[ ./-]\d\d?[ ./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)(?!\d)",
    r"^(?:(?:1[5-9]|20)\d\d[ ./-]?)+$",
    r"(?:\.|dot\W{0,2}|DOT\W{0,2})\p{L}{2,6}$",
    r"::",
)
_LEFT_CONTEXT_PATTERNS = (r"[\p{L}\d_]\z", r"\d[.,:/-]\z", r"\d \z", r"[$€£#=/] ?\z")
_RIGHT_CONTEXT_PATTERNS = (
    r"^[\p{L}\d_]",
    r"^[.,:/-]\d",
    r"^ \d",
    r"(?i)^ ?(?:€|(?:eur|usd|k[mg]|ms)\b)",
)
_COUNT_FEATURE_PATTERNS = (
    "[0-9]",
    r"\p{L}",
    "[0-9]+",
    r"\.",
    "-",
    " ",
    "/",
    ":",
    r"[()\[\]]",
)


def find_matches(text: Column, patterns: tuple[Pattern, ...]) -> Column:
    """Return all accepted matches as spans with ``value``, ``kind`` and ``pattern`` fields."""

    def match_pattern(index: int, pattern: Pattern) -> Column:
        matches = spans.matches(text, pattern.regex)
        if pattern.accepts:
            matches = F.filter(matches, lambda match: pattern.accepts(match.value))
        labels = {"kind": F.lit(pattern.kind), "pattern": F.lit(index)}
        return F.transform(
            matches, lambda m: spans.span(m.start, m.end, value=m.value, **labels)
        )

    def match_with_prefilter(prefilter: str) -> Column:
        matches = [
            match_pattern(i, pattern)
            for i, pattern in enumerate(patterns)
            if pattern.sign == prefilter
        ]
        return F.when(text.rlike(prefilter), F.concat(*matches)).otherwise(F.array())

    return F.concat(
        *map(match_with_prefilter, dict.fromkeys(pattern.sign for pattern in patterns))
    )


def extract_candidates(
    text: Column, build_candidate: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``build_candidate`` to each generator match and its feature array."""

    def build_candidates(matches: Column) -> Column:
        return spans.let(
            F.when(F.size(matches) > 0, spans.to_fixed_width(text)),
            lambda encoded: F.transform(
                matches, lambda m: build_candidate(m, _extract_features(m, encoded))
            ),
        )

    return spans.let(find_matches(text, GENERATORS), build_candidates)


def _extract_features(match: Column, encoded: Column) -> Column:
    value = match.value
    context = F.array(
        spans.slice_fixed_width(
            encoded, F.greatest(match.start - _CONTEXT_BEFORE, F.lit(0)), match.start
        ),
        spans.slice_fixed_width(encoded, match.end, match.end + _CONTEXT_AFTER),
    )

    def build_features(before: Column, after: Column) -> Column:
        keyword_flags = [
            F.when(match.kind == kind, _contains_any_word(before, words))
            for kind, words in CONTEXT_KEYWORDS.items()
        ]
        lengths = F.transform(_extract_numbers(value), lambda number: F.length(number))
        features = [
            *(match.pattern == index for index in range(len(GENERATORS))),
            F.length(value),
            F.coalesce(F.array_max(lengths), F.lit(0)),
            F.coalesce(F.array_min(lengths), F.lit(0)),
            _is_card(value),
            _has_valid_octets(value),
            *(F.regexp_count(value, F.lit(regex)) for regex in _COUNT_FEATURE_PATTERNS),
            *map(value.rlike, _VALUE_PATTERNS),
            *map(before.rlike, _LEFT_CONTEXT_PATTERNS),
            *map(after.rlike, _RIGHT_CONTEXT_PATTERNS),
            F.coalesce(*keyword_flags),
            _contains_any_word(before, NON_PII_KEYWORDS),
        ]
        return F.array(*(feature.cast("double") for feature in features))

    return spans.let(context, lambda ctx: build_features(ctx[0], ctx[1]))


def _contains_any_word(text: Column, words: list[str]) -> Column:
    return text.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b")
