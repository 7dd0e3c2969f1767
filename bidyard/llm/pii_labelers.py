"""Regex patterns for candidate PII spans, and the labeling functions that vote on them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidyard.llm.label_model import vote

# Gazetteers: common English, German, French and Spanish names, and words that indicate non-person entities.
GIVEN_NAMES = """
    James John Robert Michael William David Richard Joseph Thomas Charles Daniel Paul Peter George Mary Patricia
    Jennifer Linda Elizabeth Barbara Susan Sarah Jane Emma Alice Anna Laura Julia Hans Klaus Jürgen Stefan Andreas
    Ursula Monika Sabine Jean Pierre Michel Jacques Marie Sophie Camille José Juan Carlos Luis Antonio Maria María
    Carmen Ana
""".split()
FAMILY_NAMES = """
    Smith Johnson Williams Brown Jones Miller Davis Wilson Anderson Taylor Moore Jackson Martin Lee Thompson Clark
    Müller Schmidt Schneider Fischer Weber Meyer Wagner Becker Bernard Dubois Durand Dupont Leroy Moreau Garcia García
    Rodriguez Rodríguez Martinez Martínez Hernández López González Pérez Sánchez
""".split()
NON_NAME_WORDS = """
    The Inc Ltd Company University College Institute Foundation License Public General National United States City
    County River Street Avenue Road North South East West New Saint San
""".split()
STREET_TYPES = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Court Place Square Way Terrace".split()
MAIL_PROVIDERS = "gmail googlemail yahoo outlook hotmail icloud aol proton protonmail gmx orange".split()
ROLE_MAILBOXES = "info support sales admin contact help office noreply no-reply postmaster webmaster".split()

# Context keywords preceding a span: positive cues per PII kind, and negative cues shared by all kinds.
CUES = {
    "email": "e-?mail|mail|contact|write|reach",
    "ip": "ip|address|client|host|login|from",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|telefon|call|mobile|cell|fax|reach",
    "local_phone": "phone|tel|telephone|telefon|call|mobile|cell|fax|reach",
    "national_id": "ssn|social security|taxpayer",
    "address": "lives?|living|address|resides?|ship|deliver",
    "name": "mrs?|ms|dr|prof|herr|frau|mme|sra?|name|named|dear|signed|patient|regards",
}
NEGATIVE_CUES = (
    "version|release|build|isbn|order|invoice|serial|sku|part|tracking|section|chapter"
)

CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+"
TITLE = r"(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?|Dear|Patient)\b"


class PiiKind(NamedTuple):
    """Detection rules for one PII kind. Matches of `pattern` that pass the `plausible` length check are candidates.

    `needs` is a cheaper prefilter regex that must match any text that `pattern` matches. If `certain`
    is set, candidates that pass `valid` are reported regardless of the labeler votes.
    """

    pattern: str
    needs: str
    plausible: Callable[[Column], Column] = lambda value: F.lit(True)
    valid: Callable[[Column], Column] | None = None
    certain: bool = False


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(min_digits, max_digits)


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _passes_luhn(value: Column) -> Column:
    def weight_digit(character: Column, index: Column) -> Column:
        weighted = (F.ascii(character) - ord("0")) * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


# Possessive quantifiers and lookbehinds do not change the matches. They keep Java regex matching
# linear-time and avoid stack overflows.
PII_KINDS = {
    "email": PiiKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        valid=lambda value: F.lit(True),
        certain=True,
    ),
    "ip": PiiKind(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="[0-9]",
        valid=_matches(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
        certain=True,
    ),
    "card": PiiKind(
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        _has_digits(12, 19),
        _passes_luhn,
        certain=True,
    ),
    "phone": PiiKind(
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        _has_digits(9, 15),
        lambda value: F.lit(True),
        certain=True,
    ),
    "local_phone": PiiKind(
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        needs="[0-9]",
        valid=_matches(r"^\(?[2-9]"),
    ),
    "national_id": PiiKind(
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs="[0-9]",
        valid=_matches("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    "address": PiiKind(
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {CAPITALISED}){{2,4}}", needs="[0-9]"
    ),
    "name": PiiKind(
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{TITLE}){CAPITALISED}(?: {CAPITALISED}){{1,2}}",
        r"\p{Ll} \p{Lu}",
    ),
}

COMMON_FORMATS = {
    "email": r"\.[A-Za-z]{2,}$",
    "ip": r"^[1-9][0-9]{1,2}(\.(0|[1-9][0-9]{0,2})){3}$",
    "card": r"^[0-9]{4}([ -]?)([0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
    "phone": r"^\+[1-9][0-9]{0,2}[ .-]",
    "local_phone": r"^\(|^[0-9]{3}-[0-9]{3}-",
}


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def labeler_votes(kind: str, span: Column) -> dict[str, Column]:
    """Return each labeler's vote on a `find_all` match of the given PII kind."""
    value = span["value"]
    left_context = span["before"]

    def matches_pattern(patterns: Mapping[str, str]) -> Column:
        """Match the value against this kind's pattern. Return null if there is none, so the labeler abstains."""
        return (
            value.rlike(patterns[kind])
            if kind in patterns
            else F.lit(None).cast("boolean")
        )

    is_valid = (
        PII_KINDS[kind].valid(value) if PII_KINDS[kind].valid else matches_pattern({})
    )
    has_known_prefix = matches_pattern(
        {
            "name": f"^{_regex_alternation(GIVEN_NAMES)} ",
            "card": "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
        }
    )
    suffix_patterns = {
        "name": f" {_regex_alternation(FAMILY_NAMES)}$",
        "email": rf"(?i)@{_regex_alternation(MAIL_PROVIDERS)}\.",
    }
    has_street_type = matches_pattern(
        {"address": rf" {_regex_alternation(STREET_TYPES)}\b"}
    )
    non_pii_patterns = {
        "email": f"(?i)^{_regex_alternation(ROLE_MAILBOXES)}@",
        "ip": r"^(?:0|10|127|255|192\.168)\.",
        "local_phone": r"^\(?8(?:00|88|77|66)",
        "name": rf"\b{_regex_alternation(NON_NAME_WORDS)}\b",
    }
    return {
        "regex_valid": vote(yes=is_valid, no=~is_valid),
        "regex_layout": vote(yes=matches_pattern(COMMON_FORMATS)),
        "regex_repetition": vote(
            no=value.rlike(r"^(\p{L}+) \1\b")
            | _digits(value).rlike(r"^([0-9])\1{8,}+$")
        ),
        "gazetteer_start": vote(yes=has_known_prefix, no=~has_known_prefix),
        "gazetteer_end": vote(yes=matches_pattern(suffix_patterns)),
        "gazetteer_street": vote(yes=has_street_type, no=~has_street_type),
        "gazetteer_impersonal": vote(no=matches_pattern(non_pii_patterns)),
        "context_cue": vote(
            yes=left_context.rlike(rf"(?i)\b(?:{CUES[kind]})\b(?:\W+\w+){{0,2}}\W*$")
        ),
        "context_counter_cue": vote(
            no=left_context.rlike(rf"(?i)\b(?:{NEGATIVE_CUES})\b(?: no| number)?\W*$")
        ),
        "context_embedded": vote(
            no=left_context.rlike(r"[\p{L}\p{N}]\z")
            | span["after"].rlike(r"[\p{L}\p{N}]")
        ),
    }


def shape_features(span: Column) -> dict[str, Column]:
    """Return span features that no labeler uses. The classifier learns their weights from the weak labels."""
    value = span["value"]
    left_context = span["before"]
    return {
        "long": F.length(value) > 15,
        "begins_sentence": left_context.rlike(r"(?:^|\n|[.!?] )\z"),
        "follows_colon": left_context.rlike(r": *\z"),
        "ends_clause": span["after"].isin("", "\n", ".", ",", ";"),
    }
