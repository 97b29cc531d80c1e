"""PII candidate detectors and the labelers that vote on each span: 1 for, -1 against, 0 to abstain.

Regex quantifiers are possessive and anchored at the start of a run, so that matching takes linear time and
constant stack space on any text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 40

# Gazetteers: common English, French, German and Spanish given names; words that rule out a capitalised word pair
# as a person's name; street suffixes; and top-level domains.
_GIVEN_NAMES = (
    "Alice Ana Andreas Anna Anne Antonio Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma "
    "Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer John José Joseph Juan Julia Jürgen Klaus Laura "
    "Linda Lucía Luis Manuel Maria Marie Mary Michael Michel Monika Nathalie Nicolas Olivia Patricia Paul Peter "
    "Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
)
_NON_NAME_WORDS = "Avenue City Company General Inc License Ltd National New Public Road States Street The This University"
_STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
_TOP_LEVEL_DOMAINS = "biz ca ch co com de edu es eu fr gov info io it net nl org uk us"

# Preceding words that indicate a span is a serial number, a version or an example.
_NON_PII_CUES = "build|chapter|dummy|invoice|isbn|order|part|placeholder|release|section|sha\\d*|sku|ticket|version"
_SECRET_CUES = (
    "password|passwd|passphrase|pwd|secret|token|api[ _-]?key|access[ _-]?key"
)


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""
    doubled_digit_sums = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    terms = F.transform(
        reversed_digits,
        lambda d, i: F.when(i % 2 == 1, doubled_digit_sums[d]).otherwise(d),
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), passes_luhn
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class Detector:
    """Rules for finding and labelling candidate spans of one kind of PII.

    ``pattern`` extracts candidates from texts that match the cheaper ``hint`` prefilter. The format labeler votes for
    spans matching ``typical`` and against those matching ``atypical``; the gazetteer labeler does the same with
    ``listed`` and ``excluded``; the context labeler votes for spans closely preceded by one of the ``cues``. If a
    ``proof`` validator is set, it alone decides the result, and votes only help to estimate labeler reliability.
    """

    kind: str
    hint: str
    pattern: str
    cues: str
    typical: str | None = None
    atypical: str | None = None
    listed: str | None = None
    excluded: str | None = None
    proof: Callable[[Column], Column] | None = None

    def votes(self, value: Column, context: Column) -> list[Column]:
        """Return the format, gazetteer and context labelers' votes on a span, given the text just before it."""
        cue_template = (
            r"(?iu)(?<!\p{{L}})(?:{})(?!\p{{L}})\P{{L}}*(?:\p{{L}}+\P{{L}}+){{0,2}}$"
        )
        return [
            _vote(value, self.typical, self.atypical),
            _vote(value, self.listed, self.excluded),
            _vote(
                context,
                cue_template.format(self.cues),
                cue_template.format(_NON_PII_CUES),
            ),
        ]


def _vote(
    text: Column, positive_pattern: str | None, negative_pattern: str | None
) -> Column:
    def matches(pattern: str | None) -> Column:
        return text.rlike(pattern) if pattern else F.lit(False)

    return (
        F.when(matches(negative_pattern), -1)
        .when(matches(positive_pattern), 1)
        .otherwise(0)
    )


LABELERS = ("format", "gazetteer", "context")
_EMAIL_CUES = "e-?mail|mail|contact|write|reach|courriel|correo"
_PHONE_CUES = "phone|tel|telephone|mobile|cell|fax|call|telefon|téléphone|teléfono"

DETECTORS = (
    Detector(
        kind="email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_EMAIL_CUES,
        typical=r"\.[A-Za-z]{2,}$",
        atypical=r"\.(?:[0-9]+|gif|jpg|png)$",
        listed=rf"(?i)\.{_regex_alternation(_TOP_LEVEL_DOMAINS)}$",
        proof=lambda value: F.lit(True),
    ),
    Detector(
        kind="ip",
        hint="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        cues="ip|address|client|host|login|server",
        typical=r"^(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?:\.|$)){4}$",
        atypical="[0-9]{4}|[3-9][0-9]{2}",
        excluded=r"^(?:0|127|255)\.",
        proof=_is_ip_address,
    ),
    Detector(
        kind="card",
        hint="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        cues="card|visa|mastercard|amex|karte|carte|tarjeta",
        typical=r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}$",
        atypical="^.{1,13}$|^.{38}",
        listed="^(?:4[0-9]|5[1-5]|3[47]|6[05]).{12,21}$",
        proof=_is_card_number,
    ),
    Detector(
        kind="phone",
        hint="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        typical=r"^\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{1,4}\)?){3,5}$",
        atypical="^.{1,10}$",
        listed=r"^\+(?:1|3[1-49]|4[13-9]|5[25]|61|8[126]|91)",
        proof=_is_phone_number,
    ),
    Detector(
        kind="email",
        hint=r"[\[(]",
        pattern=(
            r"(?i)(?<![a-z0-9._-])[a-z0-9._-]++ ?[\[(]at[\])] ?"
            r"[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
        ),
        cues=_EMAIL_CUES,
        typical=r"(?i)[\[(]dot[\])]",
        listed=rf"(?i)\b{_regex_alternation(_TOP_LEVEL_DOMAINS)}$",
    ),
    Detector(
        kind="phone",
        hint="[0-9]",
        pattern=r"[0-9(](?<![\p{L}0-9+.-].)(?<![0-9)] .)[0-9]{1,4}\)?(?:[ ./-]?[0-9]){7,9}(?![ .-]?[0-9]|\p{L})",
        cues=_PHONE_CUES,
        typical=r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}$|^0[1-9](?:[ .][0-9]{2}){4}$",
        atypical=r"^(?:19|20)[0-9]{2}-[01][0-9]-|^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    ),
    Detector(
        kind="national_id",
        hint="[0-9]",
        pattern=r"[0-9](?<![\p{L}0-9-].)[0-9]{2}[ -][0-9]{2}[ -][0-9]{4}(?![\p{L}0-9]|-[0-9])",
        cues="ssn|social security|tax id",
        typical="-.*-",
        excluded="^(?:000|666|9)|^.{4}00|0000$",
    ),
    Detector(
        kind="account",
        hint="[0-9]",
        pattern=r"[A-Z](?<![\p{L}0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?![\p{L}0-9])",
        cues="iban|account|bank|konto|compte|cuenta",
        typical=r"^.{4} ?[A-Z0-9]{4}[0-9 ]{8}",
        listed="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    ),
    Detector(
        kind="secret",
        hint="[0-9=:]",
        pattern=(
            # A long run of letters and digits, or any value assigned to a key such as "password" or "token".
            r"(?<![A-Za-z0-9_-])(?:(?=[A-Za-z0-9_-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]++"
            rf"|(?<=[=:\"']|[=:] )(?<=(?i:{_SECRET_CUES})[\"']? ?[=:] ?[\"']?)[^\s\"']{{6,}}+)"
        ),
        cues=f"{_SECRET_CUES}|bearer|key",
        typical="^[A-Z]{4}[A-Z0-9]{16}$|^[a-z]{2,4}[_-][A-Za-z0-9_-]{24,}$",
        atypical=r"^\p{L}\p{Ll}*+[.,]?$|^[*x]++$",
        listed="^(?:AKIA|ASIA|AIza|gh[oprsu]_|glpat-|sk[_-]|xox[abp]-)",
    ),
    Detector(
        kind="address",
        hint="[0-9]",
        pattern=r"[0-9](?<![\p{L}0-9.-].)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}+",
        cues="address|lives|resides|ship to|adresse|dirección",
        listed=rf" {_regex_alternation(_STREET_WORDS)}$",
    ),
    Detector(
        kind="name",
        hint=r"\p{Lu}",
        pattern=(
            r"(?=\p{Lu})(?<!\p{L})(?!(?:Dear|Mr|Mrs|Ms|Dr|Herr|Frau|Madame|Monsieur|Señora?) )"
            r"\p{Lu}\p{Ll}++ (?:\p{Lu}\. )?\p{Lu}\p{Ll}++(?!\p{L})"
        ),
        cues=r"(?:mr|mrs|ms|dr|prof|dear|name is|name:|herr|frau|madame|monsieur|señora?)(?=\P{L}*$)",
        atypical=r"^(\S++) \1$",
        listed=rf"^{_regex_alternation(_GIVEN_NAMES)} ",
        excluded=rf"\b{_regex_alternation(_NON_NAME_WORDS)}\b",
    ),
)
KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
