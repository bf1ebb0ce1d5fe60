"""Recognizers for candidate PII spans, and the labelers that vote on them.

A vote is 1 for PII, -1 for non-PII, and 0 to abstain. The patterns use lookbehinds and possessive
quantifiers so that they run in linear time without growing the stack on any input.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "birthdate", "address", "name")
BASE_PII_KINDS = PII_KINDS[:4]

# Gazetteers, in lower case.
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo".split()
)
ROLE_MAILBOXES = (
    "admin contact info no-reply noreply postmaster sales support webmaster".split()
)
FIRST_NAMES = """
    ahmed alice ana anna barbara bob carlos carmen charles daniel david elizabeth emily emma fatima
    hans james jane jean jennifer john jose joseph juan julia karen laura linda lisa luis maria
    marie mary michael mohammed olivia patricia paul peter pierre priya richard robert sarah sophie
    susan thomas wei william
""".split()
STREET_SUFFIXES = (
    "ave avenue blvd boulevard court drive lane place rd road st street way".split()
)

# Prefixes of private or reserved IP ranges, card issuers, and toll-free phone numbers.
_RESERVED_IP = r"^(?:0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168|255)\."
_CARD_ISSUER = "^(?:2[2-7]|3[457]|4|5[1-5]|6011|65)"
_TOLL_FREE = "^1?8(?:00|33|44|55|66|77|88)[0-9]{7}$"

# Context words before or after a span that trigger a negative or positive vote for any PII kind.
_NEGATIVE_LEFT_CONTEXT = (
    "build|invoice|isbn|order|part|release|released|serial|sku|tracking|version"
)
_NEGATIVE_RIGHT_CONTEXT = (
    "airport|corp|foundation|gmbh|inc|licen[cs]e|llc|ltd|university"
)
_POSITIVE_RIGHT_CONTEXT = "aged|asked|lives|replied|said|says|told|wrote"
_FILLERS = "address|at|is|me|no|number|on"
CONTEXT_CHARS = 40

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DATE = "[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4}"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_NAME_PREFIXES = "Ask|Call|Contact|Dear|Dr|Hello|Hi|Mr|Mrs|Ms|Patient|Prof|The"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"


@dataclass(frozen=True)
class Recognizer:
    """A candidate pattern and its labeling rules for one ``kind`` of PII.

    A well-formed match from a ``base`` recognizer is always PII, regardless of the other votes.
    ``needs`` is a cheaper prefilter regex: every match of ``pattern`` contains a match of it.
    """

    kind: str
    pattern: str
    needs: str
    cues: str
    form: Callable[[Column], Column] = lambda value: lit(0)
    gazetteer: Callable[[Column], Column] = lambda value: lit(0)
    base: bool = False

    def votes(
        self, value: Column, left_context: Column, right_context: Column
    ) -> list[Column]:
        """Return the votes of the regex, gazetteer, left-context and right-context labelers."""

        def preceded_by(words: str) -> Column:
            return left_context.rlike(rf"(?i)\b(?:{words})\b\W*(?:(?:{_FILLERS})\W+)*$")

        def followed_by(words: str) -> Column:
            return right_context.rlike(rf"(?i)^\W*(?:{words})\b")

        return [
            self.form(value),
            self.gazetteer(lower(value)),
            _vote(preceded_by(self.cues), preceded_by(_NEGATIVE_LEFT_CONTEXT)),
            _vote(
                followed_by(_POSITIVE_RIGHT_CONTEXT),
                followed_by(_NEGATIVE_RIGHT_CONTEXT),
            ),
        ]


def _vote(positive: Column, negative: Column | None = None) -> Column:
    """Return -1 if ``negative`` (default: ``~positive``), else 1 if ``positive``, else 0."""
    return (
        when(~positive if negative is None else negative, -1)
        .when(positive, 1)
        .otherwise(0)
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _extracted_part_in(value: Column, pattern: str, entries: Sequence[str]) -> Column:
    return regexp_extract(value, pattern, 1).isin(list(entries))


def _card_format_vote(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return _vote(length(_extract_digits(value)).between(13, 19) & passes_luhn)


def _mail_gazetteer(value: Column) -> Column:
    is_known_provider = _extracted_part_in(
        value, r"(?:@|at[\])] ?)([a-z]+)", MAIL_PROVIDERS
    )
    return _vote(
        is_known_provider,
        _extracted_part_in(value, "^([a-z0-9._%+-]+)", ROLE_MAILBOXES),
    )


def _phone_gazetteer(value: Column) -> Column:
    return _vote(lit(False), _extract_digits(value).rlike(_TOLL_FREE))


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues="contact|e-?mail|reach|write",
        form=lambda value: lit(1),
        gazetteer=_mail_gazetteer,
        base=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs="[0-9]",
        cues="client|from|host|ip|login",
        form=lambda value: _vote(value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$")),
        gazetteer=lambda value: _vote(~value.rlike(_RESERVED_IP)),
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        needs="[0-9]",
        cues="amex|card|mastercard|visa",
        form=_card_format_vote,
        gazetteer=lambda value: _vote(
            _extract_digits(value).rlike(f"{_CARD_ISSUER}[0-9]{{11,18}}$")
        ),
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="[+]",
        cues="call|fax|mobile|phone|tel",
        form=lambda value: _vote(length(_extract_digits(value)).between(9, 15)),
        gazetteer=_phone_gazetteer,
        base=True,
    ),
    Recognizer(
        "email",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        needs=r"[\[(]at",
        cues="contact|e-?mail|reach|write",
        form=lambda value: lit(1),
        gazetteer=_mail_gazetteer,
    ),
    Recognizer(
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        needs="[0-9]",
        cues="call|fax|mobile|phone|tel",
        form=lambda value: _vote(_extract_digits(value).rlike("^[2-9][0-9]{2}[2-9]")),
        gazetteer=_phone_gazetteer,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs="[0-9]",
        cues="social security|ssn|taxpayer",
        form=lambda value: _vote(~value.rlike("^(?:000|666|9)|-00-|0000$")),
    ),
    Recognizer(
        "birthdate",
        rf"(?<![0-9])(?:{_DATE})(?![0-9])",
        needs="[0-9]",
        cues="birth|birthday|born|dob",
    ),
    Recognizer(
        "address",
        rf"(?<![\w.,-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}+",
        needs="[0-9]",
        cues="address|deliver to|lives|living|resides|ship to",
        gazetteer=lambda value: _vote(
            _extracted_part_in(value, " ([a-z]+)$", STREET_SUFFIXES)
        ),
    ),
    Recognizer(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_NAME_PREFIXES}) ){_CAPITALISED} {_CAPITALISED}",
        needs=r" \p{Lu}(?<=\p{Ll} .)",
        cues="dear|dr|mr|mrs|ms|name|patient|prof|signed",
        gazetteer=lambda value: _vote(
            _extracted_part_in(value, "^([a-z]+) ", FIRST_NAMES), lit(False)
        ),
    ),
)
