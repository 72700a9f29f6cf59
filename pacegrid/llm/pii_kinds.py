"""PII type definitions: candidate patterns and the rules used by the labeling functions.

Patterns use Java regex syntax. Quantifiers are possessive and match only from the start of a run,
to avoid quadratic time and deep recursion on very long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacegrid.llm.columns import evaluate_once

# Gazetteers: common given names and surnames, street suffixes, email providers, role-based
# mailboxes, and the prefixes of well-known access keys.
GIVEN_NAMES = """
    Alice Ana Andrea Andrew Anna Anne Antonio Barbara Bob Carlos Carmen Charles Claire Daniel David
    Elena Elizabeth Emily Emma Francesco Giulia Giuseppe Hans Isabel Jacques James Jane Javier Jean
    Jennifer Jessica John José Joseph Juan Julia Karen Klaus Laura Linda Lisa Luca Lucía Luis Marco
    Maria María Marie Mark Mary Michael Nicolas Olivia Patricia Paul Peter Pierre Richard Robert
    Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"""
SURNAMES = """
    Anderson Becker Bernard Bianchi Brown Davis Doe Dubois Dupont Fernández Fischer Garcia García
    González Johnson Jones López Martin Martínez Meyer Miller Moore Moreau Müller Rodríguez Rossi
    Russo Sánchez Schmidt Schneider Smith Taylor Thompson Wagner Weber Williams Wilson"""
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Terrace Way"
)
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud libero live orange outlook proton web yahoo"
)
ROLE_MAILBOXES = (
    "admin contact help info no-reply noreply postmaster sales support webmaster"
)
KEY_PREFIXES = "AIza AKIA ASIA gh[opsu]_ glpat- sk- sk_live_ xox[abp]-"

# Context cues that precede a person's name, and cues that precede a non-personal value.
TITLES = "Dear Dr Frau Hello Herr Hi Miss Mme Mr Mrs Ms Prof Sr Sra"
IMPERSONAL_CUES = (
    "build checksum commit doi hash invoice isbn md5 order release sha256 sku version"
)


def build_alternation(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated ``words``."""
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def compute_luhn_term(character: Column, index: Column) -> Column:
        weighted = character.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), compute_luhn_term)
        total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(
            False
        )

    return evaluate_once(_extract_digits(value), is_valid)


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    Move the first four characters to the end and map letters to 10-35; the remainder must be 1.
    """
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(numbers, F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    ``pattern`` extracts candidates, and runs only on texts that match ``trigger``. A ``base`` type
    is reported if and only if it passes its ``check``. The other fields configure the labeling
    functions: the ``canonical`` format, ``known`` and ``harmless`` values, and preceding ``cues``.
    """

    name: str
    pattern: str
    cues: str
    trigger: str = "[0-9]"
    base: bool = False
    check: Callable[[Column], Column] | None = None
    canonical: str | None = None
    known: str | None = None
    harmless: str | None = None


_MAIL_CUES = "contact correo courriel e-mail email mail reach write"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone whatsapp"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_CAPITALIZED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"

PII_TYPES = (
    PiiType(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _MAIL_CUES,
        trigger="@",
        base=True,
        canonical=r"\.[A-Za-z]{2,}$",
        known=rf"(?i)@{build_alternation(MAIL_PROVIDERS)}\.",
        harmless=rf"(?i)^{build_alternation(ROLE_MAILBOXES)}@",
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "address client host ip login server",
        base=True,
        check=_is_ip,
        canonical=r"^[1-9][0-9]{0,2}(\.[0-9]{1,3}){3}$",
        harmless=r"^(0|10|127|192\.168|255)\.",
    ),
    PiiType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "amex card carte credit debit karte mastercard tarjeta visa",
        base=True,
        check=_is_card,
        canonical=r"^([0-9]{4}[ -]?){3}[0-9]{3,4}$",
        known=r"^(3[47]|4[0-9]|5[1-5]|6[05])[0-9 -]{12}",
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        base=True,
        check=_is_phone,
        canonical=r"^\+[0-9]{1,3}[ .-]?(\([0-9]{1,4}\))?([ .-]?[0-9]{2,4}){2,5}$",
        known=r"^\+(1|3[0-49]|4[013-9]|5[1-8]|61|8[126]|91)",
    ),
    PiiType(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.)-]|[0-9)] )(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-]?)"
        r"[0-9]{3,4}[ .-]?[0-9]{3,4}(?!\w|[ .-][0-9])",
        _PHONE_CUES,
        canonical=r"^(\([0-9]{2,4}\) ?|[0-9]{3}[.-])[0-9]{3,4}[ .-][0-9]{4}$",
        harmless=r"^\(?8(00|66|77|88)",
    ),
    PiiType(
        "spelled_email",
        rf"(?<![\w.-])[\w.-]++{_AT}[\w-]++(?:(?:\.|{_DOT})[\w-]++)++",
        _MAIL_CUES,
        trigger=r"at[\])]|dot[ \])]",
        canonical=rf"at[\])]|{_DOT}[a-z]{{2,3}}$",
        known=rf"(?i){_AT}{build_alternation(MAIL_PROVIDERS)}\b",
        harmless=rf"(?i)^{build_alternation(ROLE_MAILBOXES)}\b",
    ),
    PiiType(
        "national_id",
        r"(?=[0-9])(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        "insurance passport security ssn taxpayer",
        canonical=r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
        harmless=r"^(000|666|9)|0000$",
    ),
    PiiType(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        "account bank compte cuenta iban konto",
        check=_is_iban,
    ),
    PiiType(
        "birth_date",
        r"(?=[0-9])(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})(?!\w)",
        "birth birthday born dob geboren nacida nacido naissance",
    ),
    PiiType(
        "address",
        rf"(?=[0-9])(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALIZED_WORD_PATTERN}){{2,4}}",
        "address deliver lives resides ship",
        known=rf" {build_alternation(STREET_WORDS)}\b",
    ),
    PiiType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{build_alternation(TITLES)} ){_CAPITALIZED_WORD_PATTERN}(?: {_CAPITALIZED_WORD_PATTERN}){{1,2}}",
        f"{TITLES} name named regards signed sincerely",
        trigger=r"\p{Lu}(?<=\p{Ll} .)",
        known=rf"\b{build_alternation(GIVEN_NAMES)} | {build_alternation(SURNAMES)}\b",
        harmless=rf"\b{build_alternation(STREET_WORDS + ' Company Inc License Ltd School University')}\b",
    ),
    PiiType(
        "credential",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|A[KS]IA[A-Z]{16}\b)(?=[0-9_-]*+[A-Za-z])[\w-]{8,}+",
        "api_key apikey bearer contraseña key passwd password passwort pwd secret token",
        trigger="[0-9]|A[KS]IA",
        canonical=r"^(A[KS]IA[A-Z0-9]{16}|gh[opsu]_\w{36}|AIza[\w-]{35})$",
        known=rf"^{build_alternation(KEY_PREFIXES)}",
    ),
)
