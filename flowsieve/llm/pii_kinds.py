"""PII types, with their candidate patterns and the signals used by the labeling functions.

Repeated groups use possessive quantifiers, and unbounded runs are matched only from their start.
Otherwise Java's regex engine would overflow the stack or take quadratic time on very long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one type of PII span.

    `finder` is the regex that extracts candidates from texts containing a character in the class
    `needs`. `well_formed` strictly validates a candidate and may return null to abstain.
    `gazetteer` matches values with a known component, and `cues` are context words that often
    directly precede a true match.
    """

    name: str
    finder: str
    needs: str
    well_formed: Callable[[Column], Column]
    gazetteer: str = ""
    cues: str = ""


def _regex_alternation(words: str) -> str:
    return "(?:" + "|".join(words.split()) + ")"


def _full_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(rf"\A(?:{pattern})\z")


def _match_or_abstain(pattern: str) -> Callable[[Column], Column]:
    return lambda value: F.when(_full_matcher(pattern)(value), True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes_luhn(value: Column) -> Column:
        terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        has_valid_length = F.length(_extract_digits(value)).between(
            min_digits, max_digits
        )
        return F.when(has_valid_length, checksum % 10 == 0).otherwise(False)

    return passes_luhn


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), r"\A(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = _regex_alternation("""
    Alejandro Alice Ana Andreas Andrew Anna Anne Antonio Barbara Camille Carlos Carmen Catherine
    Charles Christopher Claire Daniel David Elena Elizabeth Emily Emma Francisco François Hans
    Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia
    Jürgen Karen Klaus Laura Linda Louis Lucía Lukas Manuel Margaret Maria María Marie Mark Mary
    Matthew Michael Michel Miguel Monika Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter
    Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William
    Wolfgang
""")
# Street name suffixes.
_STREET_TYPES = _regex_alternation(
    "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road Square St Street Way"
)
# Published prefixes of access keys and tokens.
_KEY_PREFIXES = _regex_alternation(
    "AIza AKIA ASIA eyJ gh[opsu]_ github_pat_ glpat- hf_ sk- sk_live_ xox[abp]-"
)
# Common IBAN country codes.
_BANK_COUNTRIES = _regex_alternation(
    "AT BE CH CZ DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
)
_WEAK_PASSWORDS = _regex_alternation(
    "123456 admin dragon hunter2 iloveyou letmein monkey qwerty welcome"
)
_MAIL_PROVIDERS = _regex_alternation(
    "gmail gmx hotmail icloud outlook protonmail yahoo"
)

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_NAME_PART = r"\p{Lu}\p{Ll}{1,30}+"
_LETTER_AND_DIGIT_LOOKAHEAD = "(?=.*[0-9])(?=.*[A-Za-z])"
_SECRET_CUES = (
    "pass(?:word|wd|phrase|wort)? pwd secret token key apikey bearer contraseña passe"
)

# Candidates of these types are always PII if they pass validation.
BASE_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "0-9",
        _full_matcher(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
    ),
    PiiKind("card", "[0-9](?:[ -]?[0-9]){15,}+", "0-9", _luhn_validator(16, 19)),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
)

# For these types, the labeling functions vote and the classifier makes the final decision.
LEARNED_KINDS = (
    PiiKind(
        "secret",
        r"""(?<=[=:]|[=:][ "']|[=:] ["'])(?!//)[^\s"',;&]{6,}+""",
        "=:",
        _match_or_abstain(_LETTER_AND_DIGIT_LOOKAHEAD + r"[\w+/=.-]{16,}"),
        rf"(?i)\A{_WEAK_PASSWORDS}",
        _SECRET_CUES,
    ),
    PiiKind(
        "token",
        r"(?<![\w-])[\w-]{20,}+",
        "",
        _full_matcher(_LETTER_AND_DIGIT_LOOKAHEAD + ".*|A[KS]IA[A-Z]{16}"),
        rf"\A{_KEY_PREFIXES}",
        _SECRET_CUES,
    ),
    PiiKind(
        "payment",
        r"(?<![0-9A-Za-z])(?:[0-9]{13,19}+|[0-9]{4}(?:[ -][0-9]{4,6}+){2,3})(?![0-9A-Za-z])",
        "0-9",
        _luhn_validator(13, 19),
        r"\A(?:3[0478]|4|5[1-5]|6[045])",
        "card visa mastercard amex karte carte tarjeta",
    ),
    PiiKind(
        "telephone",
        r"(?<![\w+])(?:\+[0-9]{1,3} ?)?"
        r"(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}\b",
        "0-9",
        _match_or_abstain(
            r"(?:\+1 ?)?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}"
        ),
        r"\A\+(?:1|3[1-49]|4[134689]|5[25]|61|8[16]|91)",
        "phone telephone tel mobile cell call fax telefon téléphone teléfono",
    ),
    PiiKind(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "0-9",
        _full_matcher("(?!000|666|9)...-(?!00)..-(?!0000)...."),
        cues=r"ssn social\ssecurity taxpayer",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "0-9",
        _passes_mod_97,
        rf"\A{_BANK_COUNTRIES}",
        "iban account konto compte cuenta",
    ),
    PiiKind(
        "device",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
        ":",
        _full_matcher(r"(?:\w+:){7}\w+|(?:\w\w:){5}\w\w|\w{4}[\w:]*::[\w:]+"),
        r"(?i)\A(?:2[0468a][0-9a-f]{2}|fe80):",
        "ip ipv6 mac address host client",
    ),
    PiiKind(
        "mailbox",
        r"(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]++)++",
        r"(\[",
        _full_matcher(".*[^A-Za-z][A-Za-z]{2,6}"),
        rf"(?i)\b{_MAIL_PROVIDERS}\b",
        "mail email contact write kontakt courriel correo",
    ),
    PiiKind(
        "birthdate",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        "0-9",
        lambda value: F.when(~value.rlike("(?:19|20)[0-9]{2}"), False),
        cues="born birth birthday dob geboren geburtsdatum née? naissance nacid[ao] nacimiento",
    ),
    PiiKind(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}+(?: {_NAME_PART}){{2,4}}+",
        "0-9",
        lambda value: F.when(value.startswith("0"), False),
        rf" {_STREET_TYPES}\b",
        "address lives resides deliver ship adresse dirección",
    ),
    PiiKind(
        "name",
        rf"{_NAME_PART} {_NAME_PART}(?! \p{{Lu}}\p{{Ll}}|\p{{L}})",
        "",
        lambda value: F.when(
            value.rlike(r"\A(?:The|An|Of|In|On|To|Der|Die|Das|Le|La|El) "), False
        ),
        rf"\A{_GIVEN_NAMES} ",
        "mrs? ms dr prof dear name signed regards sincerely herr frau mme monsieur señora?",
    ),
)

KINDS = BASE_KINDS + LEARNED_KINDS

# Placeholder values common in documentation, and values consisting of the same word twice.
PLACEHOLDER_PATTERN = r"(?i)xxxx|\*\*\*|changeme|example|your[_-]|redacted|\A[<\[{$]|\A(\S+) \1\z|\A[0 ().-]+\z"
# Context words that precede non-personal numbers and identifiers.
NEGATIVE_CUES = (
    "isbn doi sku order invoice serial version build commit sha[0-9]* md5 hash checksum"
)
