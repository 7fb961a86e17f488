"""PII type definitions: patterns that generate candidate spans, and the labeling functions that vote on them.

A labeler takes a span's ``value`` and the text ``before`` and ``after`` it, and votes 1 for PII,
-1 for not PII or 0 to abstain. Patterns use possessive quantifiers and are anchored at the start of a
character run, so they match in linear time and avoid stack overflows on any input.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Labeler = Callable[[Column], Column]

# Gazetteers: common given and family names, and words that end the name of a place or organisation.
GIVEN_NAMES = """
    Ahmed Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David Elena Elizabeth
    Emily Emma Fatima Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan
    Julia Karen Klaus Laura Linda Lucas Luis Manuel Maria María Marie Mary Michael Mohammed Nicolas Olivia Patricia
    Paul Peter Petra Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Chen Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González
    Hernández Johnson Jones Khan Kim Lee López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel Pérez
    Rodríguez Sánchez Schmidt Schneider Singh Smith Taylor Wagner Wang Weber Williams Wilson
""".split()
NON_PERSON_WORDS = """
    Airport Association Avenue Bank Bridge Church City College Company Corporation Foundation Group Hospital Hotel
    Inc Institute Island Library License Ltd Museum Park Public River Road School Square Station Street University
""".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail orange outlook proton protonmail web yahoo".split()
TOP_DOMAINS = "com de edu es eu fr gov info io net org uk".split()
ROLE_ACCOUNTS = "admin contact info noreply postmaster sales support webmaster".split()
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()
# Card number prefixes of the major networks, and access key prefixes of well-known services.
CARD_PREFIXES = "2[2-7] 3[04-8] 4 5[1-5] 6011 62 65".split()
KEY_PREFIXES = (
    "AIza AKIA ASIA ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)

# Context cues: words that precede a non-personal reference number.
REFERENCE_CUES = """
    article build code invoice isbn item model order part ref reference serial sku ticket tracking version
""".split()
# Words that precede a phone number, titles that precede a name, and capitalised words that are not part of a name.
PHONE_CUES = """
    anruf appelez call cell fax handy llame mobile móvil phone tel telefon teléfono telephone téléphone
""".split()
TITLES = (
    "Dear Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)
SENTENCE_OPENERS = "Call Contact Hello Hi The".split()


@dataclass(frozen=True)
class RuleBasedPiiType:
    """A PII type detected by a regex and a validator. Only texts matching the ``needs`` prefilter are searched."""

    name: str
    needs: str
    pattern: str
    is_valid: Callable[[Column], Column]


@dataclass(frozen=True)
class VotedPiiType:
    """A PII type whose regex generates candidate spans for labelers to vote on."""

    name: str
    needs: str
    pattern: str
    labelers: Mapping[str, Labeler]


def _regex_alternation(words: list[str] | str) -> str:
    return "(?:" + "|".join(words.split() if isinstance(words, str) else words) + ")"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column, min_digits: int, max_digits: int) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    checksum = F.aggregate(
        F.transform(digits, weight_digit), F.lit(0), lambda acc, x: acc + x
    )
    return F.when(
        F.length(_extract_digits(value)).between(min_digits, max_digits),
        checksum % 10 == 0,
    ).otherwise(False)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    chars = F.regexp_extract_all(
        F.regexp_replace(value, "^(.{4})(.*)", "$2$1"), F.lit("[A-Z0-9]"), 0
    )
    return F.aggregate(chars, F.lit(0), update_remainder) == 1


def _validator_labeler(is_valid: Callable[[Column], Column]) -> Labeler:
    return lambda span: F.when(is_valid(span.value), 1).otherwise(-1)


def _pattern_labeler(
    field: str, favour: str | None = None, against: str | None = None
) -> Labeler:
    """Build a labeler that votes by which pattern ``field`` matches; ``against`` takes precedence."""

    def vote(span: Column) -> Column:
        is_negative, is_positive = (
            span[field].rlike(pattern) if pattern else F.lit(False)
            for pattern in (against, favour)
        )
        return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)

    return vote


def _cue_labeler(
    favour: list[str] | str, against: list[str] | str = REFERENCE_CUES
) -> Labeler:
    """Build a labeler that votes based on cue words just before the span."""
    filler = _regex_alternation(
        "address at de est es id is ist me my no nr number numéro número on us"
    )
    suffix = rf"(?:\P{{L}}+{filler}){{0,3}}\P{{L}}*$"
    return _pattern_labeler(
        "before",
        *(
            rf"(?iu)(?<!\p{{L}}){_regex_alternation(cues)}{suffix}"
            for cues in (favour, against)
        ),
    )


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MAILBOX = "[A-Za-z0-9._%+-]"
_AT, _DOT = (rf" ?[\[({{](?i:{word})[\])}}] ?" for word in ("at", "dot"))
_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}+"

RULE_BASED_PII_TYPES = (
    RuleBasedPiiType(
        "email",
        "@",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    RuleBasedPiiType(
        "ip",
        "[0-9]",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    RuleBasedPiiType(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: _passes_luhn(value, 16, 19),
    ),
    RuleBasedPiiType(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
)

VOTED_PII_TYPES = (
    VotedPiiType(
        "spelled_email",
        r"[\[({]",
        rf"(?<!{_MAILBOX}){_MAILBOX}++{_AT}[A-Za-z0-9-]++(?:(?:{_DOT}|\.)[A-Za-z0-9-]++)++",
        {
            "regex": _pattern_labeler(
                "value",
                favour=rf"\W{_regex_alternation(TOP_DOMAINS)}$",
                against=r"\W[0-9]+$",
            ),
            "gazetteer": _pattern_labeler(
                "value",
                favour=rf"{_AT}{_regex_alternation(MAIL_PROVIDERS)}\b",
                against=f"^{_regex_alternation(ROLE_ACCOUNTS)}{_AT}",
            ),
            "context": _cue_labeler(
                "contact correo courriel email kontakt mail reach to write"
            ),
        },
    ),
    VotedPiiType(
        "local_phone",
        "[0-9]",
        r"(?=[0-9(])(?<![\w.+/-])(?<![0-9] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"
        r"[0-9]{2,8}+(?:[ .-][0-9]{2,4}+){0,3}+(?![\w/]|[ .-][0-9])",
        {
            "regex": _pattern_labeler(
                "value",
                favour=r"^(?:\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}"
                r"|0[1-9](?:[ .][0-9]{2}){4})$",
                against=r"^(?:[0-9]{4}[./-][0-9]{2}[.-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[.-][0-9]{4}"
                r"|[12][0-9]{3}[ /-][12][0-9]{3})\b",
            ),
            "length": lambda span: F.when(
                F.length(_extract_digits(span.value)).between(7, 13), 0
            ).otherwise(-1),
            "context": _cue_labeler(PHONE_CUES),
        },
    ),
    VotedPiiType(
        "other_card",
        "[0-9]",
        r"[0-9](?<![\w.+-][0-9])(?<![0-9] [0-9])(?:[ .-]?[0-9]){12,18}+(?!\w|[ .-][0-9])",
        {
            "checksum": _validator_labeler(lambda value: _passes_luhn(value, 13, 19)),
            "gazetteer": _pattern_labeler(
                "value",
                favour=f"^{_regex_alternation(CARD_PREFIXES)}",
                against=f"^(?!{_regex_alternation(CARD_PREFIXES)})",
            ),
            "context": _cue_labeler(
                "amex card carte karte kreditkarte mastercard tarjeta visa"
            ),
            "sequel": _pattern_labeler(
                "after", favour=r"(?i)^\W*(?:cvc|cvv|exp|expires|expiry|valid)\b"
            ),
        },
    ),
    VotedPiiType(
        "national_id",
        "[0-9]",
        r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        {
            "regex": _pattern_labeler(
                "value", favour=".", against="^(?:000|666|9)|-00-|0000$"
            ),
            "context": _cue_labeler("id security ssn tax taxpayer"),
        },
    ),
    VotedPiiType(
        "bank_account",
        "[0-9]",
        r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        {
            "checksum": _validator_labeler(_passes_mod_97),
            "gazetteer": _pattern_labeler(
                "value", favour=f"^{_regex_alternation(IBAN_COUNTRIES)}"
            ),
            "context": _cue_labeler("account compte cuenta iban konto"),
        },
    ),
    VotedPiiType(
        "secret",
        "[0-9]|AKIA",
        r"(?<![\w-])(?=[\w-]{16})(?=AKIA|[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        {
            "regex": _pattern_labeler(
                "before", favour=r"""[=:] ?["']$|\w=$""", against=r"[/#.]$"
            ),
            "gazetteer": _pattern_labeler(
                "value", favour=f"^{_regex_alternation(KEY_PREFIXES)}"
            ),
            "context": _cue_labeler(
                "apikey bearer key passwd password passwort pwd secret token",
                [*REFERENCE_CUES, "checksum", "commit", "hash", "md", "sha", "uuid"],
            ),
        },
    ),
    VotedPiiType(
        "person",
        "",
        rf"(?=[A-Z\xC0-\xDE])(?<![\p{{L}}\p{{N}}])(?!{_regex_alternation(TITLES + SENTENCE_OPENERS)} )"
        rf"{_CAPITALISED}(?: {_CAPITALISED}){{1,2}}(?![\p{{L}}\p{{N}}])",
        {
            "regex": _pattern_labeler("value", against=r"^(\S+) \1\b"),
            "given_name": _pattern_labeler(
                "value", favour=f"(?:^| ){_regex_alternation(GIVEN_NAMES)} "
            ),
            "family_name": _pattern_labeler(
                "value",
                favour=f" {_regex_alternation(FAMILY_NAMES)}$",
                against=f" {_regex_alternation(NON_PERSON_WORDS)}$",
            ),
            "context": _pattern_labeler(
                "before",
                favour=rf"\b{_regex_alternation(TITLES)}\.? $|\b[Nn]ame(?: is|:) $",
                against=r"\b(?:[Tt]he|Lake|Mount|Saint|St\.) $",
            ),
        },
    ),
)
