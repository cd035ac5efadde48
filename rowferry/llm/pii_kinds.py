"""PII kind definitions: the patterns that generate candidates and the positive and negative signals for each.

Patterns use Java regex syntax. They use possessive quantifiers and match only at the start of a character run, so they
run in linear time and do not overflow the stack on texts of any length.
"""

from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common names and words in English, French, German and Spanish.
GIVEN_NAMES = """
    Ahmed Alice Ana Andreas Andrew Anna Anne Anthony Antonio Barbara Bob Brian Camille Carlos Carmen Catherine Charles
    Christian Christopher Claire Daniel David Elena Elizabeth Emily Emma Fatima Francisco Frank George Hans Helen
    Isabel Jacques James Jane Javier Jean Jennifer Jessica John Jorge José Joseph Juan Julia Jürgen Karen Katharina
    Kevin Klaus Laura Linda Lisa Louis Lucía Luis Manuel Margaret Maria María Marie Mark Martin Mary Matthew Michael
    Michel Miguel Mohammed Monika Nancy Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre
    Priya Richard Robert Sabine Sandra Sarah Sophie Stefan Steven Susan Thomas Ursula Wei William Wolfgang
""".split()
FAMILY_NAMES = """
    Adams Ali Allen Anderson Baker Bauer Becker Bernard Brown Campbell Carter Chen Clark Davis Díaz Dubois Dupont
    Durand Evans Fernández Fischer Garcia García Gómez González Harris Hernández Hoffmann Jackson Johnson Jones Khan Kim
    Koch Kumar Laurent Lee Lefebvre Leroy Lewis Lopez López Martin Martinez Martínez Meyer Miller Mitchell Moore Moreau
    Müller Nelson Nguyen Patel Pérez Richter Roberts Robinson Rodriguez Rodríguez Sánchez Schmidt Schneider Schulz Scott
    Singh Smith Taylor Thompson Torres Wagner Walker Wang Weber Williams Wilson Wright Zhang
""".split()
TITLES = "Don Doña Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
GREETINGS = "Ask Bonjour Call Cher Chère Contact Dear Estimada Estimado Hallo Hello Hi Hola Liebe Lieber Thanks".split()
NON_PERSON_WORDS = """
    Airport Avenue Bank City College Company Corporation County Foundation Hospital Hotel Inc Institute Licence License
    Museum Park Road School Square Station Street University
""".split()
STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way".split()
EMAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail orange outlook proton protonmail web yahoo".split()
EMAIL_ROLE_ACCOUNTS = (
    "abuse admin info no-reply noreply postmaster sales support webmaster".split()
)
TOP_LEVEL_DOMAINS = (
    "at au be ca ch co com de edu es eu fr gov in io it mx net nl org uk us".split()
)
CALLING_CODES = (
    "1 7 27 31 32 33 34 39 41 43 44 46 48 49 52 54 55 61 66 81 82 86 90 91".split()
)
CARD_ISSUER_PREFIXES = "4 30 34 35 36 37 38 51 52 53 54 55 62 65 6011".split()
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT RO SE".split()

# Context words before or after a candidate that indicate it is not PII.
NON_PII_CUES = "build chapter invoice isbn model order release section serial sku ticket tracking version".split()
UNITS = "bytes cm dollars eur euros gb kb kg km mb mm percent px usd".split()


def regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})$"),
    )


def is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and passes the Luhn checksum."""
    return F.length(extract_digits(value)).between(14, 19) & F.call_function(
        "luhn_check", extract_digits(value)
    )


def is_phone_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(10, 15)


def is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map letters to 10-35, expect 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = F.conv(character, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    characters = F.regexp_extract_all(
        F.regexp_replace(value, "^(.{4})(.*)$", "$2$1"), F.lit("[0-9A-Z]"), 0
    )
    return F.aggregate(characters, F.lit(0), update_remainder) == 1


def _supports_if_matches(pattern: str) -> Callable[[Column], Column]:
    """Build a format check that returns true if the candidate matches ``pattern`` and null (abstain) otherwise."""
    return lambda value: F.when(value.rlike(pattern), True)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: Regex whose leftmost, non-overlapping matches are the candidates.
        hint: Cheap prefilter regex that matches every text containing a candidate.
        base: Whether ``form`` alone decides if a span is reported. If so, the classifier only scores the span.
        form: Format or checksum validator. Returns true to support a candidate, false to oppose it, null to abstain.
        dummy: Regex for placeholder values used in forms and manuals.
        listed_head, listed_tail: Regexes that match when the candidate's first or last part is in a gazetteer.
        listed_other: Regex for known false positives.
        cues_before, cues_after: Context words that typically precede or follow this kind.
        cue_gap: Maximum number of words between a preceding cue and the candidate.
    """

    name: str
    pattern: str
    _: KW_ONLY
    hint: str = "[0-9]"
    base: bool = False
    form: Callable[[Column], Column] | None = None
    dummy: str | None = None
    listed_head: str | None = None
    listed_tail: str | None = None
    listed_other: str | None = None
    cues_before: str = ""
    cues_after: str = ""
    cue_gap: int = 2


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT = r" ?[\[(](?i:at)[\])] ?"
_DOT = r" ?[\[(](?i:dot)[\])] ?| (?i:dot) "
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
_REPEATED_OR_SEQUENTIAL_DIGITS = (
    r"^\D*+(\d)(?:\D*+\1)++$|^\D*+0?1\D*2\D*3\D*4\D*5\D*6\D*7\D*8"
)
_EMAIL_CUES = "contact correo courriel e-mail email mail write"
_PHONE_CUES = "call cell fax handy llame mobile móvil phone tel telefon telephone teléfono tél téléphone"
_MONTH = r"\p{L}{3,10}+\.?"

PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        base=True,
        form=F.isnotnull,
        dummy=r"(?i)^(?:foo|name|someone|test|user|you)@",
        listed_head=rf"(?i)@{regex_alternation(EMAIL_PROVIDERS)}[0-9]*\.",
        listed_tail=rf"(?i)\.{regex_alternation(TOP_LEVEL_DOMAINS)}$",
        listed_other=f"(?i)^{regex_alternation(EMAIL_ROLE_ACCOUNTS)}@",
        cues_before=_EMAIL_CUES,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        base=True,
        form=is_ip_address,
        dummy=r"^(?:0\.0\.0\.0|1\.2\.3\.4|255\.255\.255\.[0-9]+)$",
        listed_other=r"^(?:10|127|169\.254|192\.168)\.",
        cues_before="address client host ip login server",
        cues_after="port",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        base=True,
        form=is_card_number,
        dummy=_REPEATED_OR_SEQUENTIAL_DIGITS,
        listed_head=f"^(?=.{{14}}){regex_alternation(CARD_ISSUER_PREFIXES)}",
        cues_before="amex card carte credit karte kreditkarte mastercard tarjeta visa",
        cues_after="cvc cvv exp expires",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        base=True,
        form=is_phone_number,
        dummy=_REPEATED_OR_SEQUENTIAL_DIGITS,
        listed_head=rf"^\+{regex_alternation(CALLING_CODES)}",
        cues_before=_PHONE_CUES,
        cues_after="ext extension",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!{regex_alternation(TITLES + GREETINGS)}(?!\p{{L}}))"
        rf"(?:{_CAPITALISED_WORD}(?: \p{{Lu}}\.)?(?:[ -]{_CAPITALISED_WORD})++|(?<=\b{regex_alternation(TITLES)}\.? ){_CAPITALISED_WORD})",
        hint=r"\p{Lu}",
        dummy=r"^(\p{L}++) \1(?!\p{L})|^(?:Jane|John) Doe$|Mustermann|^(?:\S++ ){4}",
        listed_head=f"^{regex_alternation(GIVEN_NAMES)}[ -]",
        listed_tail=rf"(?<!\p{{L}}){regex_alternation(FAMILY_NAMES)}$",
        listed_other=rf" {regex_alternation(NON_PERSON_WORDS)}(?!\p{{L}})",
        cues_before=" ".join(
            [*TITLES, *GREETINGS, "name", r"name\sis", "named", "regards", "signed"]
        ),
        cues_after="aged dijo sagte said says wrote",
        cue_gap=0,
    ),
    PiiKind(
        "address",
        rf"(?<![\w.,-])[0-9]{{1,5}}+(?:(?: {_CAPITALISED_WORD}){{1,3}} {regex_alternation(STREET_TYPES)}\b"
        rf"|,? (?:avenue|boulevard|rue)(?: (?:de|des|du|la))*+(?: {_CAPITALISED_WORD})++)"
        rf"|(?:Avenida|Calle|Plaza)(?: (?:de|del|la))*+(?: {_CAPITALISED_WORD}){{1,4}}+,? [0-9]{{1,4}}\b"
        r"|\p{Lu}\p{Ll}{2,30}(?:allee|gasse|platz|strasse|straße|weg) [0-9]{1,4}[a-z]?\b",
        dummy="^123 (?:Any|Example|Fake) ",
        listed_head=r"Avenida|Calle|Plaza|avenue|boulevard|rue|allee|gasse|platz|strasse|straße|weg",
        listed_tail=f" {regex_alternation(STREET_TYPES)}$",
        cues_before="address adresse anschrift dirección habite lives ship vive wohnt",
        cues_after="apartment apt flat suite",
    ),
    PiiKind(
        "localphone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}+(?:[ .-][0-9]{2,4}+){0,3}+(?!\w)",
        form=lambda value: F.when(
            ~F.length(extract_digits(value)).between(7, 12), False
        ).when(
            value.rlike(r"^(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])[2-9]\d\d[.-]\d{4}$"), True
        ),
        dummy=_REPEATED_OR_SEQUENTIAL_DIGITS,
        listed_other=r"^(?:19|20)\d\d-[01]\d-[0-3]\d|^[0-3]\d\.[01]\d\.(?:19|20)\d\d",
        cues_before=_PHONE_CUES,
        cues_after="ext extension",
    ),
    PiiKind(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        form=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        dummy=_REPEATED_OR_SEQUENTIAL_DIGITS,
        cues_before="security ssn taxpayer",
    ),
    PiiKind(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        form=is_iban,
        listed_head=f"^{regex_alternation(IBAN_COUNTRIES)}",
        cues_before="account compte cuenta iban konto",
        cues_after="bic swift",
    ),
    PiiKind(
        "longip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}+::?+){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])",
        form=lambda value: value.rlike("^(?:[^:]++:){7}[^:]++$")
        | (F.regexp_count(value, F.lit("::")) == 1),
        listed_head="^[23][0-9A-Fa-f]{3}:",
        listed_other="(?i)^f[cde]..:",
        cues_before="address client host ip ipv6 login server",
    ),
    PiiKind(
        "spelledemail",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++"
        rf"(?:(?:{_AT})[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++| (?i:at) [\w-]++(?:(?:{_DOT})[\w-]++)++)",
        hint=r"[ \[(](?i:at[\])]|dot[ \])])",
        form=_supports_if_matches(_AT),
        listed_head=rf"(?i)\W{regex_alternation(EMAIL_PROVIDERS)}\W",
        listed_tail=rf"(?i)\W{regex_alternation(TOP_LEVEL_DOMAINS)}$",
        cues_before=_EMAIL_CUES,
    ),
    PiiKind(
        "birthdate",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
        rf"|[0-9]{{1,2}}\.? {_MONTH} [0-9]{{4}}|(?=\p{{Lu}}){_MONTH} [0-9]{{1,2}}, [0-9]{{4}})(?!\w)",
        dummy=r"^(?:0000|1900|1970)-0[01]-0[01]$",
        cues_before="birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née",
    ),
)
