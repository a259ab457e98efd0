"""PII detectors: patterns that find candidate spans, and labeling functions that vote on them.

A vote is 1 for PII, -1 for not PII and 0 to abstain. Labeling functions read a candidate's ``kind``
and ``value`` columns, and its surrounding context in ``before`` and ``after``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from defectlens.llm.rows import let

LABELERS = ("regex", "gazetteer", "context_before", "context_after")


def _keyword_pattern(words: str) -> str:
    return rf"(?iU)\b(?:{'|'.join(words.split())})\b"


# Common given names and family names in English, German, French and Spanish.
_FIRST_NAMES = _keyword_pattern("""
    alice ana andreas anna antonio barbara carlos carmen catherine charles claire daniel david
    elizabeth emily emma francisco françois hans isabel jacques james jane javier jean jennifer john
    josé joseph juan julia karen klaus laura linda lucía luis maria maría marie mary michael michel
    miguel nicolas patricia paul peter petra pierre richard robert sabine sarah sophie stefan susan
    thomas ursula william wolfgang
    anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía
    gonzález johnson jones lefebvre lópez martin martínez meyer miller moreau müller pérez rodríguez
    sánchez schmidt schneider smith taylor wagner weber williams wilson
""")
# Words that mark a capitalized phrase as the name of something other than a person.
_NON_PERSON_WORDS = _keyword_pattern("""
    airport avenue bank church city college commons company corporation county foundation hospital
    hotel inc institute license ltd museum national park public river road saint san school software
    states street the united university
""")
_STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Way"
_MAIL_PROVIDERS = _keyword_pattern(
    "aol gmail gmx hotmail icloud outlook proton protonmail yahoo"
)
# Keywords indicating that the following number is a non-personal identifier.
_CATALOG_WORDS = (
    "article build firmware invoice isbn item model order part release sku version"
)

_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}{1,30}+"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_ACCESS_TOKEN = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_\w{30,}|sk-[\w-]{20,}|xox[abp]-[\w-]{10,}"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0).cast("array<int>"),
            lambda digit, i: F.when(i % 2 == 0, digit).otherwise(doubled[digit]),
        )
        return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0

    return let(
        _extract_digits(value), lambda x: F.length(x).between(12, 19) & passes_luhn(x)
    )


def _make_regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(rf"\A(?:{pattern})\z")


def _make_regex_labeler(positive: str, negative: str) -> Callable[[Column], Column]:
    return lambda value: F.when(value.rlike(positive), True).when(
        value.rlike(negative), False
    )


@dataclass(frozen=True)
class PiiDetector:
    """Detection rules for one PII format.

    ``pattern`` extracts candidates from texts that pass the ``needs`` character prefilter.
    ``is_well_formed`` validates the format and returns null if it is inconclusive. If ``certain``
    is set, voting is skipped and a candidate is reported if and only if it is well formed. The
    remaining fields are patterns for the labeling functions.
    """

    name: str
    pattern: str
    is_well_formed: Callable[[Column], Column]
    needs: str = ""
    certain: bool = False
    listed: str | None = None
    excluded: str | None = None
    cues: str | None = None
    counter_cues: str | None = _keyword_pattern(_CATALOG_WORDS)
    trailing_cues: str | None = None


_DIGITS = "0123456789"
_EMAIL_CUES = _keyword_pattern(
    "contact courriel correo email e-mail kontakt mail reach write"
)
_PERSON_CUES = _keyword_pattern(
    "dear dr frau herr mme mr mrs ms name patient señor señora signed"
)
_SECRET_KEYWORDS = "(?:key|pass|passwd|password|passwort|pwd|secret|token)"
_PHONE_CUES = _keyword_pattern(
    "call cell fax mobile móvil phone tel telefon teléfono téléphone telephone"
)

# Patterns use possessive quantifiers and start only at viable match positions, to avoid
# backtracking and recursion on long texts.
PII_DETECTORS = (
    PiiDetector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        needs="@",
        certain=True,
        listed=_MAIL_PROVIDERS,
        excluded=_keyword_pattern(
            "admin info noreply no-reply sales support webmaster"
        ),
        cues=_EMAIL_CUES,
    ),
    PiiDetector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _make_regex_matcher(rf"(?>{_OCTET}\.){{3}}{_OCTET}"),
        needs=_DIGITS,
        certain=True,
        excluded=r"^(?:0|10|127|192\.168|255)\.",
        cues=_keyword_pattern("address client host ip login server"),
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        needs=_DIGITS,
        certain=True,
        listed=r"^(?:4[0-9]|5[1-5]|3[47]|6[05])(?:[ -]?[0-9]){13,14}$",
        cues=_keyword_pattern("amex card carte karte mastercard tarjeta visa"),
        trailing_cues=_keyword_pattern("cvc cvv exp expires"),
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        needs="+",
        certain=True,
        listed=r"^\+(?:1|33|34|41|43|44|49|52|61)",
        cues=_PHONE_CUES,
    ),
    PiiDetector(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++",
        _make_regex_matcher(r".*\b[a-z]{2,6}"),
        needs="([",
        listed=_MAIL_PROVIDERS,
        cues=_EMAIL_CUES,
    ),
    PiiDetector(
        "phone",
        r"[(0-9](?<![\w+.-].)[0-9]{1,4}+\)?+(?:[ ./-][0-9]{2,8}+){1,4}+(?<=[ ()./0-9-]{8})(?!\w)",
        _make_regex_labeler(
            r"^(?:\(\d{3}\) |\d{3}[.-])\d{3}[.-]\d{4}$",
            r"^(?:19|20)\d\d\D|\D(?:19|20)\d\d$",
        ),
        needs=_DIGITS,
        cues=_PHONE_CUES,
        trailing_cues=_keyword_pattern("ext extension"),
    ),
    PiiDetector(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _make_regex_matcher(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)\d+"),
        needs=_DIGITS,
        cues=_keyword_pattern("security social ssn taxpayer"),
    ),
    PiiDetector(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        lambda value: F.length(_extract_digits(value)) >= 12,
        needs=_DIGITS,
        listed="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        cues=_keyword_pattern("account compte cuenta iban konto transfer"),
    ),
    PiiDetector(
        "birth_date",
        r"[0-9](?<![\w./-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        lambda value: F.when(~value.rlike(r"(?:19|20)\d\d"), False),
        needs=_DIGITS,
        cues=_keyword_pattern("birth birthday born dob geboren nacida nacido née"),
    ),
    PiiDetector(
        "secret",
        r"(?<![\w+/!#$%-])(?=[A-Za-z_+/!#$%-]*+[0-9]|A[KS]IA)[\w+/!#$%-]{8,}+",
        _make_regex_labeler(rf"^(?:{_ACCESS_TOKEN})$", "^[^A-Za-z]*$"),
        needs=_DIGITS + "K",
        cues=rf"(?i){_SECRET_KEYWORDS}\W{{0,2}}(?:[=:]|is)\W{{0,2}}$|bearer $",
        counter_cues=_keyword_pattern("checksum commit digest md5 sha1 sha256"),
    ),
    PiiDetector(
        "address",
        rf"[0-9](?<!\w.)[0-9]{{0,4}}+(?: {_CAPITALIZED_WORD}){{2,4}}+(?!\p{{L}})",
        lambda value: F.lit(None),
        needs=_DIGITS,
        listed=_keyword_pattern(_STREET_TYPES) + "$",
        cues=_keyword_pattern("address deliver lives living resides ship"),
        trailing_cues=r"(?i)^,? (?:apt|apartment|flat|suite)\b",
    ),
    PiiDetector(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}{{1,30}}+(?<!Dear|Dr|Frau|Herr|Mr|Mrs|Ms)"
        rf"(?: {_CAPITALIZED_WORD}){{1,2}}+(?!\p{{L}})",
        lambda value: F.when(value.rlike(r"^(\S+) \1\b"), False),
        listed=_FIRST_NAMES,
        excluded=_NON_PERSON_WORDS,
        cues=rf"(?:{_PERSON_CUES}|name is)\W{{1,2}}$",
        trailing_cues=r"^,? (?:aged|born|lives|said|was born|wrote)\b",
    ),
)


def dispatch_by_detector(build_expr: Callable[[PiiDetector], Column]) -> Column:
    """Build a CASE expression on ``kind``, the detector's index in ``PII_DETECTORS``."""
    case_expr = F.when(F.lit(False), None)
    for index, detector in enumerate(PII_DETECTORS):
        case_expr = case_expr.when(F.col("kind") == index, build_expr(detector))
    return case_expr


def labeler_votes() -> list[Column]:
    """Return one vote column per labeling function, in ``LABELERS`` order."""

    def vote_on_format(detector: PiiDetector) -> Column:
        return F.coalesce(
            2 * detector.is_well_formed(F.col("value")).cast("int") - 1, F.lit(0)
        )

    def vote(column: str, positive: str | None, negative: str | None = None) -> Column:
        votes = [
            F.when(F.col(column).rlike(pattern), label)
            for pattern, label in ((negative, -1), (positive, 1))
            if pattern
        ]
        return F.coalesce(*votes, F.lit(0))

    return [
        dispatch_by_detector(vote_on_format),
        dispatch_by_detector(
            lambda detector: vote("value", detector.listed, detector.excluded)
        ),
        dispatch_by_detector(
            lambda detector: vote("before", detector.cues, detector.counter_cues)
        ),
        dispatch_by_detector(lambda detector: vote("after", detector.trailing_cues)),
    ]
