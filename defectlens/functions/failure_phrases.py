"""Extract failed parts and symptoms from sentences such as "my brake hoses suddenly burst today".

A failure is a clause with a short subject (the part) and a past-tense verb. The symptom is that
verb and the words after it, up to the next clause boundary. Case and plurals are normalized, and
auxiliary verbs and adverbs are ignored, so the example yields "brake hose" and "burst".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _one_of(words: str) -> str:
    return rf"(?:{'|'.join(words.split())})\b"


_DETERMINER = _one_of("a an both her his its my our the their")
_PRONOUN = _one_of("he i it nobody she something that there they this we which who you")
_CONJUNCTION = _one_of(
    "after although as because before but causing due since so until when while"
)
_ADVERBIAL_PREPOSITION = _one_of("at by during for in on")
_PREPOSITION = _one_of("and from into of or to under with")
_AUXILIARY_VERB = _one_of("been had has have was were")
_ADVERB = _one_of("""
    again already also badly completely just once recently repeatedly suddenly then today twice
    yesterday
""")
# Past-tense verbs that describe a failure and don't end in -ed.
_IRREGULAR_VERB = _one_of("""
    became bent blew bound broke burnt burst came caught crept cut did drew fell felt flew froze
    gave got grew ground held hung kept leapt let lit lost ran rang read rose sank shook shot shrank
    shut slid split sprang spun stank stuck swung threw took tore went wore would
""")
# Subjects that are not vehicle parts.
_NON_PART_NOUN = _one_of("""
    adviser car child dealer driver maker manufacturer mechanic owner passenger problem replacement
    shop truck van vehicle warranty
""")

_WORD = r"\p{L}[\p{L}\p{M}']*+"
_FUNCTION_WORD = "|".join(
    [
        _DETERMINER,
        _PRONOUN,
        _CONJUNCTION,
        _ADVERBIAL_PREPOSITION,
        _PREPOSITION,
        _AUXILIARY_VERB,
        _ADVERB,
    ]
)
_CLAUSE_BOUNDARY = rf"{_CONJUNCTION}|{_ADVERB}|{_PRONOUN}|{_ADVERBIAL_PREPOSITION} \w|and (?:{_DETERMINER}|{_PRONOUN})"
_CLAUSE = (
    rf"(?U)(?:^ ?|[.!?;:,] ?|\b{_DETERMINER} )((?:(?!{_FUNCTION_WORD}){_WORD} ){{1,3}}?)"
    rf"(?:(?:{_AUXILIARY_VERB}|{_ADVERB}) )*+"
    rf"((?:\p{{L}}{{4,}}+(?<=[^e]ed)|{_IRREGULAR_VERB})(?: (?!{_CLAUSE_BOUNDARY}){_WORD})*+)"
)


def normalize_text(text: Column) -> Column:
    """Lowercase the text and collapse runs of whitespace and hyphens into single spaces."""
    return F.regexp_replace(F.lower(text), r"[\s\h-]+", " ")


def failures(text: Column) -> Column:
    """Extract the distinct (``part``, ``symptom``) pairs from the text."""

    def parse_clause(clause: Column) -> Column:
        subject, symptom = (
            F.regexp_extract(clause, _CLAUSE, group) for group in (1, 2)
        )
        singular = F.regexp_replace(subject, "(?:(?<![isu])s)? $", "")
        return F.struct(singular.alias("part"), symptom.alias("symptom"))

    clauses = F.transform(
        F.regexp_extract_all(normalize_text(text), F.lit(_CLAUSE), 0), parse_clause
    )
    return F.array_distinct(
        F.filter(clauses, lambda clause: ~clause["part"].rlike(rf"\b{_NON_PART_NOUN}$"))
    )
