"""Cheap, noisy labeling functions that vote on whether a candidate span is PII.

A labeler maps a column of ``pii_spans.Candidate`` structs to votes: 1 for PII, -1 for non-PII, and
null to abstain. Labelers need not be accurate; their reliability is estimated from the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Labeler = Callable[[Column], Column]

PERSONAL, HARMLESS = 1, -1

# Common formats for each kind of PII.
_COMMON_FORMAT_PATTERNS = {
    "email": r"(@|at[\])]).*(\.|dot[\])] ?)\p{L}{2,}$",
    "ip": r"^(\d+\.){3}\d+$|::|^(\w+:){7}",
    "card": r"^\d{4}([ .-])\d{4,6}\1\d{4,5}(\1\d{4})?$",
    "phone": r"^\+|^\(\d{3}\) ?\d{3}[ .-]\d{4}$|^\d{3}([.-])\d{3}\1\d{4}$|^0\d([ .]\d\d){4}$",
    "iban": r"^[A-Z]{2}\d\d( ?[A-Z\d]){11,}$",
    "national_id": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}$",
    "secret": r"^(?=.*[a-z])(?=.*[A-Z])(?=(.*\d){3})\w{32,}$",
    "name": r"^(Mr|Mrs|Ms|Dr|Prof|Mme|Sr|Sra|Herr|Frau|Madame|Monsieur|Señora?)\.? ",
}
# Placeholder and dummy values.
_PLACEHOLDER_PATTERN = (
    r"^(\d)(\W?\1)+$|^0?12345678|^127\.0\.0\.1$|(?i:xxxx|your_?(api_?)?key)"
)

# Common English, French, German, Spanish and West African given names.
_GIVEN_NAMES = """
    Abdoulaye Aminata Andreas Anna Antonio Barbara Camille Carlos Carmen Catherine Charles Claire
    Daniel David Elizabeth Emily Emma Fatou Francisco François Hans Ibrahima Isabel Jacques James
    Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía
    Mamadou Manuel Maria María Mariama Marie Mary Michael Michel Monika Moussa Nathalie Ousmane
    Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas
    Ursula William Wolfgang
"""
# Capitalized words that are not part of a person's name.
_NON_NAME_WORDS = """
    The This That And For From With Dear Hello Der Die Das Und Les Des Los Las
    Apache Bank Commons Company Creative General License Public Software University Version
    New North South East West United City Street Road Avenue
"""
_STREET_WORDS = """
    street st road rd avenue ave lane drive boulevard blvd court square
    rue allée chemin impasse straße strasse weg platz calle avenida paseo plaza
"""
_MAIL_PROVIDERS = (
    "gmail googlemail yahoo hotmail outlook icloud aol proton protonmail gmx orange"
)
# Card number prefixes for Visa, Mastercard, American Express and Discover.
_CARD_ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"
# Access key prefixes of well-known services.
_KEY_PREFIXES = r"^(AKIA|AIza|gh[pousr]_|glpat-|[sr]k[-_]|xox[abp]-)"

# Keywords that typically precede each kind of PII, in English, French, German and Spanish.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write to|courriel|kontakt|correo",
    "ip": "ip|host|client|logged in from",
    "card": "card|visa|mastercard|amex|carte|kreditkarte|tarjeta",
    "phone": "phone|tel|mobile|cell|fax|call|whatsapp|téléphone|tél|telefon|teléfono|móvil",
    "iban": "iban|account|compte|konto|cuenta",
    "national_id": "ssn|social security|tax id",
    "birth_date": "born|birth|birthday|dob|née? le|geboren|nacid[oa]",
    "address": "address|lives? at|ship to|adresse|habite|wohnt|dirección",
    "secret": "token|secret|password|api[ _-]?key|bearer|mot de passe|passwort|contraseña",
    "name": "name is|dear|signed|sincerely|regards|m'appelle|heiße|me llamo",
}
# Keywords that typically precede non-personal identifiers, such as order numbers and checksums.
_NON_PII_KEYWORDS = (
    "order|invoice|ticket|tracking|serial|isbn|sku|version|build|release|released|published"
    "|commit|checksum|sha\\d*|md5|commande|facture|bestellung|rechnung|pedido|factura"
)


def make_regex_labeler(
    patterns: Mapping[str, str], vote: int = PERSONAL, part: str = "value"
) -> Labeler:
    """Build a labeler that votes when a candidate's ``part`` field matches its kind's pattern."""

    def labeler(candidate: Column) -> Column:
        votes_per_kind = (
            F.when((candidate["kind"] == kind) & candidate[part].rlike(pattern), vote)
            for kind, pattern in patterns.items()
        )
        return F.coalesce(*votes_per_kind)

    return labeler


def _word_list_pattern(words: str) -> str:
    return rf"(?U)\b({'|'.join(words.split())})\b"


def _preceding_keyword_pattern(keywords: str) -> str:
    """Build a regex matching a keyword and up to two short words at the end of the left context."""
    return rf"(?iU)\b({keywords})\b(\W+\w{{1,6}}){{0,2}}\W*$"


DEFAULT_LABELERS: Mapping[str, Labeler] = {
    "regex_format": make_regex_labeler(_COMMON_FORMAT_PATTERNS),
    "regex_check": lambda span: 2 * span["is_valid"].cast("int") - 1,
    "regex_placeholder": lambda span: F.when(
        span["value"].rlike(_PLACEHOLDER_PATTERN), HARMLESS
    ),
    "gazetteer_given_names": make_regex_labeler(
        {"name": rf"^(\p{{L}}+\. )?{_word_list_pattern(_GIVEN_NAMES)}"}
    ),
    "gazetteer_other_capitals": make_regex_labeler(
        {"name": _word_list_pattern(_NON_NAME_WORDS)}, HARMLESS
    ),
    "gazetteer_streets": make_regex_labeler(
        {"address": f"(?i){_word_list_pattern(_STREET_WORDS)}"}
    ),
    "gazetteer_mail_providers": make_regex_labeler(
        {"email": f"(?i){_word_list_pattern(_MAIL_PROVIDERS)}"}
    ),
    "gazetteer_card_issuers": make_regex_labeler({"card": _CARD_ISSUERS}),
    "gazetteer_key_prefixes": make_regex_labeler({"secret": _KEY_PREFIXES}),
    "context_personal": make_regex_labeler(
        {
            kind: _preceding_keyword_pattern(keywords)
            for kind, keywords in _CONTEXT_KEYWORDS.items()
        },
        part="before",
    ),
    "context_impersonal": lambda span: F.when(
        span["before"].rlike(_preceding_keyword_pattern(_NON_PII_KEYWORDS)), HARMLESS
    ),
}
