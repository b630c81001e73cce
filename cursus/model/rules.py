"""Ordered keyword rules for classifying free text.

A rule matches when the lower-cased text contains one of its keywords. Matching is accent-sensitive
and ignores word boundaries, so "Distribution" matches "but". Every classification job takes its
rules as a parameter, so callers can supply stricter ones.
"""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class KeywordRules:
    """Ordered ``(label, keywords by column)`` rules. The first matching rule wins."""

    rules: tuple[tuple[str, Mapping[str, tuple[str, ...]]], ...]
    default: str

    @property
    def columns(self) -> list[str]:
        """The input columns referenced by the rules."""
        return sorted({column for _, keywords in self.rules for column in keywords})


# Keywords for the kind of an institution.
INSTITUTION_KIND = KeywordRules(
    (
        ("IUT", {"name": ("iut", "i.u.t"), "track": ("but",)}),
        ("BTS", {"track": ("bts",)}),
        ("CPGE", {"track": ("cpge",), "name": ("prepa",)}),
        ("Université", {"name": ("univ",)}),
    ),
    default="Autre",
)

# Keywords for the degree level of an admission track.
TRACK_LEVEL = KeywordRules(
    (
        ("Master", {"track": ("master",)}),
        ("Licence Pro", {"track": ("licence pro",)}),
        ("Licence", {"track": ("licence",)}),
        ("BUT", {"track": ("but",)}),
        ("BTS", {"track": ("bts",)}),
        ("CPGE", {"track": ("cpge",)}),
    ),
    default="Autre",
)

# Keywords for the study field of an admission track.
TRACK_FIELD = KeywordRules(
    (
        ("INFO", {"track": ("info", "miage")}),
        ("DROIT", {"track": ("droit",)}),
        ("ECO-GEST", {"track": ("gestion", "management")}),
        ("SANTE", {"track": ("sante", "medecine", "santé")}),
        ("LETTR", {"track": ("lettr", "langue")}),
        ("SHS", {"track": ("psycho", "socio")}),
        ("MATH", {"track": ("math",)}),
        ("PHYS-CHIM", {"track": ("physique", "chimie")}),
        ("BIO", {"track": ("biolog",)}),
        ("SCI-ING", {"track": ("ingenieur", "industriel", "ingénieur")}),
    ),
    default="AUTRE",
)

# Keywords for the study field of a surveyed discipline.
DISCIPLINE_FIELD = KeywordRules(
    (
        ("INFO", {"discipline": ("info", "miage")}),
        ("DROIT", {"discipline": ("droit",)}),
        ("ECO-GEST", {"discipline": ("deg", "gestion", "eco")}),
        ("SANTE", {"discipline": ("sante", "santé")}),
        ("LETTR", {"discipline": ("lettr", "langue")}),
        ("SHS", {"discipline": ("shs", "psycho", "socio")}),
        ("MATH", {"discipline": ("math",)}),
        ("PHYS-CHIM", {"discipline": ("phy", "chim")}),
        ("BIO", {"discipline": ("bio",)}),
    ),
    default="AUTRE",
)


@dataclass(frozen=True)
class Classifiers:
    """The four rule sets used to classify new records during a load."""

    institution_kind: KeywordRules = INSTITUTION_KIND
    track_level: KeywordRules = TRACK_LEVEL
    track_field: KeywordRules = TRACK_FIELD
    discipline_field: KeywordRules = DISCIPLINE_FIELD


STANDARD_CLASSIFIERS = Classifiers()
