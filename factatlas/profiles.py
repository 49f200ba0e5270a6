"""Extraction profiles that define which pages to select and which infobox facts to extract."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self


@dataclass(frozen=True)
class Profile:
    """Extraction configuration for one record type.

    Attributes:
        marker: Case-sensitive substring that the raw markup must contain.
        excluded_title_words: A page is skipped if its lowercased title contains any of these.
        text_facts: Maps a column name to the parameter whose cleaned values are concatenated.
        numeric_facts: Maps a column name to candidate parameters; the first with a number is used.
        languages_param: If set, ``languages`` is populated for pages that have this parameter.
    """

    marker: str
    excluded_title_words: Sequence[str] = ()
    text_facts: Mapping[str, str] = field(default_factory=dict)
    numeric_facts: Mapping[str, Sequence[str]] = field(default_factory=dict)
    languages_param: str | None = None

    def __post_init__(self) -> None:
        sequences = [self.excluded_title_words, *self.numeric_facts.values()]
        if any(isinstance(sequence, str) for sequence in sequences):
            raise ValueError(
                "Title words and numeric parameters must be lists, not single texts."
            )

    @property
    def facts(self) -> list[str]:
        """The names of the fact columns."""
        language_columns = ["languages"] if self.languages_param else []
        return [*self.text_facts, *self.numeric_facts, *language_columns]

    @property
    def numeric_params(self) -> list[str]:
        """The parameters that are parsed as numbers."""
        return [param for params in self.numeric_facts.values() for param in params]

    @property
    def params(self) -> list[str]:
        """The distinct parameters whose values are extracted."""
        return list(dict.fromkeys([*self.text_facts.values(), *self.numeric_params]))

    def only(self, *facts: str) -> Self:
        """Return a copy that selects the same pages but extracts only the given facts."""
        return replace(
            self,
            text_facts={
                fact: param for fact, param in self.text_facts.items() if fact in facts
            },
            numeric_facts={
                fact: params
                for fact, params in self.numeric_facts.items()
                if fact in facts
            },
            languages_param=self.languages_param if "languages" in facts else None,
        )


COUNTRY = Profile(
    marker="Infobox country",
    # Exclude pages that contain a country infobox but are not the country's main article.
    excluded_title_words=tuple(
        "history demographics geography government template list abbey special university".split()
    ),
    text_facts={"name": "common_name", "capital": "capital", "currency": "currency"},
    numeric_facts={
        "population": ("population_estimate", "population_census"),
        "area": ("area_km2",),
        "gdp": ("GDP_PPP",),
    },
    languages_param="languages",
)

SETTLEMENT = Profile(
    marker="Infobox settlement",
    text_facts={"name": "name", "country": "country"},
    numeric_facts={"population": ("population_total",)},
)
