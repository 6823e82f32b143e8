"""Detect personal names, contact details, account numbers and credentials."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillroll.llm.pii import names, streets


class Mention(NamedTuple):
    """An entity spanning characters ``start`` to ``stop``. ``value`` is its normalised form."""

    start: int
    stop: int
    kind: str
    value: str
    gender: str = names.UNKNOWN


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum of a payment card number, which is 0 if it is valid."""
    weighted_digits = (
        int(digit) << index % 2 for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if it is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _keep_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _normalise_card(text: str) -> str | None:
    digits = _keep_alphanumeric(text)
    return digits if luhn_remainder(digits) == 0 and len(set(digits)) > 1 else None


def _normalise_iban(text: str) -> str | None:
    return (
        _keep_alphanumeric(text)
        if iban_remainder(_keep_alphanumeric(text)) == 1
        else None
    )


def _normalise_ipv4(text: str) -> str | None:
    octets = [int(octet) for octet in text.split(".")]
    return ".".join(map(str, octets)) if max(octets) < 256 else None


def _normalise_ipv6(text: str) -> str | None:
    try:
        return ipaddress.IPv6Address(text).compressed
    except ValueError:
        return None


@dataclass(frozen=True)
class _PatternDetector:
    """Regex detector for one entity type. ``normalise`` returns None for false positives."""

    kind: str
    cue: str
    shape: regex.Pattern
    normalise: Callable[[str], str | None]

    def find(self, text: str) -> Iterator[Mention]:
        position = 0
        while match := self.shape.search(text, position):
            if value := self.normalise(match[0]):
                yield Mention(*match.span(), self.kind, value)
            position = match.end() if value else match.start() + 1


def _pattern(
    kind: str, prefilter: str, pattern: str, normalise: Callable = _keep_alphanumeric
) -> _PatternDetector:
    """Build a detector that matches ``pattern`` unless it is part of a longer word or number."""
    bounded_pattern = (
        rf"(?<![0-9A-Za-z]|[0-9][.-])(?:{pattern})(?![0-9A-Za-z]|[.-][0-9])"
    )
    return _PatternDetector(
        kind, prefilter, regex.compile(bounded_pattern, regex.ASCII), normalise
    )


# Access key prefixes used by common services.
KEY_PREFIX = r"AKIA|ASIA|gh[opsu]_|sk_live_|xox[abp]-"

_SECRET_ASSIGNMENT = r"""(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)["']? ?[=:] ?["']?"""
_EMAIL_CHARS = r"\p{Latin}\p{Cyrillic}\p{Greek}0-9_\-"
_EMAIL = rf"(?<![{_EMAIL_CHARS}.+])\.*+\K[{_EMAIL_CHARS}.+]++@(?:[{_EMAIL_CHARS}]++\.)+[{_EMAIL_CHARS}]{{2,}}"
_SECRET = rf"""{_SECRET_ASSIGNMENT}\K(?!(?<=: ?)\p{{L}}++[.,]?(?:\s|$))[^\s"',;\0]{{6,}}(?<!\.)"""
_URL_PASSWORD = r"://[^\s:/@]*+:\K[^\s/@\0]++(?=@)"
_JWT = r"(?<![_-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+\K[\w+/=]++(?:\r?\n[\w+/=]++)*+"
)

# In order of precedence: each detector's matches are masked before the next one runs.
_PATTERNS = (
    _PatternDetector(
        "encoded_secret",
        "PRIVATE KEY",
        regex.compile(_PRIVATE_KEY, regex.ASCII),
        _keep_alphanumeric,
    ),
    _pattern("encoded_secret", "eyJ", _JWT),
    _PatternDetector("secret", r"://\S*@", regex.compile(_URL_PASSWORD), str),
    _PatternDetector("secret", _SECRET_ASSIGNMENT, regex.compile(_SECRET), str),
    _pattern("secret", KEY_PREFIX, rf"(?:{KEY_PREFIX})[0-9A-Za-z-]{{16,}}", str),
    _PatternDetector("email", "@", regex.compile(_EMAIL), str.lower),
    _pattern(
        "iban",
        r"[A-Z]{2}\d\d",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
        _normalise_iban,
    ),
    _pattern(
        "mac_address",
        r"(?:[[:xdigit:]]{2}[:-]){5}",
        r"(?<!\b\w\w[:-])(?i:[\da-f]{2}([:-])(?:[\da-f]{2}\1){4}[\da-f]{2})(?!\1\w)",
        lambda text: _keep_alphanumeric(text).lower(),
    ),
    _pattern(
        "ipv6",
        r":[[:xdigit:]]*:",
        r"(?i:[\da-f]{3,4}(?:::?[\da-f]{1,4}){1,7})",
        _normalise_ipv6,
    ),
    _pattern("ipv4", r"\d\.\d+\.\d+\.\d", r"\d{1,3}(?:\.\d{1,3}){3}", _normalise_ipv4),
    _pattern(
        "card",
        r"(?:\d[ -]?){13}",
        r"(?<!\+)\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _normalise_card,
    ),
    _pattern(
        "national_id",
        r"\d{3}-\d\d-\d{4}",
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    ),
    _pattern("world_phone", r"\+[2-9]", r"\+[2-9](?:[ .-]?\(?\d\)?){7,14}"),
    _pattern(
        "phone",
        r"\d{3}[ .-]\d{4}|\+1",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1 ?\d{3} ?\d{3} ?\d{4}",
        lambda text: _keep_alphanumeric(text)[-10:],
    ),
    _PatternDetector(
        "street_address",
        streets.PREFILTER_PATTERN,
        streets.ADDRESS,
        lambda text: text.replace(",", ""),
    ),
)


def _regex_alternation(word_lists: Iterable[Iterable[str]]) -> str:
    return "|".join(chain.from_iterable(word_lists))


class _PersonNameDetector:
    """Detects personal names from a known given name, title, honorific or self-introduction.

    Given names and surnames are separate entities. Once a name is detected, either part also
    matches on its own in that text, so "Anna Weber" and a later "Weber" map to the same person.
    """

    *_cased, _han = names.SCRIPTS
    _known = _regex_alternation(
        name_list for script in _cased for name_list in script.given_names.values()
    ).title()
    _title, _honorific = _regex_alternation(names.TITLES.values()), _regex_alternation(
        names.HONORIFICS.values()
    )
    _word = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?\b"
    _introduction = "|".join(names.INTRODUCTIONS)
    _person = regex.compile(
        rf"\b(?:(?P<title>{_title})\.? )++(?:(?P<given>{_word}) )?(?P<surname>{_word})"
        rf"|\b(?P<given>{_known}) (?:(?P<given>{_known}) |\p{{Lu}}\. )?(?P<surname>{_word})"
        rf"|\b(?i:{_introduction}) (?!(?:{_title})\b|(?:{_known}) \p{{Lu}})"
        rf"(?P<given>{_word})(?: (?P<surname>{_word}))?"
        rf"|(?P<surname>{_regex_alternation(_han.surname_endings.values())})"
        rf"(?P<given>\p{{Han}}{{1,2}})??(?P<honorific>{_honorific})"
    )
    _capitalised = regex.compile(rf"\b(?:{_word}|\p{{Lu}}{{2,}}+\b)")

    cue = rf"(?:{_known}|{_title}|(?i:{_introduction}))\.? |{_honorific}"

    def find(self, text: str) -> Iterator[Mention]:
        mentions = list(
            chain.from_iterable(map(self._parts, self._person.finditer(text)))
        )
        yield from mentions
        if mentions_by_value := {mention.value: mention for mention in mentions}:
            for match in self._capitalised.finditer(_mask_mentions(text, mentions)):
                if known_mention := mentions_by_value.get(match[0].lower()):
                    yield known_mention._replace(start=match.start(), stop=match.end())

    @staticmethod
    def _parts(match: regex.Match) -> Iterator[Mention]:
        title_genders = [
            names.lookup_gender(names.TITLES, title)
            for title in match.captures("title")
        ]
        title_genders.append(names.lookup_gender(names.HONORIFICS, match["honorific"]))
        for given, span in zip(match.captures("given"), match.spans("given")):
            name_gender = names.lookup_gender(
                names.detect_script(given).given_names, given.lower()
            )
            yield Mention(
                *span, "given_name", given.lower(), name_gender or max(title_genders)
            )
        if surname := (match["surname"] or "").lower():
            gender = names.infer_surname_gender(surname)
            yield Mention(*match.span("surname"), "surname", surname, gender)


_DETECTORS = (*_PATTERNS, _PersonNameDetector())


def _mask_mentions(text: str, mentions: Iterable[Mention]) -> str:
    """Replace the mentions in ``text`` with NUL characters, preserving its length."""
    parts, position = [], 0
    for start, stop, *_ in sorted(mentions):
        parts += [text[position:start], "\0" * (stop - start)]
        position = stop
    return "".join([*parts, text[position:]])


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return the non-overlapping mentions in each text, sorted by position.

    Each detector has a prefilter regex (``cue``) that all of its matches satisfy. Prefilters run
    on the whole batch in linear time, so most texts are ruled out without processing in Python.
    """
    prefilter_hits = np.column_stack(
        [
            pc.match_substring_regex(texts, detector.cue).fill_null(False)
            for detector in _DETECTORS
        ]
    )
    mentions: list[list[Mention]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(prefilter_hits.any(axis=1)):
        text = texts[row].as_py()
        for detector_index in np.flatnonzero(prefilter_hits[row]):
            new_mentions = list(_DETECTORS[detector_index].find(text))
            text = _mask_mentions(text, new_mentions)
            mentions[row] += new_mentions
        mentions[row].sort()
    return mentions
