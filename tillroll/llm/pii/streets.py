"""Regex patterns for street addresses made up of a house number, street type and street name."""

import regex

# Street types, grouped by their position in an address.
_TYPES_AFTER_NAME = "Street|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane"
_TYPES_AFTER_NUMBER = "rue|avenue|boulevard|impasse"
_TYPES_BEFORE_NAME = "Calle|Avenida|Paseo|улица|ул|проспект"
_COMPOUND_SUFFIXES = "[Ss]traße|[Ss]trasse|[Gg]asse|[Aa]llee"

# Particles that connect the street type to the street name.
_NAME_PARTICLES = "de la|del|des|de|du"

_WORD = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+){0,3}"
_NAME = rf"(?:(?:{_NAME_PARTICLES}) )?{_WORD}(?: {_WORD}){{0,2}}"
_HOUSE_NUMBER = r"[1-9][0-9]{0,4}[A-Za-z]?"

PREFILTER_PATTERN = rf" (?:{_TYPES_AFTER_NAME})\b|\d.?,? (?:{_TYPES_AFTER_NUMBER})|(?:{_TYPES_BEFORE_NAME}|{_COMPOUND_SUFFIXES})\.? "

ADDRESS = regex.compile(
    rf"\b(?:{_HOUSE_NUMBER} {_NAME} (?:{_TYPES_AFTER_NAME})"
    rf"|{_HOUSE_NUMBER},? (?:{_TYPES_AFTER_NUMBER}) {_NAME}"
    rf"|(?:{_TYPES_BEFORE_NAME})\.? {_NAME},? {_HOUSE_NUMBER}"
    rf"|{_WORD}(?:-|(?<=er) )?(?:{_COMPOUND_SUFFIXES}) {_HOUSE_NUMBER})\b"
)

# Matches the house number and street name, skipping street types and particles.
IDENTIFYING_PART = regex.compile(
    rf"\b(?:{_TYPES_AFTER_NAME}|{_TYPES_AFTER_NUMBER}|{_TYPES_BEFORE_NAME}|{_COMPOUND_SUFFIXES}|{_NAME_PARTICLES})\b(*SKIP)(*FAIL)"
    rf"|(?P<number>[0-9]+)|\b\p{{L}}+?(?=(?:{_COMPOUND_SUFFIXES})?\b)"
)
