"""Generate format-preserving surrogates from a secret key and format them to match mentions."""

import hmac
import ipaddress
import string
from random import Random

import regex

from tillroll.llm.pii import names, streets
from tillroll.llm.pii.detection import KEY_PREFIX, iban_remainder, luhn_remainder

# Each round of attempts relaxes the format constraints, which widens the candidate space.
ATTEMPTS_PER_ROUND = 4

# A corpus can exhaust a small value space. After these rounds, fall back to a collision-free tag.
FORMAT_PRESERVING_ROUNDS = 8

_KEY_PREFIX = regex.compile(f"(?:{KEY_PREFIX})?")
_HEXADECIMAL = regex.compile("[0-9a-f]+|[0-9A-F]+")
_RESERVED_SUFFIX = regex.compile(r"(?:\bexample)?\.[^.]+$")
_TAG = regex.compile(r"<\w+:[0-9a-f]{32}>")


def generate_surrogate(
    key: bytes, kind: str, value: str, gender: str, attempt: int
) -> str:
    """Return an entity's candidate for ``attempt``. Without the key, it reveals only the format."""
    digest = hmac.digest(key, f"{kind}\0{attempt}\0{value}".encode(), "sha256")
    retry_round = attempt // ATTEMPTS_PER_ROUND
    if retry_round >= FORMAT_PRESERVING_ROUNDS:
        return f"<{kind}:{digest[:16].hex()}>"
    rng = Random(digest)
    match kind:
        case "given_name" | "surname":
            return _generate_name(
                rng, kind, names.detect_script(value), gender, retry_round
            )
        case "email":
            local_part, _, domain = value.rpartition("@")
            return f"{_scramble_text(rng, local_part + '0' * retry_round)}@{_generate_domain(key, domain)}"
        case "phone":
            return "".join(
                f"{rng.randrange(200, 1000)}{_random_digits(rng, n)}" for n in (0, 4)
            )
        case "world_phone":
            return value[:2] + _random_digits(rng, len(value) - 2)
        case "national_id":
            area, group, serial = (
                rng.randrange(1, limit) for limit in (666, 100, 10_000)
            )
            return f"{area:03}{group:02}{serial:04}"
        case "card":
            body = value[:2] + _random_digits(rng, len(value) - 3)
            return f"{body}{-luhn_remainder(body + '0') % 10}"
        case "iban":
            account = _scramble_text(rng, value[4:])
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        case "ipv4":
            return ".".join(
                _generate_octet(rng, octet, retry_round) for octet in value.split(".")
            )
        case "ipv6":
            network = ipaddress.IPv6Address(value).packed[:2]
            return ipaddress.IPv6Address(network + rng.randbytes(14)).compressed
        case "mac_address":
            return value[:2] + rng.randbytes(5).hex()
        case "street_address":
            return _generate_street_address(key, rng, value, retry_round)
        case "encoded_secret":
            return value[:3] + _generate_secret(rng, value[3:])
        case _:
            return _generate_secret(rng, value + "0" * retry_round)


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Format ``surrogate`` with the case, separators and dialling prefix of ``mention``."""
    if kind in ("secret", "ipv4") or _TAG.fullmatch(surrogate):
        return surrogate
    if kind in ("given_name", "surname", "email", "ipv6"):
        if mention.isupper():
            return surrogate.upper()
        case_template = (mention if kind == "email" else mention[0]).ljust(
            len(surrogate)
        )
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(case_template, surrogate)
        )
    if kind == "street_address":
        word_pairs = zip(mention.split(" "), surrogate.split(" "))
        return " ".join(new + "," * old.endswith(",") for old, new in word_pairs)
    if kind == "mac_address" and mention.isupper():
        surrogate = surrogate.upper()
    new_chars = reversed(surrogate)
    return "".join(
        next(new_chars, char) if char.isalnum() else char for char in mention[::-1]
    )[::-1]


def _random_digits(rng: Random, count: int) -> str:
    return "".join(rng.choices(string.digits, k=count))


def _scramble_text(rng: Random, text: str) -> str:
    """Randomise digits and letters, preserving script and case and keeping words pronounceable."""

    def replace_char(index: int, char: str) -> str:
        if not char.isalpha():
            return _random_digits(rng, 1) if char.isdigit() else char
        script = names.detect_script(char)
        letter = rng.choice(script.vowels if index % 2 else script.consonants)
        return letter.upper() if char.isupper() else letter

    return "".join(replace_char(index, char) for index, char in enumerate(text))


def _generate_domain(key: bytes, domain: str) -> str:
    """Derive a surrogate from the key and domain only, so emails that share a domain still do."""
    suffix_start = _RESERVED_SUFFIX.search(domain).start()
    rng = Random(hmac.digest(key, f"domain\0{domain}".encode(), "sha256"))
    return _scramble_text(rng, domain[:suffix_start]) + domain[suffix_start:]


def _generate_street_address(
    key: bytes, rng: Random, address: str, retry_round: int
) -> str:
    """Randomise the house number and replace the street name consistently across addresses."""

    def replace_part(part: regex.Match) -> str:
        if part["number"]:
            return str(rng.randrange(1, 10)) + _random_digits(
                rng, len(part[0]) - 1 + retry_round
            )
        street_seed = hmac.digest(key, f"street\0{part[0]}".encode(), "sha256")
        return _scramble_text(Random(street_seed), part[0])

    return streets.IDENTIFYING_PART.sub(replace_part, address)


def _generate_octet(rng: Random, octet: str, retry_round: int) -> str:
    digit_count = len(octet)
    low, high = (
        (1, 255)
        if retry_round
        else (10 ** (digit_count - 1), min(10**digit_count, 255))
    )
    return str(rng.randrange(low, high))


def _generate_secret(rng: Random, secret: str) -> str:
    prefix = _KEY_PREFIX.match(secret)[0]
    letters = "abcdef" if _HEXADECIMAL.fullmatch(secret) else string.ascii_lowercase
    body = secret[len(prefix) :]
    char_classes = (string.digits, letters, letters.upper(), "!#$%&*+-/=?@_")
    alphabet = (
        "".join(chars for chars in char_classes if set(chars) & set(body)) or letters
    )
    return prefix + "".join(rng.choices(alphabet, k=len(body)))


def _generate_name(
    rng: Random, kind: str, script: names.Script, gender: str, retry_round: int
) -> str:
    """Generate a name for the script and gender, using longer synthetic names in later rounds."""
    is_given = kind == "given_name"
    if is_given and not retry_round and script.given_names[gender]:
        return rng.choice(script.given_names[gender])
    ending = rng.choice(
        (script.given_endings if is_given else script.surname_endings)[gender]
    )
    syllable_count = (retry_round + 1) // 2 + (
        0 if script.name == "Han" else 1 if is_given else 2
    )
    stem = _scramble_text(
        rng, script.vowels[0] * (2 * syllable_count + (ending[0] in script.vowels))
    )
    return stem + ending
