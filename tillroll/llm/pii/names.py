"""Reference data for detecting and generating personal names in each supported script."""

from dataclasses import dataclass

import regex

FEMALE, MALE, UNKNOWN = "f", "m", ""


@dataclass(frozen=True)
class Script:
    """A script's common given names by gender, and the components used to generate names."""

    name: str
    consonants: str
    vowels: str
    given_names: dict[str, list[str]]
    given_endings: dict[str, list[str]]
    surname_endings: dict[str, list[str]]


def _group_by_gender(female: str, male: str, unknown: str = "") -> dict[str, list[str]]:
    return {FEMALE: female.split(), MALE: male.split(), UNKNOWN: unknown.split()}


# Common given names that are not also ordinary words, and typical name suffixes.
SCRIPTS = (
    Script(
        "Latin",
        "bcdfghklmnprstvz",
        "aeiou",
        _group_by_gender(
            "alice anna barbara carmen chloé claire elena elizabeth emily emma hannah isabel "
            "jane jennifer julia laura linda lucía maria marie mary olivia sarah sophie susan",
            "andreas antonio carlos daniel david françois george hans james javier john jorge "
            "josé juan jürgen klaus louis michael paul peter pierre richard robert thomas william",
        ),
        _group_by_gender("lia na ra bella", "nio rik mund berto", "len rin"),
        _group_by_gender("", "", "son man ley ford berg nez"),
    ),
    Script(
        "Cyrillic",
        "бвгдзклмнпрст",
        "аеиоу",
        _group_by_gender(
            "анна елена ирина мария наталья ольга светлана татьяна",
            "александр алексей андрей дмитрий иван михаил николай сергей",
        ),
        _group_by_gender("мила на слава", "мир слав дим", "ша ня"),
        _group_by_gender("ова ева ина ская", "ов ев ин ский", "нко вич"),
    ),
    Script(
        "Greek",
        "βγδκλμνπρτ",
        "αειο",
        _group_by_gender(
            "αικατερίνη ελένη μαρία σοφία", "γεώργιος δημήτριος ιωάννης νικόλαος"
        ),
        _group_by_gender("νία ρίνη", "νιος κλής", "ρι"),
        _group_by_gender("πούλου άκη ίδου", "πουλος άκης ίδης", "γλου"),
    ),
    Script(
        "Han",
        "文志嘉子雨思晓宇",
        "安宁华平清明欣云",
        _group_by_gender("芳 娜 丽 秀英 婷", "伟 强 磊 军 建国"),
        _group_by_gender("芳 娜 丽 婷", "伟 强 磊 军", "晨 宁"),
        _group_by_gender("", "", "王 李 张 刘 陈 杨 黄 赵 吴 周 徐 孙 马 朱 胡 郭"),
    ),
)

# Titles precede a name; honorifics follow a Chinese name.
TITLES = _group_by_gender(
    "Mrs Ms Miss Frau Madame Mme Señora Sra госпожа κυρία",
    "Mr Herr Monsieur Señor Sr господин κύριος",
    "Dr Prof",
)
HONORIFICS = _group_by_gender("女士 小姐", "先生")

# Self-introduction phrases that precede a name.
INTRODUCTIONS = (
    "my name is",
    "mein name ist",
    "je m['’]appelle",
    "me llamo",
    "меня зовут",
    "με λένε",
)

_SCRIPT_PATTERNS = [
    (regex.compile(rf"\p{{{script.name}}}"), script) for script in SCRIPTS
]


def detect_script(text: str) -> Script:
    """Return the script of the first character, falling back to Latin if it is unsupported."""
    return next(
        (script for pattern, script in _SCRIPT_PATTERNS if pattern.match(text)),
        SCRIPTS[0],
    )


def lookup_gender(words_by_gender: dict[str, list[str]], word: str | None) -> str:
    """Return the gender of ``word`` in ``words_by_gender``, or ``UNKNOWN`` if it is not listed."""
    return next(
        (gender for gender, words in words_by_gender.items() if word in words), UNKNOWN
    )


def infer_surname_gender(surname: str) -> str:
    """Infer gender from a surname's suffix, for scripts with gendered surnames."""
    endings = detect_script(surname).surname_endings
    return next(
        (gender for gender in endings if surname.endswith(tuple(endings[gender]))),
        UNKNOWN,
    )
