"""Detect PII in text and generate format-preserving surrogate values."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache
from string import digits
from typing import NamedTuple

Picker = Callable[[Sequence[str]], str]

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "alice amanda anna barbara camille carmen claire claudia elizabeth emily "
    "emma fatima hannah isabel jane jennifer jessica julia karen laura linda lucia margaret maria "
    "marie mary monika nancy olivia patricia petra priya sabine sarah sofia sophie susan ursula",
    (
        "latin",
        "male",
    ): "ahmed andreas anthony antonio carlos charles daniel david francisco george "
    "hans jacques james javier john jose joseph juan klaus luis matthew michael miguel mohammed "
    "nicolas pablo paul peter philippe pierre richard robert stefan steven thomas william wolfgang",
    (
        "cyrillic",
        "female",
    ): "анна дарья елена ирина мария наталья оксана ольга светлана татьяна",
    (
        "cyrillic",
        "male",
    ): "алексей андрей борис дмитрий иван михаил николай олег павел сергей",
    ("greek", "female"): "αθηνά βασιλική γεωργία ελένη κατερίνα μαρία σοφία",
    ("greek", "male"): "γιάννης γιώργος δημήτρης κώστας νίκος πέτρος χρήστος",
}
NAME_KINDS = ("given_name", "surname")

_NAME_POOL_BY_NAME = {
    name: names.split() for names in GIVEN_NAMES.values() for name in names.split()
}
_TITLE_CASE_GIVEN_NAMES = frozenset(map(str.title, _NAME_POOL_BY_NAME))
_TITLES = (
    "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Monsieur|Madame|Sr|Sra|Señor|Señora"
)
# Self-introduction phrases and name particles.
_INTRODUCTIONS = "[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo|[Мм]еня зовут"
_PARTICLES = "bin|da|de|del|della|den|der|di|du|ibn|la|le|van|von"
# Street types follow the name in English, are suffixes in German, and come first in the others.
_ENGLISH_STREET_TYPES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Terrace"
)
_GERMAN_STREET_TYPES = "allee|gasse|platz|straße|strasse|str|weg"
_FRENCH_STREET_TYPES = "allée|avenue|boulevard|chemin|impasse|quai|rue"
_SPANISH_STREET_TYPES = "avenida|calle|carrera|paseo|plaza"
_ARTICLES = "de|del|des|du|la|las|los"
_SECRET_KEYWORDS = "password|passwd|secret|token|api[_-]?key"
# Gendered surname suffixes, which are preserved in surrogates.
_GENDERED_ENDING = re.compile(
    r"(?<=..)([ое]ва?|ина?|ск(ий|ая)|sk[ia]|ová|dóttir|son|ου|[οηα]ς)$"
)
_DIGITS_ONLY_KINDS = ("card", "phone", "national_id")
_CASE_INSENSITIVE_KINDS = (*NAME_KINDS, "address", "email", "ipv6", "mac")
# Substitution alphabets. Vowels map to vowels so that generated words stay pronounceable.
_ALPHABETS = (
    *(digits, "oaeiu", "klmnprstvbcdfghjqwxyz"),
    *("оаеиуяюыэё", "клмнпрстбвгджзфхцчшщ", "οαεηιυω", "κλμνπρτβγδζθξφχψ"),
)
_OCTET_RANGES = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEX = "[0-9A-Fa-f]"
_HEXTET = rf"(?::{_HEX}{{1,4}})"

_STRUCTURED_PII = re.compile(
    rf"""(?<!\w)(?:
        (?P<email>\w[\w.+-]{{0,63}}@(?:[\w-]{{1,63}}\.){{1,8}}[^\W\d_]{{2,24}})
      | (?P<iban>[A-Z]{{2}}[0-9]{{2}}(?:\ ?[A-Z0-9]{{4}}){{3,7}}(?:\ ?[0-9]{{1,3}})?)
      | (?P<ip>(?<![0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.[0-9]))
      | (?=[A-Fa-f]{{0,3}}[0-9])
          (?P<ipv6>{_HEX}{{4}}(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}}))
      | (?=[A-Fa-f:]{{0,16}}[0-9])(?P<mac>{_HEX}{{2}}(?::{_HEX}{{2}}){{5}})
      | (?P<national_id>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})
      | (?P<card>[0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}
          | [0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}})
      | (?P<phone>(?:\+[0-9]{{1,3}}\W{{0,5}}?)?\([0-9]{{2,4}}\)\W{{0,5}}[0-9]{{3,4}}[ .-]?[0-9]{{4}}
          | \+[0-9](?:[ .-]?[0-9]){{7,14}} | (?:(?:[0-9]{{3}}[ .-]){{2}}|[0-9]{{3}}-)[0-9]{{4}})
      | (?:\w{{1,30}}_)?(?i:{_SECRET_KEYWORDS})["']?\ ?(?:=|:(?=\ ?\S{{0,40}}[0-9]))\ ?["']?
          (?P<secret>[^\s"']{{5,4096}}\w)
      | (?:[a-z]{{2,8}}+_){{0,2}}
          (?=[A-Za-z]{{0,40}}[0-9]|AKIA)(?=[0-9]{{0,40}}[A-Za-z])(?P<key>[A-Za-z0-9]{{20,}})
    )(?!\w)""",
    re.VERBOSE,
)
_CAPITAL = "[A-ZÀ-ÖØ-ÞΆ-ΫЀ-Я]"
_NAME = rf"{_CAPITAL}[^\W\d_]{{1,30}}+"
_COMPOUND_NAME = rf"{_NAME}(?:-{_NAME})?(?!\w)"
# Up to three more names, each optionally preceded by initials or particles.
_TRAILING_NAMES = rf"(?: (?:{_CAPITAL}\. ?){{0,3}}(?:(?:{_PARTICLES}) ){{0,2}}(?:[DdO]['’])?{_COMPOUND_NAME}){{1,3}}"
_NAME_RUNS = re.compile(rf"({_COMPOUND_NAME})(?=(\.?)({_TRAILING_NAMES}))")
_INTRODUCED_NAMES = re.compile(rf"(?:{_INTRODUCTIONS})({_TRAILING_NAMES})")
_NAME_WORDS = re.compile(rf"(?<!\w){_NAME}(?!\w)")

_HOUSE_NUMBER = r"[1-9][0-9]{0,4}[a-z]?"
_STREET = rf"(?:(?:{_ARTICLES}) ){{0,2}}(?:[dl]['’])?{_COMPOUND_NAME}(?: {_COMPOUND_NAME}){{0,2}}"
_ADDRESSES = re.compile(
    rf"(?<![\w.,-])(?:{_HOUSE_NUMBER} (?:{_COMPOUND_NAME} ){{1,3}}(?:{_ENGLISH_STREET_TYPES})"
    rf"|{_HOUSE_NUMBER},? (?i:{_FRENCH_STREET_TYPES}) {_STREET}"
    rf"|{_CAPITAL}(?:[^\W\d_]|-){{2,40}}?(?:{_GERMAN_STREET_TYPES}|[ -](?:{_GERMAN_STREET_TYPES.title()}))"
    rf"(?:(?<=tr)\.)? {_HOUSE_NUMBER}"
    rf"|(?i:{_SPANISH_STREET_TYPES}) {_STREET},? {_HOUSE_NUMBER})(?!\w|[.,-][0-9])"
)
_NUMBERS = re.compile("[0-9]+")
# Maximum distance between a house number and any other part of its address.
_ADDRESS_WINDOW_CHARS = 220
# Surrogate addresses preserve the street type and articles, and keep the leading digit nonzero.
_ADDRESS_KEYWORDS = re.compile(
    rf"(\b(?:{_ENGLISH_STREET_TYPES.lower()}|{_FRENCH_STREET_TYPES}|{_SPANISH_STREET_TYPES}|{_ARTICLES})(?![\w-])"
    rf"|\b[dl]['’]|(?:{_GERMAN_STREET_TYPES})(?=\.? [0-9])|\b[1-9])"
)

# RE2-compatible prefilter: ``detect_pii`` finds nothing in a text that does not match it.
PII_PREFILTER_PATTERN = rf"[0-9@=]|AKIA|({_TITLES})\.? |{_INTRODUCTIONS}|({'|'.join(sorted(_TITLE_CASE_GIVEN_NAMES))})[ -]"


class Mention(NamedTuple):
    """A PII character span, ``start`` to ``end``. Mentions of the same entity share a ``value``."""

    start: int
    end: int
    kind: str
    value: str


def detect_pii(text: str) -> list[Mention]:
    """Return the PII mentions in a text, ordered by position.

    Detects street, email, IP and MAC addresses; phone, card, account and ID numbers; secrets; and
    names. A name is recognized by a leading title, introduction or common given name. Its words are
    then matched throughout the text, including on their own or in uppercase.
    """
    candidates = [
        (match.span(match.lastgroup), match.lastgroup)
        for match in _STRUCTURED_PII.finditer(text)
    ]
    candidates += ((span, "address") for span in _find_address_spans(text))
    if names := _find_name_words(text):
        for word in _NAME_WORDS.finditer(text):
            if (name := word[0].lower()) in names:
                candidates.append(
                    (
                        word.span(),
                        "given_name" if name in _NAME_POOL_BY_NAME else "surname",
                    )
                )
    mentions: list[Mention] = []
    for (start, end), kind in sorted(
        candidates, key=lambda entry: (entry[0][0], -entry[0][1])
    ):
        if not mentions or mentions[-1].end <= start:
            mentions.append(
                Mention(start, end, kind, _normalize_value(kind, text[start:end]))
            )
    return mentions


def generate_surrogate(
    kind: str, value: str, pick: Picker, extra_length: int = 0
) -> str:
    """Generate a surrogate with the same type, gender, script and format as ``value``.

    ``pick`` selects each replacement. ``extra_length`` adds characters or name parts to expand the
    value space when a format has no unused values left.
    """

    def substitute_chars(part: str) -> str:
        return "".join(
            pick(_get_replacement_alphabet(char))
            for char in part + part[:1] * extra_length
        )

    def substitute_hex(part: str) -> str:
        alphabets = (
            digits if c in digits else "abcdef" if c.isalpha() else c for c in part
        )
        return "".join(map(pick, [*alphabets, *[digits] * extra_length]))

    match kind:
        case "given_name":
            return "-".join(
                pick(_NAME_POOL_BY_NAME[value]) for _ in range(1 + extra_length)
            )
        case "surname":
            stem = _GENDERED_ENDING.sub("", value)
            return substitute_chars(stem) + value[len(stem) :]
        case "address":
            variable_parts, keywords = (
                _ADDRESS_KEYWORDS.split(value)[offset::2] for offset in (0, 1)
            )
            keywords = [
                pick(digits[1:]) if part.isdigit() else part for part in keywords
            ]
            replacements = (
                re.sub(r"\w+", lambda word: substitute_chars(word[0]), part)
                for part in variable_parts
            )
            return "".join(
                part + keyword for part, keyword in zip(replacements, [*keywords, ""])
            )
        case "email":
            prefix, _, tld = value.rpartition(".")
            return f"{substitute_chars(prefix)}.{tld}"
        case "ip":
            ranges = (
                range(1, 255) if extra_length else _OCTET_RANGES[len(part)]
                for part in value.split(".")
            )
            return ".".join(str(pick(octets)) for octets in ranges)
        case "ipv6":
            return value[:4] + substitute_hex(value[4:])
        case "mac":
            return substitute_hex(value)
        case "card":
            return _append_luhn_digit(value[0] + substitute_chars(value[1:-1]))
        case "iban":
            return _build_iban(value[:2], substitute_chars(value[4:]))
        case "phone":
            return value[0] + substitute_chars(value[1:])
        case "secret" | "key" if re.fullmatch("[0-9a-f]+", value):
            return substitute_hex(value)
    return substitute_chars(value) + "".join(pick(digits) for _ in range(extra_length))


def format_surrogate(kind: str, surrogate: str, original: str) -> str:
    """Apply the original mention's separators and capitalization to a surrogate value."""
    if kind in (*_DIGITS_ONLY_KINDS, "iban"):
        replacements = iter(surrogate)
        return "".join(
            next(replacements) if c.isalnum() else c for c in original
        ) + "".join(replacements)
    if kind in _CASE_INSENSITIVE_KINDS and original.isupper():
        return surrogate.upper()
    if kind == "given_name":
        return surrogate.title()
    if kind in _CASE_INSENSITIVE_KINDS:
        upper_indices = {i for i, char in enumerate(original) if char.isupper()}
        return "".join(
            c.upper() if i in upper_indices else c for i, c in enumerate(surrogate)
        )
    return surrogate


def _find_address_spans(text: str) -> list[tuple[int, int]]:
    """Find the spans of street addresses with a house number, searching only near numbers."""
    windows: list[list[int]] = []
    for number in _NUMBERS.finditer(text):
        start = number.start() - _ADDRESS_WINDOW_CHARS
        end = number.end() + _ADDRESS_WINDOW_CHARS
        if windows and start <= windows[-1][1]:
            windows[-1][1] = end
        else:
            windows.append([max(start, 0), end])
    return [
        match.span()
        for window in windows
        for match in _ADDRESSES.finditer(text, *window)
    ]


def _find_name_words(text: str) -> set[str]:
    """Return the lowercased words of all person names in a text."""
    titles = _TITLES.split("|")
    names = _INTRODUCED_NAMES.findall(text)
    for match in _NAME_RUNS.finditer(text):
        first, dot, rest = match.groups()
        if text[match.start() - 1 : match.start()].isalnum():
            continue
        if first in titles:
            names.append(rest)
        elif (
            not dot
            and _TITLE_CASE_GIVEN_NAMES.intersection(first.split("-"))
            and set(rest.split()) != {first}
        ):
            names.append(first + rest)
    return {
        word.lower()
        for word in _NAME_WORDS.findall(" ".join(names))
        if word not in titles
    }


def _normalize_value(kind: str, raw_value: str) -> str:
    if kind in (*_DIGITS_ONLY_KINDS, "iban"):
        return "".join(filter(str.isalnum, raw_value))
    return raw_value.lower() if kind in _CASE_INSENSITIVE_KINDS else raw_value


@cache
def _get_replacement_alphabet(char: str) -> str:
    """Return substitutes of the same script and class, or ``char`` itself if not alphanumeric."""
    for alphabet in (*_ALPHABETS, *map(str.upper, _ALPHABETS)):
        if char in alphabet:
            return alphabet
    if not char.isalnum():
        return char
    block = map(chr, range(ord(char) // 128 * 128, ord(char) // 128 * 128 + 128))
    return "".join(
        other for other in block if _script_and_case(other) == _script_and_case(char)
    )


def _script_and_case(char: str) -> tuple[str, str]:
    return unicodedata.name(char, "").partition(" ")[0], unicodedata.category(char)


def _append_luhn_digit(number: str) -> str:
    products = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(number)))
    return number + str(-sum(sum(divmod(product, 10)) for product in products) % 10)


def _build_iban(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{country}{98 - number % 97:02d}{account}"
