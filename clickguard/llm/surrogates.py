"""Replace personal data by keyed surrogates of the same type, script and format.

Every detected entity is enciphered within its own format: digits stay digits,
vowels vowels and consonants consonants of their script, and check digits stay
right.  The cipher is a permutation without fixed points, so the same entity
always gets the same surrogate, two entities never share one, and none keeps its
value.  No table of entities is gathered: the key alone gives the mapping.  Names
are found after a title or an introduction such as "my name is", or by a common
first name; their parts are replaced wherever the text repeats them.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.words import small_batches

# Letters that stand for each other in a surrogate, by script and kind; ``letters_like`` has those of other scripts.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöùúûü",
    "çñšžćčđ",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
_ALPHABET_OF = {letter: letters for letters in ALPHABETS for letter in letters}
_HEX = "0123456789abcdef"

TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra"
INTRODUCTIONS = "[Mm]y name is|[Nn]ame:|[Ss]igned:?|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]e llamo|[Mm]i nombre es"
# First names common in English, German, French and Spanish that are no other words.
FIRST_NAMES = (
    "Alejandro|Alexander|Alice|Amanda|Andreas|Andrew|Angela|Anna|Anne|Anthony|Antonio|Barbara|Benjamin|Brian|Camille|Carlos|Carmen|"
    "Caroline|Catherine|Charles|Charlotte|Christine|Christopher|Claudia|Daniel|David|Deborah|Diego|Donald|Dorothy|Edward|Elena|"
    "Elizabeth|Emily|Emma|Fernando|Francisco|François|Gabriel|George|Hannah|Hans|Heinrich|Helen|Isabel|Isabelle|Jacques|James|Javier|"
    "Jean|Jennifer|Jessica|Joachim|Johannes|John|Jonathan|José|Joseph|Juan|Julia|Jürgen|Karen|Katharina|Kevin|Klaus|Laura|Linda|Lisa|"
    "Louis|Lucas|Lucía|Luis|Manuel|Margaret|Maria|María|Marie|Martin|Mary|Matthew|Michael|Michel|Miguel|Monika|Nancy|Nicolas|Olivia|"
    "Pablo|Patricia|Paul|Pedro|Peter|Philippe|Pierre|Rachel|Rebecca|Richard|Robert|Sabine|Samuel|Sandra|Sarah|Sophie|Stefan|Stephen|"
    "Steven|Susan|Thomas|Timothy|Ursula|Walter|William|Wolfgang"
)
# Names that are also common words: at the start of a sentence they count as those.
WORDS_TOO = frozenset(
    "Art Baker Banks Bill Bishop Black Bond Brook Brown Bush Carpenter Chance Christian Church Cook Cross Day Dean Drew Faith Field "
    "Fisher Ford Forest Fox Frank Gold Grace Grant Gray Green Hall Hill Hope House Hunt Hunter Ivy Jack Joy King Lake Lane Little Long "
    "Love Mark Marks Marsh Mason May Miles Miller Moon More Page Park Parks Pat Pierce Pope Price Ray Rich Rob Rose Sharp Short Small "
    "Smart Snow Stone Strong Summer Sunny Taylor Walker Ward Waters Wells West White Will Wise Wood Woods Young".split()
)
_EMAIL = r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+"
_SECRET = r"(?:password|passwd|secret|token|api[_-]?key)\s*[=:]\s*[\"']?(?P<secret>[\w/+-]{8,})|(?P<access_key>\bAKIA[0-9A-Z]{16}\b)"
_NUMBER_LIKE = re.compile(r"[+(]?\d[\d ().-]{5,}\d")
_NUMBERS = re.compile(
    r"(?<![\d.])(?P<ip>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})(?![\d.]*\d)"
    r"|(?<![\d-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\d-]*\d)"
    r"|(?<!\d)(?P<card>\d(?:[ -]?\d){12,18})(?!\d)"
    r"|(?<!\d)(?P<phone>\+?\d{0,3}[ .-]?\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]?\d{3,4})(?!\d)|(?<!\d)(?P<long_phone>\+\d{8,15}|0[1-9]\d{7,10})(?!\d)"
)
PARTICLES = "van|von|vom|zu|zur|der|den|ter|de|del|della|di|da|do|dos|du|la|le|bin|ibn|al|el|y"
_CASED = [c for c in map(chr, range(0x80, 0x2E00)) if c.lower() != c.upper()]
_UPPER = "A-Z" + "".join(c for c in _CASED if c != c.lower())
_MARKS = "".join(c for c in map(chr, range(0x300, 0x1E00)) if unicodedata.category(c) in ("Mn", "Mc"))
_LETTER = rf"(?:[^\W\d_]|[{_MARKS}])"
_WORD = rf"[{_UPPER}](?:(?:['’](?={_LETTER}{{2}})|-(?=[{_UPPER}]))?{_LETTER})+"
_PART = rf"(?:(?:{PARTICLES})[ -])*(?:[{_UPPER}]\. ?)*{_WORD}"
# Without capitals nothing shows where a name ends, so it has three words at most.
_UNCASED = rf"[^\W\d_A-Za-z{''.join(_CASED)}]{_LETTER}*"
_NAME = rf"\b(?:(?:{TITLES})\.? )+(?P<name>{_PART}(?: {_PART})*|{_UNCASED}(?: {_UNCASED}){{0,2}})"
_SURNAMES = rf"(?: {_PART})+"
_IBAN = r"(?<![A-Za-z0-9])(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])"
_IPV6 = r"(?<![\w:.])(?P<ipv6>(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"
# A pattern is tried only on texts that contain one of its marks.
PATTERNS = (
    (("@",), re.compile(f"(?P<email>{_EMAIL})")),
    (("=", ":", "AKIA"), re.compile(_SECRET, re.IGNORECASE)),
    (tuple(TITLES.split("|")), re.compile(_NAME)),
    (("name", "Name", "igned", "heiße", "appelle", "llamo", "nombre"), re.compile(rf"\b(?:{INTRODUCTIONS}),? (?P<name>{_PART}{_SURNAMES})")),
    (tuple(FIRST_NAMES.split("|")), re.compile(rf"\b(?P<name>(?:{FIRST_NAMES})\b{_SURNAMES})")),
    ((":",), re.compile(_IPV6)),
    (tuple("0123456789"), re.compile(_IBAN)),
)


def _round(key: bytes, kind: str, number: int, value: int) -> int:
    return int.from_bytes(hashlib.blake2b(f"{kind}:{number}:{value}".encode(), key=key, digest_size=32).digest())


def permuted(key: bytes, kind: str, digits: list[int], sizes: list[int]) -> list[int]:
    """Another value of the same mixed-radix number: a keyed permutation without fixed points."""
    half = (len(sizes) + 1) // 2
    left_size, right_size = prod(sizes[:half]), prod(sizes[half:])
    if left_size * right_size < 2:
        return digits
    value = 0
    for digit, size in zip(digits, sizes):
        value = value * size + digit
    left, right = divmod(value, right_size)
    for k in range(6):
        left = (left + _round(key, kind, 2 * k, right)) % left_size
        right = (right + _round(key, kind, 2 * k + 1, left)) % right_size
    left, right = divmod((left * right_size + right + 1) % (left_size * right_size), right_size)
    for k in reversed(range(6)):
        right = (right - _round(key, kind, 2 * k + 1, left)) % right_size
        left = (left - _round(key, kind, 2 * k, right)) % left_size
    value, out = left * right_size + right, []
    for size in reversed(sizes):
        value, digit = divmod(value, size)
        out.append(digit)
    return out[::-1]


@lru_cache(1 << 16)
def letters_like(letter: str) -> str | None:
    """The letters or digits that may replace a lower-case one; None for other characters."""
    if letter in _ALPHABET_OF:
        return _ALPHABET_OF[letter]
    if letter.isdecimal():
        zero = ord(letter) - unicodedata.decimal(letter)
        return "".join(map(chr, range(zero, zero + 10)))
    if not letter.isalpha():
        return None
    # Scripts begin at multiples of 128.
    first, kind = ord(letter) & ~127, unicodedata.category(letter)
    near = [c for c in map(chr, range(first, first + 128)) if unicodedata.category(c) == kind and c not in _ALPHABET_OF]
    found = "".join(c for c in near if len(c.upper()) == 1 and c.upper().lower() == c)
    return found if letter in found else None


def same_format(key: bytes, kind: str, text: str, alphabet: str | None = None) -> str:
    """Exchange each letter and digit within its alphabet; other characters and upper case stay."""
    low = [c.lower() if len(c.lower()) == 1 else c for c in text]
    letters = [alphabet if alphabet and c in alphabet else letters_like(c) for c in low]
    at = [k for k, found in enumerate(letters) if found]
    frame = "".join("9" if found and found[0].isdecimal() else "a" if found else "" for found in letters)
    new = permuted(key, f"{kind}:{frame}", [letters[k].index(low[k]) for k in at], [len(letters[k]) for k in at])
    out = list(text)
    for k, index in zip(at, new):
        letter = letters[k][index]
        out[k] = letter.upper() if text[k] != low[k] else letter
    return "".join(out)


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_check_digits(country: str, account: str) -> str:
    """The two digits that make an international account number valid."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country) + '00') % 97:02}"


def is_meant(kind: str, text: str) -> bool:
    """Whether a match is what its pattern looks for; other codes and times have the same form."""
    if kind == "iban":
        plain = text.replace(" ", "")
        return iban_check_digits(plain[:2], plain[4:]) == plain[2:4]
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(text)
        except ValueError:
            return False
        return any(c.isdecimal() for c in text) and any(len(group) > 2 for group in text.split(":"))
    return True


def _ipv6_surrogate(key: bytes, text: str) -> str:
    """Another address with zeros in the same groups, so that short forms stay short."""
    groups = [int(g, 16) for g in ipaddress.IPv6Address(text).exploded.split(":")]
    used = [k for k, g in enumerate(groups) if g]
    for k, g in zip(used, permuted(key, f"ipv6:{used}", [groups[k] - 1 for k in used], [0xFFFF] * len(used))):
        groups[k] = g + 1
    new = ipaddress.IPv6Address(":".join(f"{g:x}" for g in groups))
    new = new.compressed if "::" in text else ":".join(f"{g:x}" for g in groups)
    return new.upper() if text != text.lower() else new


@lru_cache(1 << 16)
def _name_part(key: bytes, part: str) -> str:
    """The surrogate of one word of a name; the last letter keeps the gender where a script has capitals."""
    if part in PARTICLES.split("|"):
        return part
    kept = len(part) > 1 and (part[-1] == "." or part[-1].lower() != part[-1].upper())
    return same_format(key, "name", part[:-1]) + part[-1] if kept else same_format(key, "name", part)


@lru_cache(1 << 16)
def surrogate(key: bytes, kind: str, text: str) -> str:
    """The replacement of one entity."""
    zeros = {ord(c) - unicodedata.decimal(c) for c in text if c.isdecimal()}
    if kind in ("ip", "ssn", "card", "phone", "long_phone") and len(zeros) == 1 and zeros != {ord("0")}:
        zero = zeros.pop()
        plain = text.translate({zero + k: str(k) for k in range(10)})
        return surrogate(key, kind, plain).translate({ord("0") + k: chr(zero + k) for k in range(10)})
    if kind == "email":
        name, _, host = text.rpartition("@")
        host, dot, top = host.rpartition(".")
        return f"{same_format(key, 'mailbox', name)}@{same_format(key, 'host', host)}{dot}{top}"
    if kind == "ip":
        parts = [int(p) for p in text.split(".")]
        return ".".join(map(str, permuted(key, kind, parts, [256] * 4))) if max(parts) < 256 else same_format(key, kind, text)
    if kind == "card":
        # The last digit keeps its distance from the valid one, so one mapping serves all numbers.
        digits = re.sub(r"\D", "", text)
        body = same_format(key, "card", digits[:-1])
        last = int(check_digit(body)) + int(digits[-1]) - int(check_digit(digits[:-1]))
        new = iter(body + str(last % 10))
        return re.sub(r"\d", lambda _: next(new), text)
    if kind == "iban":
        plain = text.replace(" ", "")
        account = same_format(key, f"iban:{plain[:2]}", plain[4:])
        new = iter(plain[:2] + iban_check_digits(plain[:2], account) + account)
        return re.sub(r"[^ ]", lambda _: next(new), text)
    if kind == "ipv6":
        return _ipv6_surrogate(key, text)
    if kind == "access_key":
        return text[:4] + same_format(key, kind, text[4:])
    if kind == "secret" and not set(text.lower()) - set(_HEX):
        return same_format(key, "hexadecimal", text, _HEX)
    if kind == "name":
        return re.sub(r"[^ .-]+\.?", lambda part: _name_part(key, part[0]), text)
    return same_format(key, kind.removeprefix("long_"), text)


_RUN = re.compile(rf"[\w{_MARKS}]+")
_BEGINS = re.compile(r"(?:\A|[.!?:\n][\"'”’)]*)\s*\Z")


def _follows(text: str, at: int, forms: set[str]) -> bool:
    """Whether one of the ``forms`` is the next word after ``at``."""
    word = re.compile(rf" ({_WORD})").match(text, at)
    return bool(word) and word[1] in forms


def repeated_names(text: str, names: list[str]) -> Iterator[tuple[int, int, str]]:
    """Where a text has words of the ``names`` found in it, also in capitals.

    A name that is a common word too, such as Will or Brown, is left alone where
    it begins a sentence, unless another word of a name follows.
    """
    parts = {part for name in names for part in re.split("[ .-]+", name) if len(part) > 1} - set(PARTICLES.split("|"))
    forms = {form for part in parts for form in (part, part.upper()) if len(form) == len(part)}
    if not forms:
        return
    # Whole words are looked up, so many names in a long text cost no more than few.
    found = [m for m in _RUN.finditer(text) if m[0] in forms]
    joined = sorted((form for form in forms if not _RUN.fullmatch(form)), key=len, reverse=True)
    if joined:
        found += re.finditer(rf"(?<![\w{_MARKS}])(?:{'|'.join(map(re.escape, joined))})(?![\w{_MARKS}])", text)
    for m in found:
        if m[0] in WORDS_TOO and _BEGINS.search(text, max(0, m.start() - 8), m.start()) and not _follows(text, m.end(), forms):
            continue
        yield *m.span(), "name"


def entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, type) of the personal data in a text, in order and without overlap."""
    found = []
    for marks, pattern in PATTERNS:
        if any(mark in text for mark in marks):
            found += [(*m.span(m.lastgroup), m.lastgroup) for m in pattern.finditer(text) if is_meant(m.lastgroup, m[m.lastgroup])]
    found += repeated_names(text, [text[start:end] for start, end, kind in found if kind == "name"])
    for run in _NUMBER_LIKE.finditer(text):
        found += [(*m.span(), m.lastgroup) for m in _NUMBERS.finditer(text, *run.span())]
    found.sort(key=lambda e: (e[0], -e[1]))
    apart: list[tuple[int, int, str]] = []
    for entity in found:
        if not apart or entity[0] >= apart[-1][1]:
            apart.append(entity)
    return apart


def replaced(key: bytes, text: str) -> tuple[str, list[dict]]:
    """A text with all entities replaced, and where each surrogate lies in it."""
    parts, marks, done, shift = [], [], 0, 0
    for start, end, kind in entities(text):
        new = surrogate(key, kind, text[start:end])
        parts += [text[done:start], new]
        marks.append({"type": kind, "start": start + shift, "length": len(new), "surrogate": new})
        done, shift = end, shift + len(new) - (end - start)
    return "".join([*parts, text[done:]]), marks


_ENTITY = pa.struct([("type", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("surrogate", pa.string())])


def replace_personal_data(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Replace personal data in ``text_col`` and list the surrogates in the new column ``entities``.

    The same ``key`` gives the same surrogates in every run.  A null text stays
    null and has no entities.  An ``entities`` column that ``docs`` already has is
    replaced; all other columns stay.
    """
    docs = docs.drop("entities")
    kind = "array<struct<type: string, start: bigint, length: bigint, surrogate: string>>"

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            at = batch.schema.get_field_index(text_col)
            rows = [(None, []) if x is None else replaced(key, x) for x in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array([text for text, _ in rows], batch.schema.field(at).type)
            marks = pa.array([found for _, found in rows], pa.list_(_ENTITY))
            yield pa.RecordBatch.from_arrays([*columns, marks], [*batch.schema.names, "entities"])

    return docs.mapInArrow(replace, docs.withColumn("entities", F.lit(None).cast(kind)).schema)


def collisions(before: DataFrame) -> DataFrame:
    """Surrogates that more than one value of ``before(type, value, surrogate)`` has; none, if all is well."""
    return before.groupBy("type", "surrogate").agg(F.countDistinct("value").alias("values")).where("values > 1")
