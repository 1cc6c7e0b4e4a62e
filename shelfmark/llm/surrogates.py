"""Replacing personal data in texts by consistent stand-ins.

Detected are e-mail addresses, phone numbers, payment card numbers, IP addresses, national
identity numbers of the form 123-45-6789, and people. A person is found by a title, by a known given
name, by words that introduce one ("my name is", "kind regards,") or by an e-mail address behind the name.
Phone numbers may be international with a plus sign, in any grouping, or national: with an area
code set apart, as ten digits of a North American number, or with a leading 0. Family names may have
an apostrophe, hyphens or particles, as in O'Brien, Smith-Jones or von Berg. Where a text names
a person so, the same names standing alone elsewhere in it are replaced as well.

Every stand-in comes from a keyed permutation of all values of the same format: digits stay
digits, vowels stay vowels and consonants consonants of the same alphabet and case, and
separators stay in place. Given names of the lists below are exchanged within the list of the
same gender and script. All other names have one permutation, whatever stands before them and in
whatever case they are written. A permutation never maps two values to one, so different people stay
different and one person stays the same everywhere, in every document and run with the same
key, without any shared table. It walks on where a result would collide with other values: a number
above 255 in an IP address, or a made-up name that is on a list. Cards keep their first four digits, and
a valid check digit stays valid. A very short value can by chance be its own stand-in: three letters
with one in about two thousand keys.

Whoever has the key can undo the permutation. Keep it secret, or use ``new_key`` and forget it.

Null texts stay null and empty ones empty. Texts without personal data come back unchanged.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Letters that take each other's place, by alphabet: vowels, then consonants.
_CLASSES = (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789",
    "àáâäèéêëìíîïòóôöùúûü", "çñßšžýčřďťňł", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ", "ÇÑŠŽÝČŘĎŤŇŁ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)
_CLASS_OF = {letter: (k, i) for k, letters in enumerate(_CLASSES) for i, letter in enumerate(letters)}
_HEX = ("0123456789abcdef",)
_HEX_OF = {digit: (0, i) for i, digit in enumerate(_HEX[0])}

# Given names by gender and script.
GIVEN_NAMES = {
    ("female", "latin"): """Alice Amelia Anna Barbara Camille Carmen Caroline Charlotte Claire Clara
        Elena Elizabeth Emily Emma Eva Frances Hannah Helen Isabel Jane Jessica Julia Karen Katharina Laura
        Linda Lisa Louise Lucia Margaret Maria Marie Martha Mary Nancy Olivia Patricia Petra Sandra Sarah
        Sofia Sophie Susan Teresa Ursula""".split(),
    ("male", "latin"): """Alexander Andreas Anthony Antonio Carlos Charles Christian Daniel David
        Diego Edward Felix Francisco Frank George Hans Henri Henry Jacques James Javier Jean John Joseph
        Juan Karl Lucas Luis Manuel Mark Martin Matthew Michael Miguel Patrick Paul Peter Philippe Pierre
        Richard Robert Stefan Thomas Walter William Wolfgang""".split(),
    ("female", "cyrillic"): "Анна Вера Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    ("male", "cyrillic"): "Алексей Андрей Владимир Дмитрий Иван Михаил Николай Олег Павел Пётр Сергей Юрий".split(),
}
# Titles and the gender they tell, if any.
TITLES = {
    "Mr": "male", "Mrs": "female", "Ms": "female", "Miss": "female", "Dr": None, "Prof": None,
    "Herr": "male", "Frau": "female", "Monsieur": "male", "Madame": "female", "Mme": "female",
    "Señor": "male", "Señora": "female", "Sr": "male", "Sra": "female", "Господин": "male", "Госпожа": "female",
}
_LIST_OF = {name: group for group, names in GIVEN_NAMES.items() for name in names}
_LISTED = frozenset(_LIST_OF)

_WORD = r"[^\W\d_a-zà-öø-ÿа-я][^\W\d_]+"
_NAME = rf"(?:[A-Z]['’])?{_WORD}(?:-{_WORD}){{0,5}}"
# Particles of family names.
_PARTICLES = r"(?:(?:von|van|vom|zu|zum|de|del|della|der|den|di|da|dos|du|la|le|ten|ter|bin|ibn|al)\ ){1,3}"
_PART = re.compile(_WORD)
_CONTACTS = re.compile(
    rf"""(?P<email>(?<![\w.%+-])[\w.%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{{2,}})
    |(?P<ssn>(?<![\w-])[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}(?![\w-]))
    |(?P<card>(?<![\w.-])(?:[0-9]{{4}}(?P<gap>[ -]?)[0-9]{{4}}(?P=gap)[0-9]{{4}}(?P=gap)[0-9]{{1,7}}|3[47][0-9]{{2}}[ -]?[0-9]{{6}}[ -]?[0-9]{{5}})(?![\w-]))
    |(?P<ip6>(?<![\w:.])(?=[A-Fa-f:]*[0-9])(?=[0-9A-Fa-f:]*::|(?:[0-9A-Fa-f]+:){{7}})[0-9A-Fa-f]{{0,4}}(?::[0-9A-Fa-f]{{0,4}}){{2,7}}(?![\w:]))
    |(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){{3}}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?\w))
    |(?P<phone>(?<![\w.])(?:\+[0-9]{{1,3}}[ .-]?)?(?:\([0-9]{{2,4}}\)[ .-]?|(?<=[ .-])[0-9]{{2,4}}[ .-]|(?<![0-9])[0-9]{{3}}[ .-])[0-9]{{3,4}}[ .-]?[0-9]{{3,4}}(?![\w-])
        |(?<![\w.])\+[0-9]{{1,3}}[ .-]?[0-9](?:[ .-][0-9]{{2}}){{4}}(?![\w-])
        |(?<![\w.])\+[0-9](?:[ ./()-]{{0,2}}[0-9]){{7,14}}(?![0-9])
        |(?<![\w.])1?[2-9][0-9]{{2}}[2-9][0-9]{{6}}(?![\w-]|\.[0-9])
        |(?<![\w.])0[1-9](?:[0-9]{{8,9}}|[0-9]{{1,3}}[ /-][0-9]{{6,8}}|(?:[ .-][0-9]{{2}}){{4}}|[0-9]{{1,2}}(?:[ .-][0-9]{{2}}){{3}})(?![\w-]|\.[0-9]))""",
    re.VERBOSE,
)
# What stands before the national number: a country code, or the 1 of a North American number.
_COUNTRY = re.compile(
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})|1(?=[2-9][0-9]{9}$)"
)
# Words that can follow a given name at the start of a sentence or in a heading. Alone they are no names.
_NO_NAMES = frozenset(
    """A After All Also And Are As At Because Before But By Can Did Do Does For From Had Has Have He Her His How
    If In Into Is It Its No Not Of On Or Our Said She So That The Their Then There These They This To Was We Were
    What When Where Which Who Why Will With You Your Der Die Das Und Le La Les Et El Los Las""".split()
)
# Those who sign or send without being one person.
_ROLES = """Accounts Admin Administration Billing Board Care Centre Center Committee Company Customer Department Desk
    Editor Editors Group Help Info Library Management News Newsletter Office Press Sales Service Services Staff
    Support Team""".split()
# What introduces the name of a person.
_INTRODUCTIONS = r"""\b(?:[Mm]y\ (?:full\ )?name\ is|(?:[Ff]ull|[Ff]irst|[Ll]ast|[Pp]atient)\ name:|[Pp]atient:|[Ss]igned\ by
    |[Ss]incerely,|[Rr]egards,|[Yy]ours\ truly,)\s{1,4}"""
_SURE = rf"(?!(?:{'|'.join(sorted(_NO_NAMES.union(_ROLES)))})\b){_NAME}\b"
_INTRODUCED = rf"{_SURE}(?:\ (?:{_PARTICLES})?{_SURE})?(?!\ (?:{'|'.join(_ROLES)})\b)"
_SENDER = rf"\b{_SURE}\ (?:{_PARTICLES})?{_SURE}(?=\ ?[<(][\w.%+-]{{1,64}}@)"
_PEOPLE = re.compile(
    rf"""(?P<titled>\b(?:{"|".join(TITLES)})\b\.?\ (?:{_PARTICLES}{_NAME}|{_NAME}(?:\ (?:{_PARTICLES})?{_NAME})?))
    |(?P<introduction>{_INTRODUCTIONS})(?P<introduced>{_INTRODUCED})
    |(?P<sender>{_SENDER})
    |(?P<named>\b(?:{"|".join(sorted(_LISTED))})\ (?:{_PARTICLES})?{_NAME})
    |(?P<alone>\b{_WORD}\b)""",
    re.VERBOSE,
)
# Most texts have no digit or @, no capitalised word that is a title or listed name, and nothing that
# introduces a name. Telling so is much faster than trying the patterns above at every place.
_MARKS = re.compile(r"[0-9@]|::")
_CAPITALISED = re.compile(r"[A-ZÀ-ÞА-Я]\w+")
_TELLING = _LISTED | TITLES.keys()
_INTRODUCING = ("name is", "name:", "atient:", "igned by", "incerely,", "egards,", "ours truly,")
_ADDRESSED = re.compile(r"[<(][\w.%+-]{1,64}@")


def new_key() -> str:
    """A random secret, for stand-ins that nobody can undo or produce again."""
    return secrets.token_hex(32)


def _check_digit(digits: str) -> str:
    """The last digit that makes a card number valid after ``digits``."""
    doubled = "0246813579"  # twice each digit, with its digits added up
    total = sum(int(doubled[int(d)] if i % 2 == 0 else d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


class Pseudonymizer:
    """Stand-ins for values of each kind under one secret key."""

    def __init__(self, key: bytes) -> None:
        self._key = hashlib.sha256(key).digest()

    def _number(self, *parts: object) -> int:
        told = "\x1f".join(map(str, parts)).encode()
        return int.from_bytes(hashlib.blake2b(told, key=self._key, digest_size=32).digest(), "big")

    def permute(self, value: str, tweak: str, classes_: tuple = _CLASSES, class_of: dict = _CLASS_OF) -> str:
        """Maps ``value`` one to one onto the values of the same format.

        The letters and digits are split in two halves; each in turn is shifted by a keyed
        function of the other, which can be undone and therefore merges nothing.
        """
        places = [i for i, letter in enumerate(value) if letter in class_of]
        classes = [class_of[value[i]][0] for i in places]
        digits = [class_of[value[i]][1] for i in places]
        sizes = [len(classes_[k]) for k in classes]
        form = "".join(letter if letter not in class_of else chr(class_of[letter][0]) for letter in value)
        middle = len(digits) // 2
        halves = [slice(0, middle), slice(middle, len(digits))]
        for turn in range(6 if middle else 1):
            shifted, other = halves[(turn + 1) % 2], halves[turn % 2]
            shift = self._number(tweak, form, turn, digits[other] if middle else "")
            for i in range(shifted.start, shifted.stop):
                shift, step = divmod(shift, sizes[i])
                carried = digits[i] + step
                digits[i] = carried % sizes[i]
                # Long values use up the number; the places before feed a new one.
                if not shift:
                    shift = self._number(tweak, form, turn, i, digits[other] if middle else "")
        letters = list(value)
        for i, k, digit in zip(places, classes, digits, strict=True):
            letters[i] = classes_[k][digit]
        return "".join(letters)

    def _walk(self, value: str, tweak: str, valid: Callable[[str], bool] = lambda _: True) -> str:
        """Follows the permutation from ``value`` to the next valid result.

        Among valid values this is again one to one. A value that comes back to itself stays.
        """
        found = self.permute(value, tweak)
        while not valid(found):
            found = self.permute(found, tweak)
        return found

    def name(self, name: str) -> str:
        """The stand-in for one given or family name, written in the same case."""
        plain = name.capitalize()
        group = _LIST_OF.get(plain)
        if group is None:
            new = self._walk(name.lower(), "name", lambda n: n.capitalize() not in _LISTED)
            return "".join(n.upper() if old.isupper() else n for old, n in zip(name, new, strict=True))
        names = GIVEN_NAMES[group]
        # A keyed rotation of a keyed order: no name of the list stays the same.
        order = sorted(names, key=lambda n: self._number("order", group, n))
        new = order[(order.index(plain) + 1 + self._number("turn", group) % (len(names) - 1)) % len(names)]
        return new.upper() if name.isupper() else new

    def replace(self, kind: str, value: str) -> str:
        """The stand-in for a detected ``value``."""
        if kind == "email":
            name, _, domain = value.lower().rpartition("@")
            host, _, ending = domain.rpartition(".")
            found = f"{self.permute(name, domain)}@{self.permute(host, 'host')}.{ending}"
            return "".join(new.upper() if old.isupper() else new for old, new in zip(value, found, strict=True))
        if kind == "ip":
            return self._walk(value, kind, lambda v: all(int(part) < 256 for part in v.split(".")))
        if kind == "ip6":
            try:
                digits = f"{int(IPv6Address(value)):032x}"
            except ValueError:
                return value  # a time or another number with colons
            return str(IPv6Address(int(self.permute(digits, kind, _HEX, _HEX_OF), 16)))
        if kind == "card":
            return self._card(value)
        if kind == "phone":
            country = found.group() if (found := _COUNTRY.match(value)) else ""
            return country + self._national(value[len(country) :])
        return self._digits(value, kind)

    def _digits(self, value: str, kind: str) -> str:
        """Exchanges the digits only, so that one number has one stand-in in every layout."""
        digits = iter(self.permute(re.sub(r"\D", "", value), kind))
        return re.sub(r"[0-9]", lambda _: next(digits), value)

    def _card(self, value: str) -> str:
        """A card number of the same issuer, whose check digit is right if that of ``value`` is."""
        digits = re.sub(r"\D", "", value)
        if _check_digit(digits[:-1]) == digits[-1]:
            new = digits[:4] + self.permute(digits[4:-1], f"card {digits[:4]}")
            new += _check_digit(new)
        else:
            new = digits[:4] + self._walk(
                digits[4:], f"other {digits[:4]}", lambda rest: _check_digit(digits[:4] + rest[:-1]) != rest[-1]
            )
        found = iter(new)
        return re.sub(r"[0-9]", lambda _: next(found), value)

    def _national(self, value: str) -> str:
        """Like :meth:`_digits`, but leading zeros stay: they are left out after a country code."""
        digits = re.sub(r"\D", "", value)
        number = digits.lstrip("0")
        found = self._walk(number, "phone", lambda n: not n.startswith("0"))
        new = iter(found.rjust(len(digits), "0"))
        return re.sub(r"[0-9]", lambda _: next(new), value)

    def person(self, value: str, start: int) -> tuple[str, dict[str, str]]:
        """``value`` with stand-ins for the names from ``start`` on, and that of each name."""
        new = {name: self.name(name) for name in _PART.findall(value[start:])}
        return value[:start] + _PART.sub(lambda found: new[found.group()], value[start:]), new

    def replace_people(self, text: str) -> tuple[str, int]:
        """``text`` with stand-ins for people, and the number of places replaced."""
        people, alone = {}, {}
        for found in _PEOPLE.finditer(text):
            if found.lastgroup != "alone" and found.group() not in people:
                titled = found.lastgroup == "titled"
                start = found.group().index(" ") + 1 if titled else len(found["introduction"] or "")
                people[found.group()], names = self.person(found.group(), start)
                alone = names | alone
        alone = {name: new for name, new in alone.items() if name not in _NO_NAMES}
        alone |= {name.upper(): new.upper() for name, new in alone.items()}
        replaced = 0

        def stand_in(found: re.Match) -> str:
            nonlocal replaced
            new = (alone if found.lastgroup == "alone" else people).get(found.group())
            replaced += new is not None
            return found.group() if new is None else new

        return (_PEOPLE.sub(stand_in, text) if people else text), replaced


def replace_personal_data(
    df: DataFrame, key: str, text: str = "text", count: str | None = None
) -> DataFrame:
    """``df`` with personal data in ``text`` replaced; all rows and other columns stay.

    ``key`` is the secret; the same key gives the same stand-ins. ``count`` names a column for
    the number of replaced values, which is replaced if it exists.
    """
    result = T.StructType([T.StructField("text", T.StringType()), T.StructField("n", T.LongType())])

    @F.arrow_udf(result)
    def replaced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        stand_ins = Pseudonymizer(key.encode())
        for batch in batches:
            done = [_replace(stand_ins, value.as_py()) for value in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())],
                names=["text", "n"],
            )

    columns = [c for c in df.columns if c != count]
    done = df.select(*columns, replaced(F.col(text)).alias("__replaced"))
    kept = [F.col("__replaced.text").alias(c) if c == text else F.col(c) for c in columns]
    return done.select(*kept, *([F.col("__replaced.n").alias(count)] if count else []))


def _replace(stand_ins: Pseudonymizer, text: str | None) -> tuple[str | None, int]:
    if not text:
        return text, 0
    contacts = people = 0
    if _MARKS.search(text):
        text, contacts = _CONTACTS.subn(lambda found: stand_ins.replace(found.lastgroup, found.group()), text)
    introduced = any(words in text for words in _INTRODUCING) or _ADDRESSED.search(text)
    if introduced or not _TELLING.isdisjoint(_CAPITALISED.findall(text)):
        text, people = stand_ins.replace_people(text)
    return text, contacts + people
