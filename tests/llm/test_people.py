"""People, cards and addresses keep one stand-in in every form. All values are made up for the test."""

from __future__ import annotations

import re
from ipaddress import ip_address
from time import perf_counter

from shelfmark.llm.surrogates import Pseudonymizer, _check_digit, _replace, new_key

STAND_INS = Pseudonymizer(b"key")


def new(text: str) -> str:
    return _replace(STAND_INS, text)[0]


def test_one_person_has_one_name_in_every_form():
    doctor, mister = new("Dr. Xaver Stone"), new("Mr. Xaver Stone")
    assert doctor.removeprefix("Dr. ") == mister.removeprefix("Mr. ") != "Xaver Stone"
    assert new("Mary SMITH").split()[1] == new("Mary Smith").split()[1].upper()
    again = new("Mary Smith called. SMITH left, then Smith came back.")
    family = again.split()[1]
    assert again.split(". ")[1] == f"{family.upper()} left, then {family} came back." and family != "Smith"


def test_given_names_stay_distinct_whatever_the_title():
    names = [a + b + c for a in "BTZ" for b in "aeiou" for c in "lnst"]
    found = {new(f"{title} {name} Stone").split()[1] for name in names for title in ("Mr", "Mrs", "Dr")}
    assert len(found) == len(names)


def test_names_with_apostrophes_hyphens_and_particles():
    for text, kept in (("Mr. O'Brien rang", "O'"), ("Mr. von Berg rang", "von "), ("Ms Smith-Jones rang", "-"), ("Maria de la Cruz rang", "de la ")):
        found = new(text)
        assert kept in found and found.endswith(" rang")
        assert not any(name in found for name in ("Brien", "Berg", "Smith", "Jones", "Cruz", "Maria"))
    pair = new("Ms Smith-Jones met Jones.")
    assert re.search(r"-(\w+) met (\w+)\.", pair).group(1) == re.search(r"-(\w+) met (\w+)\.", pair).group(2)


def test_people_without_a_listed_name_are_found_by_what_stands_around():
    for text in (
        "my name is Priya Raghunathan.", "My name is Priya.", "Kind regards,\nPriya Raghunathan\nHead of Sales",
        "Priya Raghunathan <priya@example.org> wrote", "Full name: Priya van Raghunathan", "Patient: Priya Raghunathan",
    ):
        found = new(f"{text} Then Priya left.")
        assert "Priya" not in found and "Raghunathan" not in found
        assert found.split()[-2] in found[: -len(found.split()[-2]) - 7]
        assert found.startswith(text[: text.index("Priya")]) and ("Sales" in text) == ("Head of Sales" in found)
    for clean in ("Kind regards,\nThe Library Team", "Regards,\nAcme Support", "Help Desk (help@", "sincerely, it was Monday"):
        assert new(clean) == clean


def test_long_texts_take_time_in_proportion():
    for piece in ("Ab-", "Ab ", "AB", "My name is ", "regards, "):
        begin = perf_counter()
        _replace(STAND_INS, piece * (1_000_000 // len(piece)))
        assert perf_counter() - begin < 60


def test_cards_stay_valid_and_keep_their_issuer():
    for card in ("4111 1111 1111 1111", "5500-0000-0000-0004", "340000000000009"):
        found = re.sub(r"\D", "", new(f"card {card}."))
        assert found[:4] == re.sub(r"\D", "", card)[:4] and found != re.sub(r"\D", "", card)
        assert _check_digit(found[:-1]) == found[-1]
    wrong = re.sub(r"\D", "", new("card 4111 1111 1111 1112."))
    assert _check_digit(wrong[:-1]) != wrong[-1]


def test_long_internet_addresses():
    for address in ("2001:db8::8a2e:370:7334", "2001:0db8:0000:0000:0000:8a2e:0370:7334"):
        found = new(f"from {address} today").split()[1]
        assert ip_address(found) == ip_address(new("from 2001:db8::8a2e:370:7334 today").split()[1]) != ip_address(address)
    for clean in ("at 12:30:45 today", "std::vector and a::b", "ratio 1:2"):
        assert _replace(STAND_INS, clean)[0] == clean


def test_keys_are_random():
    assert new_key() != new_key() and len(new_key()) == 64
