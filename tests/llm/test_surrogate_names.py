"""Names and numbers in all the forms that are found; people and numbers are made up for the test."""

from __future__ import annotations

import pytest

from clickguard.llm import surrogates

KEY = b"made up for the test"


def test_a_name_is_replaced_wherever_it_recurs():
    text, found = surrogates.replaced(KEY, "Dr Anna Schmidt came. Schmidt said that Anna's dog left. SCHMIDT! Schmidtstadt")
    names = [f["surrogate"] for f in found]
    assert text.count("Schmidt") == 1 and "Anna" not in text and text.endswith(" Schmidtstadt")
    assert names[0] == f"{names[2]} {names[1]}" and names[3] == names[1].upper()


@pytest.mark.parametrize("name", ["O'Brien", "Anna Maria Lopez Garcia", "Smith-Jones", "J. R. Miller", "Ludwig van Bergen", "Łukasz Żak", "王小明", "محمد علي", "अनिता"])
def test_no_part_of_a_name_stays(name):
    text, found = surrogates.replaced(KEY, f"Then Dr {name}, who left")
    assert len(found) == 1 and found[0]["length"] == len(name) and text.startswith("Then Dr ") and text.endswith(", who left")
    new = found[0]["surrogate"]
    assert all(a != b for a, b in zip(name.split(" "), new.split(" ")) if a != "van")


def test_the_possessive_is_no_part_of_a_name():
    assert surrogates.replaced(KEY, "Mr Smith's car")[0].endswith("'s car")


@pytest.mark.parametrize("zero", ["0", "٠", "०"])
def test_numbers_keep_their_digits_but_not_their_value(zero):
    digits = str.maketrans({str(k): chr(ord(zero) + k) for k in range(10)})
    for number in ("+49 170 555 0199", "10.20.30.40", "4111 1111 1111 1111"):
        text, found = surrogates.replaced(KEY, f"call {number.translate(digits)} now")
        plain = surrogates.replaced(KEY, f"call {number} now")[0]
        assert len(found) == 1 and text == plain.translate(digits) and number not in plain


def test_card_numbers_keep_apart_and_keep_their_validity():
    """Made-up numbers: half of them have a valid last digit."""
    numbers = [f"{4_000_000_000_000_000 + k * 7_919}" for k in range(4000)]
    numbers += ["4000000000000002", "3173516101830496"]
    new = [surrogates.surrogate(b"k" * 16, "card", n) for n in numbers]
    assert len(set(new)) == len(set(numbers))
    for old, made in zip(numbers, new):
        assert (surrogates.check_digit(old[:-1]) == old[-1]) == (surrogates.check_digit(made[:-1]) == made[-1])


@pytest.mark.parametrize("text", ["we met John Smith there", "my name is Zorba Quill and", "Ich heiße Uwe Krause."])
def test_names_without_a_title_are_found(text):
    new, found = surrogates.replaced(KEY, text)
    assert [f["type"] for f in found] == ["name"] and not set(new.split()) & {"John", "Smith", "Zorba", "Quill", "Uwe", "Krause."}


def test_common_words_that_are_names_too_stay():
    text, found = surrogates.replaced(KEY, "Mr Will Brown came. Will you? Brown sugar. Then Brown left. Will Brown too")
    assert "Will you? Brown sugar." in text and len(found) == 4 and "Then Brown" not in text and "Will Brown" not in text


@pytest.mark.parametrize("number", ["0301234567", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "2001:db8::ff00:42:8329", "fe80:1:2:3:4:5:6:7"])
def test_numbers_without_separators_accounts_and_long_addresses(number):
    """Made-up or documented sample numbers."""
    text, found = surrogates.replaced(KEY, f"use {number}, or not")
    assert len(found) == 1 and number not in text and text.startswith("use ") and text.endswith(", or not")
    assert surrogates.is_meant(found[0]["type"], found[0]["surrogate"])


def test_accounts_and_addresses_keep_apart():
    accounts = {f"DE{surrogates.iban_check_digits('DE', str(k))}{k}" for k in range(370400440532013000, 370400440532015000)}
    addresses = {f"2001:db8::{k:x}" for k in range(1, 2000)}
    for kind, values in (("iban", accounts), ("ipv6", addresses)):
        new = {surrogates.surrogate(KEY, kind, v) for v in values}
        assert len(new) == len(values) and not any(surrogates.surrogate(KEY, kind, v) == v for v in values)


@pytest.mark.parametrize("text", ["at 10:20:30 sharp", "std::add", "a::b", "code AB12 CDEF GH90 12XY", "version 1.2.3"])
def test_other_codes_stay(text):
    assert surrogates.replaced(KEY, text) == (text, [])
