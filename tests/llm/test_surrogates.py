"""Surrogates keep identity, format and coreference (all people, numbers and keys are made up)."""

import re

import pytest

from wardstat.llm.surrogates import replace_entities


def _replaced(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in sorted(replace_entities(docs, "key").collect(), key=lambda r: r.doc_id)]


def _luhn(card):
    digits = [int(c) for c in re.sub(r"\D", "", card)][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_one_person_keeps_one_name(spark):
    first, other, plain = _replaced(
        spark, "Mrs. Jane Roe met Mrs. Roe. Jane Roe said hi. Jane left.", "Dr. Jane Roe and Mr. John Roe, Frau Öz, Госпожа Анна Белова.", "Jane Roe has no title here."
    )
    given, family = re.match(r"Mrs\. (\w+) (\w+) met", first).groups()
    assert first == f"Mrs. {given} {family} met Mrs. {family}. {given} {family} said hi. {given} left."
    assert given.endswith("na") and {given, family}.isdisjoint({"Jane", "Roe"})
    found = re.fullmatch(r"Dr\. (\w+) (\w+) and Mr\. (\w+) (\w+), Frau (\w+), Госпожа (\w+) (\w+)\.", other).groups()
    assert found[:2] == (given, family) and found[3] == family and found[2] != given and not found[2].endswith("na")
    assert re.fullmatch("[А-я]+на", found[5]) and "Анна" not in other and "Öz" not in other
    assert plain == "Jane Roe has no title here."


def test_one_number_in_every_format(spark):
    phones = ["+1 (017) 555-7713", "017-555-7713", "017 555 7713", "0175557713"]
    cards = ["4556 7375 8689 9855", "4556-7375-8689-9855", "4556737586899855"]
    *new, spaced, dashed, plain = _replaced(spark, *phones, *cards)
    for old, changed in zip(phones, new, strict=True):
        assert re.sub(r"\d", "0", old) == re.sub(r"\d", "0", changed) and "555" + "7713" not in re.sub(r"\D", "", changed)
    assert len({re.sub(r"\D", "", n)[-10:] for n in new}) == 1 and new[0].startswith("+1 (")
    assert spaced.replace(" ", "") == dashed.replace("-", "") == plain != cards[2] and _luhn(plain)


def test_international_numbers_and_secrets(spark):
    texts = [
        "+44 20 7946 0958", "+49 30 1234567", "01 23 45 67 89", "DE89 3704 0044 0532 0130 00", "DE89370400440532013000",
        "key = sk_live_0175557713abcdefXYZ", "dfd1944d2e84f15e89902e34b677eb5a8a7d42ab", "Ann.Lee@mail.test", "ann.lee@MAIL.test", "10.1.2.3",
    ]
    new = _replaced(spark, *texts)
    assert all(a != b for a, b in zip(texts, new, strict=True))
    assert [n[:3] for n in new[:2]] == ["+44", "+49"]
    account = new[4]
    assert new[3].replace(" ", "") == account and new[3][4::5] == "     "
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert new[5].startswith("key = ") and "0175557713" not in new[5] and "abcdef" not in new[5]
    assert re.fullmatch("[0-9a-f]{40}", new[6])
    assert new[7].lower() == new[8] and re.match(r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}@", new[7])


def test_ordinary_text_stays(spark):
    texts = ["In 2020-01-31 12:30 we sold 1,250 items for 12.50.", "Donaudampfschifffahrtsgesellschaft", "See Miss this", "", None, "version 1.2.3.4.5", "a" * 100_000]
    assert _replaced(spark, *texts) == texts


def test_a_key_is_needed(spark):
    with pytest.raises(ValueError, match="secret key"):
        replace_entities(spark.createDataFrame([], "doc_id long, text string"), "")
