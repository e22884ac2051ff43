"""All persons, numbers and secrets here are made up for the tests."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import functions as F

from tessera.llm import surrogates
from tessera.llm.names import FEMALE, GIVEN_NAMES, MALE

KEY = "test key"


def test_each_kind_is_replaced_in_its_form(documents):
    cases = {
        "mail Ann.34@mail7.example.com!": r"mail [A-Z][a-z]{2}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com!",
        "éa.1@b.fr, x": r"\w\w\.\d@\w\.fr, x",
        "at 97.51.17.173.": r"at (\d{1,3}\.){3}\d{1,3}\.",
        "+1 (017) 555-7713 or": r"\+1 \(\d{3}\) \d{3}-\d{4} or",
        "7536784127813050 4845168114407329": r"\d{16} \d{16}",
        'TOKEN = "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"!!': r'TOKEN = "[0-9A-F]{40}"!!',
        "password: hunter22x then": r"password: [a-z]{6}\d\d[a-z] then",
        "Mrs. Anna Kovacs said": r"Mrs\. [A-Z][a-z]+ [A-Z][a-z]{4}s said",
        "id 123-45-6789": r"id \d{3}-\d\d-\d{4}",
    }
    rows = {r.doc_id: r.text for r in surrogates.replace_entities(documents(list(cases)), KEY).collect()}
    for i, (text, form) in enumerate(cases.items()):
        assert re.fullmatch(form, rows[i]) and rows[i] != text, (text, rows[i])


def test_names_keep_gender_and_stay_the_same_person(documents):
    texts = ["Mr John Smith came. Mr Smith sat; Smith's friend called John Smith. Smithson and Johnny left.",
             "Mrs. Anna Kovacs and Dr. Maria Smith", "Frau Zelda Kovacs", "Smith alone"]
    rows = {r.doc_id: r.text for r in surrogates.replace_entities(documents(texts), KEY).collect()}
    john, smith = re.match(r"Mr (\w+) (\w+) came", rows[0]).groups()
    assert rows[0] == f"Mr {john} {smith} came. Mr {smith} sat; {smith}'s friend called {john} {smith}. Smithson and Johnny left."
    anna, kovacs, maria, other = re.fullmatch(r"Mrs\. (\w+) (\w+) and Dr\. (\w+) (\w+)", rows[1]).groups()
    zelda, same = re.fullmatch(r"Frau (\w+) (\w+)", rows[2]).groups()
    latin = GIVEN_NAMES[r"^\p{IsLatin}"]
    assert john in latin[MALE] and {anna, maria, zelda} <= set(latin[FEMALE]) and len({anna, maria, zelda}) == 3
    assert (other, same) == (smith, kovacs) and not {john, smith, anna, kovacs} & {"John", "Smith", "Anna", "Kovacs"}
    assert rows[3] == texts[3]


def test_many_given_names_stay_distinct(documents):
    texts = [f"Mrs {a}{b}{c}a Berg" for a in "BCDFGKLMN" for b in "aeiou" for c in "lmnrs"]
    made = [r.text for r in surrogates.replace_entities(documents(texts), KEY).collect()]
    assert len(set(made)) == len(texts) and not set(made) & set(texts)


def test_national_phone_numbers(documents):
    phones = ["06 12 34 56 78", "01.23.45.67.89", "0612345678", "030 1234567", "(030) 1234567", "089/12345678", "0171-1234567", "0221 12 34 56 78",
              "912 345 678", "612 34 56 78", "91 234 56 78", "612345678", "020 7946 0958", "07911 123456", "+33 6 12 34 56 78", "0049 30 1234567",
              "+49 30 1234567", "+34 912 345 678"]
    rows = {r.doc_id: r.text for r in surrogates.replace_entities(documents([f"Tel. {p}, or" for p in phones]), KEY).collect()}
    for i, phone in enumerate(phones):
        form = re.sub(r"\d", r"\\d", re.escape(phone))
        assert re.fullmatch(rf"Tel\. {form}, or", rows[i]) and sum(a != b for a, b in zip(rows[i][5:], phone)) > 4, (phone, rows[i])
    clean = ["01.02.2024 10:30", "01-02-2024", "2024-05-06 07:08:09", "1 912 345 678 people", "912.345.678", "$912 345 678", "912 345 678 €", "0.6123456789",
             "in 1998 2003 2010", "10 000 000", "007 2024", "part a_612345678", "3.0612345678", "05/06/2024", "12 345 678", "612 345"]
    rows = {r.doc_id: r.text for r in surrogates.replace_entities(documents(clean), KEY).collect()}
    assert rows == dict(enumerate(clean))


def test_ordinary_text_stays(documents):
    clean = ["Ken Griffey Sr. He played well. He won.", "I asked the Dr. The answer was no. The end.", "1998 1999 2000 2001", "1998-1999-2000-2001 2002",
             "2020-01-02 2021-03-04", "ISBN 9783161484100 and 978-3-16-148410-0", "at 1700000000123 ms", "The secret: patience", "token: ordinary words",
             "std::vector and abc::def at 12:30:45", "0.12345678901234567"]
    rows = {r.doc_id: r.text for r in surrogates.replace_entities(documents(clean), KEY).collect()}
    assert rows == dict(enumerate(clean))


def test_more_kinds_and_valid_card_numbers(documents):
    cases = {"secret: abc123de": r"secret: [a-z]{3}\d{3}[a-z]{2}", "'token': 'abcdefgh'": r"'token': '[a-z]{8}'", "secret=abcdefgh": "secret=[a-z]{8}",
             "from 2001:db8::ff00:42:8329": "from [0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{2}:[0-9a-f]{4}",
             "2001:0DB8:0000:0000:0000:ff00:0042:8329.": r"(?:[0-9a-fA-F]{4}:){7}[0-9a-fA-F]{4}\.", "Sr. García vino": r"Sr\. [A-Z]\w+ vino"}
    cards = ["4111 1111 1111 1111", "3782-822463-10005", "5555555555554444", "4222222222222"]  # numbers for testing payments
    rows = {r.doc_id: r.text for r in surrogates.replace_entities(documents([*cases, *cards]), KEY).collect()}
    for i, (text, form) in enumerate(cases.items()):
        assert re.fullmatch(form, rows[i]) and rows[i] != text, (text, rows[i])
    for i, card in enumerate(cards, len(cases)):
        digits = [int(d) for d in re.sub(r"\D", "", rows[i])][::-1]
        assert sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) in range(0, 200, 10)
        assert rows[i] != card and re.sub(r"\d", "0", rows[i]) == re.sub(r"\d", "0", card)


def test_no_stored_file_holds_an_original(spark, documents):
    texts = ["Mrs. Quillfeather Zanzibarova wrote to quillfeather@zanzibar.example", "Mr Zanzibarova, password: quillfeather7"] * 2
    surrogates.replace_entities(documents(texts), KEY).collect()
    files = [file for file in Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")).rglob("*") if file.is_file()]
    assert files and not [file for file in files if re.search(b"(?i)quillfeather|zanzibar", file.read_bytes())]


def test_same_entity_same_surrogate_and_all_distinct(documents):
    texts = [f"card {10 ** 15 + i}" for i in range(300)] + [f"{c}@{d}.org" for c in "abcdefgh" for d in "abcdefgh"]
    texts += ["Card 1000-0000-0000-0007 again", "A@B.org"]
    rows = {r.doc_id: r.text for r in surrogates.replace_entities(documents(texts), KEY).collect()}
    assert re.sub(r"\D", "", rows[364]) == re.sub(r"\D", "", rows[7])
    assert rows[365].lower() == rows[301]
    made = [rows[i] for i in range(364)]
    assert len(set(made)) == 364 and not set(made) & set(texts)


def test_clean_and_odd_rows_stay(documents, odd_texts):
    clean = [*odd_texts, "In 2024 we sold 1,200 units at 3.5% and 10:30.", "version 1.2.3 of a_b-c", "Dr no"]
    docs = documents(clean).withColumn("match", F.lit("extra")).withColumn("entity", F.lit(None).cast("string"))
    done = surrogates.replace_entities(docs, KEY)
    assert done.columns == docs.columns
    assert sorted(done.collect()) == sorted(docs.collect())
    assert surrogates.replace_entities(docs.limit(0), KEY).count() == 0
