"""All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

from feedlake.llm import personal_data as pd


def plain_patterns(text):
    """The patterns applied to the whole text, one after the other."""
    find = lambda pattern: re.finditer(pattern, text)
    spans = [("email", *m.span()) for m in find(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")]
    spans += [("ip", *m.span()) for m in find(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)") if all(int(p) <= 255 for p in m[0].split("."))]
    for m in find(r"[0-9]([\x20-]?[0-9])+"):
        digits = [int(d) for d in m[0] if d.isdigit()]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        if 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in find(r"\+[0-9][\x20().0-9-]+[0-9]") if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_patterns_match_a_plain_search():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("a@.-1205+ (é") for _ in range(rng.randrange(45)))
        assert pd.pattern_spans(text) == plain_patterns(text), text


def test_tagger_learns_its_examples_and_adds_national_phone_numbers(spark):
    tagger = pd.train_tagger(spark)
    for line in pd.EXAMPLES:
        words, before, labels = pd._read_example(line)
        assert list(pd.decode(tagger, [(words, before)])[0]) == labels, line
    text = "Call (617) 555-0199 or write to a.b@example.org. Order 1234567899, 12 May 2021, 10.5.0.1"
    (base, spans), (_, none) = pd.find_spans(tagger, [text, "In 1987 some 120 people paid 1,200.50 for 3 rooms."])
    assert [text[a:b] for _, a, b in base] == ["a.b@example.org", "10.5.0.1"]
    assert [text[a:b] for _, a, b in spans] == ["a.b@example.org", "10.5.0.1", "(617) 555-0199"]
    assert none == []


def test_national_numbers_after_signs_quotes_and_other_numbers(spark):
    """Made-up numbers where no white space stands before the run, or where it has other words first."""
    tagger = pd.train_tagger(spark)
    texts = {
        "tel:030 5550 1234": "030 5550 1234",
        'call "415-555-0133" now': "415-555-0133",
        "b2 415-555-0133": "415-555-0133",
        "(call 415-555-0133)": "415-555-0133",
        "call(415) 555-0133": "(415) 555-0133",
        "at 1" + "x" * 300 + " 415-555-0133": "415-555-0133",
    }
    for (text, number), (_, spans) in zip(texts.items(), pd.find_spans(tagger, list(texts))):
        assert [(kind, text[a:b]) for kind, a, b in spans] == [("phone", number)], text


def test_table_with_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "é a@b.org, +1 202 555 0143", "x"), (3, "same id", "x"), (None, "9" * 200_000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = pd.find_personal_data(df, pd.train_tagger(spark), mask=True).collect()
    assert [(r.row.doc_id, r.row.spans) for r in got] == [(r[0], r[2]) for r in rows]
    found = got[2]
    assert (found.n_email, found.n_ip, found.n_card, found.n_phone) == (1, 0, 0, 1)
    assert found.spans == "email:2:9,phone:11:26" and found.masked == "é <email>, <phone>"
    assert found.base_sha256 == hashlib.sha256(found.spans.encode()).hexdigest()
    assert got[0].masked is None and got[1].masked == "" and got[4].spans == ""
    assert pd.find_personal_data(df.limit(0), pd.train_tagger(spark)).collect() == []


def test_overlapping_spans_are_masked_once():
    assert pd.masked("0123456789", [("ip", 2, 5), ("card", 4, 7), ("phone", 8, 9)]) == "01<ip>7<phone>9"
