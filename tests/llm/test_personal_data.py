"""Personal data against the plain patterns, and identifiers that only their context gives away."""

from __future__ import annotations

import random
import re
import time

from footfall.llm import personal_data
from footfall.llm.storage import scratch

# The patterns as they are defined; searching long texts with them can take quadratic time.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def counts(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(n) <= 255 for n in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def test_finders_equal_the_plain_patterns():
    draw = random.Random(5)
    hits = dict.fromkeys(PLAIN, 0)
    for alphabet in ("a.@-b", "+12345678 (", "123.45.67", "01.2 -", "+1 (2)-.", "0123456789", "a1@.+ é", "40- "):
        for _ in range(3000):
            text = "".join(draw.choices(alphabet, k=draw.randint(0, 40)))
            for kind, finder in zip(personal_data.KINDS, personal_data.FINDERS):
                expected = [m.span() for m in re.finditer(PLAIN[kind], text) if counts(kind, m[0])]
                assert list(finder(text)) == expected, (kind, text)
                hits[kind] += len(expected)
    assert min(hits.values()) > 50


def test_very_long_runs_take_linear_time():
    began = time.time()
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "+1 " * 700_000, "a@" * 1_000_000, "a1@b.c " * 100_000):
        spans = [s for finder in personal_data.FINDERS for s in finder(text)]
        list(personal_data.others(text, sorted(spans)))
    assert time.time() - began < 30


def found(spark, rows: list[tuple]) -> list[tuple]:
    # Columns named like those of intermediate steps do no harm.
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, row int, mentions string")
    with scratch(spark) as space:
        result = personal_data.scan(docs, space).collect()
    assert len(result) == len(rows)
    return sorted(((r["doc_id"] or -1, [(s["kind"], s["start"], s["end"]) for s in r["spans"]]) for r in result), key=str)


def test_contexts_reveal_identifiers_of_other_forms(spark):
    # All numbers and addresses are made up for the test.
    rows = [(i, f"You can call me at +1 (555) 01{i:02}-4477 today, order {i}00-99312 is paid.") for i in range(30)]
    rows += [(100, "You can call me at 5550199-44 today."), (101, "Your order 5550199-77 is paid."), (102, None), (103, ""), (103, "")]
    # Known from one context, an identifier is known in others.
    rows += [(104, "Ring 5550199-44 or not.")]
    rows += [(105, "u1@site.example"), (106, "at u1@site.example"), (107, "u1@site.example is it")]
    spans = dict(found(spark, rows))
    assert [spans[i] for i in (105, 106, 107)] == [[("email", s, s + 15)] for s in (0, 3, 0)]
    assert spans[100] == [("likely_phone", 19, 29)]
    assert spans[104] == [("likely_phone", 5, 15)]
    assert spans[101] == spans[102] == spans[103] == []
    assert spans[3] == [("phone", 19, 37)]


def test_second_round_learns_from_the_first(spark):
    # All addresses and names are made up for the test.
    rows = [(i, f"mail to someone u{i}@site.example now") for i in range(28)]
    # Six names stand where addresses do, and elsewhere beside one that is new.
    rows += [(90 + i, f"mail to someone name-{i}88 now") for i in range(6)]
    rows += [(100 + i, f"signed up as name-{i}88 yesterday") for i in range(6)]
    rows += [(110, "signed up as name-999 yesterday"), (111, "nothing here 123456 at all")]
    spans = dict(found(spark, rows))
    assert spans[100] == [("likely_email", 13, 21)]
    assert spans[110] == [("likely_email", 13, 21)]
    assert spans[111] == []


def test_empty_table(spark):
    assert found(spark, []) == []
