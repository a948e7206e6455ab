import random
import re

from ranklab.llm import personal_data
from tests.llm.samples import frame

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, body):
    digits = [int(c) for c in body if c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in body.split("."))
    if kind == "card":
        twice = [d if n % 2 == 0 else sum(divmod(2 * d, 10)) for n, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def invented_texts():
    """Addresses and numbers made up for the test, whole, broken and run together."""
    rng = random.Random(2)
    parts = ["a.b@c.de", "x@y", "q@w.er_t@y.ui", "4111 1111 1111 1111", "4111111111111112", "1.2.3.4.5.6.7.8", "300.1.1.1", "007.1.1.1",
             "+1 (212) 555-0100", "+1", "é", "😀", " ", "-", ".", "@", "1", "22", "+", "word", "\n", "5500-0000-0000-0004", "_@a.b", "a@b.c@d.e"]
    return ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(0, 25))) for _ in range(400)]


def test_checked_spans_match_plain_patterns(spark):
    rows = list(enumerate([*invented_texts(), None, "", "7" * 3000, "a" * 50000, "a." * 20000 + "@", "x@" + "b." * 9000 + "c"]))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in personal_data.find(frame(spark, rows)).collect()}
    for i, text in rows:
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() if len(text or "") < 9000 or "b." in text
                for m in re.finditer(p, text or "") if passes(k, m[0])]
        assert got[i] == want, text[:200]


def test_candidates_need_agreeing_labelers(spark):
    # Made up for the test: announced phone numbers against numbers that count something.
    rows = [(n, f"please call phone 212-555-{1000 + n} today") for n in range(40)]
    rows += [(100 + n, f"see table 10{n} 2000 300 and page 77 {n} 12345") for n in range(80)]
    got = {r.doc_id: len(r.added) for r in personal_data.find(frame(spark, rows)).collect()}
    assert all(got[n] == 1 for n in range(40)) and not any(got[100 + n] for n in range(80))


def test_masking_keeps_rows_and_columns(spark):
    docs = frame(spark, [(1, "to a@b.cd or 1.2.3.4."), (2, None), (None, "none"), (3, "é+1 212 555 0100é")])
    masked = personal_data.mask(docs)
    assert masked.columns == docs.columns
    got = {r.doc_id: (r.text, r.n_chars) for r in masked.collect()}
    assert got == {1: ("to <email> or <ip>.", 19), 2: (None, None), None: ("none", 4), 3: ("é<phone>é", 9)}
    assert personal_data.mask(docs.limit(0)).count() == 0
