"""Personal data in made-up texts; no name, address or number here belongs to anyone."""

import random
import re

from pyspark.sql import functions as F

from plantwatch.llm import personal_data as P

SCHEMA = "doc_id long, text string, row string, kind string, item string"
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        return 14 <= len(digits) <= 19 and (doubled + sum(digits[::-2])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def by_format(text):
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(P.KINDS)
                  for m in re.finditer(FORMATS[kind], text or "") if passes(kind, m.group()))


def test_known_formats_equal_plain_expressions(spark):
    pick = random.Random(2)
    parts = ["a", "b.c", "@", ".", "_", "1", "25", "256", "0.1", "+4", "-", " ", "(", ")", "é", "😀", chr(0xE000), "\n", "x@y.z",
             "4111 1111 1111 1111", "10.0.0.1", "+1 (743) 555-3824", ""]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(1, 40))) for _ in range(3000)]
    texts += [None, "", "1" * 5000, "a" * 5000, "a@b" + ".c" * 50_000, "1 " * 50_000, "+" + "1." * 20_000,
              "4111-1111-1111-1111", "a@b.c_d@e.f", "a@b.c%%d@e.f", texts[0]]
    docs = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], SCHEMA).repartition(8)
    found = {r.doc_id: [tuple(s) for s in r.known] for r in P.find_personal_data(docs).collect()}
    assert found == {i: by_format(text) for i, text in enumerate(texts)}
    assert P.find_personal_data(docs.limit(0)).count() == 0


def test_context_gives_unseen_identifiers_away(spark):
    texts = [f"Please call me at +1 (743) 555-38{i:02} today" for i in range(20)]
    texts += ["or call me at 0555 123 456 now", "dial extension 0555 123 456 again"]
    texts += [f"dial extension 0555 123 4{i} again" for i in range(60, 80)]
    texts += [f"order number {i}{i}{i}00 has left" for i in range(100, 140)] + ["order number +1 (743) 555-3801 has left"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in P.find_personal_data(docs).collect()}
    new = {i: [texts[i][s.start : s.end] for s in r.spans if s not in r.known] for i, r in found.items() if r.spans != r.known}
    assert new == {20: ["0555 123 456"], 21: ["0555 123 456"]}
    assert all(P.KINDS[s.kind] == "phone" for i in new for s in found[i].spans)
