"""Filter losses in every order, compared with applying the filters one after the other."""

from __future__ import annotations

import itertools
import re

from marquee.llm.filter_audit import audit_orders, failure_cells


def _fails(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }
    return {letter for letter, failed in found.items() if failed}


def test_every_order(spark):
    """Made-up texts: copies across sources, null texts and sources, and texts that fail several filters."""
    long = " ".join(f"w{i}" for i in range(60))
    texts = [long, long, long.upper(), long + " #", "short", "short", None, "", "a " * 80, "A% " * 80, long + "\t|\x0bX", long]
    rows = [(i, t, ("web", None, "", "books")[i % 4], "x", i % 2, int(i % 3 == 0)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([r[:4] for r in rows], "doc_id long, text string, source string, mask string").repartition(3)
    labels = spark.createDataFrame([(r[0], r[4], r[5]) for r in rows if r[0] != 5] + [(99, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_orders(failure_cells(docs, labels)).collect()}

    judged: dict[str, list] = {}
    for i, text, source, _, quality, toxic in rows:
        fails = _fails(text or "") | ({"E"} if (text or "") in [(t or "") for t in texts[:i]] else set())
        judged.setdefault(source or "", []).append((fails, quality == 1 and i != 5, toxic == 1 and i != 5))
    want = {}
    for part, docs_of in judged.items():
        losses = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = docs_of
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                losses[letter] += len(gone)
                redundant = sum(letter in d[0] for d in docs_of) - len(gone)
                alone = sum(d[0] == {letter} for d in docs_of)
                want[part, "".join(order), step] = (len(left), len(gone), redundant, alone, sum(d[1] for d in gone), sum(d[2] for d in gone))
        want |= {k: (*v, losses[k[1][k[2] - 1]]) for k, v in want.items() if k[0] == part}
    assert len(want) == 3 * 120 * 5 and got == want


def test_rows_with_one_id_and_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    twice = spark.createDataFrame([(1, "same", "s"), (1, "same", "s"), (None, "same", "s")], "doc_id long, text string, source string")
    steps = audit_orders(failure_cells(twice, labels)).where("filter_order = 'EABCD' AND step = 1").collect()
    assert [(r.kept, r.removed) for r in steps] == [(1, 2)]
    assert audit_orders(failure_cells(twice.limit(0), labels)).count() == 0
