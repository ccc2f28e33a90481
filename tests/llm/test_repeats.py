"""Removal of repeated passages against a direct search for every string."""

import random
from collections import Counter

import pytest

from obsflow.llm import repeats
from tests.llm.docs import documents, prose


def plain_removal(rows):
    """What remains of every distinct (doc_id, text), by a table of all strings seen so far."""
    seen, out = set(), {}
    for i, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            part = data[at:at + 100]
            if part in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(part)
        out[i, text] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    return out


@pytest.mark.parametrize(("common_runs", "bytes_at_once"), [(20_000, 1 << 20), (1, 1 << 20), (1, 1000)])
def test_repeats_match_direct_search(spark, monkeypatch, common_runs, bytes_at_once):
    monkeypatch.setattr(repeats, "RUNS_PER_GROUP", 50)
    monkeypatch.setattr(repeats, "COMMON_RUNS", common_runs)
    monkeypatch.setattr(repeats, "BYTES_AT_ONCE", bytes_at_once)
    rng = random.Random(7)
    passages = [prose(rng, n) for n in (15, 20, 22, 25, 60, 200)]
    rows = []
    for i in range(120):
        parts = [prose(rng, rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            cut = rng.randint(0, len(p) // 3)
            parts += [p[cut:len(p) - rng.randint(0, len(p) // 3)], prose(rng, rng.randint(0, 9))]
        rows.append((i, rng.choice(["", " ", "é"]).join(parts)))
    rows += [(200, None), (201, ""), (202, "a" * 99), (203, "b" * 100), (204, "b" * 101), (205, "ab" * 400), (206, "é\U0001F600" * 60),
             (207, passages[5]), (208, passages[5]), (209, "Long " * 30000), (None, passages[5] + "x"), (10, rows[10][1])]
    expected = plain_removal(rows)
    found = repeats.remove_repeats(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == Counter((i, expected[i, t]) for i, t in rows)
    text = {i: (t or "").encode() for i, t in rows}
    for r in found:
        assert r.n_bytes == len(text[r.doc_id]) == len(r.kept) + sum(s.end - s.start for s in r.spans)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:], strict=False))


def test_no_group_holds_all_copies_of_a_common_string(spark, monkeypatch):
    """A passage in every document, each time in other surroundings."""
    monkeypatch.setattr(repeats, "COMMON_RUNS", 20)
    monkeypatch.setattr(repeats, "RUNS_PER_GROUP", 50)
    whole = repeats._repeated_strings

    def bounded(group):
        assert len(group) <= 200, "a group grows with the number of documents"
        return whole(group)

    monkeypatch.setattr(repeats, "_repeated_strings", bounded)
    rng = random.Random(3)
    passage = prose(rng, 22)[:110]
    rows = [(i, f"{prose(rng, 20)} {passage} {prose(rng, 20)}") for i in range(400)]
    expected = plain_removal(rows)
    found = repeats.remove_repeats(documents(spark, rows)).collect()
    assert {(r.doc_id, bytes(r.kept)) for r in found} == {(i, expected[i, t]) for i, t in rows}


def test_no_documents(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
