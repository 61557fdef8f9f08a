import random
from collections import Counter

import pytest

from ratewise.llm import spelling as S


def near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute_force(texts, min_length=6, min_count=5, dominance=5):
    counts = Counter(w for t in texts for w in S.WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    found = {w: [v for v in words if near(v, w)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in found.items() if vs}
    form = {w: f for w, f in form.items() if words[f] >= dominance * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, str(form.get(w)), root(w), n, len(found[w]), words[form[w]] if w in form else 0) for w, n in words.items())


def result(docs, **options):
    return sorted((r["word"], str(r["form"]), r["root"], r["n"], r["n_near"], r["form_n"] or 0)
                  for r in S.spelling_variants(docs, **options).collect())


def test_one_edit_pairs():
    rng = random.Random(1)
    for _ in range(300):
        words = list({"".join(rng.choice("abc") for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(0, 60))})
        want = sorted(tuple(sorted((a, b))) for k, a in enumerate(words) for b in words[:k] if near(a, b))
        assert sorted(tuple(sorted(pair)) for pair in S.one_edit_pairs(words)) == want


def test_acceptor_is_minimal():
    arcs, final = S.minimal_acceptor(sorted(a + b + "ing" for a in "kmr" for b in ("eep", "end")))
    reached, open_states = {0}, [0]
    while open_states:
        for state in arcs[open_states.pop()].values():
            if state not in reached:
                reached.add(state)
                open_states.append(state)
    # k, m and r lead to one state; "eep" and "end" part after the e and meet again before "ing".
    assert len(reached) == 9 and len(final & reached) == 1


@pytest.mark.parametrize("together", [S.COUNTED_TOGETHER, 3])
def test_variants_match_brute_force(make_docs, monkeypatch, together):
    monkeypatch.setattr(S, "COUNTED_TOGETHER", together)
    rng = random.Random(3)
    stems = ["".join(rng.choice("abÉé") for _ in range(rng.randint(6, 9))) for _ in range(12)]
    # Words misspelt on purpose, the more seldom the further from the stem.
    words = []
    for stem in stems:
        words += [stem] * 400
        for times in (60, 30, 8, 5):
            at = rng.randrange(len(stem))
            stem = stem[:at] + rng.choice(["", "a", "bé"]) + stem[at + 1:]
            words += [stem] * times
    rng.shuffle(words)
    rows = [(k, " ".join(words[k::40])) for k in range(40)]
    want = brute_force([t for _, t in rows])
    assert result(make_docs(rows)) == want
    assert any(row[1] not in ("None", row[2]) for row in want)


def test_odd_rows(odd_docs, make_docs):
    texts = [r["text"] for r in odd_docs.collect()]
    assert result(odd_docs, min_count=1) == brute_force(texts, min_count=1)
    assert result(make_docs([])) == []
