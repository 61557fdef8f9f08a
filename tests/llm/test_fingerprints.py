import hashlib

from ratewise.llm.fingerprints import fingerprint_neighbours


def edited_texts(rows):
    texts = [t or "" for _, t in sorted(rows)]
    return [t[:len(t) - len(t) // 4] + texts[(k + 1) % len(texts)][:len(t) // 4] for k, t in enumerate(texts)]


def test_documents(documents):
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    got = sorted(fingerprint_neighbours(documents).collect(), key=lambda r: r["doc_id"])
    assert [r["edited_sha256"] for r in got] == [hashlib.sha256(t.encode()).hexdigest() for t in edited_texts(rows)]
    long = [r for r in got if r["n_chars"] > 2_000]
    assert sum(r["near_edited"] for r in long) / len(long) > 0.6
    assert sum(r["near_next"] for r in long) / len(long) < 0.2
    by_text = {}
    for (_, text), r in zip(sorted(rows), got):
        assert by_text.setdefault(text or "", r["fingerprint"]) == r["fingerprint"]


def test_part_of_a_long_text_is_contained(make_docs):
    long = " ".join(f"w{k}" for k in range(5_000))
    part = " ".join(f"w{k}" for k in range(2_000, 2_400))
    rows = fingerprint_neighbours(make_docs([(1, part), (2, long), (3, "other words " * 50)])).collect()
    near = {r["doc_id"]: r["near_next"] for r in rows}
    assert near[1] == 1.0 and near[2] == 0.0


def test_odd_rows(odd_docs, make_docs):
    got = fingerprint_neighbours(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got)
    assert fingerprint_neighbours(make_docs([])).count() == 0
    alone = fingerprint_neighbours(make_docs([(1, "abcdefgh")])).first()
    assert alone["edited_sha256"] == hashlib.sha256(b"abcdefab").hexdigest()
