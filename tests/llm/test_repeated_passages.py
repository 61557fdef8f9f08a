from ratewise.llm.repeated_passages import remove_repeated


def brute_force(rows, window):
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - window + 1):
            run = b" ".join(w[k:k + window])
            first[run] = min(i, first.get(run, i)) if i is not None else first.get(run, float("inf"))
    out = []
    for i, w in words:
        gone = {j for k in range(len(w) - window + 1) if i is not None and first[b" ".join(w[k:k + window])] < i
                for j in range(k, k + window)}
        out.append((str(i), len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out)


def result(docs, window):
    return sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], r["text"])
                  for r in remove_repeated(docs, window=window).collect())


def test_documents(documents):
    want = brute_force([(r["doc_id"], r["text"]) for r in documents.collect()], 50)
    assert result(documents, 50) == want
    assert any(removed for _, _, removed, _ in want)


def test_short_windows_and_odd_rows(make_docs, odd_docs):
    rows = [(3, "a b c d e f g"), (1, "x b c d y e f g"), (2, "e f g a b c"), (2, "e f g"), (5, None), (6, "b c"),
            (7, "b c d e f g b c d"), (None, "b c d")]
    assert result(make_docs(rows), 3) == brute_force(rows, 3)
    assert result(odd_docs, 3) == brute_force([(r["doc_id"], r["text"]) for r in odd_docs.collect()], 3)
    assert remove_repeated(make_docs([])).count() == 0
