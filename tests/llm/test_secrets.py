import hashlib
import re

from ratewise.llm import secrets

# All credentials below are made up for these tests.
LIVE = "q7Zk2Lw9Xv4Tn8Rb3Yc6Hd1M"
EXAMPLE = "Zx81kQp04LmN77vBt35RsW29"


def plain_spans(text):
    found = []
    for m in re.finditer(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo]"""
                         r"""[Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, m.end(), "assign")] * (len(m[2]) >= 8)
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found)]


def test_base_spans_match_the_plain_patterns(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    got = secrets.digest_spans(secrets.scan(documents)).collect()
    assert len(got) == len(texts)
    found = 0
    for r in got:
        want = plain_spans(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [s for s in r["spans"].split(",") if s and not s.startswith("owned")] == want
        found += len(want)
    assert found


def test_widely_owned_strings_are_examples(make_docs):
    docs = make_docs([(1, f"see {LIVE} here", "a"), (2, f"the sample {EXAMPLE}", "a"), (3, f"docs: x {EXAMPLE}", "b"),
                      (4, EXAMPLE, "c"), (5, EXAMPLE, "d"), (6, EXAMPLE, None), (7, f"token = '{EXAMPLE}'", "e")])
    rows = {r["doc_id"]: r["spans"] for r in secrets.scan(docs).collect()}
    assert [(s["kind"], s["start"], s["end"], s["live"]) for s in rows[1]] == [("owned", 4, 28, True)]
    assert all(rows[k] == [] for k in range(2, 7))
    # Spans of the plain patterns stay, marked as published.
    assert [(s["kind"], s["live"], s["owners"], s["repositories"]) for s in rows[7]] == [("assign", False, 6, 6)]


def test_code_points_and_odd_rows(odd_docs, make_docs):
    hexadecimal = "0123456789abcdef" * 2
    row = secrets.digest_spans(secrets.scan(make_docs([(1, f"🔑é {hexadecimal} ſecret=abcdefgh1")]))).first()
    assert (row["spans"], row["n_assign"], row["n_hex"]) == ("hex:3:35", 0, 1)
    assert len(secrets.scan(odd_docs).collect()) == odd_docs.count()
    assert secrets.digest_spans(secrets.scan(make_docs([]))).count() == 0
