from collections import defaultdict

import duckdb

from ratewise.llm import exact_dedup
from ratewise.llm.exact_dedup_sql import EXACT_DUPLICATES_SQL

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def test_matches_sql(spark, data_dir):
    got = exact_dedup.exact_duplicates_report(spark, f"{data_dir}/sf0.001").select(COLUMNS).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/sf0.001/documents.parquet'")
    assert sorted(map(tuple, got)) == sorted(con.sql(EXACT_DUPLICATES_SQL).fetchall())
    assert any(not row["kept"] for row in got)


def test_only_ascii_letters_fold(make_docs):
    rows = exact_dedup.mark_duplicates(make_docs([(1, "ÄB"), (2, "Äb"), (3, "äb"), (4, "ab "), (5, "AB")])).collect()
    assert {r["doc_id"]: r["keep_id"] for r in rows} == {1: 2, 2: 2, 3: 3, 4: 4, 5: 5}


def test_odd_rows(odd_docs):
    groups = defaultdict(list)
    for r in odd_docs.collect():
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in r["text"] or "")
        groups[text].append(r["doc_id"])
    want = sorted((str(i), str(max((x for x in ids if x is not None), default=None)), len(ids))
                  for ids in groups.values() for i in ids)
    got = exact_dedup.mark_duplicates(odd_docs).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"]) for r in got) == want


def test_dropping_keeps_one_text_of_each_and_all_columns(odd_docs):
    kept = exact_dedup.drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    # Rows that repeat both id and text share one verdict; null and empty texts are equal.
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "3", "5", "5", "6", "7", "7", "8", "None"]


def test_empty_table(make_docs):
    assert exact_dedup.mark_duplicates(make_docs([])).count() == 0
    assert exact_dedup.drop_duplicates(make_docs([])).count() == 0
