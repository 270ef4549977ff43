import hashlib

import pytest
from pyspark.sql import functions as F

from stellate.llm.line_dedup import SeenLines, dedup_document_lines, dedup_lines, line_hashes, repeated_lines
from tests.llm.texts import ODD, documents, invent

WHITE = " \t\n\x0b\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def dedup(texts, least=10):
    """The lines that each of the texts, in order of id, keeps."""
    holder = {}
    for i, text in texts:
        for line in (text or "").split("\n"):
            holder[key(line)] = min(i, holder.get(key(line), i))
    return {i: [x for x in (text or "").split("\n") if len(key(x)) < least or holder[key(x)] == i] for i, text in texts}


@pytest.mark.parametrize("batches", [1, 2, 7])
def test_lines_match_plain_python(spark, batches):
    lines = ["This line stands in very many texts", " this LINE stands in very many texts\t", "short", "", "ÀÉÎ àéî öüß ÀÉÎ",
             "àéî àéî öüß àéî", *(invent(s, 3, 9) for s in range(40))]
    texts = [*ODD, *("\n".join(lines[(s * k) % len(lines)] for k in range(s % 9)) + "\n" * (s % 3) for s in range(200))]
    texts[50] = "\n".join(f"line number {n % 5000} of a long text" for n in range(40_000))
    texts[90] = texts[50]
    docs = documents(spark, texts).withColumn("n_lines", F.lit("clash"))
    rows = dedup_lines(docs, batches, runs_per_level=2).collect()
    want = dedup(list(enumerate(texts, 1)))
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id - 1]
        assert (row.text or "").split("\n") == (want[row.doc_id] or [""])
        assert row.n_lines == len((text or "").split("\n")) and row.n_dropped == row.n_lines - len(want[row.doc_id])


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = documents(spark, ["a line of some length", "a line of some length\nand another of its own", None])
    rows = dedup_lines(docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))).collect()
    assert sorted((r.doc_id or 0, r.text or "", r.n_dropped) for r in rows) == sorted(
        [(1, "a line of some length", 0), (2, "and another of its own", 1), (3, "", 0)] * 2
        + [(0, "a line of some length", 0), (0, "a line of some length\nand another of its own", 0), (0, "", 0)])
    assert dedup_lines(docs.limit(0)).count() == 0


def test_runs_are_merged_and_never_share_a_line(spark):
    seen = SeenLines(spark, runs_per_level=2)
    for start in range(1, 8):
        batch = documents(spark, [f"line number {n} of the batch" for n in range(start * 3)], start * 100)
        assert repeated_lines(line_hashes(batch), seen).count() == (start - 1) * 3
    assert [len(level) for level in seen.levels] == [1, 1, 1]
    assert sum(run.count() for level in seen.levels for run in level) == 21


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_table_matches_plain_python(spark, data_root, folder):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()]
    want = {(i, len((text or "").split("\n")), len((text or "").split("\n")) - len(kept),
             hashlib.sha256("\n".join(kept).encode()).hexdigest())
            for (i, text), kept in zip(docs, dedup(docs).values(), strict=True)}
    rows = dedup_document_lines(spark, f"{data_root}/{folder}").select("doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert {tuple(r) for r in rows.collect()} == want
