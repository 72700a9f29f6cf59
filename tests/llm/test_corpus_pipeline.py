"""Test the corpus pipeline on synthetic documents that each target a specific stage."""

from collections import Counter

import corpus_pipeline
from pacegrid.operators.relational import create_local_df
from pacegrid.storage import materialize
from tests.llm.helpers import prose
from tests.support import data_files, sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, toxic int"

CLEAN, TOXIC = range(200), range(200, 260)
NOTICE = "all rights\nare hereby\nreserved"
TEXTS = {
    **{n: prose(n, 50) for n in CLEAN},
    **{n: f"{prose(n, 20)} skrell {prose(n + 99, 20)} grobnak" for n in TOXIC},
    300: f"{prose(1300, 50)}\n{NOTICE}",
    301: f"{prose(1301, 50)}\n{NOTICE}",
    302: NOTICE,
    400: prose(1400, 60_000),
    401: prose(1400, 60_000) + " more",
    500: None,
    501: "",
    None: prose(1600, 50),
}


def write_tables(spark, data_dir, documents, labels):
    create_local_df(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_local_df(spark, labels, LABELS_SCHEMA).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = [
        (n, t, None, ["a", None][(n or 0) % 2], t and len(t) or 0)
        for n, t in TEXTS.items()
    ]
    labels = [(n, int(n in TOXIC)) for n in [*CLEAN, *TOXIC]]
    input_dir = write_tables(spark, tmp_path, [*rows, rows[0]], labels)
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    docs_df = docs_df.selectExpr("*", "1 as score", "2 as removed_lines", "3 as copy")
    input_columns, results = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        assert sorted_rows(
            docs_df.select("score", "removed_lines", "copy").distinct()
        ) == [(1, 2, 3)]
        docs_df = materialize(stage(spark, docs_df, input_dir))
        results.append(docs_df.collect())

    non_toxic, line_deduped, doc_deduped, mixed, encoded = (
        Counter(r.doc_id for r in rows) for rows in results
    )
    assert non_toxic == Counter([0, *TEXTS.keys() - set(TOXIC)])
    assert non_toxic - line_deduped == Counter([302])
    line_deduped_by_id = {row.doc_id: (row.text, row.n_chars) for row in results[1]}
    assert line_deduped_by_id[300][0] == TEXTS[300]
    assert line_deduped_by_id[301] == (prose(1301, 50), len(prose(1301, 50)))
    assert line_deduped - doc_deduped == Counter([0, 401, 501])
    assert mixed.keys() == doc_deduped.keys() and set(mixed.values()) == {1, 2}
    assert encoded == mixed
    assert all(bool(row.token_ids) == (row.doc_id != 500) for row in results[-1])


def test_rerun_on_empty_tables_is_idempotent(spark, tmp_path, capsys):
    input_dir = write_tables(spark, tmp_path, [], [])
    output_dir = tmp_path / "out"
    assert corpus_pipeline.run(spark, input_dir, str(output_dir)).collect() == []
    initial_files = data_files(output_dir)
    assert "token_ids" in corpus_pipeline.run(spark, input_dir, str(output_dir)).columns
    corpus_pipeline.main([input_dir, str(output_dir)])
    assert capsys.readouterr().out.count(": 0 rows") == len(corpus_pipeline.STAGES)
    assert data_files(output_dir) == initial_files and len(initial_files) == len(
        corpus_pipeline.STAGES
    )
