import hashlib

import pytest

import corpus_pipeline
from chatshelf.llm import queries
from chatshelf.llm.definitions import get_sql_definition
from chatshelf.llm.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    run_cases_concurrently,
)
from tests.llm.corpora import (
    replace_random_words,
    random_text,
    with_clashing_columns,
    check_and_drop_clashing_columns,
    write_corpus,
)

JOBS = [
    queries.exact_copies,
    queries.benchmark_overlap,
    queries.near_copies,
    queries.secrets,
    queries.personal_data,
    queries.token_digests,
    queries.repeated_passages,
    queries.licenses,
    queries.quality_scores,
    queries.toxicity_scores,
]
CLEAN_EDGE_CASE_ROWS = [
    (80, None),
    (None, random_text("no id", 120)),
    (500, random_text("long", 100_000)),
]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.mark.parametrize("job", JOBS[:3])
def test_job_matches_sql_definition(spark, small_dir, job):
    sql = get_sql_definition(job.__name__)
    result_df = job(spark, small_dir)
    sql_columns = run_sql(small_dir, f"FROM ({sql}) LIMIT 0").column_names
    assert_matches_sql(
        result_df.select(result_df.columns[: len(sql_columns)]), small_dir, sql
    )


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [])
    for future in run_cases_concurrently(
        lambda job: job(spark, data_dir).collect(), [*JOBS, corpus_pipeline.run]
    ).values():
        assert future.result() == []


def test_null_and_blank_documents_produce_rows_without_nulls(spark, tmp_path):
    data_dir = write_corpus(
        spark,
        tmp_path,
        [(1, None), (2, ""), (3, "\n")],
        [(1, 1, 1), (2, 0, None)],
        [(1, None)],
    )
    for future in run_cases_concurrently(
        lambda job: job(spark, data_dir).drop("text").dropna().collect(), JOBS
    ).values():
        assert sorted(row.doc_id for row in future.result()) == [1, 2, 3]


def test_reports_include_findings_and_digests(spark, tmp_path):
    # The token and the addresses are synthetic.
    text = f"é 192.0.2.1 token={'ab' * 16} x://u:p@h a@b.c"
    data_dir = write_corpus(spark, tmp_path, [(1, text), (2, "Hello world")])
    secret_spans = "assign:12:50,hex:18:50"
    pii_spans = "email:61:66,ip:2:11"
    assert_same_rows(
        queries.secrets(spark, data_dir),
        [
            (1, 1, 0, 1, sha256(secret_spans), f"{secret_spans},url_password:52:59"),
            (2, 0, 0, 0, sha256(""), ""),
        ],
    )
    assert_same_rows(
        queries.personal_data(spark, data_dir),
        [
            (1, 1, 1, 0, 0, sha256(pii_spans), f"{pii_spans},url_user:55:58"),
            (2, 0, 0, 0, 0, sha256(""), ""),
        ],
    )
    token_id_bytes = (15496).to_bytes(4, "little") + (995).to_bytes(4, "little")
    digests_df = queries.token_digests(spark, data_dir).filter("doc_id = 2")
    assert_same_rows(
        digests_df, [(2, 2, sha256(token_id_bytes), sha256("Hello world"))]
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus of clean and injected bad documents; return its path and the documents each filter must drop."""
    clean_docs = {doc_id: random_text(doc_id, 120) for doc_id in range(80)}
    question = random_text("question", 15)
    # "nitwit" is a placeholder for toxic language.
    drops_by_stage = [
        {100 + i: f"{random_text(-i - 1, 60)} nitwit" for i in range(30)},
        {200: clean_docs[0].replace(" ", "\n "), 201: ""},
        {
            300: replace_random_words(clean_docs[1], 1, 1),
            301: replace_random_words(clean_docs[1], 2, 2),
        },
        {400: f"{random_text('leak', 100)} {question}"},
    ]
    docs = [
        *clean_docs.items(),
        *CLEAN_EDGE_CASE_ROWS,
        (5, clean_docs[5]),
        *(row for dropped_docs in drops_by_stage for row in dropped_docs.items()),
    ]
    labels = [(doc_id, 1, int(doc_id in drops_by_stage[0])) for doc_id in range(130)]
    return (
        write_corpus(
            spark, tmp_path_factory.mktemp("planted"), docs, labels, [(1, question)]
        ),
        drops_by_stage,
    )


def test_each_stage_drops_only_expected_documents(spark, planted, tmp_path):
    data_dir, drops_by_stage = planted
    docs_df = with_clashing_columns(read_table(spark, data_dir, "documents"))
    for (name, stage), dropped_docs in zip(
        corpus_pipeline.STAGES, drops_by_stage, strict=False
    ):
        expected = {
            tuple(row.values())
            for row in check_and_drop_clashing_columns(docs_df)
            if row["doc_id"] not in dropped_docs
        }
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert {
            tuple(row.values()) for row in check_and_drop_clashing_columns(docs_df)
        } == expected


def test_pipeline_encodes_each_clean_document_once(spark, planted):
    clean_docs = [
        *((doc_id, random_text(doc_id, 120)) for doc_id in range(80)),
        *CLEAN_EDGE_CASE_ROWS,
    ]
    expected = [(doc_id, sha256(text or "")) for doc_id, text in clean_docs]
    assert_same_rows(
        corpus_pipeline.run(spark, planted[0]).select("doc_id", "decoded_sha256"),
        expected,
    )
