"""End-to-end corpus pipeline tests with injected defects and executor loss before every action."""

import corpus_pipeline
from tallymeans.sources.tables import create_local_df, table_path
from tests.llm.corpora import (
    apply_random_edits,
    generate_random_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def write_tables(spark, data_dir: str, texts: list[tuple], good_ids) -> list[str]:
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]
    docs_df = with_conflicting_columns(create_local_df(spark, DOCUMENTS_SCHEMA, rows))
    docs_df.write.parquet(table_path(data_dir, "documents"))
    labels_df = create_local_df(
        spark, "doc_id BIGINT, quality INT", [(i, 1) for i in good_ids]
    )
    labels_df.write.parquet(table_path(data_dir, "labels"))
    return docs_df.columns


def test_each_stage_removes_its_target_defect(spark, tmp_path, shared_folder, losses):
    clean = {i: generate_random_text(150 + i, seed=i) for i in range(120)}
    low_quality = {200 + i: f"BUY{i}!! " * 80 for i in range(30)} | {230: None, 231: ""}
    duplicates = {300: clean[1], 301: apply_random_edits(clean[2], 2, seed=1)}
    prefix = generate_random_text(90, seed=400)
    suffix = generate_random_text(90, seed=401)
    overlapping = {400: f"{prefix}-{clean[3][:300]}-{suffix}"}
    texts = [*(clean | low_quality | duplicates | overlapping).items()]
    columns = write_tables(spark, str(tmp_path), texts, good_ids=range(0, 120, 2))

    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    (run_dir,) = shared_folder.iterdir()
    stage_dfs = [
        spark.read.parquet(f"{run_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [dict(df.select("doc_id", "text").collect()) for df in stage_dfs] == [
        clean | duplicates | overlapping,
        clean | overlapping,
        clean | {400: f"{prefix}--{suffix}"},
    ]
    assert all(df.columns == columns for df in stage_dfs)
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()
    assert sorted(chunk.doc_id for chunk in chunks) == [*clean, 400]
    assert len(losses) > 20


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
