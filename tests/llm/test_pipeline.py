"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from forgelake.llm.tasks import checkpoint_result
from tests.comparing import collect_rows, collect_values
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text

BENCHMARK_ITEM = generate_text(999, 30)
SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        **dict.fromkeys(CONFLICTING_COLUMNS, "string"),
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_tables(data_dir, **tables: list[tuple]) -> str:
    for name, column_types in SCHEMAS.items():
        rows = [dict(zip(column_types, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(column_types.items())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_remaining_rows_are_tokenized(
    spark, tmp_path, monkeypatch
):
    clean_rows = [
        (
            doc_id,
            generate_text(doc_id, 80, "kmn" if doc_id % 4 else "bdg"),
            "big" if doc_id % 4 else None,
        )
        for doc_id in range(100)
    ]
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 80, 'kmn')} zorchwit!", "big")
        for doc_id in range(100, 110)
    ]
    duplicate_rows = [
        (200, clean_rows[0][1], None),
        (201, f"{clean_rows[1][1]} more", "big"),
        clean_rows[2],
    ]
    edge_case_rows = [
        (300, f"{generate_text(300, 50_000)} {BENCHMARK_ITEM}", "big"),
        (301, None, None),
        (302, "", "big"),
        (None, "no id", None),
    ]
    labels = [(doc_id, 1, int(doc_id >= 100)) for doc_id in range(50, 106)] + [
        (301, None, None)
    ]
    data_dir = write_tables(
        tmp_path,
        documents=clean_rows + toxic_rows + duplicate_rows + edge_case_rows,
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )

    stage_outputs = {}

    def capture_stage_output(name, stage):
        return name, lambda *args: stage_outputs.setdefault(
            name, checkpoint_result(stage(*args), "test")
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [capture_stage_output(*stage) for stage in corpus_pipeline.STAGES],
    )
    token_rows = collect_rows(
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens"),
        "doc_id",
        "start",
        "n_tokens",
    )
    *filtered_dfs, _ = stage_outputs.values()
    assert all(df.columns == list(SCHEMAS["documents"]) for df in filtered_dfs)
    non_toxic_ids, deduplicated_ids, decontaminated_ids, sampled_ids = (
        collect_values(df, "doc_id") for df in filtered_dfs
    )
    assert non_toxic_ids == sorted([*range(100), 2, 200, 201, 300, 301, 302])
    assert deduplicated_ids == [*range(100), 300, 301, 302]
    assert decontaminated_ids == [*range(100), 301, 302]
    assert (
        set(sampled_ids) < set(range(100))
        and 50 <= len(set(sampled_ids)) == len(sampled_ids) <= 70
    )
    assert sum(doc_id % 4 == 0 for doc_id in sampled_ids) / len(sampled_ids) > 0.3
    assert [doc_id for doc_id, _, _ in token_rows] == sampled_ids
    assert [start for _, start, _ in token_rows[1:]] == [
        start + length for _, start, length in token_rows[:-1]
    ]
    assert list(tmp_path.glob("tokens/shards/*.svb"))


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
