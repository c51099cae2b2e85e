import pyarrow as pa

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_conflicting_columns_preserved,
    collect_sorted,
    make_documents_table,
    make_table_with_ids,
    generate_text,
    write_tables,
)
from tillroll.llm.queries import read
from tillroll.session import materialize


def write_data_folder(
    path, docs: pa.Table, quality_labels: list[int], benchmark_texts: list[str]
) -> str:
    labels = make_table_with_ids("doc_id", "quality", quality_labels, pa.int32())
    benchmark = make_table_with_ids("item_id", "text", benchmark_texts, pa.string())
    return write_tables(path, documents=docs, labels=labels, benchmark=benchmark)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = [generate_text(n) if n % 3 else generate_text(n).upper() for n in range(60)]
    # The password is a dummy test value.
    texts += [
        generate_text(1),
        f"{generate_text(2)} the end",
        f"{generate_text(70)} {generate_text(71, 15)}",
        f"{generate_text(72)} password: k3j4h5g6 end",
    ]
    texts += [
        None,
        "",
        generate_text(73, 30_000),
        generate_text(74),
        generate_text(74),
        generate_text(75),
    ]
    table = make_documents_table(
        texts, doc_id=[*range(68), 67, None], lang=[None] * 70, source=[None] * 70
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["own"] * len(table)))
    folder = write_data_folder(
        tmp_path, table, [int(n % 3 > 0) for n in range(60)], [generate_text(71, 15)]
    )

    docs_df, removed_ids_by_stage = read(spark, folder, "documents"), []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == read(spark, folder, "documents").dtypes
        input_ids = {row["doc_id"] for row in collect_sorted(docs_df)}
        docs_df = materialize(stage(spark, docs_df, folder), name)
        removed_ids_by_stage.append(
            input_ids - {row["doc_id"] for row in collect_sorted(docs_df)}
        )
    assert removed_ids_by_stage == [set(range(0, 60, 3)), {60, 61}, {62}, set(), set()]

    assert_conflicting_columns_preserved(docs_df, "token_ids")
    output_rows = collect_sorted(docs_df)
    changed_rows = [row for row in output_rows if row["text"] not in texts]
    assert [(row["doc_id"], row["text"][-24:]) for row in changed_rows] == [
        (63, "password: [REDACTED] end")
    ]
    assert changed_rows[0]["n_chars"] == len(changed_rows[0]["text"])
    assert [row["doc_id"] for row in output_rows[-3:]] == [67, 67, None]
    assert all(
        row["n_tokens"] == len(row["token_ids"])
        and bool(row["n_tokens"]) == bool(row["text"])
        for row in output_rows
    )


def test_empty_tables_produce_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, make_documents_table([]), [], [])
    )
    assert result_df.collect() == [] and result_df.columns[-2:] == [
        "token_ids",
        "n_tokens",
    ]
