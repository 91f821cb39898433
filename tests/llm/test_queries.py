"""Tests for all corpus queries and pipeline stages on edge-case and empty tables, plus SQL parity for some queries."""

import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.serializers import CloudPickleSerializer

import corpus_pipeline
from shelfcast.llm import queries, queries_sql
from shelfcast.llm.layout import stored
from shelfcast.session import map_concurrently
from shelfcast.sources.files import list_subfolders
from shelfcast.sources.scratch import application_folder
from tests.comparing import assert_same_rows, rows
from tests.llm import corpora

COLUMNS = {
    "document_languages": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    "quality_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "quality_verdicts": (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean"
    ),
    "source_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    "embedding_duplicates": "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    "document_licenses": (
        "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,"
        "labels:string,score:double"
    ),
    "pseudonymized_documents": "doc_id:bigint,text:string,n_replaced:bigint",
    "shingle_duplicates": "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    "packed_pieces": (
        "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id:bigint,offset:bigint"
    ),
    "paragraph_token_counts": "doc_id:bigint,n_tokens:bigint,n_crossing:bigint,n_unattributed:bigint",
    "importance_draw": "doc_id:bigint,n_features:bigint,weight:bigint,score:bigint,rank:bigint",
    "token_alignments": (
        "doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,n_best:bigint,count_sum:bigint,"
        "groups_sha256:string"
    ),
    "document_secrets": "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
}
TABLES = {
    "odd": corpora.make_edge_case_tables(),
    "empty": {
        name: table[:0] for name, table in corpora.make_edge_case_tables().items()
    },
}


@pytest.fixture(scope="module", autouse=True)
def task_code_needs_no_installed_library():
    """Check that pickled tasks reference no shelfcast package except llm, the only one shipped to executors."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, obj) -> bytes:
        pickled = original_dumps(serializer, obj)
        assert not re.findall(rb"shelfcast\.(?!llm)[\w.]+", pickled)
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
        yield


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    """Return the schema and rows of each query and pipeline stage for each dataset, running the cases concurrently."""
    folders = {
        kind: corpora.write_tables(tmp_path_factory.mktemp(kind), tables)
        for kind, tables in TABLES.items()
    }

    def run_stages(folder: str) -> dict:
        docs = queries.read_table(spark, folder)
        outputs = {}
        for name, stage in corpus_pipeline.STAGES:
            docs = stored(stage(spark, docs, folder), name)
            outputs[name] = docs.columns, rows(docs)
        return outputs

    def run_case(case: tuple[str, str]):
        name, kind = case
        if name == "stages":
            return run_stages(folders[kind])
        result_df = getattr(queries, name)(spark, folders[kind])
        return result_df.schema.simpleString(), rows(result_df)

    cases = [(name, kind) for name in ["stages", *COLUMNS] for kind in TABLES]
    return dict(zip(cases, map_concurrently(spark, run_case, cases), strict=True))


@pytest.mark.parametrize("kind", TABLES)
@pytest.mark.parametrize("name", COLUMNS)
def test_query_has_expected_schema_and_covers_every_input_row(results, name, kind):
    schema, output_rows = results[name, kind]
    table = TABLES[kind][
        "embeddings" if name == "embedding_duplicates" else "documents"
    ]
    output_ids = [
        row[table.column_names[0]] for row in output_rows if not row.get("start")
    ]

    assert schema.startswith(f"struct<{COLUMNS[name]}")
    assert Counter(output_ids) == Counter(table[0].to_pylist())
    if "score:double" in schema:
        assert all(0 <= row["score"] <= 1 for row in output_rows)


@pytest.mark.parametrize("kind", TABLES)
def test_intermediate_stages_preserve_input_columns(results, kind):
    *intermediate_outputs, _ = results["stages", kind].values()
    for columns, output_rows in intermediate_outputs:
        assert columns == TABLES[kind]["documents"].column_names
        assert {
            row[name] for row in output_rows for name in corpora.CLASHING_COLUMNS
        } <= {"extra"}
        assert bool(output_rows) == (kind == "odd")


def test_each_stage_applies_its_transformation(results):
    filtered, deduplicated, pseudonymized, mixed, pieces = (
        output_rows for _, output_rows in results["stages", "odd"].values()
    )
    duplicate_id, near_duplicate_id, junk_id, email_doc_id = range(52, 56)

    def count_ids(output_rows: list[dict]) -> Counter:
        return Counter(row["doc_id"] for row in output_rows)

    assert {*range(40), duplicate_id, near_duplicate_id, email_doc_id, None} <= set(
        count_ids(filtered)
    )
    assert not {*range(40, 51), junk_id} & set(count_ids(filtered))
    assert count_ids(filtered) - count_ids(deduplicated) == {
        duplicate_id: 1,
        near_duplicate_id: 1,
        2: 2,
    }
    assert [row["doc_id"] for row in pseudonymized if row not in deduplicated] == [
        email_doc_id
    ]
    assert not any("kari.berg" in row["text"] for row in pseudonymized)
    assert all(row in pseudonymized for row in mixed)
    assert set(count_ids(mixed).values()) <= {1, 2} and len(mixed) > len(pseudonymized)
    assert count_ids([piece for piece in pieces if piece["start"] == 0]) == count_ids(
        mixed
    )


def test_pipeline_fills_all_sequences_except_last(spark, data_dir):
    def list_scratch_folders() -> set[str]:
        return set(list_subfolders(spark, application_folder(spark)))

    folders_before = list_scratch_folders()
    pieces = corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
    *full_sequences, _ = sorted(pieces.groupBy("sequence_id").sum("length").collect())
    assert len(full_sequences) > 10
    assert full_sequences == [
        (sequence_id, 4096) for sequence_id in range(len(full_sequences))
    ]
    assert not {"quality_rules", "near_duplicates"} & {
        name.split("-")[0] for name in list_scratch_folders() - folders_before
    }


@pytest.mark.parametrize(
    "name", ["shingle_duplicates", "embedding_duplicates", "importance_draw"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = pa.table(
            connection.sql(getattr(queries_sql, name.upper()))
        ).to_pylist()
    assert_same_rows(rows(getattr(queries, name)(spark, sample_dir)), expected)
