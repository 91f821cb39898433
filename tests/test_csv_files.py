"""Test that CSV files are split across tasks unless they may contain multiline records."""

import csv
from pathlib import Path

import pytest

from shelfcast.jobs.importing import import_exports
from shelfcast.sources.csv_files import find_multiline_files
from shelfcast.sources.shop import Shop

# Synthetic values for the question column.
SINGLE_LINE_VALUES = [
    "plain",
    'a "quoted", comma',
    '"',
    '""',
    ",",
    " padded ",
    "é \U0001f44b",
    'x"y,' * 20_000,
]
MULTILINE_VALUES = ["two\nlines", 'quotes "\r\n" around a break', "\n\n"]


def write_questions(path: Path, questions: list[str]) -> dict[str, str]:
    questions_by_id = {
        f"{path.stem}-{n}": question for n, question in enumerate(questions)
    }
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [("conversation_id", "question"), *questions_by_id.items()]
        )
    return questions_by_id


def read_questions(spark, folder: Path) -> tuple[dict, int]:
    """Return the questions by id and the number of non-empty input partitions."""
    df = Shop(spark, folder, "csv")["rag_conversations"]
    records = df.selectExpr(
        "conversation_id", "question", "spark_partition_id()"
    ).collect()
    assert len(records) == len({row[0] for row in records})
    return {row[0]: row[1] for row in records}, len({row[2] for row in records})


@pytest.fixture(autouse=True)
def small_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16kb",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


def test_large_file_with_single_line_records_is_split_across_tasks(spark, tmp_path):
    expected = write_questions(
        tmp_path / "rag_conversations.csv",
        SINGLE_LINE_VALUES[:-1] * 1_000 + SINGLE_LINE_VALUES,
    )
    questions, n_tasks = read_questions(spark, tmp_path)
    assert questions == expected
    assert n_tasks >= 10


def test_only_files_with_quoted_line_breaks_use_multiline_mode(spark, tmp_path):
    folder = tmp_path / "rag_conversations.csv"
    expected = write_questions(folder / "simple.csv", SINGLE_LINE_VALUES[:-1] * 2_000)
    expected |= write_questions(
        folder / "with breaks.csv",
        SINGLE_LINE_VALUES[:-1] * 1_000 + MULTILINE_VALUES * 1_000,
    )
    (folder / "stray.csv").write_text('conversation_id,question\nstray,a 5" disk\n')

    questions, n_tasks = read_questions(spark, tmp_path)
    assert questions == expected | {"stray": 'a 5" disk'}
    assert n_tasks >= 10
    assert not any(
        "simple" in file for file in find_multiline_files(spark, str(folder))
    )


def test_empty_json_export_reports_columns_with_constant_defaults(
    spark, make_shop, tmp_path
):
    exports_dir = Path(make_shop().folder)
    (exports_dir / "inventory.parquet").unlink()
    (exports_dir / "inventory.json").touch()

    imported = import_exports(spark, str(exports_dir), str(tmp_path))
    assert imported.defaulted["inventory"] == ["stock_quantity", "reorder_threshold"]
    assert imported.shop["inventory"].isEmpty()
