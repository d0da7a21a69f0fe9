"""Tests for the corpus tools CLI."""

import pytest

from sortroom.llm.__main__ import main
from tests.llm.helpers import make_documents, generate_text, count_by_columns


def test_help_lists_reports(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "near_duplicate_groups" in capsys.readouterr().out


def test_writes_report(spark, tmp_path):
    make_documents(spark, [(1, generate_text(1, 60)), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        ["quality_verdicts", "--data", str(tmp_path), "--output", f"{tmp_path}/report"],
        spark,
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert count_by_columns(report_df, "doc_id", "kept") == {
        (1, True): 1,
        (2, False): 1,
    }
