"""Test the command-line interface for the training-data jobs."""

import pytest
from pyspark.errors import AnalysisException

from pacegrid.llm.cli import COMMANDS, build_parser, main
from pacegrid.operators.relational import create_local_df
from tests.support import sorted_rows


def test_every_job_has_a_command():
    parser = build_parser()
    assert all(
        parser.parse_args([job.__name__, "tables"]).job is job for job in COMMANDS
    )


def test_save_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    # A single synthetic chat turn.
    schema = "conv_id bigint, turn int, role string, text string"
    turns_df = create_local_df(spark, [(1, 0, "assistant", "ba")], schema)
    turns_df.write.parquet(str(tmp_path / "conversations.parquet"))
    output_path = str(tmp_path / "texts")
    argv = ["chat_texts", str(tmp_path), "--save", output_path]
    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    expected = [(1, "<|im_start|>assistant\nba<|im_end|>\n")]
    assert sorted_rows(spark.read.parquet(output_path), "conv_id", "text") == expected
