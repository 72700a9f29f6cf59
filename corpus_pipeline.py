"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
result is checkpointed as Parquet in shared storage and read back, so losing an executor never
recomputes an earlier stage. All stages but the last preserve their input columns. Each inherits
its operator's handling of null, empty, long and duplicate rows, and returns an empty DataFrame
for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.llm import jobs
from pacegrid.llm.bpe import BytePairCodec, get_tokenizer_path
from pacegrid.llm.columns import unique_column_name
from pacegrid.llm.line_dedup import remove_repeated_lines
from pacegrid.llm.mixing import assign_cyclic_weights, mix_sources
from pacegrid.llm.simhash import drop_near_duplicates
from pacegrid.llm.toxicity import score_toxicity
from pacegrid.session import build_session
from pacegrid.storage import (
    join_path,
    is_complete,
    resolve_output_folder,
    releasing_steps,
    overwrite_table,
)


def _rename_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Rename the input columns in ``names`` so an operator's output does not overwrite them."""
    return docs.withColumnsRenamed(
        {name: unique_column_name(docs, name) for name in names}
    )


def _restore_input_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Drop the columns appended to ``result_df`` and restore the column names of ``docs``."""
    return result_df.drop(*result_df.columns[len(docs.columns) :]).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on ``labels``. Keep null and empty texts."""
    model = jobs.train_toxicity_model(spark, docs, sf_dir)
    scored_df = score_toxicity(
        _rename_conflicting_columns(docs, "score", "spans"), model
    )
    return _restore_input_columns(
        scored_df.filter(F.col("score") < jobs.TOXICITY_THRESHOLD), docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, update ``n_chars``, and drop documents that become blank."""
    deduped_df = remove_repeated_lines(
        _rename_conflicting_columns(docs, "removed_lines")
    )
    has_removed_lines = F.size("removed_lines") > 0
    n_chars = F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars"))
    filtered_df = deduped_df.filter(
        ~has_removed_lines | F.col("text").rlike(r"\S")
    ).withColumn("n_chars", n_chars)
    return _restore_input_columns(filtered_df, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per SimHash cluster. Null texts and texts with no words form one cluster."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. Copies keep the original id."""
    weights = assign_cyclic_weights(docs.select("source"), jobs.SOURCE_WEIGHTS)
    return _restore_input_columns(
        mix_sources(_rename_conflicting_columns(docs, "copy"), weights, jobs.MIX), docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 of their decoded text. Null text yields no ids."""
    codec = BytePairCodec(spark, get_tokenizer_path(jobs.VOCABULARY_FILE))
    encoded_df = docs.select(
        "doc_id", "lang", "source", codec.round_trip("text").alias("both")
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        F.size("both.token_ids").cast("bigint").alias("n_tokens"),
        "both.token_ids",
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's persisted output.

    Each stage writes a table under ``output``, which defaults to a new directory in shared storage.
    Rerunning with the same ``output`` resumes after the last completed stage.
    """
    docs = jobs.read(spark, sf_dir, "documents")
    output = resolve_output_folder(spark, output)
    for name, stage in STAGES:
        table_path = join_path(output, name)
        if not is_complete(spark, table_path):
            with releasing_steps(spark):
                overwrite_table(stage(spark, docs, sf_dir), table_path)
        docs = spark.read.parquet(table_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder of documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="folder for the stages' tables; finished ones are reused"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, args.source, args.output)
    for name, _ in STAGES:
        print(
            f"{name}: {spark.read.parquet(join_path(args.output, name)).count():,} rows"
        )


if __name__ == "__main__":
    main()
