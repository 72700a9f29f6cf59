"""Jobs that run each operator with its production settings on a folder of Parquet tables.

Each job takes a Spark session and a folder containing ``<name>.parquet`` for the names in ``TABLES``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.llm import digests, toxicity
from pacegrid.llm.bpe import BytePairCodec, get_tokenizer_path
from pacegrid.llm.chat import format_conversations
from pacegrid.llm.embedding_dedup import find_near_duplicate_vectors
from pacegrid.llm.html_extraction import extract_main_text
from pacegrid.llm.line_dedup import remove_repeated_lines
from pacegrid.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from pacegrid.llm.neighbours import find_nearest_neighbours
from pacegrid.llm.pii import detect_pii
from pacegrid.llm.simhash import find_near_duplicate_groups
from pacegrid.sources.tables import table_path
from pacegrid.storage import Location

TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
VOCABULARY_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7
MIX = MixConfig(budget=1.5, max_copies=2)
SOURCE_WEIGHTS = (5, 2, 1)
MIN_COSINE = 0.95
QUERY_EVERY, NEIGHBOURS = 50, 5


def read(spark: SparkSession, folder: Location, table_name: str) -> DataFrame:
    """Read a Parquet table, selecting the columns listed in ``TABLES``."""
    return spark.read.parquet(table_path(folder, table_name)).select(
        *TABLES[table_name]
    )


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels must not be used in training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: Location
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs``, excluding the held-out labels."""
    return toxicity.train(docs, read(spark, folder, "labels").filter(~is_held_out()))


def simhash_groups(spark: SparkSession, folder: Location) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    docs = read(spark, folder, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_digests(
    spark: SparkSession, folder: Location, vocabulary: Location | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, vocabulary or get_tokenizer_path(VOCABULARY_FILE))
    digest = digests.token_digest(codec.round_trip("text")).alias("digest")
    return (
        read(spark, folder, "documents")
        .select("doc_id", digest)
        .select("doc_id", "digest.*")
    )


def deduplicated_lines(spark: SparkSession, folder: Location) -> DataFrame:
    """Deduplicate three-line passages and report the lines removed from each document."""
    cleaned = remove_repeated_lines(
        read(spark, folder, "documents").select("doc_id", "text")
    )
    removed_count = F.aggregate(
        "removed_lines", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned.withColumn("n_removed_lines", removed_count.cast("bigint"))


def personal_data(spark: SparkSession, folder: Location) -> DataFrame:
    """Summarise each document's PII: counts of the base types and the positions of all spans."""
    detections = detect_pii(read(spark, folder, "documents"))
    return detections.select("doc_id", *digests.span_digest(F.col("spans")))


def toxicity_scores(spark: SparkSession, folder: Location) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic spans and held-out flag."""
    docs = read(spark, folder, "documents")
    return toxicity.score_toxicity(
        docs, train_toxicity_model(spark, docs, folder)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def page_texts(spark: SparkSession, folder: Location) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read(spark, folder, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "content_path")


def source_mix(spark: SparkSession, folder: Location) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read(spark, folder, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs.select("source"), SOURCE_WEIGHTS), MIX
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def embedding_groups(spark: SparkSession, folder: Location) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether to keep it."""
    return find_near_duplicate_vectors(read(spark, folder, "embeddings"), MIN_COSINE)


def embedding_neighbours(spark: SparkSession, folder: Location) -> DataFrame:
    """Search all vectors for the five nearest neighbours of those with an id divisible by 50."""
    embeddings = read(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return find_nearest_neighbours(embeddings, queries, NEIGHBOURS)


def chat_texts(spark: SparkSession, folder: Location) -> DataFrame:
    """Format each conversation as training text, with the ranges used to compute the loss."""
    return format_conversations(read(spark, folder, "conversations"))
