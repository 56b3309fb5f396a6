"""Queries that run the corpus operators with production settings over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from tablelearn.llm import mixing, packing, url_filter
from tablelearn.llm.embedding_dedup import find_near_duplicate_vectors
from tablelearn.llm.language_id import fit_language_model, identify_languages
from tablelearn.llm.pii import detection
from tablelearn.llm.pii.patterns import BASE_KINDS
from tablelearn.llm.quality import evaluate_quality
from tablelearn.llm.sharding import interleave_into_shards
from tablelearn.llm.text_dedup import find_near_duplicate_groups
from tablelearn.llm.tokens import token_count
from tablelearn.sources.files import Folder
from tablelearn.sources.inputs import input_path
from tablelearn.sources.scratch import materialize_to_parquet
from tablelearn.sources.tables import create_report_df

N_SHARDS = 8

# File sizes that fit in one Parquet row group but are large enough to be worth repartitioning.
_REPARTITION_BYTES_RANGE = range(4 << 20, 128 << 20)

URL_RULES = [
    {"host": "com", "path": "/", "verdict": "allow"},
    {"host": "example.com", "path": "/en/", "verdict": "block"},
    {"host": "www.example.com", "path": "/en/", "verdict": "allow"},
    {"host": "net", "path": "/es/", "verdict": "block"},
    {"host": "net", "path": "/fr/", "verdict": "block"},
]

# Map curated sources to their domain; every other source is web text.
DOMAIN = """CASE WHEN source IN ('src1', 'src2', 'src3', 'src4') THEN 'science'
    WHEN source IN ('src5', 'src6') THEN 'books' ELSE 'web' END"""

MIXTURE = mixing.MixtureConfig(
    levels=[
        mixing.MixtureLevel(DOMAIN, {"web": 0.6, "science": 0.25, "books": 0.15}),
        mixing.MixtureLevel(
            "lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.02
        ),
        mixing.MixtureLevel("source"),
    ],
    max_epochs=2,
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``embeddings`` or ``pages`` from a data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table for text processing.

    A single small file would use only one core, so it is repartitioned across all cores.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    if (
        Folder(spark, input_path(data_dir, "documents")).file_size()
        in _REPARTITION_BYTES_RANGE
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in eight shards of equal row counts."""
    sharded_df = interleave_into_shards(
        read_corpus_table(spark, data_dir, "documents"), N_SHARDS
    )
    return sharded_df.selectExpr(
        "doc_id",
        "nvl(octet_length(text), 0) + 1L AS size",
        "crc32(binary(nvl(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count and duplicate group at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 75% overlap of five-word shingles."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: counts and a digest of the base spans, followed by all spans."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    classifier = detection.fit_span_classifier(
        detection.generate_synthetic_examples(docs)
    )
    pii_df = detection.detect_pii(docs, classifier)
    serialise_spans = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))".format
    return pii_df.selectExpr("*", "filter(spans, it -> it.is_base) AS base").selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({serialise_spans('base')}, 256) AS base_sha256",
        f"{serialise_spans('spans')} AS spans",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in 2,048-token sequences and its token id checksum."""
    pieces_df = build_checksummed_pieces(read_documents(spark, data_dir))
    return packing.pack_pieces(pieces_df.drop("token_ids"))


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenise and split documents into pieces, adding the CRC-32 of each piece's token ids."""
    return packing.tokenise_and_split(docs).withColumn("ids_crc32", crc32("token_ids"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture by domain, language and source, with a row per document use."""
    docs = read_documents(spark, data_dir)
    token_counts_df = materialize_to_parquet(
        docs.select("doc_id", "lang", "source", token_count().alias("n_tokens"))
    )
    mixture_df = mixing.mix_sources(token_counts_df, MIXTURE, col("n_tokens"))
    return mixture_df.selectExpr(
        "doc_id", "epoch", f"{DOMAIN} AS domain", "lang", "source", "n_tokens"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts_df = url_filter.apply_url_rules(
        pages_df, create_report_df(spark, URL_RULES, url_filter.RULES_SCHEMA)
    )
    return verdicts_df.drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate removal counts and pass/fail flags."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    quality_df = evaluate_quality(docs).withColumn(
        "clean_crc32", expr("crc32(binary(clean_text))")
    )
    return quality_df.drop("source", "text", "clean_text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third is held out of training to measure accuracy."""
    docs = read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", "crc32(binary(string(doc_id))) % 3 <=> 1 AS held_out"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).drop("text", "lang")
