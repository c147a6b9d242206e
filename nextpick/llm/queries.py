"""Queries that run each corpus operator with production settings on a full table from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    transform,
)

from nextpick.llm.bit_codes import BitCodeIndex
from nextpick.llm.extraction import extract_main_text
from nextpick.llm.jaccard import near_duplicate_components
from nextpick.llm.language import LanguageModel
from nextpick.llm.mixing import mix_sources
from nextpick.llm.packing import tokenise_and_split, pack_pieces
from nextpick.llm.personal_data import PII_KINDS, find_personal_data
from nextpick.llm.tables import read_corpus_table
from nextpick.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from nextpick.llm.warc import payload_digest, read_records, write_archives
from nextpick.operators.joins import salted_lookup_join
from nextpick.sources.workspace import (
    new_scratch_dir,
    materialize,
    materialize_with_cleanup,
)

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def cycling_weight() -> Column:
    """Assign weights 1, 2, 3, 1, 2, 3, ... to sources in name order."""
    return col("source_rank") % 3 + 1


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read every record back through the index, and return each page's payload metadata."""

    def write_and_read_records() -> DataFrame:
        archive_dir = new_scratch_dir(spark, "warc")
        records = read_records(
            write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir),
            archive_dir,
        )
        size = length("payload").cast("long").alias("payload_bytes")
        digest = coalesce(payload_digest(col("payload")), "payload_digest").alias(
            "payload_digest"
        )
        return records.select("page_id", size, digest, "record_type", "refers_to")

    records = materialize_with_cleanup(spark, "records", write_and_read_records)
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'")
    payload_sizes = materialize(
        responses.select("payload_digest", "payload_bytes").distinct(), "payload-sizes"
    )
    return responses.unionByName(
        salted_lookup_join(
            revisits.drop("payload_bytes"), payload_sizes, "payload_digest", "left"
        )
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and markup."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = tokenise_and_split(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. 20% of documents are held out from training to measure accuracy."""
    is_held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = LanguageModel.fit(docs.filter("doc_id IS NOT NULL AND NOT held_out"))
    return model.identify(docs.select("doc_id", "held_out", "text")).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a corpus-sized mix, with up to three epochs per source."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), cycling_weight()
    ).usage.drop("text_hash")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts and a digest of the plain spans, plus the offsets of all spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_plain_spans, PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    components = near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.select("doc_id", "n_shingles", "component_id", "copy_of")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return BitCodeIndex.build(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its similarity to URLs that match a rule."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")
