"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns its full result."""

from __future__ import annotations

from datetime import datetime, timezone
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.llm import mixing, nearest, quality, shards, simhash, suffix_tree, url_rules, warc
from textbayes.llm.alignment import aligned_tokens, with_link_counts
from textbayes.llm.byte_pairs import byte_coder
from textbayes.llm.pieces import encode_and_restore, read_model
from textbayes.llm.token_counts import with_token_counts
from textbayes.llm.words import word_count
from textbayes.session import ensure_checkpoint_dir, new_job_folder, read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"
TOKEN_LIMIT = 4096
SOURCE_WEIGHTS = [1, 2, 3]
SHARDS = 24
NEIGHBOURS = 20
# Documents whose id has this remainder are held out from language-model training.
FOLDS, HELD_OUT_FOLD = 5, 1
# Every vector whose id is divisible by this is a query.
QUERY_STEP = 20

URL_RULES = [
    url_rules.UrlRule("block", "net", "/"),
    url_rules.UrlRule("allow", "example.net", "/en/"),
    url_rules.UrlRule("block", "example.com", "/de/"),
    url_rules.UrlRule("allow", "org", "/fr/"),
]


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a training context."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "text",
    )
    return with_token_counts(docs, "text", read_model(PIECE_MODEL)).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes, in words."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, tables_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    mixed = mixing.mix(sizes, "doc_id", SOURCE_WEIGHTS)
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the longest URL rule that fits; others are allowed."""
    pages = read_table(spark, tables_dir, "pages")
    host, path = url_rules.url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    fitting = url_rules.fitting_rule(F.col("host"), F.col("path"), URL_RULES)

    def of_rule(values: list[str]) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("_rule"))

    return pages.withColumn("_rule", fitting).select(
        "page_id",
        "host",
        "path",
        of_rule([rule.name for rule in URL_RULES]).alias("rule"),
        F.coalesce(of_rule([rule.verdict for rule in URL_RULES]), F.lit("allow")).alias("verdict"),
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    coded = encode_and_restore(F.col("text"), read_model(PIECE_MODEL))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", coded.alias("coded"))
    return docs.select("doc_id", "coded.piece_ids", F.size("coded.piece_ids").alias("n_pieces"), "coded.restored")


def document_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE ids, and the digest of what they decode to."""
    model = read_model(BYTE_MODEL)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        coder, rows = byte_coder(model), []
        for text in texts:
            ids = coder.encode(text.as_py() or "")
            rows.append((len(ids), sha256(ids.tobytes()).hexdigest(), sha256(coder.decode(ids).encode()).hexdigest()))
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.string(), pa.string()))], ["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", digests.asNondeterministic()(F.col("text")).alias("found")).select("doc_id", "found.*")


def document_token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document, and how usual their links are."""
    folder = new_job_folder(spark, "alignments")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = aligned_tokens(docs, read_model(BYTE_MODEL), read_model(PIECE_MODEL)).withColumnRenamed("key", "doc_id")
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    rows = rows.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id())
    rows.write.option("compression", "zstd").parquet(folder)
    return with_link_counts(spark.read.parquet(folder), "row").drop("row")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    rows = quality.ledger(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality.fails_any(F.col("failed"), quality.BASE).alias("base_failed"),
        (~quality.fails_any(F.col("failed"), quality.POLICIES[quality.CURRENT])).alias("kept"),
        "failed",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place in it of every document, and where one more shard would put it."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = shards.place(docs, "doc_id", shards.even_tree(SHARDS), "shard")
    placed = shards.place(placed, "doc_id", shards.even_tree(SHARDS + 1), "grown_shard")
    placed = shards.with_slots(placed, "doc_id", ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies that it belongs to."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, tables_dir, "documents")
    prints = docs.select("doc_id", simhash.fingerprint(F.col("text")).alias("bits")).checkpoint()
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return simhash.near_groups(prints).select("doc_id", digits, "component_id")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as WARC records, equal payloads once, and read the archives back."""
    folder = new_job_folder(spark, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.write_archives(warc.with_revisits(read_table(spark, tables_dir, "pages")), folder, date)
    return warc.read_archives(spark, folder)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors, by inner product, of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest.nearest(vectors, vectors.filter(F.col("id") % QUERY_STEP == 0), NEIGHBOURS)


def document_lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a suffix tree trained on four fifths of them."""
    folder = new_job_folder(spark, "document_words")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", suffix_tree.word_hashes(F.col("text")).alias("words"))
    docs = suffix_tree.stored(docs, folder, "words")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    scores = suffix_tree.score_words(docs, docs.filter(~held_out).select("words"))
    return scores.withColumn("held_out", held_out)
