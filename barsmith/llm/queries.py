"""Jobs that apply the training-data operators to whole tables: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import language
from barsmith.llm.decontamination import find_benchmark_passages, is_contaminated
from barsmith.llm.divergence import source_divergence
from barsmith.llm.main_text import extract_main_text
from barsmith.llm.mixing import fit_rates, learn_domains
from barsmith.llm.near_duplicates import near_duplicate_classes
from barsmith.llm.personal_data import BASE_KINDS as PERSONAL_KINDS
from barsmith.llm.personal_data import find_personal_data
from barsmith.llm.piece_tokens import decode_pieces, encode_pieces, load_tokenizer
from barsmith.llm.secrets import BASE_KINDS as SECRET_KINDS
from barsmith.llm.secrets import scan_versions
from barsmith.llm.spans import count_of, span_list
from barsmith.llm.token_shards import read_token_shards, write_token_shards
from barsmith.llm.vector_search import top_k
from barsmith.llm.warc import read_archives, write_archives
from barsmith.llm.whitening import whiten
from barsmith.session import new_run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest_columns(kinds: tuple[str, ...]) -> list:
    findings = F.col("findings")
    base = F.filter(findings, lambda f: f["kind"].isin(*kinds))
    return [*[count_of(findings, kind).alias(f"n_{kind}") for kind in kinds],
            F.sha2(span_list(base), 256).alias("base_sha256"), span_list(findings).alias("spans")]


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest, positions and scores of personal data in every document; a related word nearby raises a score."""
    found = find_personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", *_digest_columns(PERSONAL_KINDS), F.col("findings.score").alias("scores"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and positions of secrets in every document, scanned once per distinct text."""
    found = scan_versions(spark, _table(spark, folder, "documents"), new_run_folder(spark, "secret-ledger"),
                          path_col="doc_id", content_col="text")
    return found.select("doc_id", *_digest_columns(SECRET_KINDS))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def token_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write documents as token shards, read them back and return each one's place, length and checksum."""
    manifest = write_token_shards(spark, docs, new_run_folder(spark, "token-shards"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return read_token_shards(manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the shards written."""
    return token_digests(spark, _table(spark, folder, "documents"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by id, that no model learns from; documents without an id are learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_language_model(docs: DataFrame) -> language.LanguageCode:
    return language.train(docs.where(~held_out(F.col("doc_id"))))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether the document was held out of training."""
    docs = _table(spark, folder, "documents")
    found = language.identify(docs, train_language_model(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "passages")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as the web archives written from the table give it back."""
    archives = write_archives(spark, _table(spark, folder, "pages"), new_run_folder(spark, "web-archives"))
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth embedding among all others."""
    return top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


# Shares of all words that each kind of document should hold.
DOMAIN_TARGETS = {"clean": 0.94, "poor": 0.05, "toxic": 0.01}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Judged documents as toxic, poor or clean."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def fitted_rates(spark: SparkSession, docs: DataFrame, folder: str, whole_rows: bool = False) -> tuple[DataFrame, list[str]]:
    """Every document's doc_id, tokens, posteriors and the ``rate`` that fits the targets, and the domains' names.

    With ``whole_rows`` all columns of a document stand in ``row`` instead of its doc_id.

    Texts are scored once: the scores are written, and all later steps read only them.
    """
    model = learn_domains(docs, labelled_domains(_table(spark, folder, "labels")))
    work = new_run_folder(spark, "domain-posteriors")
    rows = docs.select(F.struct("*").alias("row"), "text") if whole_rows else docs
    model.score(rows, "row" if whole_rows else "doc_id").write.parquet(work)
    scores = spark.read.parquet(work)
    return scores.withColumn("rate", fit_rates(scores, [DOMAIN_TARGETS[domain] for domain in model.domains])[0]), model.domains


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rate at which every document enters a mix with the target shares of clean, poor and toxic words."""
    scores, domains = fitted_rates(spark, _table(spark, folder, "documents"), folder)
    return scores.select("doc_id", "tokens", "rate",
                         *[F.col("posteriors")[k].alias(f"p_{domain}") for k, domain in enumerate(domains)])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies, named after its smallest id."""
    found = near_duplicate_classes(spark, _table(spark, folder, "documents"), new_run_folder(spark, "near-duplicates"))
    return found.select("doc_id", "n_shingles", "component_id")


PIECE_MODEL = "piece_bpe_32k.model"


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text that they decode to."""
    tokenizer = load_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    encoded = encode_pieces(_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), "ids")
    return decode_pieces(encoded, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's coordinates along the leading directions of variance, each scaled to variance 1."""
    return whiten(spark, _table(spark, folder, "embeddings"), new_run_folder(spark, "whitening"))


def word_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the words of each language's sources differ, and the terms that set every source apart."""
    return source_divergence(spark, _table(spark, folder, "documents"), new_run_folder(spark, "divergence"))
