"""One entry point per corpus job: ``name(spark, data_dir) -> DataFrame``.

A data folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic), ``benchmark.parquet`` (item_id, text)
and ``pages.parquet`` (page_id, url, html). Each job runs its operator over the whole table and adds short digests of
what it found, so that two runs can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import (attention_lm, collocations, decontamination, infilling, mixing, packing, secret_scan, simhash,
                             toxicity, url_filter, weak_supervision)

#: The house rules on sites: which to take or leave whatever the classifier says.
SITE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
              ("com/fr/", "allow"), ("com/de/", "block"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def text_likelihood(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Word-frequency and attention scores of every document. A fifth of the ids is held out from all learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    scored = attention_lm.score_texts(_table(spark, data_dir, "documents"), ~held_out, rank_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents repeated to a flatter mix of sources, in random order."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, all spans, and a digest of the patterns' spans."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = secret_scan.train_markov_ratio(secret_scan.sample_strings(documents))
    found = secret_scan.find_secrets(documents, model)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = joined(F.filter("secrets", lambda s: s["kind"] != "random"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), count("random"),
                        F.sha2(base, 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def packing_plan(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document goes in the packed sequences, with a checksum of its token ids."""
    documents = _table(spark, data_dir, "documents")
    packed = packing.pack_documents(documents, tokenizer_file or default_tokenizer(), keep_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the ids is held out: their labels are never learned from."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    scored = toxicity.with_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document, with the measures it rests on."""
    judged = weak_supervision.judge_quality(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "p_good")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, each named by its smallest doc_id."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each crawled page, by its URL alone."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, SITE_RULES, url_filter.fit_url_classifier(spark))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut and reordered for fill-in-the-middle training, with digests of the result and its undoing."""
    return infilling.infill_digests(_table(spark, data_dir, "documents"))


def phrase_ranking(spark: SparkSession, data_dir: str, top: int = 2000) -> DataFrame:
    """The strongest phrases of each language, with the counts behind their scores."""
    ranked = collocations.strongest(collocations.mine_phrases(_table(spark, data_dir, "documents")), top)
    return ranked.select(F.col("grp").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many words of them, and a digest of the items."""
    found = decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), ["doc_id"])
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
