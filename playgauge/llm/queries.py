"""Predefined reports for the corpus operators. Each takes ``(spark, folder)`` and returns one row per document.

The folder contains ``documents.parquet`` and, where needed, ``labels.parquet`` and ``benchmark.parquet``. Large
outputs, such as token ids and files, are summarized as checksums so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from playgauge.llm.bpe import BytePairCodec
from playgauge.llm.decontamination import find_benchmark_overlap
from playgauge.llm.expressions import null_to_empty
from playgauge.llm.jaccard import JaccardJoin
from playgauge.llm.language_id import LanguageBloomFilters
from playgauge.llm.language_model import LanguageModel
from playgauge.llm.pieces import resolve_tokenizer_path
from playgauge.llm.quality import BASE_RULES, RuleCascade
from playgauge.llm.sharding import write_shards
from playgauge.llm.token_files import TokenFiles
from playgauge.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from playgauge.operators.rows import with_opaque_columns
from playgauge.sources.folders import create_scratch_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold, which must be excluded from training. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _select_result_once(docs: DataFrame, result: Column) -> DataFrame:
    """Select ``doc_id`` with an expensive ``result``, evaluated once no matter how many columns derive from it."""
    return with_opaque_columns(docs.select("doc_id", "text"), {"result": result})


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write 24 shards of equal row counts, clustered by language, source and length, and list their rows."""
    output_path = f"{create_scratch_dir(spark, 'shards')}/documents"
    sharded = write_shards(
        read_table(spark, folder, "documents"),
        output_path,
        ["lang", "source", "n_chars"],
        shards=24,
    )
    return sharded.select(
        "doc_id",
        (octet_length(null_to_empty("text")).cast("long") + 8).alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents linked by at least 90% Jaccard similarity on three-word shingles."""
    return JaccardJoin(shingle_words=3, percent=90).groups(
        read_table(spark, folder, "documents")
    )


JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT s.doc_id, s.other FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = s.other
    WHERE 100 * s.n >= 90 * (a.n + b.n - s.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(other) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s
"""


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labelled documents, holding out a third of them."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_held_out(3, 1))
    return ToxicityModel.fit(read_table(spark, folder, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    scored = _select_result_once(
        read_table(spark, folder, "documents"),
        train_toxicity_model(spark, folder).score(),
    )
    score = col("result")
    predicted = (score >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", _is_held_out(3, 1), score.alias("score"), predicted.alias("predicted")
    )


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as encoded token ids, read it back, and return each document's offset and checksum."""
    token_files = TokenFiles(spark, create_scratch_dir(spark, "tokens"))
    token_files.write(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return token_files.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained on two thirds of the corpus."""
    docs = read_table(spark, folder, "documents")
    predictions = _select_result_once(
        docs, LanguageBloomFilters.fit(docs.filter(~_is_held_out(3, 1))).predict()
    )
    return predictions.select(
        "doc_id",
        _is_held_out(3, 1),
        col("result.lang").alias("lang_pred"),
        "result.score",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log10 probability under unigram and neural models trained on 6/7 of the corpus."""
    docs = read_table(spark, folder, "documents")
    model = LanguageModel.fit(docs.filter(~_is_held_out(7, 2)))
    return model.score(docs).select(
        "doc_id",
        _is_held_out(7, 2),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    overlap = find_benchmark_overlap(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return overlap.select(
        "doc.doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id, is_item, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows b ON d.phrase = b.phrase WHERE b.is_item AND NOT d.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(place) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""


def with_bpe_tokens(docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    codec = BytePairCodec(
        docs.sparkSession, resolve_tokenizer_path("word_bpe_49k.json")
    )
    ids = col("result.ids")
    return _select_result_once(docs, codec.round_trip()).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", ids.cast("array<string>")), 256).alias("ids_sha256"),
        sha2("result.decoded", 256).alias("decoded_sha256"),
        ids.alias("token_ids"),
    )


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text, and return digests of both results."""
    return with_bpe_tokens(read_table(spark, folder, "documents")).drop("token_ids")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return five quality metrics per text, whether it fails a base rule, and whether it passes all rules."""
    docs = read_table(spark, folder, "documents")
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result = col("result")
    return _select_result_once(
        docs, RuleCascade.fit(docs, reported=metric_names).judge()
    ).select(
        "doc_id",
        *[result[name].alias(name) for name in metric_names],
        greatest(*[rule(result) for rule in BASE_RULES.values()]).alias("base_failed"),
        result["broken_rule"].isNull().alias("kept"),
    )
