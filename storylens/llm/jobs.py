"""One function per job over a folder of stored tables."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.llm import decontamination, jaccard_join, language_id, mixing, outliers, quality, simhash, site_style, substring_dedup, token_files, warc, whitening
from storylens.llm.ordering import with_next_first
from storylens.llm.tables import load, saved
from storylens.llm.words import Words, buffers, slices
from storylens.sources.workspace import new_folder

#: Least score that counts as good quality.
GOOD = 0.3


def fold(count: int) -> Column:
    """A stable fold of a document, from its id only."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the article text of every crawled page."""
    return site_style.extract_main_text(load(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC files and report what the files hold."""
    folder = new_folder(spark, "warc")
    found = warc.read_warc(warc.write_warc(load(spark, tables, "pages"), folder), folder)
    number = lambda name: F.regexp_extract(name, f"^<{warc.PAGE}([0-9-]+)>$", 1).try_cast("long")
    rows = saved(found.select(number("id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
                              F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), number("refers_to").alias("refers_to")), "records")
    stored = rows.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("stored_bytes"))
    revisits = rows.where("record_type = 'revisit'").join(stored, "refers_to").withColumn("payload_bytes", F.col("stored_bytes"))
    return rows.where("record_type = 'response'").unionByName(revisits.drop("stored_bytes"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document; a quarter is held out of training."""
    docs = load(spark, tables, "documents")
    model = language_id.train_language_id(docs.where(fold(4) != 2))
    return language_id.predict_language(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token-id files and report what the files hold."""
    folder = new_folder(spark, "tokens")
    manifest = token_files.write_token_files(load(spark, tables, "documents"), folder, tokenizer_path())
    return token_files.read_token_files(manifest, folder)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents that share at least 85 % of their four-word shingles."""
    return jaccard_join.similar_documents(load(spark, tables, "documents"), n=4, percent=85)


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Mix the sources by weights 1, 2, 3 in turn and report each document's share."""
    return mixing.mix_sources(load(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score the quality of every document; a fifth of the labels is held out."""
    docs = load(spark, tables, "documents")
    model = quality.train_quality(docs, load(spark, tables, "labels").where(fold(5) != 0))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint every document and an edited version of it.

    The edited text ends with the start of the next document (by falling id)
    instead of its own last third. ``near_edited`` and ``near_next`` tell how
    alike the fingerprints are; ``class_id`` joins texts that seem to share at
    least 80 % of their terms.
    """
    docs = load(spark, tables, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    rows = with_next_first(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def run(batches):
        last = None
        for part in slices(batches):
            here = pa.Table.from_batches([part]) if last is None else pa.concat_tables([last, pa.Table.from_batches([part])])
            here = here.combine_chunks().to_batches()[0]
            last = pa.Table.from_batches([here.slice(here.num_rows - 1)])
            if here.num_rows > 1:
                yield compare(here)

    def compare(part: pa.RecordBatch) -> pa.RecordBatch:
        """All rows but the last, each with the one after it."""
        data, offsets = buffers(part.column("text"))
        points = np.flatnonzero((data & 0xC0) != 0x80)          # where code points start
        first = np.searchsorted(points, offsets)
        points = np.r_[points, len(data)]
        size = np.diff(first)
        cut = size[:-1] // 3
        keep = points[first[1:-1] - cut]
        stop = points[first[1:-1] + np.minimum(cut, size[1:])]
        raw = data.tobytes()
        edited = [raw[a:b] + raw[c:d] for a, b, c, d in zip(offsets[:-2], keep, offsets[1:-1], stop)]
        marks = simhash.fingerprints(Words(data, offsets))
        edited_marks = simhash.fingerprints(Words(*buffers(pa.array(edited, pa.binary()).cast(pa.string()))))
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id")[:-1], pa.array(size[:-1]), pa.array(edited, pa.binary()), simhash.hex_column(marks[:-1]),
             simhash.hex_column(edited_marks), pa.array(simhash.likeness(marks[:-1], edited_marks)),
             pa.array(simhash.likeness(marks[:-1], marks[1:]))],
            ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    found = rows.mapInArrow(run, "doc_id long, n_chars long, edited binary, fingerprint string, edited_fingerprint string, "
                                 "near_edited double, near_next double")
    found = saved(found.withColumn("edited", F.sha2("edited", 256)).withColumnRenamed("edited", "edited_sha256"), "fingerprints")
    return found.join(simhash.near_copies(found, simhash.ALIKE_RADIUS, simhash.ALIKE_BLOCKS), "doc_id")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has."""
    cut = substring_dedup.remove_repeats(load(spark, tables, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """List the benchmark items that documents contain."""
    return decontamination.find_benchmark_items(load(spark, tables, "documents"), load(spark, tables, "benchmark"))


#: Steps per unit, and the offset, of embedding entries before whitening.
STEPS, OFFSET = 64, 1_000_000


def whitened_embeddings(spark: SparkSession, tables: str, components: int = 32) -> DataFrame:
    """Whiten all usable embeddings and report each row's components.

    Entries are first rounded down to whole steps. ``deviation`` is the row's
    exact squared distance from the mean, times the squared number of vectors
    (null beyond 64 bits); ``identity_error`` is measured on the result.
    """
    rows = load(spark, tables, "embeddings").where(whitening.usable("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(STEPS * c.cast("double")) + OFFSET)
    rows = saved(rows.select("vec_id", steps.alias("steps")), "embedding-steps")
    model = whitening.fit_whitening(rows, "steps", components)
    far = F.aggregate(
        F.zip_with("steps", F.lit([int(total) for total in model.sums]).cast("array<bigint>"),
                   lambda x, total: (model.count * x - total).cast("decimal(19,0)")),
        F.lit(0).cast("decimal(38,0)"), lambda all_, d: (all_ + d * d).cast("decimal(38,0)"))
    whitened = saved(whitening.whiten(rows.withColumn("deviation", far.try_cast("long")), model, "steps").drop("steps"), "whitened")
    error = whitening.identity_error(whitened, "whitened")
    explained = F.lit([float(v) / model.total_variance for v in model.variances]).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(error).alias("identity_error"))


def document_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document by its statistics among others of its kind."""
    judged = outliers.judge_documents(load(spark, tables, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
