"""Queries that run each operator on a full table from a data directory, using production parameters.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label). Queries that can be expressed in
DuckDB are followed by the equivalent SQL.
"""

from datetime import UTC, datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
)

from obsync.llm.batches import prepare_session, encode_utf8
from obsync.llm.decontamination import measure_contamination
from obsync.llm.divergence import audit_sources
from obsync.llm.exact_dedup import find_exact_duplicates
from obsync.llm.joins import salted_join, aggregate_with_salts
from obsync.llm.language_id import LanguageProfiles
from obsync.llm.language_model import LanguageModel
from obsync.llm.line_dedup import drop_shared_lines
from obsync.llm.mixing import cyclic_weights, document_sizes, plan_mix, source_targets
from obsync.llm.near_dedup import find_near_duplicates
from obsync.llm.phrase_index import PhraseIndex
from obsync.llm.sharding import assign_shards
from obsync.llm.token_counts import count_tokens
from obsync.llm.toxicity import ToxicityModel
from obsync.llm.vector_codes import compress_vectors
from obsync.llm.warc import read_archives, resolve_revisits, write_archives
from obsync.sinks.scratch import compact_partitions, materialise, scratch_folder

TOXIC_FROM = 0.3
TOKEN_LIMIT = 512
TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 40

# Storage overhead per document, in addition to its text.
_RECORD_HEADER_BYTES = 16

# Placeholder, because the pages table has no fetch timestamp.
_UNKNOWN_TIME = datetime.fromtimestamp(0, UTC)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Configure the session for the operators and read a Parquet table."""
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int, fold: int) -> Column:
    """Flag documents in the held-out fold. Uses the CRC32 of the id as a string, so any tool can reproduce it."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def weighted_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of all words, capped at two epochs. Source weights cycle through 5, 2, 1 in name order."""
    sizes = document_sizes(docs)
    return plan_mix(
        sizes,
        source_targets(
            sizes, cyclic_weights(sizes, (5, 2, 1)), total_epochs=1.5, max_epochs=2
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted mix."""
    return compact_partitions(weighted_mix_plan(read_corpus_table(spark, data_dir)))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return compact_partitions(find_exact_duplicates(read_corpus_table(spark, data_dir)))


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY bare ORDER BY n DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM texts
"""


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context limit."""
    counts = count_tokens(read_corpus_table(spark, data_dir), tokenizer_file)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC archives, then read back the record metadata for each page."""
    archive_dir = out_dir or scratch_folder(spark)
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, _UNKNOWN_TIME
    )
    records = resolve_revisits(read_archives(spark, archive_dir, payloads=False))
    return compact_partitions(
        records.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM payloads
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a digest of the matching item ids."""
    index = PhraseIndex.build(read_corpus_table(spark, data_dir))
    overlap = measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark"), window=10
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(item_ids_csv, 256).alias("items_sha256")
    return compact_partitions(
        overlap.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")
    )


_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_TEXT_SQL = _LOWER_SQL.format("coalesce(text, '')")
_TERMS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_TERMS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0
),
places AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
),
hit AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM (SELECT *, ahead[:size] AS phrase FROM places, (SELECT DISTINCT size FROM windows))
    JOIN windows USING (phrase, size)
),
hits AS (SELECT doc_id, count(DISTINCT place) AS n, list_distinct(list(item_id::VARCHAR)) AS ids FROM hit GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(ids), ','), '')) AS items_sha256, n IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, holding out the labels of one of four folds."""
    return ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out(4, 2))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_corpus_table(spark, data_dir)
    predicted = (col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return (
        toxicity_model(spark, docs, data_dir)
        .score(docs)
        .select("doc_id", held_out(4, 2), "score", predicted)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a 75% overlap threshold on five-word shingles."""
    return compact_partitions(find_near_duplicates(read_corpus_table(spark, data_dir)))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a language model trained with one of seven folds held out."""
    docs = read_corpus_table(spark, data_dir)
    model = LanguageModel.fit(docs.filter(~held_out(7, 2)))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scores = compact_partitions(model.score(docs))
    return scores.select(
        "doc_id",
        held_out(7, 2),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    cleaned = drop_shared_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


_LINE_KEY_SQL = _LOWER_SQL.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

SHARED_LINES_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS dropped
    FROM (SELECT *, {_LINE_KEY_SQL} AS key FROM lines) WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained with one of three folds held out."""
    docs = read_corpus_table(spark, data_dir)
    profiles = LanguageProfiles.fit(docs.filter(~held_out(3, 1)))
    return profiles.identify(docs).select(
        "doc_id", held_out(3, 1), "lang_pred", "score"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards balanced by row count. Return each assignment with its record size and checksum."""
    texts = read_corpus_table(spark, data_dir).select("doc_id", encode_utf8())
    record_size = octet_length("text").cast("long") + _RECORD_HEADER_BYTES
    # Materialise so the texts are read only once, since range partitioning samples its input first.
    records = materialise(
        texts.select(
            "doc_id", record_size.alias("size"), crc32("text").alias("text_crc32")
        )
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(records, SHARDS).select(
        *records.columns, strategy, "shard", "slot", grown_shard, "row_no"
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each embedding to a 16-byte code, and report its quantisation error and its label's total error."""
    encoded = compress_vectors(
        read_corpus_table(spark, data_dir, "embeddings").select(
            "vec_id", "embedding", "label"
        )
    )
    # Wrap the label in a struct to make the join key null-safe.
    codes = materialise(encoded.rows).withColumn("key", struct("label"))
    label_errors = aggregate_with_salts(
        codes, ["key"], F.sum("error").alias("label_error"), salt_by="vec_id"
    )
    digest = sha256(",".join(map(str, encoded.codebooks.ravel())).encode()).hexdigest()
    columns = (
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )
    return salted_join(codes, label_errors, ["key"], salt_by="vec_id").select(
        "vec_id", *columns
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language, return each source's divergence from every other source and its ten most distinctive terms."""
    return compact_partitions(audit_sources(read_corpus_table(spark, data_dir)))


SOURCE_DIVERGENCE_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
uses AS MATERIALIZED (SELECT row_no, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 10),
sources AS (SELECT DISTINCT lang, source FROM docs),
shares AS MATERIALIZED (
    SELECT lang, source, term, coalesce(n, 0) AS in_source,
        1 + 1000000000::HUGEINT * (in_source + 2) // sum(in_source + 2) OVER own AS p,
        1 + 1000000000::HUGEINT * (in_lang + 2) // sum(in_lang + 2) OVER own AS q
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
),
sums AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE in_source > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""
