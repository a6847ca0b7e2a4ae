"""Keyword jobs: categorise fact rows, rank keywords per category, keep a vocabulary.

Each job reads the folder of tables it is given (``keyword_rows``, ``word_vectors``,
``taxonomy``, ``stored_vocabulary``) and returns a DataFrame. Jobs that publish files write them
under a fresh folder of the session's shared root.

The shared steps are:

1. the corpus: distinct cleaned keywords of one country's fact rows;
2. a SIF embedder fitted on that corpus (word counts written as a table, one removed component);
3. matching embeddings: keywords lower-cased, categories cleaned, both embedded with the same
   fitted model and scaled to unit length;
4. exact top-k against the broadcast taxonomy.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import read_table, run_folder, size_limit, write_and_reload
from tessera.functions.text import category_label, clean_category
from tessera.operators import keywords as kw
from tessera.operators import matching
from tessera.operators.embedding import DEFAULT_ALPHA, SIFEstimator, SIFModel, load_from_json, save_as_json
from tessera.operators.vocabulary import merge_vocabulary
from tessera.sinks.files import write_csv
from tessera.sources.delimited import read_column

COUNTRY = "DE"
CATEGORIES_PER_KEYWORD = 3
KEYWORDS_PER_CATEGORY = 1000

# Fact tables with at most this many distinct keywords have their match table broadcast to the
# fact scan; larger ones are joined by a shuffle, where adaptive execution splits hot keywords.
BROADCAST_MATCH_ROWS = 2_000_000


@dataclass
class KeywordInputs:
    facts: DataFrame
    vectors: DataFrame
    taxonomy: DataFrame


def load_inputs(spark: SparkSession, data_dir: str) -> KeywordInputs:
    return KeywordInputs(
        read_table(spark, data_dir, "keyword_rows"),
        read_table(spark, data_dir, "word_vectors"),
        read_table(spark, data_dir, "taxonomy"),
    )


def fit_embedder(corpus: DataFrame, vectors: DataFrame, work: str,
                 alpha: float = DEFAULT_ALPHA, n_components: int = 1) -> SIFModel:
    """Fit the SIF model on a corpus of distinct keywords; counts are kept under ``work``."""
    return SIFEstimator(alpha=alpha, n_components=n_components).fit(
        corpus, vectors, "keyword", counts_path=f"{work}/word_counts"
    )


def matching_units(model: SIFModel, keywords: DataFrame, column: str = "keyword") -> DataFrame:
    """(column, unit): unit embeddings of distinct keywords in lower case; zero vectors are dropped."""
    low = keywords.select(column, F.lower(column).alias("_phrase"))
    return model.unit_transform(low, "_phrase", column)


def category_units(model: SIFModel, taxonomy: DataFrame) -> DataFrame:
    """(category_id, category, unit) for taxonomy rows whose cleaned path has a direction."""
    clean = taxonomy.select("category_id", "category", clean_category("category").alias("_phrase"))
    phrases = clean.select("_phrase").distinct()
    emb = model.unit_transform(phrases, "_phrase", "_phrase")
    return clean.join(emb, "_phrase").select("category_id", "category", "unit")


@dataclass
class FittedKeywords:
    corpus: DataFrame
    model: SIFModel
    keyword_units: DataFrame
    category_units: DataFrame


def prepare(inputs: KeywordInputs, work: str, corpus: DataFrame | None = None) -> FittedKeywords:
    """Corpus, fitted model and unit embeddings of keywords and categories.

    The keyword embeddings are written under ``work``: the ranking stages read them more than
    once, and a retry after a lost executor starts from the files.
    """
    if corpus is None:
        corpus = kw.distinct_keywords(inputs.facts, COUNTRY)
    corpus = write_and_reload(corpus, f"{work}/corpus")
    model = fit_embedder(corpus, inputs.vectors, work)
    units = write_and_reload(matching_units(model, corpus), f"{work}/keyword_units")
    cats = write_and_reload(category_units(model, inputs.taxonomy), f"{work}/category_units")
    return FittedKeywords(corpus, model, units, cats)


def top_categories(fitted: FittedKeywords, k: int = CATEGORIES_PER_KEYWORD) -> DataFrame:
    """(keyword, rank, category_id, category, distance): the k nearest categories per keyword."""
    return matching.top_targets_per_query(
        fitted.keyword_units, "keyword", "unit",
        fitted.category_units, ["category_id", "category"], "unit", "category_id", k,
    )


def nearest_categories(fitted: FittedKeywords, k: int = CATEGORIES_PER_KEYWORD) -> DataFrame:
    """(keyword, matches): one row per keyword with its k nearest categories, nearest first."""
    return matching.nearest_targets(
        fitted.keyword_units, "keyword", "unit",
        fitted.category_units, ["category_id", "category"], "unit", "category_id", k,
    )


def top_keywords(fitted: FittedKeywords, k: int = KEYWORDS_PER_CATEGORY) -> DataFrame:
    """(category_id, rank, keyword, distance): the k nearest keywords per taxonomy row."""
    cats = fitted.category_units.select("category_id", "unit")
    ranked = matching.top_queries_per_target(
        fitted.keyword_units, "keyword", "unit", cats, "category_id", "unit", k
    )
    return ranked.select("category_id", "rank", "keyword", "distance")


def enrich(facts: DataFrame, matches_wide: DataFrame, prefix: str = COUNTRY) -> DataFrame:
    """Country fact rows, NUL bytes removed from all fields, left-joined to their matches.

    Rows of other countries are dropped; rows without a keyword or without a match keep null
    categories; repeated rows stay repeated. The match table is broadcast when its row count
    is below :data:`BROADCAST_MATCH_ROWS` (setting ``spark.tessera.broadcastMatchRows``); otherwise the join shuffles and adaptive execution
    splits the partitions of very frequent keywords.
    """
    rows = kw.strip_nul_fields(kw.country_facts(facts, prefix))
    n = matches_wide.count()
    limit = size_limit(facts.sparkSession, "broadcastMatchRows", BROADCAST_MATCH_ROWS)
    right = F.broadcast(matches_wide) if n <= limit else matches_wide
    return rows.join(right, "keyword", "left")


def wide_labels(nearest: DataFrame, k: int = CATEGORIES_PER_KEYWORD) -> DataFrame:
    """One row per keyword with ``category{i}`` = 'name[id]' and ``category{i}_distance``."""
    return matching.ranks_to_columns(nearest, "keyword", k, {
        "category": lambda m: category_label(m["category"], m["category_id"], "brackets"),
        "category%_distance": lambda m: m["distance"],
    })


ENRICHED_COLUMNS = kw.FACT_COLUMNS + ["keyword"] + [
    c for i in range(1, CATEGORIES_PER_KEYWORD + 1) for c in (f"category{i}", f"category{i}_distance")
]


def categorize_and_enrich_facts(inputs: KeywordInputs, work: str,
                                step: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Enriched fact rows (file_name, line_no, the 19 fields, keyword, three categories with distances).

    ``step``, if given, may rewrite the match table (keyword, category1..3 and their distances)
    before it is joined to the fact rows.
    """
    fitted = prepare(inputs, work)
    wide = wide_labels(nearest_categories(fitted))
    wide = write_and_reload(step(wide) if step else wide, f"{work}/matches")
    return enrich(inputs.facts, wide).select("file_name", "line_no", *ENRICHED_COLUMNS)


def top_level_labels(matches: DataFrame) -> DataFrame:
    """A step for the match table: each label becomes the top level of its category path."""
    name = r"\[[^\[]*\]$"  # the id at a label's end
    labels = [f"category{i}" for i in range(1, CATEGORIES_PER_KEYWORD + 1)]
    return matches.withColumns({c: F.regexp_replace(F.split_part(F.regexp_replace(c, name, ""), F.lit("/"), F.lit(1)), r"^\s+|\s+$", "") for c in labels})


# --- registered jobs -------------------------------------------------------------------------


def categorize_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the three nearest taxonomy categories to every German fact row.

    The result is kept as a Parquet table and published from it as headerless CSV, one folder
    per input file.
    """
    from tessera.sinks.files import write_csv_per_file

    work = run_folder(spark, "categorize")
    enriched = categorize_and_enrich_facts(load_inputs(spark, data_dir), work)
    table = write_and_reload(enriched, f"{work}/enriched")
    write_csv_per_file(table.drop("line_no"), f"{work}/csv")
    return table.select(*ENRICHED_COLUMNS)


def categorize_with_user_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """German fact rows with the top levels of their three nearest categories."""
    enriched = categorize_and_enrich_facts(load_inputs(spark, data_dir), run_folder(spark, "top-levels"), top_level_labels)
    return enriched.select(*ENRICHED_COLUMNS)


def keyword_file_gate_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded fact files that pass the row check, categorised and enriched.

    Rejected files are kept apart whole and reach neither the embedder's corpus nor the output,
    which is also published as headerless CSV per admitted file.
    """
    from tessera.sinks.files import write_csv_per_file

    work = run_folder(spark, "gated-categorize")
    uploads = read_table(spark, data_dir, "keyword_uploads")
    admitted, rejected = kw.split_by_gate(uploads, write_and_reload(kw.gate_files(uploads), f"{work}/gate"))
    rejected.write.parquet(f"{work}/rejected")
    inputs = replace(load_inputs(spark, data_dir), facts=write_and_reload(admitted, f"{work}/admitted"))
    table = write_and_reload(categorize_and_enrich_facts(inputs, work), f"{work}/enriched")
    write_csv_per_file(table.drop("line_no"), f"{work}/csv")
    return table


def category_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks, cost and conversions of German facts per day, nearest category and currency.

    A line that was delivered more than once counts once.
    """
    inputs = load_inputs(spark, data_dir)
    facts = inputs.facts.dropDuplicates(["file_name", "line_no"])
    enriched = categorize_and_enrich_facts(replace(inputs, facts=facts), run_folder(spark, "daily-totals"))
    return kw.daily_totals(enriched, "category1")


def scan_csv_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored keywords exported as headed CSV files and read back by the column's name."""
    path = f"{run_folder(spark, 'csv-column')}/csv"
    write_csv(read_table(spark, data_dir, "stored_vocabulary").select("keyword"), path, header=True)
    return read_column(spark, path, "keyword", multi_line=True)


def top_categories_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest categories for each distinct German keyword, long form."""
    fitted = prepare(load_inputs(spark, data_dir), run_folder(spark, "top-categories"))
    return top_categories(fitted)


def ranks_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three categories per keyword spread into id, text and distance columns."""
    fitted = prepare(load_inputs(spark, data_dir), run_folder(spark, "ranks-to-columns"))
    return matching.ranks_to_columns(nearest_categories(fitted), "keyword", CATEGORIES_PER_KEYWORD, {
        "category%_id": lambda m: m["category_id"],
        "category": lambda m: m["category"],
        "category%_distance": lambda m: m["distance"],
    })


def top_keywords_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 nearest German keywords for each taxonomy row."""
    fitted = prepare(load_inputs(spark, data_dir), run_folder(spark, "top-keywords"))
    return top_keywords(fitted)


def _chosen_pairs(fitted: FittedKeywords, taxonomy: DataFrame) -> DataFrame:
    """(keyword, category_id, label) for every category's 1,000 nearest keywords."""
    chosen = top_keywords(fitted).select("category_id", "keyword")
    labels = taxonomy.select(
        "category_id", category_label("category", "category_id", "parens").alias("label")
    )
    return chosen.join(F.broadcast(labels), "category_id")


def matches_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each keyword chosen by some category, the choosing categories ordered by id."""
    inputs = load_inputs(spark, data_dir)
    fitted = prepare(inputs, run_folder(spark, "matches-by-keyword"))
    pairs = _chosen_pairs(fitted, inputs.taxonomy)
    return matching.invert_matches(pairs, "keyword", "label", "category_id")


def unassigned_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct German keywords that no category picks, including those without embedding."""
    inputs = load_inputs(spark, data_dir)
    fitted = prepare(inputs, run_folder(spark, "unassigned"))
    chosen = top_keywords(fitted).select("keyword")
    return matching.unassigned(kw.drop_empty_keywords(fitted.corpus), chosen, "keyword")


def all_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine distance from every German keyword to every taxonomy row (both with embedding)."""
    fitted = prepare(load_inputs(spark, data_dir), run_folder(spark, "all-pairs"))
    cats = fitted.category_units.select("category_id", "unit")
    return matching.all_pair_distances(fitted.keyword_units, "keyword", "unit", cats, "category_id", "unit")


def phrase_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every distinct German keyword (original case) and store the vectors.

    The fitted word counts and the parameters (alpha, corpus size, component) are saved beside
    the embeddings, which are written as a Parquet table and read back.
    """
    inputs = load_inputs(spark, data_dir)
    work = run_folder(spark, "phrase-embeddings")
    corpus = write_and_reload(kw.distinct_keywords(inputs.facts, COUNTRY), f"{work}/corpus")
    model = fit_embedder(corpus, inputs.vectors, work)
    model.save(f"{work}/model")
    emb = model.transform(corpus, "keyword", "keyword")
    return write_and_reload(emb, f"{work}/embeddings")


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dominant direction of the uncentred phrase matrix, one row per coordinate (from 0)."""
    inputs = load_inputs(spark, data_dir)
    work = run_folder(spark, "components")
    corpus = write_and_reload(kw.distinct_keywords(inputs.facts, COUNTRY), f"{work}/corpus")
    model = fit_embedder(corpus, inputs.vectors, work)
    rows = [(i, float(x)) for i, x in enumerate(model.components[0])]
    return spark.createDataFrame(rows, "dim int, value double")


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the German keyword corpus, with the corpus token count on every row."""
    from tessera.operators.embedding import word_frequencies as counts

    corpus = kw.distinct_keywords(read_table(spark, data_dir, "keyword_rows"), COUNTRY)
    return counts(corpus, "keyword").select("word", "count", "total")


def sif_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """SIF weight of each corpus token, plus the unseen-word weight on a row with null word."""
    from tessera.operators.embedding import sif_weights as weights
    from tessera.operators.embedding import word_frequencies as counts

    corpus = kw.distinct_keywords(read_table(spark, data_dir, "keyword_rows"), COUNTRY)
    return weights(counts(corpus, "keyword"), DEFAULT_ALPHA)


def distinct_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct German keywords (c9 starting with 'DE'), NUL bytes removed, empty dropped."""
    return kw.distinct_keywords(read_table(spark, data_dir, "keyword_rows"), COUNTRY)


def sample_keywords(spark: SparkSession, data_dir: str, n: int = 1_000_000, seed: int = 42) -> DataFrame:
    """A seeded sample of at most n distinct German keywords, for fitting components."""
    corpus = kw.distinct_keywords(read_table(spark, data_dir, "keyword_rows"), COUNTRY)
    return kw.sample_keywords(corpus, n, seed)


def scan_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact file: data rows, German rows and distinct German keywords."""
    return kw.scan_statistics(read_table(spark, data_dir, "keyword_rows"), COUNTRY)


def keyword_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag short fact rows; short rows go to a quarantine table with per-file counts."""
    facts = read_table(spark, data_dir, "keyword_rows")
    work = run_folder(spark, "quarantine")
    flagged = write_and_reload(kw.flag_short_rows(facts), f"{work}/flagged")
    _, short, counts = kw.quarantine_short_rows(flagged.drop("short"))
    short.write.parquet(f"{work}/quarantine")
    counts.write.parquet(f"{work}/skipped_per_file")
    return flagged.select("file_name", "line_no", "short")


def keyword_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit a fact file iff every row reaches the keyword column; keep the two sets apart."""
    facts = read_table(spark, data_dir, "keyword_rows")
    work = run_folder(spark, "file-gate")
    gate = write_and_reload(kw.gate_files(facts), f"{work}/gate")
    admitted, rejected = kw.split_by_gate(facts, gate)
    admitted.write.parquet(f"{work}/admitted")
    rejected.write.parquet(f"{work}/rejected")
    return gate


def merge_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vocabulary united with the German fact keywords, written as a new snapshot."""
    facts = read_table(spark, data_dir, "keyword_rows")
    work = run_folder(spark, "vocabulary")
    new = kw.distinct_keywords(facts, COUNTRY)
    merged = merge_vocabulary(spark, f"{data_dir.rstrip('/')}/stored_vocabulary.parquet", new)
    return write_and_reload(merged, f"{work}/snapshot")


def category_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each category its 1,000 nearest vocabulary keywords, as (keyword, 'name(id)').

    The vocabulary is the stored one united with the German fact keywords; it is written as a
    new snapshot and the embedder is fitted on it.
    """
    inputs = load_inputs(spark, data_dir)
    work = run_folder(spark, "relevance")
    new = kw.distinct_keywords(inputs.facts, COUNTRY)
    vocab = merge_vocabulary(spark, f"{data_dir.rstrip('/')}/stored_vocabulary.parquet", new)
    vocab = write_and_reload(vocab, f"{work}/vocabulary_snapshot")
    fitted = prepare(inputs, work, corpus=vocab)
    pairs = _chosen_pairs(fitted, inputs.taxonomy)
    return pairs.select("keyword", F.col("label").alias("categories"))


def keyword_neighbours(spark: SparkSession, data_dir: str, k: int = 20,
                       method: str = "blocked") -> DataFrame:
    """The 20 nearest other keywords of each stored-vocabulary keyword, exact.

    The embedder is fitted on the distinct non-empty stored keywords; keywords are lower-cased
    for matching and deduplicated; both sides are the whole vocabulary, so the blocked strategy
    scores block pairs without shipping either side whole.
    """
    vectors = read_table(spark, data_dir, "word_vectors")
    stored = read_table(spark, data_dir, "stored_vocabulary")
    work = run_folder(spark, "neighbours")
    corpus = write_and_reload(kw.drop_empty_keywords(stored.select("keyword")).distinct(), f"{work}/corpus")
    model = fit_embedder(corpus, vectors, work)
    phrases = corpus.select(F.lower("keyword").alias("keyword")).distinct()
    units = model.unit_transform(phrases, "keyword", "keyword")
    units = write_and_reload(units, f"{work}/units")
    return matching.nearest_neighbours(units, "keyword", "unit", k, method=method)


def categorize_with(model: SIFModel, facts: DataFrame, taxonomy: DataFrame, work: str) -> DataFrame:
    """The three nearest categories of each distinct keyword in the country's fact rows, by a model fitted elsewhere."""
    keywords = write_and_reload(kw.distinct_keywords(facts, COUNTRY), f"{work}/corpus")
    units = write_and_reload(matching_units(model, keywords), f"{work}/keyword_units")
    categories = write_and_reload(category_units(model, taxonomy), f"{work}/category_units")
    return top_categories(FittedKeywords(keywords, model, units, categories))


def categorize_with_saved_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise German keywords by an embedder that was fitted on the stored vocabulary and saved as JSON."""
    inputs, work = load_inputs(spark, data_dir), run_folder(spark, "saved-embedder")
    stored = kw.drop_empty_keywords(read_table(spark, data_dir, "stored_vocabulary").select("keyword")).distinct()
    save_as_json(fit_embedder(write_and_reload(stored, f"{work}/stored"), inputs.vectors, f"{work}/fitted"), f"{work}/embedder.json")
    return categorize_with(load_from_json(spark, f"{work}/embedder.json", inputs.vectors, work), inputs.facts, inputs.taxonomy, work)


def attach_category_ids_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each repeated category name to the id of its last row in the taxonomy file.

    Row order is the order in the file (``_metadata.row_index`` within the file, files by path).
    Output: category_id, category, resolved_category_id.
    """
    tax = read_table(spark, data_dir, "taxonomy").select(
        "category_id", "category",
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"),
    )
    seq = F.struct("_file", "_row")
    resolved = matching.last_wins_ids(tax.withColumn("_seq", seq), "category", "category_id", "_seq")
    return resolved.select("category_id", "category", "resolved_category_id")


def embedder_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and restore the embedder; report the restored counts and parameters.

    One row per word: word, count, and the restored corpus size, alpha and component
    (the same on every row), so a reader can compare them with the fitted ones.
    """
    inputs = load_inputs(spark, data_dir)
    work = run_folder(spark, "roundtrip")
    corpus = write_and_reload(kw.distinct_keywords(inputs.facts, COUNTRY), f"{work}/corpus")
    model = fit_embedder(corpus, inputs.vectors, work)
    model.save(f"{work}/model")
    restored = SIFModel.load(spark, f"{work}/model", inputs.vectors)
    comp = F.array(*[F.lit(float(x)) for x in restored.components[0]])
    return restored.counts.select(
        "word", "count",
        F.lit(restored.total).cast("long").alias("total"),
        F.lit(restored.alpha).alias("alpha"),
        comp.alias("component"),
    )


def apply_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows after a table-to-table step; here the label normaliser that runs before the
    enrichment join (match type, location code and currency variants made uniform)."""
    from tessera.operators.transforms import apply_step, normalise_fact_labels

    return apply_step(read_table(spark, data_dir, "keyword_rows"), normalise_fact_labels)


# --- reference SQL (DuckDB dialect) over the tables registered as views under their names -----

_FACT_KEYWORD = "nullif(replace(c15, chr(0), ''), '')"

DISTINCT_KEYWORDS_SQL = f"""
SELECT DISTINCT {_FACT_KEYWORD} AS keyword
FROM keyword_rows
WHERE starts_with(c9, 'DE') AND {_FACT_KEYWORD} IS NOT NULL
"""

SCAN_STATISTICS_SQL = f"""
SELECT file_name,
       count(*) AS total_rows,
       count(*) FILTER (WHERE starts_with(c9, 'DE')) AS matching_rows,
       count(DISTINCT CASE WHEN starts_with(c9, 'DE') THEN {_FACT_KEYWORD} END) AS distinct_keywords
FROM keyword_rows
GROUP BY file_name
"""

KEYWORD_FILE_GATE_SQL = """
SELECT file_name, count(*) AS rows, bool_and(c15 IS NOT NULL) AS admitted
FROM keyword_rows
GROUP BY file_name
"""

KEYWORD_ROW_QUARANTINE_SQL = """
SELECT file_name, line_no, c15 IS NULL AS short FROM keyword_rows
"""

MERGE_VOCABULARY_SQL = f"""
SELECT DISTINCT keyword FROM (
    SELECT keyword FROM stored_vocabulary
    UNION ALL
    SELECT {_FACT_KEYWORD} FROM keyword_rows WHERE starts_with(c9, 'DE')
) AS both_sides
WHERE keyword IS NOT NULL AND keyword <> ''
"""

WORD_FREQUENCIES_SQL = f"""
WITH corpus AS (
    SELECT DISTINCT {_FACT_KEYWORD} AS keyword FROM keyword_rows WHERE starts_with(c9, 'DE')
), tokens AS (
    SELECT unnest(regexp_split_to_array(keyword, '\\s+')) AS word FROM corpus WHERE keyword IS NOT NULL
), counts AS (
    SELECT word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY word
)
SELECT word, count, (SELECT sum(count) FROM counts)::BIGINT AS total FROM counts
"""

SIF_WEIGHTS_SQL = f"""
WITH corpus AS (
    SELECT DISTINCT {_FACT_KEYWORD} AS keyword FROM keyword_rows WHERE starts_with(c9, 'DE')
), tokens AS (
    SELECT unnest(regexp_split_to_array(keyword, '\\s+')) AS word FROM corpus WHERE keyword IS NOT NULL
), counts AS (
    SELECT word, count(*)::DOUBLE AS count FROM tokens WHERE word <> '' GROUP BY word
), total AS (SELECT sum(count) AS n FROM counts)
SELECT word, 0.001 / (0.001 + count / n) AS weight FROM counts, total
UNION ALL
SELECT NULL AS word, 0.001 / (0.001 + 1.0 / (n + 1)) AS weight FROM total
"""

SCAN_CSV_COLUMN_SQL = "SELECT keyword FROM stored_vocabulary"
