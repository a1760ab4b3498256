"""Stop code classification and theme extraction from agents' free-text notes."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.dates import month_start, parse_date
from pledgeline.functions.text import normalize_name, normalize_note
from pledgeline.models.probability import scoring_start_date, fit_until_converged
from pledgeline.operators.joins import enrich_left, skew_join
from pledgeline.scratch import materialize
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sources.tables import Source, open_tables

# Notes are written in Dutch or English.
LANGUAGES = ("dutch", "english")
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_CLAUSE_BREAK_PATTERN = r"(?U)[.,;:!?()\r\n]|\b(?:and|but|en|maar)\b"
# Feature hashing keeps the classifier's size independent of the vocabulary.
_NUM_FEATURES = 1 << 14
# A bigram is a phrase if it accounts for at least this share of its rarer word's occurrences.
_MIN_COHESION = 0.3
# A clause matches a theme only if it contains at least this share of the theme's content words.
_MIN_COVERAGE = 0.75


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _bigrams(words: Column) -> Column:
    """Return each pair of adjacent words as a space-separated string."""
    next_words = F.slice(words, 2, F.size(words))
    return F.array_compact(
        F.zip_with(words, next_words, lambda a, b: F.concat(a, F.lit(" "), b))
    )


def _with_term_vector(df: DataFrame) -> DataFrame:
    """Add ``features`` hashed from each ``note``'s unigrams, bigrams, leading words and full text.

    Leading words get separate terms because notes tend to give the main reason first.
    """
    words = F.col("words")
    leading_terms = F.transform(
        F.slice(words, 1, 5), lambda word: F.concat(F.lit("^"), word)
    )
    terms = F.concat(
        words, _bigrams(words), leading_terms, F.array(F.concat(F.lit("="), "note"))
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hasher.transform(
        df.withColumn("words", _tokenize(F.col("note"))).withColumn("terms", terms)
    )


def drop_reason_classifier(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Predict stop codes from the notes of stopped donors in the window, to find miscoded leads.

    Trains a multinomial logistic regression on leads recruited before the window. Leads with the
    same note and code are aggregated into one weighted training example.
    """
    stopped_leads = (
        open_tables(spark, source)["leads"]
        .filter(F.col("last_result_code").isin(*settings.rules.stop_codes))
        .select(
            "lead_pk",
            F.col("last_result_code").alias("actual_code"),
            normalize_note("note").alias("note"),
            parse_date("recruited_on_raw").alias("recruited_on"),
        )
        .filter(F.col("note").isNotNull())
    )
    is_scored = F.col("recruited_on") >= F.lit(scoring_start_date(settings))
    train_df = materialize(
        stopped_leads.filter(~is_scored).groupBy("note", "actual_code").count(),
        "note-examples",
    )
    leads_per_code = dict(train_df.groupBy("actual_code").sum("count").collect())
    codes = F.lit(sorted(leads_per_code)).cast("array<string>")

    scored_df = stopped_leads.filter(is_scored)
    if len(leads_per_code) < 2:
        scored_df = scored_df.withColumn(
            "chances", F.array_repeat(F.lit(1.0), len(leads_per_code))
        )
    else:
        label = F.array_position(codes, F.col("actual_code")) - 1
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="count",
            regParam=5 / sum(leads_per_code.values()),
            standardization=False,
            tol=1e-4,
        )
        model = fit_until_converged(
            estimator, _with_term_vector(train_df.withColumn("label", label))
        )
        scored_df = model.transform(_with_term_vector(scored_df))
        scored_df = scored_df.withColumn("chances", vector_to_array("probability"))
    confidence = F.array_max("chances")
    predicted_index = F.array_position("chances", confidence).cast("int") - 1
    return scored_df.select(
        "lead_pk",
        "actual_code",
        F.get(codes, predicted_index).alias("predicted_code"),
        confidence.alias("confidence"),
    )


def _explode_clauses(notes: DataFrame) -> DataFrame:
    """Explode each ``note`` into one row per ``clause`` and drop the note column."""
    clause = F.explode(F.split(F.lower("note"), _CLAUSE_BREAK_PATTERN))
    return (
        notes.withColumn("clause", clause).drop("note").filter(F.trim("clause") != "")
    )


def _with_content_words(clauses: DataFrame) -> DataFrame:
    """Tokenise each clause into ``words`` and add ``content``, which excludes stop words."""
    stop_words = [
        w for lang in LANGUAGES for w in StopWordsRemover.loadDefaultStopWords(lang)
    ]
    remover = StopWordsRemover(
        inputCol="words", outputCol="content", stopWords=stop_words, caseSensitive=True
    )
    return remover.transform(clauses.withColumn("words", _tokenize(F.col("clause"))))


def _explode_phrases(clauses: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each clause into one row per distinct bigram of its content words."""
    bigrams = F.array_distinct(_bigrams(F.col("content")))
    return clauses.select(*keep_cols, F.explode(bigrams).alias("phrase"))


def _discover_themes(normalized_clauses: DataFrame, min_mentions: int) -> DataFrame:
    """Find recurring two-word phrases and assign each a ``theme_key``.

    A phrase is a collocation: two content words that often occur together and rarely apart. Its
    theme is the most frequent normalised clause containing it, so phrases from the same boilerplate
    remark share a theme. A phrase with no dominant clause is a standalone theme, flagged ``own``.
    """
    word_counts = (
        normalized_clauses.select(
            F.explode(F.array_distinct("content")).alias("word"), "uses"
        )
        .groupBy("word")
        .agg(F.sum("uses").alias("word_uses"))
    )
    phrase_words = (
        _explode_phrases(normalized_clauses, "key", "uses")
        .groupBy("phrase")
        .agg(
            F.sum("uses").alias("mentions"),
            F.max(F.struct("uses", "key")).alias("typical"),
        )
        .filter(F.col("mentions") >= min_mentions)
        .withColumn("word", F.explode(F.split("phrase", " ")))
    )
    is_standalone = F.col("typical.uses") * 4 < F.col("mentions")
    theme_key = F.when(is_standalone, F.md5("phrase")).otherwise(F.col("typical.key"))
    return (
        skew_join(phrase_words, word_counts, ["word"])
        .filter(F.col("mentions") >= F.col("word_uses") * _MIN_COHESION)
        .select("phrase", theme_key.alias("theme_key"), is_standalone.alias("own"))
        .distinct()
    )


def _select_best_themes(normalized_clauses: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the best-matching ``theme`` for each clause ``key``, omitting unmatched clauses.

    A shared phrase only makes a theme a candidate. Different remarks often have the same ending,
    so the clause must also contain most of the theme's other words.
    """
    themes = (
        normalized_clauses.select(F.col("key").alias("theme_key"), "wording", "content")
        .join(phrases, "theme_key", "semi")
        .union(
            phrases.filter("own").select("theme_key", "phrase", F.split("phrase", " "))
        )
        .select("theme_key", "wording", F.array_distinct("content").alias("wanted"))
    )
    clause_phrases = _explode_phrases(normalized_clauses, "key")
    candidates = skew_join(
        clause_phrases, phrases, ["phrase"], salt_from=clause_phrases
    )
    candidates = materialize(
        candidates.select("key", "theme_key").distinct(), "proposed-themes"
    )
    overlap = F.size(F.array_intersect("content", "wanted"))
    coverage = overlap / F.size("wanted")
    return (
        skew_join(candidates, themes, ["theme_key"], salt_from=candidates)
        .join(normalized_clauses.select("key", "content"), "key")
        .filter(coverage >= _MIN_COVERAGE)
        .groupBy("key")
        .agg(F.max(F.struct(coverage, overlap, "wording"))["wording"].alias("theme"))
    )


def assign_clause_themes(clauses: DataFrame, min_mentions: int) -> DataFrame:
    """Map each distinct ``clause`` to its recurring ``theme``, omitting clauses without one."""
    distinct_clauses = materialize(
        _with_content_words(clauses.groupBy("clause").count())
        .select(
            "clause", "count", F.concat_ws(" ", "words").alias("wording"), "content"
        )
        .withColumn("key", F.md5("wording")),
        "distinct-clauses",
    )
    frequency = F.sum("count").alias("uses")
    normalized = materialize(
        distinct_clauses.groupBy("key", "wording", "content").agg(frequency), "wordings"
    )
    phrases = materialize(_discover_themes(normalized, min_mentions), "phrases")
    matched = skew_join(
        distinct_clauses,
        _select_best_themes(normalized, phrases),
        ["key"],
        salt_from=distinct_clauses,
    )
    return matched.select("clause", "theme")


def _filter_novel_themes(tagged_counts: DataFrame) -> DataFrame:
    """Return each theme's ``usual_code`` and lead count, dropping themes redundant with that code.

    A theme is redundant if most of its leads have the code, and most of the code's leads with
    notes mention the theme.
    """
    code_counts = tagged_counts.groupBy("code").agg(F.sum("leads").alias("code_leads"))
    theme_code_counts = (
        tagged_counts.select(F.explode("themes").alias("theme"), "code", "leads")
        .groupBy("theme", "code")
        .agg(F.sum("leads").alias("leads"))
    )
    themes = (
        enrich_left(theme_code_counts, code_counts, ["code"])
        .groupBy("theme")
        .agg(
            F.sum("leads").alias("theme_leads"),
            F.max(F.struct("leads", "code", "code_leads")).alias("usual"),
        )
    )
    overlap = F.col("usual.leads")
    is_redundant = F.col("usual.code").isNotNull() & (
        overlap * 2 > F.greatest("theme_leads", "usual.code_leads")
    )
    return themes.filter(~is_redundant).select(
        "theme",
        "theme_leads",
        F.col("usual.code").alias("usual_code"),
        (overlap / F.col("theme_leads")).alias("usual_code_share"),
    )


def note_themes(
    spark: SparkSession, source: Source, min_mentions: int = 5
) -> DataFrame:
    """Find recurring note themes that no result code captures, by recruiter and month.

    Returns one row per observed theme, recruiter and recruitment month. ``lead_count`` is how many
    of the recruiter's ``noted_leads`` that month mention the theme; ``lift`` is the ratio of that
    ``share`` to the theme's share of all notes. ``usual_code`` is its most frequent result code.
    """
    notes = (
        open_tables(spark, source)["leads"]
        .filter(F.col("note").rlike(_WORD_PATTERN))
        .select(
            "lead_pk",
            F.struct(
                normalize_name("recruiter").alias("recruiter"),
                month_start(parse_date("recruited_on_raw")).alias("recruited_month"),
            ).alias("cohort"),
            F.col("last_result_code").alias("code"),
            "note",
        )
    )
    clauses = materialize(_explode_clauses(notes.select("lead_pk", "note")), "clauses")
    # collect_set is safe here: the number of themes per lead is bounded by the note's length.
    themes_per_lead = (
        skew_join(
            clauses,
            assign_clause_themes(clauses, min_mentions),
            ["clause"],
            "inner",
            clauses,
        )
        .groupBy("lead_pk")
        .agg(F.sort_array(F.collect_set("theme")).alias("themes"))
    )
    tagged_counts = materialize(
        notes.join(themes_per_lead, "lead_pk", "left")
        .groupBy("cohort", "code", "themes")
        .agg(F.count("*").alias("leads")),
        "tagged-notes",
    )
    total_notes = tagged_counts.agg(F.sum("leads")).first()[0] or 0
    mentions = (
        tagged_counts.select(F.explode("themes").alias("theme"), "cohort", "leads")
        .groupBy("theme", "cohort")
        .agg(F.sum("leads").alias("lead_count"))
    )
    cohort_sizes = tagged_counts.groupBy("cohort").agg(
        F.sum("leads").alias("noted_leads")
    )
    novel_mentions = skew_join(mentions, _filter_novel_themes(tagged_counts), ["theme"])
    share = F.col("lead_count") / F.col("noted_leads")
    return skew_join(novel_mentions, cohort_sizes, ["cohort"]).select(
        "theme",
        "cohort.*",
        "lead_count",
        "noted_leads",
        share.alias("share"),
        (share * total_notes / F.col("theme_leads")).alias("lift"),
        "usual_code",
        "usual_code_share",
    )
