"""Extract themes from family reviews and classify each mention as praise or a complaint.

There is no predefined theme, sentiment or filler vocabulary. A word is a theme candidate if it is used as a noun,
or if some communities' reviews use it more than their ratings explain; sentiment words and filler meet neither test.
Collocations are merged into a single theme, and the rating model scores each sentence's sentiment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame

from hearthmart.functions.sql import exprs, comma_separated, text_literal
from hearthmart.models.review_rating import (
    WORD_PATTERN,
    RatingModel,
    filter_reviews_with_text,
)
from hearthmart.operators.joins import skew_join
from hearthmart.session import run_concurrently
from hearthmart.sources.storage import materialize

PRAISE_MIN_STARS = 3.75
COMPLAINT_MAX_STARS = 2.5
MIN_REVIEWS = 3

# Determiners signal a noun. After a time preposition, that noun is only a time reference.
DETERMINERS = ("the", "their", "its")
TIME_PREPOSITIONS = ("after", "before", "during", "since", "until")

# Minimum fraction of a word's occurrences in a noun position for it to count as a noun.
_NOUN_SHARE = 0.25
# A word is community-specific if its chi-square across communities exceeds the expected value
# by this many standard deviations, and by this much per occurrence.
_LOCAL_DEVIATIONS = 8
_LOCAL_EFFECT = 0.25


def _build_in_clause(words: Sequence[str]) -> str:
    return f"IN ({comma_separated(map(text_literal, words))})"


def _tokens(sentences: DataFrame, ignored_words: Sequence[str]) -> DataFrame:
    """Tokenize sentences into one row per word or punctuation mark.

    ``before`` is the previous token, and ``is_plain`` flags content words.
    """
    stop_words = [
        *StopWordsRemover.loadDefaultStopWords("english"),
        *TIME_PREPOSITIONS,
        *ignored_words,
    ]
    return (
        sentences.selectExpr(
            "*",
            rf"regexp_extract_all(lower(sentence), r'{WORD_PATTERN}|\S', 0) AS words",
        )
        .selectExpr("*", "posexplode_outer(words) AS (place, word)")
        .selectExpr(
            "review_id",
            "sentence_no",
            "community_id",
            "coalesce(rating, 0) AS rating",
            "place",
            "word",
            "get(words, place - 1) AS before",
            f"(get(words, place - 2) {_build_in_clause(TIME_PREPOSITIONS)}) IS TRUE AS tells_time",
            f"length(word) > 1 AND word NOT {_build_in_clause(stop_words)} AS is_plain",
        )
    )


def _infer_nouns(tokens: DataFrame) -> DataFrame:
    """Return likely nouns: words that often follow either a determiner or a word that usually precedes one."""
    precedes_determiner = f"avg(int(word {_build_in_clause(DETERMINERS)})) > 0.5 AND before NOT {_build_in_clause(TIME_PREPOSITIONS)}"
    noun_markers = tokens.groupBy("before").agg(
        *exprs(
            f"before {_build_in_clause(DETERMINERS)} OR {precedes_determiner} AS opens"
        )
    )
    occurrences = skew_join(tokens.filter("is_plain"), noun_markers, ["before"])
    noun_shares = occurrences.groupBy("word").agg(
        *exprs("avg(int(opens IS TRUE AND NOT tells_time)) AS share")
    )
    return noun_shares.filter(f"share >= {_NOUN_SHARE}").select("word")


def _find_community_specific_words(tokens: DataFrame) -> DataFrame:
    """Return words whose frequency depends on the community, using a chi-square test stratified by rating."""
    occurrences = (
        tokens.filter("is_plain")
        .select("review_id", "community_id", "rating", "word")
        .distinct()
    )
    observed = cells = materialize(
        occurrences.groupBy("word", "community_id", "rating").count()
    )
    for total_column, margin_keys in (
        ("of_word", ["word", "rating"]),
        ("of_community", ["community_id", "rating"]),
    ):
        cells = skew_join(
            cells,
            observed.groupBy(*margin_keys).agg(
                *exprs(f"double(sum(count)) AS {total_column}")
            ),
            margin_keys,
        )
    total_exprs = exprs(
        "sum(count) AS of_rating", "count(DISTINCT community_id) - 1 AS free"
    )
    rating_totals = observed.groupBy("rating").agg(*total_exprs)
    word_stats = (
        skew_join(cells, rating_totals, ["rating"])
        .groupBy("word")
        .agg(
            *exprs(
                "sum(pow(count, 2) * of_rating / (of_word * of_community) - count) AS chi_square"
            ),
            *exprs(
                "sum(free * count / of_word) AS chance",
                "sum(count) AS uses",
                "max(count) AS most",
            ),
        )
    )
    threshold = (
        f"greatest({_LOCAL_DEVIATIONS} * sqrt(2 * chance), {_LOCAL_EFFECT} * uses)"
    )
    return word_stats.filter(
        f"chi_square - chance > {threshold} AND most >= {MIN_REVIEWS}"
    ).select("word")


def _find_collocations(tokens: DataFrame) -> DataFrame:
    """Return the bigrams (``before``, ``word``) that account for most occurrences of either token."""
    bigrams = tokens.groupBy("before", "word", "is_plain").count()
    for column in ("before", "word"):
        bigrams = skew_join(
            bigrams,
            tokens.groupBy(column).agg(*exprs(f"count(*) AS of_{column}")),
            [column],
        )
    is_collocation = f"is_plain AND count >= {MIN_REVIEWS} AND 3 * count > 2 * least(of_before, of_word)"
    return bigrams.filter(is_collocation).selectExpr(
        "before", "word", "true AS continues"
    )


def extract_mentions(
    reviews: DataFrame, ignored_words: Sequence[str] = ()
) -> DataFrame:
    """Return one row per review and theme, with the mean predicted ``stars`` of the sentences that mention it."""
    text_reviews = materialize(filter_reviews_with_text(reviews))
    sentence_expr = r"posexplode(regexp_extract_all(review_text, r'[^.!?\n]+', 0)) AS (sentence_no, sentence)"
    sentences = text_reviews.selectExpr(
        "review_id", "community_id", "rating", sentence_expr
    )
    tokens = materialize(_tokens(sentences, ignored_words))
    model, theme_words, collocations = run_concurrently(
        text_reviews.sparkSession,
        lambda: RatingModel.fit(text_reviews.filter("rating IS NOT NULL")),
        lambda: materialize(
            _infer_nouns(tokens)
            .union(_find_community_specific_words(tokens))
            .selectExpr("word", "true AS starts")
            .distinct()
        ),
        lambda: materialize(_find_collocations(tokens)),
    )
    tagged_tokens = (
        tokens.filter("is_plain")
        .join(theme_words, "word", "left")
        .join(collocations, ["before", "word"], "left")
    )
    sentence_window = "OVER (PARTITION BY review_id, sentence_no ORDER BY place)"
    phrase_break_expr = f"(continues AND place - 1 = lag(place) {sentence_window}) IS NOT TRUE AS breaks"
    phrases = (
        tagged_tokens.filter("starts OR continues")
        .selectExpr("*", phrase_break_expr)
        .selectExpr("*", f"count_if(breaks) {sentence_window} AS run")
        .groupBy("review_id", "sentence_no", "run")
        .agg(
            *exprs(
                "min(if(starts, place, NULL)) AS head",
                "sort_array(collect_list(struct(place, word))) AS words",
            )
        )
        .filter("head IS NOT NULL")
        .selectExpr(
            "review_id",
            "sentence_no",
            "array_join(filter(words, w -> w.place >= head).word, ' ') AS theme",
        )
    )
    return (
        model.rate(sentences, "sentence", "stars")
        .join(phrases, ["review_id", "sentence_no"])
        .groupBy("review_id", "community_id", "theme")
        .agg(*exprs("avg(stars) AS stars"))
    )


def summarize_community_themes(
    reviews: DataFrame,
    ignored_words: Sequence[str] = (),
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Return the review count, share of the community's mentions (``weight``) and sentiment per community and theme.

    Themes mentioned in fewer than ``min_reviews`` of a community's reviews are grouped into one row with
    a null theme. ``avg_stars`` is the sentiment within the community, and ``company_avg_stars`` is the sentiment
    across all communities with a row for that theme. ``ignored_words`` are excluded from all themes.
    """
    mentions = materialize(extract_mentions(reviews, ignored_words))
    support = mentions.groupBy("community_id", "theme").count()
    agg_exprs = exprs(
        "count(*) AS review_count",
        f"count_if(stars >= {PRAISE_MIN_STARS}) AS praise_count",
        f"count_if(stars <= {COMPLAINT_MAX_STARS}) AS complaint_count",
        "avg(stars) AS avg_stars",
    )
    themes = materialize(
        skew_join(mentions, support, ["community_id", "theme"])
        .groupBy(
            "community_id", *exprs(f"if(count >= {min_reviews}, theme, NULL) AS theme")
        )
        .agg(*agg_exprs)
    )
    community_totals = themes.groupBy("community_id").agg(
        *exprs("sum(review_count) AS all_raised")
    )
    company_avg_expr = (
        "sum(avg_stars * review_count) / sum(review_count) AS company_avg_stars"
    )
    company_averages = themes.groupBy("theme").agg(*exprs(company_avg_expr))
    return skew_join(
        skew_join(themes, community_totals, ["community_id"]),
        company_averages,
        ["theme"],
    ).selectExpr(
        "community_id",
        "theme",
        "review_count",
        "review_count / all_raised AS weight",
        "praise_count",
        "complaint_count",
        "avg_stars",
        "company_avg_stars",
    )
