"""Review sentiment classification using only text features."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.sql import DataFrame

from tillhouse.functions import literal, one_of
from tillhouse.functions.text import ALPHANUMERIC_PATTERN
from tillhouse.learning.probability import with_probability
from tillhouse.reviews.facts import RATINGS


def review_sentiment_model(
    stg_reviews: DataFrame, cutoff: date, hash_buckets: int = 2**16
) -> DataFrame:
    """Train on reviews with a valid rating dated before the cutoff, and score all later and undated reviews.

    Naive Bayes trains in a single pass over the text and performs nearly as well as iterative classifiers here.
    """
    labelled = stg_reviews.selectExpr(
        "*", f"IF({one_of('rating', RATINGS)}, is_positive_review, NULL) AS is_positive"
    )
    reviews = _with_features(labelled, hash_buckets)
    scored = with_probability(
        reviews.filter(f"review_date >= {literal(cutoff)} OR review_date IS NULL"),
        "positive_probability",
        NaiveBayes(smoothing=0.01),
        training=reviews.filter(
            f"review_date < {literal(cutoff)} AND is_positive IS NOT NULL"
        ),
        label="is_positive",
    )
    return scored.select(
        "review_id", "review_date", "is_positive", "positive_probability"
    )


def _with_features(reviews: DataFrame, hash_buckets: int) -> DataFrame:
    """Add ``features``: the unigrams and bigrams of the full title and text, hashed and L2-normalized.

    Bigrams distinguish "not flimsy" from "flimsy". Feature hashing needs no vocabulary, so the model size is fixed.
    """
    # Uppercase first to normalize letters with two lowercase forms, such as the Greek sigma.
    text = "lower(upper(concat_ws(' ', review_title, review_text)))"
    words = reviews.selectExpr(
        "*",
        f"regexp_extract_all({text}, {literal(ALPHANUMERIC_PATTERN + '+')}, 0) AS words",
    )
    bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(words)
    terms = bigrams.selectExpr("*", "concat(words, pairs) AS terms")
    hashed = HashingTF(
        numFeatures=hash_buckets, binary=True, inputCol="terms", outputCol="hashed"
    ).transform(terms)
    return Normalizer(inputCol="hashed", outputCol="features").transform(hashed)
