"""Predict a journal line's account from its text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.text import ascii_upper
from ledgerclose.operators.journal.postings import deduplicate_lines
from ledgerclose.sources.folders import materialize
from ledgerclose.sources.schemas import LINE_KEY

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Sentinel token appended to every training line, so its rule predicts the most frequent account.
FALLBACK_TOKEN = " "


def suggest_accounts(lines: DataFrame, first_year: int) -> DataFrame:
    """Suggest an account for each line with text from ``first_year`` on, trained on earlier years.

    The model is a decision list (Yarowsky, 1994). Each word predicts the account it was most often
    posted to, with that account's share of its occurrences as the confidence, and the word with the
    highest confidence determines the suggestion. Texts with no known words fall back to the most
    frequent account. The model has one row per word, so scoring cost scales with text length rather
    than with the number of accounts.
    """
    labelled_lines = lines.filter("account is not null and line_text != ''")
    is_scoring_year = F.col("fiscal_year") >= first_year
    words = F.array_distinct(
        F.regexp_extract_all(ascii_upper("line_text"), F.lit(WORD_PATTERN), 0)
    )
    word_rules = materialize(
        deduplicate_lines(
            labelled_lines.filter(~is_scoring_year), "account", "line_text"
        )
        .select(
            "account", F.explode(F.array_append(words, FALLBACK_TOKEN)).alias("word")
        )
        .groupBy("word", "account")
        .count()
        .groupBy("word")
        .agg(
            # Smooth the denominator so that a word seen only once does not get full confidence.
            (F.max("count") / (F.sum("count") + 1)).alias("strength"),
            F.max(F.struct("count", "account"))["account"].alias("points_to"),
        )
    )
    fallback_account = (
        word_rules.filter(F.col("word") == FALLBACK_TOKEN).select("points_to").scalar()
    )
    best_account = F.max(F.struct("strength", "points_to"))["points_to"]
    return (
        labelled_lines.filter(is_scoring_year)
        .select(*LINE_KEY, "account", F.explode_outer(words).alias("word"))
        .join(word_rules, "word", "left")
        .groupBy(*LINE_KEY, "account")
        .agg(best_account.alias("suggested_account"))
        .withColumn(
            "suggested_account", F.coalesce("suggested_account", fallback_account)
        )
        .withColumn("differs", F.expr("(suggested_account != account) is true"))
    )
