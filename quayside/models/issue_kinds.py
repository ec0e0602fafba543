"""Predict an issue's kind from its title and body, using naive Bayes with chi-square feature selection."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.keyed import join_lookup
from quayside.reports.issues import label_names
from quayside.runtime import materialize
from quayside.sources import issues

ISSUE_KINDS = ("bug", "feature", "question", "docs")

# Keep a word only if its distribution over the four kinds is significant at the 5% level. Other words only add noise.
MIN_CHI_SQUARE = 7.81

# Additive smoothing: extra occurrences assumed for every word, independent of kind, to dampen the effect of rare words.
SMOOTHING_PSEUDOCOUNT = 10


def extract_issue_features(deliveries_df: DataFrame) -> DataFrame:
    """Return each issue's latest ``updated_at``, distinct ``words``, and ``kind`` if its labels match exactly one."""
    kind_labels = F.array_intersect(label_names(), F.lit(list(ISSUE_KINDS)))
    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "title", "body")), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return issues.latest(deliveries_df).select(
        "id",
        "updated_at",
        F.when(F.size(kind_labels) == 1, kind_labels[0]).alias("kind"),
        F.array_distinct(words).alias("words"),
    )


@dataclass(frozen=True)
class KindClassifier:
    """Naive Bayes model: a log prior per kind, and a table of each selected word's log-likelihood ratio per kind."""

    priors: dict[str, float]
    evidence: DataFrame

    @classmethod
    def fit(cls, features_df: DataFrame) -> KindClassifier:
        """Train on the rows from ``extract_issue_features`` that have a kind."""
        labeled_df = features_df.filter(F.col("kind").isin(*ISSUE_KINDS))
        n_issues = dict.fromkeys(ISSUE_KINDS, 1)
        n_words = dict.fromkeys(ISSUE_KINDS, 1)
        for kind, issue_count, word_count in (
            labeled_df.groupBy("kind")
            .agg(F.count("*"), F.sum(F.size("words")))
            .collect()
        ):
            n_issues[kind] += issue_count
            n_words[kind] += word_count
        word_share = {
            kind: n_words[kind] / sum(n_words.values()) for kind in ISSUE_KINDS
        }

        doc_freq = F.col("uses")
        chi_square = sum(
            (F.col(kind) - doc_freq * word_share[kind]) ** 2
            / (doc_freq * word_share[kind])
            for kind in ISSUE_KINDS
        )
        log_ratios = [
            F.log(
                (F.col(kind) / word_share[kind] + SMOOTHING_PSEUDOCOUNT)
                / (doc_freq + SMOOTHING_PSEUDOCOUNT)
            ).alias(kind)
            for kind in ISSUE_KINDS
        ]
        evidence_df = (
            labeled_df.select("kind", F.explode("words").alias("word"))
            .groupBy("word")
            .agg(
                F.count("*").alias("uses"),
                *(
                    F.count_if(F.col("kind") == kind).alias(kind)
                    for kind in ISSUE_KINDS
                ),
            )
            .filter(chi_square >= MIN_CHI_SQUARE)
            .select("word", *log_ratios)
        )
        return cls(
            {kind: math.log(n_issues[kind]) for kind in ISSUE_KINDS},
            materialize(evidence_df),
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Replace each issue's ``words`` with its ``predicted_kind``."""
        issue_columns = features_df.drop("words").columns
        words_df = features_df.select(
            *issue_columns, F.explode_outer("words").alias("word")
        )
        scores = [
            F.struct(
                (F.zeroifnull(F.sum(kind)) + prior).alias("score"),
                F.lit(kind).alias("kind"),
            )
            for kind, prior in self.priors.items()
        ]
        weighted_words_df = join_lookup(words_df, self.evidence, ["word"], "left")
        return weighted_words_df.groupBy(*issue_columns).agg(
            F.greatest(*scores)["kind"].alias("predicted_kind")
        )
