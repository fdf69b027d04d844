"""One pass over captured pages: parse once, then derive every crawl decision.

``CrawlAnalysis`` parses the given captures a single time and stores the result as
Parquet in the shared work folder. The page-level branch (outcomes, retries,
accepted pages, how each category ended) reads only a few numbers per page from it; the
card branch reads the cards of accepted attempts. A lost executor costs a re-read of
parsed cards rather than a re-parse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.operators import crawl_log as cl
from shelftrack.operators.extract import (
    ROW,
    card_records,
    explode_cards,
    for_large_join,
    parse_captures,
    parse_pages,
    spread,
    staging_rows,
)
from shelftrack.sources.storage import stored


@dataclass
class CrawlAnalysis:
    parsed: DataFrame  # one row per capture, copies included
    summaries: DataFrame
    outcomes: DataFrame
    resolved: DataFrame
    accepted: DataFrame

    @classmethod
    def of(cls, captures: DataFrame) -> "CrawlAnalysis":
        """Parse ``captures`` once and store their cards."""
        return cls.from_parsed(stored(parse_captures(spread(captures)), "parsed_captures"))

    @classmethod
    def of_pages(cls, captures: DataFrame) -> "CrawlAnalysis":
        """For page decisions only: no cards leave the parse."""
        return cls.from_parsed(stored(parse_pages(spread(captures)), "parsed_pages"))

    @classmethod
    def from_parsed(cls, parsed: DataFrame) -> "CrawlAnalysis":
        """Analysis of captures parsed before."""
        summaries = cl.page_summaries(parsed)
        outcomes = cl.page_outcomes(summaries)
        resolved = cl.resolve_retries(outcomes)
        accepted = cl.accepted_pages(resolved)
        return cls(parsed, summaries, outcomes, resolved, accepted)

    def categories_in_captures(self) -> DataFrame:
        return self.summaries.select(*cl.CATEGORY_KEY).distinct()

    def ends(self, categories_in_run: DataFrame | None = None) -> DataFrame:
        """How each crawl ended; by default for every ``(run, category)`` captured."""
        keys = self.categories_in_captures() if categories_in_run is None else categories_in_run
        return cl.crawl_ends(self.resolved, self.accepted, keys)

    def accepted_cards(self) -> DataFrame:
        """Raw cards of the deciding attempts of accepted pages."""
        return explode_cards(self.parsed.join(for_large_join(self.accepted.select(ROW)), ROW, "left_semi"))

    def staging(self, categories: DataFrame) -> DataFrame:
        return staging_rows(card_records(self.accepted_cards()), categories)


def crawl_health_report(analysis: CrawlAnalysis) -> DataFrame:
    """Per run and category: attempts, retries, failures, accepted pages, cards, ending."""
    o = analysis.outcomes
    stats = o.groupBy(*cl.CATEGORY_KEY).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_distinct("page").alias("n_pages"),
        F.count_if(F.col("outcome") == cl.RETRY).cast("long").alias("n_retry"),
        F.count_if(F.col("outcome") == cl.FATAL).cast("long").alias("n_fatal"),
    )
    ends = analysis.ends()
    return stats.join(ends, cl.CATEGORY_KEY, "left").select(
        *cl.CATEGORY_KEY,
        "n_attempts",
        "n_pages",
        "n_retry",
        "n_fatal",
        F.col("accepted").cast("long").alias("accepted"),
        F.col("n_cards").cast("long").alias("n_cards"),
        "end_outcome",
    )
