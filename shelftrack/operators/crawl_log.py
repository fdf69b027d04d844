"""What the crawl loop decided, reconstructed from the capture table.

A crawler fetches listing pages of a category from page 1 on, retrying a page
until an attempt decides it: a page with cards (all with an image) is
accepted and the crawl moves on, an empty result page ends the category as
done, HTTP 500 ends it as failed, and anything else asks for a retry. These
operators reach the same decisions for every run and category at once.

The page-level frames here carry no cards (one small row per attempt), so
their shuffles stay cheap; windows are partitioned by run, category and page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.functions.text import floor_div_micros
from shelftrack.operators.extract import ROW
from shelftrack.schemas import CAPTURE_KEY, DONE, ERROR, PAGE_CAPTURES, RUNNING

OK, EMPTY, FATAL, RETRY = "ok", "empty", "fatal", "retry"
UNRESOLVED = "unresolved"
CATEGORY_KEY = ["run_id", "category_idx"]
PAGE_KEY = ["run_id", "category_idx", "page"]


def is_2xx(status: Column) -> Column:
    return status.between(200, 299)


def page_summaries(parsed: DataFrame) -> DataFrame:
    """One small row per capture attempt: key, status, time, card count and image check.

    Copies of a capture are dropped; ``row`` is that of the copy kept. The rows are dealt out by crawl, which
    suits every grouping, window and join of the decisions below: none of them shuffles again.
    """
    return (
        parsed.select(*CAPTURE_KEY, "url", "http_status", "error_name", "fetched_at", "n_cards", "all_images", ROW)
        .repartition(*CATEGORY_KEY)
        .dropDuplicates(CAPTURE_KEY)
    )


def page_outcomes(summaries: DataFrame) -> DataFrame:
    """Label each attempt ``ok``, ``empty``, ``fatal`` or ``retry``.

    A 2xx page with cards that all have an image is ``ok``; a 2xx page without
    cards (block pages included) is ``empty``; exactly 500 is ``fatal``; no
    response, any other status and a 2xx page with a card lacking an image ask
    for a retry.
    """
    s = F.col("http_status")
    outcome = (
        F.when(is_2xx(s) & (F.col("n_cards") > 0) & F.col("all_images"), F.lit(OK))
        .when(is_2xx(s) & (F.col("n_cards") == 0), F.lit(EMPTY))
        .when(s == 500, F.lit(FATAL))
        .otherwise(F.lit(RETRY))
    )
    return summaries.withColumn("outcome", outcome)


def resolve_retries(outcomes: DataFrame) -> DataFrame:
    """Each page's first deciding attempt (the lowest one whose outcome is not ``retry``)."""
    w = Window.partitionBy(*PAGE_KEY).orderBy("attempt")
    return (
        outcomes.where(F.col("outcome") != RETRY)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*PAGE_KEY, "attempt", "outcome", "n_cards", "fetched_at", ROW)
    )


def accepted_pages(resolved: DataFrame) -> DataFrame:
    """The unbroken run of ``ok`` pages from page 1 of each run and category.

    Among ``ok`` pages numbered from 1, a page belongs to the run exactly when
    its number equals its rank: the first gap makes every later rank smaller.
    """
    w = Window.partitionBy(*CATEGORY_KEY).orderBy("page")
    return (
        resolved.where((F.col("outcome") == OK) & (F.col("page") >= 1))
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("page") == F.col("_rank"))
        .select(*PAGE_KEY, "attempt", "n_cards", ROW)
    )


def crawl_ends(resolved: DataFrame, accepted: DataFrame, categories_in_run: DataFrame) -> DataFrame:
    """How each ``(run_id, category_idx)`` crawl ended.

    ``accepted`` pages counted, then the deciding attempt of the next page:
    ``empty`` gives status 2, ``fatal`` 3; no decision (or no capture) gives 1.
    """
    counts = accepted.groupBy(*CATEGORY_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("accepted"), F.sum("n_cards").cast("long").alias("n_cards")
    )
    base = categories_in_run.join(counts, CATEGORY_KEY, "left").select(
        *CATEGORY_KEY,
        F.coalesce(F.col("accepted"), F.lit(0)).alias("accepted"),
        F.coalesce(F.col("n_cards"), F.lit(0).cast("long")).alias("n_cards"),
    )
    nxt = resolved.select(
        *CATEGORY_KEY,
        F.col("page").alias("_end_page"),
        F.col("outcome").alias("end_outcome"),
        F.col("fetched_at").alias("_end_at"),
        F.col("attempt").alias("end_attempt"),
    )
    joined = base.join(
        nxt,
        (base.run_id == nxt.run_id)
        & (base.category_idx == nxt.category_idx)
        & (nxt._end_page == base.accepted + 1),
        "left",
    ).select(base.run_id, base.category_idx, "accepted", "n_cards", "end_outcome", "end_attempt", "_end_at")
    status = (
        F.when(F.col("end_outcome") == EMPTY, F.lit(DONE))
        .when(F.col("end_outcome") == FATAL, F.lit(ERROR))
        .otherwise(F.lit(RUNNING))
        .cast("int")
    )
    return joined.select(
        *CATEGORY_KEY,
        "accepted",
        "n_cards",
        F.coalesce(F.col("end_outcome"), F.lit(UNRESOLVED)).alias("end_outcome"),
        "end_attempt",
        status.alias("status"),
        F.when(status.isin(DONE, ERROR), F.col("_end_at")).alias("ended_at"),
    )


def category_outcomes(ends: DataFrame) -> DataFrame:
    return ends.select(*CATEGORY_KEY, "accepted", "status", "ended_at")


def failed_attempts(outcomes: DataFrame, resolved: DataFrame, ends: DataFrame) -> DataFrame:
    """Attempts the crawl loop reached and saw fail, for pages 1..accepted+1.

    Attempts before a page's deciding attempt, the deciding attempt itself
    when it was a 500, and every attempt of a page that was never decided.
    """
    reach = ends.select(*CATEGORY_KEY, (F.col("accepted") + 1).alias("_last_page"))
    dec = resolved.select(*PAGE_KEY, F.col("attempt").alias("_d"), F.col("outcome").alias("_d_outcome"))
    a = outcomes.join(reach, CATEGORY_KEY, "inner").where(
        (F.col("page") >= 1) & (F.col("page") <= F.col("_last_page"))
    )
    a = a.join(dec, PAGE_KEY, "left")
    failed = (
        F.col("_d").isNull()
        | (F.col("attempt") < F.col("_d"))
        | ((F.col("attempt") == F.col("_d")) & (F.col("_d_outcome") == FATAL))
    )
    return a.where(failed).select(*CAPTURE_KEY, "http_status", "error_name", "outcome", "fetched_at")


def page_requests(
    categories: DataFrame, base_url: str = "https://www.shop.example/np/categories/", max_pages: int = 10
) -> DataFrame:
    """Listing URLs to fetch for every pending category and page 1..max_pages."""
    if max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    return (
        categories.where((F.col("status") == 0) & F.col("category_code").isNotNull())
        .select("category_idx", "category_code", F.explode(F.sequence(F.lit(1), F.lit(max_pages))).alias("page"))
        .select(
            "category_idx",
            "category_code",
            F.col("page").cast("int").alias("page"),
            F.concat(
                F.lit(base_url),
                F.col("category_code").cast("string"),
                F.lit("?listSize=60&page="),
                F.col("page").cast("string"),
                F.lit("&filterType=rocket%2C"),
            ).alias("url"),
        )
    )


def dedupe_captures(captures: DataFrame) -> DataFrame:
    """Distinct capture rows over all nine columns, NULL equal to NULL."""
    return captures.select(*PAGE_CAPTURES.fieldNames()).distinct()


def capture_fingerprint() -> Column:
    """A 256-bit digest of a whole capture row, computed map-side.

    Distinctness checks then shuffle the digest instead of the page body.
    """
    return _row_digest(PAGE_CAPTURES.fieldNames())


def _row_digest(columns: list[str]) -> Column:
    # As JSON, a timestamp would lose its microseconds.
    return F.sha2(F.to_json(F.struct(*(F.col(c).cast("string").alias(c) if c == "fetched_at" else F.col(c) for c in columns))), 256)


def capture_checks(captures: DataFrame, runs: DataFrame, categories: DataFrame) -> DataFrame:
    """Each distinct capture row with the array of rules it breaks."""
    rows = (
        captures.select(*CAPTURE_KEY, "http_status", "fetched_at", F.col("html").isNull().alias("_no_body"),
                        capture_fingerprint().alias("_fp"))
        .dropDuplicates(CAPTURE_KEY + ["_fp"])
    )
    known_runs = runs.select(F.col("run_id").alias("_run")).distinct()
    known_cats = categories.select(F.col("category_idx").alias("_cat")).distinct()
    rows = rows.join(known_runs, rows.run_id == known_runs._run, "left").join(
        known_cats, rows.category_idx == known_cats._cat, "left"
    )
    w = Window.partitionBy(*CAPTURE_KEY)
    rows = rows.withColumn("_n_same_key", F.count(F.lit(1)).over(w))
    s = F.col("http_status")
    rules = {
        "bad_page": F.col("page").isNull() | (F.col("page") < 1),
        "bad_attempt": F.col("attempt").isNull() | (F.col("attempt") < 1),
        "unknown_run": F.col("_run").isNull(),
        "unknown_category": F.col("_cat").isNull(),
        "bad_status": s.isNotNull() & ~s.between(100, 599),
        "body_missing": is_2xx(s) & F.col("_no_body"),
        "key_conflict": F.col("_n_same_key") > 1,
    }
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules.items()]), lambda x: x.isNotNull()
    )
    return rows.select(*CAPTURE_KEY, "fetched_at", "_fp", reasons.alias("reasons"))


def capture_rejects(checked: DataFrame) -> DataFrame:
    """One row per rejected capture and rule broken."""
    return checked.select(*CAPTURE_KEY, "fetched_at", F.explode("reasons").alias("reason"))


def capture_passes(captures: DataFrame, checked: DataFrame) -> DataFrame:
    """Capture rows breaking no rule, unchanged (duplicates kept)."""
    bad = checked.where(F.size("reasons") > 0).select("_fp").distinct()
    return (
        captures.withColumn("_fp", capture_fingerprint())
        .join(bad, "_fp", "left_anti")
        .select(*PAGE_CAPTURES.fieldNames())
    )


def capture_sample(captures: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each distinct capture row with probability ``fraction``.

    The decision is a hash of the seed and the whole row, so it does not depend
    on partitioning, identical rows share it, and the same seed always gives
    the same sample. Only the sample is shuffled to drop repeated rows.
    """
    cols = PAGE_CAPTURES.fieldNames()
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return captures.select(*cols).where(u < F.lit(fraction)).distinct()


def failure_breakdown(captures: DataFrame) -> DataFrame:
    """Failed attempts per run, HTTP status and error name."""
    s = F.col("http_status")
    rows = captures.select(*CAPTURE_KEY, "http_status", "error_name", "url", "fetched_at", "html").where(
        s.isNull() | ~is_2xx(s)
    )
    distinct = rows.withColumn("_fp", capture_fingerprint_of(rows)).drop("html").dropDuplicates(CAPTURE_KEY + ["_fp"])
    return distinct.groupBy("run_id", "http_status", "error_name").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_distinct(F.col("category_idx"), F.col("page")).alias("n_pages"),
        F.count_distinct(F.col("category_idx")).alias("n_categories"),
    )


def capture_fingerprint_of(df: DataFrame) -> Column:
    cols = [c for c in PAGE_CAPTURES.fieldNames() if c in df.columns]
    return _row_digest(cols)


def next_runs(runs: DataFrame) -> DataFrame:
    """Each run with the run that started next (strictly later start; ties by smaller id).

    ``runs`` holds one row per run, so ordering it whole is cheap.
    """
    starts = runs.groupBy("started_at").agg(F.min("run_id").alias("_first"))
    w = Window.orderBy("started_at")
    nxt = starts.select(
        "started_at",
        F.lead("started_at").over(w).alias("next_started_at"),
        F.lead("_first").over(w).alias("next_run_id"),
    )
    return runs.select("run_id", "started_at").join(nxt, "started_at", "inner").select(
        "run_id", "started_at", "next_run_id", "next_started_at"
    )


def late_captures(captures: DataFrame, runs: DataFrame) -> DataFrame:
    """Captures fetched at or after the start of the next run, with their lateness."""
    nr = next_runs(runs).where(F.col("next_run_id").isNotNull())
    distinct = captures.select(*CAPTURE_KEY, "fetched_at").distinct()
    return (
        distinct.join(nr, "run_id", "inner")
        .where(F.col("fetched_at") >= F.col("next_started_at"))
        .select(
            *CAPTURE_KEY,
            "fetched_at",
            "next_run_id",
            floor_div_micros(F.col("fetched_at"), F.col("next_started_at"), 1_000_000).alias("late_seconds"),
        )
    )
