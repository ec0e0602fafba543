"""Request builders for the three web APIs. Each fetch function returns the responses for a DataFrame of runs."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import numeric_option
from quayside.functions.times import format_iso_timestamp, to_instant
from quayside.operators.keyed import union_all
from quayside.sources import indicators, issues, trends
from quayside.sources.http import ApiConfig, fetch

# Retry delays in seconds. Page requests get up to two attempts and timeline requests up to three.
PAGE_RETRY_DELAYS = (60,)
TIMELINE_RETRY_DELAYS = (5, 10)

DEFAULT_INDICATOR_PAGE_SIZE = 1_000

# The highest page number requested grows by this factor with each batch of XML requests.
_BATCH_GROWTH_FACTOR = 16


def _build_requests(
    runs: DataFrame, path: Column, *extra_cols: Column, **query_params: Column | str
) -> DataFrame:
    entries = [
        part
        for name, value in query_params.items()
        for part in (F.lit(name), F.lit(value).cast("string"))
    ]
    return runs.select(
        "run_id",
        F.lit(1).alias("page"),
        path.alias("path"),
        F.create_map(*entries).alias("parameters"),
        *extra_cols,
    )


def _encode_url_path(col_name: str) -> Column:
    return F.replace(
        F.replace(F.url_encode(col_name), F.lit("+"), F.lit("%20")),
        F.lit("%2F"),
        F.lit("/"),
    )


def _make_short_page_pager(request: Mapping) -> Callable[[bytes], bool]:
    records_read = 0

    def has_next(body: bytes) -> bool:
        nonlocal records_read
        try:
            page = json.loads(body.decode(errors="replace"), parse_constant=int)
        except (ValueError, RecursionError):
            return False
        record_count = len(page) if isinstance(page, list) else 0
        records_read += record_count
        return record_count >= request["page_size"] and (
            request["cap"] is None or records_read < request["cap"]
        )

    return has_next


def fetch_issues(runs: DataFrame, api: ApiConfig, landing_dir: str) -> DataFrame:
    """Fetch each run's issues since its ``bookmark``, paginating until a partial page or ``max_records`` is reached.

    Whether there is a next page depends on the current one, so runs are fetched in parallel but their pages sequentially.
    """
    if "bookmark" not in runs.columns:
        runs = runs.withColumn("bookmark", to_instant(F.lit(issues.CURSOR.initial)))
    max_records = issues.record_cap()
    requests = _build_requests(
        runs.filter(
            F.col("repository").isNotNull() & (max_records.isNull() | (max_records > 0))
        ),
        F.format_string("repos/%s/issues", _encode_url_path("repository")),
        issues.page_size().alias("page_size"),
        max_records.alias("cap"),
        since=format_iso_timestamp(F.col("bookmark")),
        per_page=issues.page_size(),
        state=F.col("issue_state"),
    )
    return fetch(requests, api, landing_dir, "page", _make_short_page_pager)


def fetch_indicators(runs: DataFrame, api: ApiConfig, landing_dir: str) -> DataFrame:
    """Fetch page 1 of each run, then distribute the remaining pages it reports across all workers.

    Pages are requested in exponentially growing batches, so that a bogus page count cannot trigger excessive requests.
    """
    page_size = numeric_option(F.col("per_page"))
    first_page_requests = _build_requests(
        runs.dropna(subset=["country_code", "indicator_code"]),
        F.format_string(
            "country/%s/indicator/%s",
            _encode_url_path("country_code"),
            _encode_url_path("indicator_code"),
        ),
        format="xml",
        per_page=F.when(page_size >= 1, page_size).otherwise(
            DEFAULT_INDICATOR_PAGE_SIZE
        ),
    )
    batches = [fetch(first_page_requests, api, landing_dir, "page")]
    max_page = 1
    while True:
        pending_runs = indicators.parse_pages(
            batches[-1].filter(F.col("page") == max_page)
        ).filter(~indicators.is_last_page())
        pages = F.sequence(
            F.lit(max_page + 1),
            F.least("announced_pages", F.lit(max_page * _BATCH_GROWTH_FACTOR)).cast(
                "int"
            ),
        )
        requests = first_page_requests.join(
            pending_runs.select("run_id", pages.alias("pages")), "run_id"
        )
        if requests.isEmpty():
            return union_all(batches)
        batches.append(
            fetch(
                requests.withColumn("page", F.explode("pages")).drop("pages"),
                api,
                landing_dir,
                "page",
            )
        )
        max_page *= _BATCH_GROWTH_FACTOR


def fetch_timelines(runs: DataFrame, api: ApiConfig, landing_dir: str) -> DataFrame:
    """Fetch the timeline for each run's keywords, country and lookback window, using one request per run."""
    requests = _build_requests(
        trends.with_lookback_window(trends.filter_requestable_runs(runs)),
        F.lit("search"),
        q=F.col("keywords"),
        date=F.col("date_range"),
        geo=F.col("country_code"),
        tz=numeric_option(F.col("tz_offset")),
    )
    return fetch(requests, api, landing_dir)
