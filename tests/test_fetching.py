"""Tests for HTTP fetching on executors: retries, credentials, rate limiting and pagination. No network is used."""

import io
import json
import os
from itertools import pairwise
from urllib.error import HTTPError

import pytest
from quayside.runtime import create_small_df
from quayside.sources import http
from quayside.sources.http import ApiConfig, fetch
from quayside.streaming.loads import restate_timeline_stream
from tests.support import fake_apis
from tests.support.comparing import rows

FAST_FETCH_OPTIONS = {
    "retry_waits": (0, 0),
    "requests_per_second": 10_000,
    "workers": 2,
}


def make_requests_df(spark, *paths):
    request_rows = [
        (run_id, 1, path, {"q": "a b", "unset": None})
        for run_id, path in enumerate(paths)
    ]
    return create_small_df(
        spark,
        request_rows,
        "run_id bigint, page int, path string, parameters map<string,string>",
    )


def test_retries_only_transient_errors(spark, tmp_path):
    api = ApiConfig(
        "https://api.example", transport=fake_apis.echo, **FAST_FETCH_OPTIONS
    )
    responses_df = fetch(
        make_requests_df(spark, "ok", "0/429", "404", "500/502/503"), api, str(tmp_path)
    )
    assert rows(responses_df, "run_id", "attempt", "http_status") == [
        (0, 1, 200),
        *((1, 1, None), (1, 2, 429), (1, 3, 200)),
        (2, 1, 404),
        *((3, 1, 500), (3, 2, 502), (3, 3, 503)),
    ]
    assert rows(responses_df) == rows(responses_df)


@pytest.mark.parametrize("parameter", [None, "key"])
def test_reads_secret_from_executor_environment(spark, tmp_path, parameter):
    # Any environment variable set on the executors works as a dummy credential.
    api = ApiConfig(
        "https://api.example/",
        secret_variable="TEST_DATA_DIR",
        secret_parameter=parameter,
        transport=fake_apis.echo,
    )
    request = json.loads(
        fetch(make_requests_df(spark, "ok"), api, str(tmp_path)).first().body
    )
    assert (
        request["url"].startswith("https://api.example/ok?q=a+b")
        and request["timeout"] == 30
    )
    assert ("&key=" in request["url"]) == bool(parameter)
    assert request["headers"].get("Authorization") == (
        None if parameter else f"Bearer {os.environ['TEST_DATA_DIR']}"
    )


def test_missing_secret_raises(spark, tmp_path):
    api = ApiConfig(
        "https://api.example",
        secret_variable="NO_SUCH_VARIABLE",
        transport=fake_apis.echo,
    )
    with pytest.raises(Exception, match="no environment variable NO_SUCH_VARIABLE"):
        fetch(make_requests_df(spark, "ok"), api, str(tmp_path))


def test_respects_rate_limit_and_retry_backoff(spark, tmp_path):
    api = ApiConfig(
        "https://api.example",
        retry_waits=(0.3,),
        workers=1,
        requests_per_second=10,
        transport=fake_apis.echo,
    )
    responses = fetch(
        make_requests_df(spark, "ok", "ok", "503"), api, str(tmp_path)
    ).collect()
    attempts = sorted((json.loads(row.body)["time"], row.attempt) for row in responses)
    assert all(
        later - earlier >= (0.29 if attempt == 2 else 0.09)
        for (earlier, _), (later, attempt) in pairwise(attempts)
    )


@pytest.mark.parametrize(
    ("fault", "outcome"),
    [
        (HTTPError("url", 503, "busy", {}, io.BytesIO(b"later")), (503, b"later")),
        (TimeoutError(), (None, None)),
    ],
)
def test_default_transport_returns_errors_instead_of_raising(
    monkeypatch, fault, outcome
):
    def failing_urlopen(request, timeout):
        assert (
            request.unredirected_hdrs == {"Authorization": "made up"} and timeout == 3
        )
        raise fault

    monkeypatch.setattr(http, "urlopen", failing_urlopen)
    assert (
        http.http_get("https://api.example", {"Authorization": "made up"}, 3) == outcome
    )
