"""Fake HTTP transports for the three source APIs. All responses are synthetic test data."""

import json
import sys
import time
from urllib.parse import parse_qsl, urlsplit

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_ISSUES = 5


def echo(url, headers, timeout):
    """Echo the request as JSON. Numeric path segments set the status of each attempt; 0 simulates a timeout."""
    attempt = int(headers["X-Request-Id"].rpartition("/")[2])
    statuses = [int(part) for part in urlsplit(url).path.split("/") if part.isdigit()]
    status = statuses[attempt - 1] if attempt <= len(statuses) else 200
    request = {"url": url, "headers": headers, "timeout": timeout, "time": time.time()}
    return (status, json.dumps(request).encode()) if status else (None, None)


def serve(url, headers, timeout):
    """Serve issues updated one day apart, 20 single-record indicator pages, or a two-point trend timeline."""
    path = urlsplit(url).path.split("/")[1:]
    params = dict(parse_qsl(urlsplit(url).query))
    if "missing" in path:
        return 404, b"no such thing"
    if path[0] == "repos":
        issues = [
            {"id": day, "updated_at": f"2026-01-0{day}T00:00:00Z", "labels": [day]}
            for day in range(1, N_ISSUES + 1)
        ]
        page = int(params["page"])
        size = int(params["per_page"])
        body = json.dumps(
            [issue for issue in issues if issue["updated_at"] >= params["since"]][
                (page - 1) * size : page * size
            ]
        )
    elif path[0] == "country":
        year = 2000 + int(params["page"])
        record = f'<wb:indicator id="{path[3]}"/><wb:country id="{path[1]}"/><wb:date>{year}</wb:date>'
        records = f"<wb:data>{record}</wb:data>" if int(params["page"]) <= 20 else ""
        body = f'<wb:data pages="{20 if path[1] != "ENDLESS" else 10**9}">{records}</wb:data>'
    else:
        values = [
            {"query": term, "extracted_value": int(params["tz"])}
            for term in params["q"].split(",")
        ]
        points = [{"date": day, "values": values} for day in params["date"].split()]
        body = json.dumps({"interest_over_time": {"timeline_data": points}})
    return 200, body.encode()
