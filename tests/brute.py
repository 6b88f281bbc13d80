"""Plain-Python restatements of the feed rules, used as brute-force references in tests."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

LANDING_TEXT_COLUMNS = (
    "complaint_id", "date_received", "product", "sub_product", "issue", "sub_issue",
    "consumer_complaint_narrative", "company_public_response", "company", "state", "zip_code", "tags",
    "consumer_consent_provided", "submitted_via", "date_sent_to_company", "company_response_to_consumer",
    "timely_response", "consumer_disputed",
)
RENAMES = {
    "consumer_complaint_narrative": "complaint_what_happened",
    "company_response_to_consumer": "company_response",
    "timely_response": "timely",
}


def reason(http_status, payload):
    if http_status != 200:
        return "http_status"
    if payload is None or payload.strip() == "":
        return "empty"
    try:
        doc = json.loads(payload)
    except ValueError:
        return "malformed"
    if not isinstance(doc, dict) or not isinstance(doc.get("_source"), dict):
        return "no_source"
    return None


def landing_text(value) -> str:
    if value is None or value is False or value == "" or value == [] or value == {}:
        return ""
    if isinstance(value, bool):
        return "true"
    if isinstance(value, (int, float)) and value == 0:
        return ""
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def normalize(lines: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for line in lines.itertuples(index=False):
        if reason(200, line.payload) is not None:
            continue
        source = json.loads(line.payload)["_source"]
        row = {"line_id": line.line_id, "run_id": line.run_id, "fetch_day": line.fetch_day,
               "run_day": line.run_day, "fetched_at": line.fetched_at}
        for c in LANDING_TEXT_COLUMNS:
            row[c] = landing_text(source.get(RENAMES.get(c, c)))
        rows.append(row)
    return pd.DataFrame(rows)


def parse_day(text):
    if text is None:
        return None
    head = text[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


def replay(stored: pd.DataFrame, lines: pd.DataFrame, lookback: int = 7, initial=dt.date(2020, 1, 1), windows=None) -> pd.DataFrame:
    """Applies the runs one after the other, exactly as the load rules state.

    When ``windows`` is a list, each run's (run id, status, start, end) is appended to it.
    """
    table = stored[list(LANDING_TEXT_COLUMNS) + ["fetch_day", "loaded_at"]].copy()
    records = normalize(lines)
    for run_id in sorted(lines["run_id"].unique()):
        run = lines[lines["run_id"] == run_id]
        if any(reason(s, p) is not None for s, p in zip(run["http_status"], run["payload"])):
            if windows is not None:
                windows.append((int(run_id), "rejected", None, None))
            continue
        run_day = run["run_day"].iloc[0]
        dates = [d for d in (parse_day(t) for t in table["date_received"]) if d is not None]
        start = max(dates) - dt.timedelta(days=lookback) if dates else initial
        if windows is not None:
            windows.append((int(run_id), "applied", start, run_day))
        keep = ~table["fetch_day"].between(start, run_day)
        new = records[(records["run_id"] == run_id) & records["fetch_day"].between(start, run_day)]
        new = new[list(LANDING_TEXT_COLUMNS) + ["fetch_day"]].assign(loaded_at=new["fetched_at"].values)
        table = pd.concat([table[keep], new], ignore_index=True)
    return table
