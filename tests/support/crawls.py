"""Builders for synthetic crawl runs and landed pages."""

from datetime import datetime

from tests.support.markup import render_portal_card


def run(run_id, site="portal", page_count=4):
    crawl_config = {"site": site, "base_url": "u", "page_count": page_count}
    return {"run_id": run_id, "started_at": datetime(2025, 12, 1)} | crawl_config


def page(run_id, page_no, day=1, html=None, site="portal", status=200):
    html = (
        render_portal_card(f"car {run_id}.{page_no} of day {day}", "100万円", [])
        if html is None
        else html
    )
    timestamps = dict.fromkeys(["fetched_at", "landed_at"], datetime(2025, 12, day))
    response = {"http_status": status, "page_bytes": html.encode()}
    return (
        {"run_id": run_id, "page_no": page_no, "site": site, "url": "u"}
        | response
        | timestamps
    )


def make_valid_card(title):
    """Render a portal card that passes validation in the cleaning step."""
    return render_portal_card(
        title, "100万円", [("年式", "2020"), ("走行距離", "5万km")]
    )


def collect_titles(records_df):
    return sorted(row.title for row in records_df.collect())
