"""Unoptimised reference parser that processes one page's DOM tree at a time, used to verify the Spark jobs."""

import re
from functools import cache
from html.parser import HTMLParser
from itertools import takewhile
from xml.etree.ElementTree import Element, SubElement

from tests.support.markup import LOWER_HEADER, UPPER_HEADER
from tests.support.tables import read_rows

HEADER_WORDS = UPPER_HEADER + LOWER_HEADER
DECIMAL_PATTERN = r"\d+(?:\.\d+)?"


class _TreeBuilder(HTMLParser):
    """Build an element tree with text in #text nodes, so text split by a comment or tag stays separate."""

    def __init__(self):
        super().__init__()
        self.path, self.piece = [Element("page")], None

    def handle_starttag(self, tag, attrs):
        self.piece, element = None, SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        self.piece, depths = None, [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_comment(self, data):
        self.piece = None

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            if self.piece is None:
                self.piece = SubElement(self.path[-1], "#text")
            self.piece.text = (self.piece.text or "") + data


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html + "<br>")
    return builder.path[0]


def below(element, *steps):
    """Return descendants matching a chain of selectors like 'dl', '.specList' or 'dl.specList', in document order."""
    matches = {element}
    for selector in steps:
        matches = {
            node
            for root in matches
            for node in root.iter()
            if node is not root and matches_selector(node, selector)
        }
    return [node for node in element.iter() if node in matches]


def matches_selector(element, selector):
    tag, _, class_name = selector.partition(".")
    return tag in ("", element.tag) and class_name in [
        "",
        *element.get("class", "").split(),
    ]


def text_of(element, *steps, separator=" "):
    """Return the text of the element or, if selectors are given, of its first matching descendant."""
    for match in below(element, *steps):
        return separator.join(
            fragment.strip() for fragment in match.itertext() if fragment.strip()
        )
    return None


def detect_charset(page):
    content_type = (page["content_type"] or "").lower()
    if re.search("shift_jis|cp932|ms932", content_type):
        return "cp932"
    is_utf8 = (
        page["page_bytes"].decode("utf-8", "ignore").encode() == page["page_bytes"]
    )
    return "utf-8" if "utf-8" in content_type or is_utf8 else "cp932"


def _parse_portal_card(card):
    boxes = below(
        card, ".cassetteMain__specInfo", "dl.specList", ".specList__detailBox"
    )
    specs = [
        {
            "label": text_of(box, ".specList__title", separator=""),
            "text": text_of(box, ".specList__data"),
        }
        for box in boxes
    ]
    return {
        "title": (text_of(card, ".cassetteMain__title", "a") or "").replace("\xa0", " ")
        or None,
        "total_text": text_of(card, ".totalPrice__content"),
        "base_text": text_of(card, ".basePrice__content"),
        "region_text": " ".join(
            map(text_of, below(card, ".cassetteSub__area", "p"))
        ).strip(),
        "specs": [spec for spec in specs if None not in spec.values()],
    }


def _parse_market_card(card):
    children = {child for body in below(card, "div.card-body") for child in body}
    lists = [
        below(block, "ul")[:1]
        for block in below(card, "div.meta-items")
        if block in children
    ] + [[], []]
    amounts, specs = (
        [
            item
            for ul in uls
            for item in below(ul, "li.meta-item")
            if text_of(item, ".label")
        ]
        for uls in lists[:2]
    )

    def extract_amount_text(item):
        number = text_of(item, "strong", separator="")
        return (
            text_of(item)
            if number is None
            else " ".join(filter(None, [number, text_of(item, "small")]))
        )

    return {
        "title": text_of(card, "header", ".card-title"),
        "amounts": [
            {"label": text_of(item, ".label"), "text": extract_amount_text(item)}
            for item in amounts
        ],
        "specs": [
            {"label": text_of(item, ".label"), "text": text_of(item, ".text-sm")}
            for item in specs
        ],
    }


def _parse_auction_rows(tree):
    scored_tables = [
        (sum(word in text_of(table) for word in HEADER_WORDS), table)
        for table in tree.iter("table")
    ]
    score, table = max(scored_tables, key=lambda pair: pair[0], default=(0, None))
    rows = table.iter("tr") if score >= 7 else []
    rows = [
        [
            " ".join(text_of(cell).split())
            for cell in row.iter()
            if cell.tag in ("td", "th")
        ]
        for row in rows
    ]
    return [{"table_score": score, "cells": cells} for cells in filter(any, rows)]


def _parse_page(page):
    if not page["page_bytes"] or (
        page["site"] != "auction" and page["http_status"] != 200
    ):
        return []
    tree = parse_html(page["page_bytes"].decode(detect_charset(page), "replace"))
    if page["site"] == "auction":
        return _parse_auction_rows(tree)
    parse_card, selectors = {
        "portal": (_parse_portal_card, ["div.cassette", "div.js_listTableCassette"]),
        "market": (
            _parse_market_card,
            ["article.exhibited-car", "article.exhibited-car-overview", "article.card"],
        ),
    }.get(page["site"], (None, []))
    return [
        parse_card(node)
        for node in tree.iter()
        if any(matches_selector(node, selector) for selector in selectors)
    ]


def parse_price(text):
    return next(
        map(float, re.findall(DECIMAL_PATTERN, (text or "").replace(" ", ""))), None
    )


def mileage_in(text):
    numbers = re.findall(f"^{DECIMAL_PATTERN}", text or "")
    return float(numbers[0]) * (10_000 if "万km" in text else 1) if numbers else None


def year_in(text):
    return int(text[:4]) if re.match(r"\d{4}", text) else None


def index_by_label(entries):
    return {entry["label"]: entry["text"] for entry in entries}


def _get_last_parsed_value(entries, label, parse):
    values = [parse(entry["text"]) for entry in entries if entry["label"] == label]
    return next((value for value in reversed(values) if value is not None), None)


def _build_portal_record(card):
    specs = index_by_label(card["specs"])
    year_months = re.findall(r"(?s)\A(\d{4}).*?(\d\d?)月", specs.get("車検", ""))
    text_columns = [
        "accident_history",
        "warranty",
        "maintenance",
        "displacement",
        "transmission",
    ]
    return dict(
        zip(
            text_columns,
            map(specs.get, ["修復歴", "保証", "整備", "排気量", "ミッション"]),
        )
    ) | {
        "title": card["title"],
        "model_year": _get_last_parsed_value(card["specs"], "年式", year_in),
        "mileage_km": _get_last_parsed_value(card["specs"], "走行距離", mileage_in),
        "inspection": next(
            (f"{int(year):04}{int(month):02}" for year, month in year_months), None
        ),
        "total_price": parse_price(card["total_text"]),
        "base_price": parse_price(card["base_text"]),
        "region_text": card["region_text"],
    }


def _build_market_record(card):
    amounts = index_by_label(card["amounts"])
    specs = index_by_label(card["specs"])
    year_months = re.findall(r"\A(\d+)年(\d+)月", specs.get("車検") or "")
    prices = [
        parse_price(amounts.get(label)) for label in ["支払総額", "本体価格", "諸費用"]
    ]
    text_values = [
        specs.get(label) for label in ["年式", "板金歴", "出品地域", "予定納期"]
    ]
    columns = "total_price base_price other_fee model_year bodywork_history region_text estimated_delivery"
    return dict(zip(columns.split(), prices + text_values)) | {
        "title": card["title"],
        "mileage_km": _get_last_parsed_value(card["specs"], "走行距離", mileage_in),
        "inspection": next(
            (f"{2000 + int(year)}{int(month):02}" for year, month in year_months), None
        ),
    }


def find_header_index(rows):
    match_counts = [sum(map(HEADER_WORDS.__contains__, cells)) for cells in rows]
    return match_counts.index(max(match_counts))


def _parse_lots(parsed_rows):
    rows = [row["cells"] for row in parsed_rows]
    body = rows[find_header_index(rows) + 8 :][:200] if rows else []

    def is_valid_lot(pair):
        return (
            len(pair[0]) >= 8
            and len(pair[1]) >= 5
            and re.fullmatch(DECIMAL_PATTERN, pair[0][4])
        )

    for upper, lower in takewhile(is_valid_lot, zip(body[::2], body[1::2])):
        maker, title, year, _, mileage, cartype, valuation, price, *_ = upper
        low, high, *_ = [
            *map(float, re.findall(DECIMAL_PATTERN, price, re.ASCII) * 2),
            None,
            None,
        ]
        values = [
            maker,
            title,
            lower[1],
            year,
            float(mileage) * 10_000,
            cartype,
            valuation,
            low,
            high,
            lower[4],
        ]
        columns = "maker title grade model_year mileage_km cartype valuation price_low price_high color"
        yield dict(zip(columns.split(), values))


@cache
def landed(folder):
    """Return deduplicated landed pages keyed by (run_id, page_no), with parsed content (`shows`) and `records`."""
    pages = {
        (page["run_id"], page["page_no"]): page
        for page in read_rows(folder, "landed_pages")
    }
    for page in pages.values():
        page["shows"] = _parse_page(page)
        build_record = {
            "portal": _build_portal_record,
            "market": _build_market_record,
        }.get(page["site"])
        page["records"] = list(
            map(build_record, page["shows"])
            if build_record
            else _parse_lots(page["shows"])
        )
    return pages


def explode_with_position(pages, field_name, position_col="pos"):
    """Explode each page's `shows` or `records` into rows with the page key and a 1-based position."""
    return [
        {"run_id": page["run_id"], "page_no": page["page_no"], position_col: position}
        | entry
        for page in pages
        for position, entry in enumerate(page[field_name], start=1)
    ]


def read_site_pages(folder, site):
    return [page for page in landed(folder).values() if page["site"] == site]


def read_crawl_runs(folder):
    """Yield each crawl run with its `planned` pages (None where missing), `stop_page` and `accepted` pages."""
    for run in read_rows(folder, "crawl_runs"):
        n_planned = {
            "portal": run["page_count"] - 1,
            "market": run["page_count"] - 1,
            "auction": run["page_count"],
        }
        planned = [
            landed(folder).get((run["run_id"], n + 1))
            for n in range(n_planned.get(run["site"], 0))
        ]
        planned = [
            page and page | {"records": page["records"] * (page["site"] == run["site"])}
            for page in planned
        ]
        if run["site"] == "auction":
            accepted = list(filter(None, planned))
            stop_page = None
        else:
            accepted = list(
                takewhile(lambda page: page and page["http_status"] == 200, planned)
            )
            stop_page = len(accepted) + 1 if len(accepted) < len(planned) else None
        yield run | {"planned": planned, "accepted": accepted, "stop_page": stop_page}


def expected_ingested_records(folder, site):
    return explode_with_position(
        [
            page
            for run in read_crawl_runs(folder)
            if run["site"] == site
            for page in run["accepted"]
        ],
        "records",
    )
