"""Parser for the auction site: one results table per page, with an upper and a lower row for each lot.

Each page's rows are kept in a single array, so header detection and row pairing need no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.amounts import read_lot_mileage, parse_price_range
from forecourt.functions.arrays import let, position_of_max, string_array, take_while
from forecourt.functions.markup import Each, Fields, Text, select_html
from forecourt.functions.text import squeeze

TABLES = Each("table", Fields(text=Text(), rows=Each("tr", Each("td, th"))))

# Column headers of the results table: eight for the upper rows and six for the lower rows.
HEADER_WORDS = tuple(
    "メーカー 車種 年式 シフト 走行 型式 評価 価格(万円) 更新年月 グレード 排気量 車検 色 装備".split()
)
MIN_TABLE_SCORE = 7

# Default layout: the number of rows between the header and the first lot, and the cell index of each field.
ROWS_AFTER_HEADER = 7
UPPER_CELLS = {
    "maker": 0,
    "title": 1,
    "model_year": 2,
    "mileage": 4,
    "cartype": 5,
    "valuation": 6,
    "price": 7,
}
LOWER_CELLS = {"grade": 1, "color": 4}
UPPER_WIDTH, MIN_LOWER_WIDTH = 8, 5

# Field-to-header mappings, for parsing tables with any column order.
MILEAGE_HEADING = "走行"
UPPER_HEADINGS = {
    "maker": "メーカー",
    "title": "車種",
    "model_year": "年式",
    "transmission": "シフト",
    "cartype": "型式",
    "valuation": "評価",
    "price_text": "価格(万円)",
    "mileage_km": MILEAGE_HEADING,
}
LOWER_HEADINGS = {
    "grade": "グレード",
    "displacement": "排気量",
    "inspection": "車検",
    "color": "色",
}


def header_words() -> Column:
    """Return `HEADER_WORDS` as an array column."""
    return string_array(HEADER_WORDS)


def _select_data_table(tables: Column, scores: Column) -> Column:
    rows = F.get(tables, position_of_max(scores) - 1)["rows"]
    non_empty_rows = F.filter(rows, lambda cells: F.array_max(cells) != "")
    cleaned_rows = F.transform(
        non_empty_rows, lambda cells: F.transform(cells, squeeze)
    )
    best_score = F.array_max(scores)
    return F.when(
        best_score >= MIN_TABLE_SCORE,
        F.struct(best_score.alias("table_score"), cleaned_rows.alias("rows")),
    )


def read_page(body: Column, charset: Column) -> Column:
    """Return `table_score` and non-empty `rows` of the first table with the most header words, or null if too few."""
    tables = select_html(body, charset, TABLES)

    def score_table(text: Column) -> Column:
        return F.array_size(F.filter(header_words(), lambda word: text.contains(word)))

    return let(
        tables,
        lambda tbls: let(
            F.transform(tbls["text"], score_table),
            lambda s: _select_data_table(tbls, s),
        ),
    )


def header_row_no(rows: Column) -> Column:
    """Return the 1-based index of the first row with the most cells matching header words."""

    def count_header_cells(cells: Column) -> Column:
        return F.array_size(F.filter(cells, lambda cell: cell.isin(*HEADER_WORDS)))

    return position_of_max(F.transform(rows, count_header_cells))


def _zip_row_pairs(upper_rows: Column, lower_rows: Column) -> Column:
    return F.zip_with(
        upper_rows,
        lower_rows,
        lambda upper, lower: F.struct(upper.alias("upper"), lower.alias("lower")),
    )


def row_pairs(page: Column) -> Column:
    """Return the `upper` and `lower` rows of each candidate lot, assuming the default layout."""
    rows = page["rows"]
    body = F.slice(
        rows, header_row_no(rows) + ROWS_AFTER_HEADER + 1, F.array_size(rows)
    )

    def take_alternate(arr: Column, offset: int) -> Column:
        return F.filter(arr, lambda _, index: index % 2 == offset)

    return let(
        body,
        lambda body_rows: _zip_row_pairs(
            take_alternate(body_rows, 0), take_alternate(body_rows, 1)
        ),
    )


def is_lot(pair: Column) -> Column:
    """Check that both rows have the required cells and that the mileage is numeric."""
    return (
        (F.array_size(pair["upper"]) >= UPPER_WIDTH)
        & F.get(pair["lower"], MIN_LOWER_WIDTH - 1).isNotNull()
        & read_lot_mileage(F.get(pair["upper"], UPPER_CELLS["mileage"])).isNotNull()
    )


def vehicles(page: Column) -> Column:
    """Return the row pairs before the first invalid one, since later pairs may be misaligned."""
    return F.coalesce(take_while(row_pairs(page), is_lot), F.array())


def record_fields(pair: Column, thousands: bool) -> dict[str, Column]:
    """Extract a lot's fields by cell position, assuming the default layout."""
    cells = {field: F.get(pair["upper"], index) for field, index in UPPER_CELLS.items()}
    cells |= {
        field: F.get(pair["lower"], index) for field, index in LOWER_CELLS.items()
    }
    low, high = parse_price_range(cells.pop("price"), thousands)
    return {
        "mileage_km": read_lot_mileage(cells.pop("mileage")),
        "price_low": low,
        "price_high": high,
    } | cells


def upper_header_row_no(rows: Column) -> Column:
    """Return the 1-based index of the first row of eight distinct header words including mileage, or 0 if none."""

    def is_upper_header(cells: Column) -> Column:
        return (
            (F.array_size(cells) == UPPER_WIDTH)
            & F.array_contains(cells, MILEAGE_HEADING)
            & (F.array_size(F.array_intersect(cells, header_words())) == UPPER_WIDTH)
        )

    return F.array_position(F.transform(rows, is_upper_header), True).cast("int")


def with_next_row(rows: Column) -> Column:
    """Pair each row (`upper`) with the next one (`lower`, null for the last row)."""
    return _zip_row_pairs(rows, F.slice(rows, 2, F.array_size(rows)))


def fields_by_heading(pair: Column, headers: Column) -> dict[str, Column]:
    """Extract a row pair's fields by looking up their positions in the pair of header rows."""

    def extract_fields(row: str, headings: dict[str, str]) -> dict[str, Column]:
        return {
            name: F.get(pair[row], F.array_position(headers[row], word) - 1)
            for name, word in headings.items()
        }

    fields = extract_fields("upper", UPPER_HEADINGS) | extract_fields(
        "lower", LOWER_HEADINGS
    )
    return fields | {"mileage_km": read_lot_mileage(fields["mileage_km"])}
