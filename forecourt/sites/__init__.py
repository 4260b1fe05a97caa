"""Site-specific page layouts and field parsers.

Each site module implements the same three column functions:

- `read_page(body, charset)`: extract the relevant text from a page, keeping it small enough to shuffle;
- `vehicles(page)`: convert the extracted text to an array with one entry per vehicle;
- `record_fields(vehicle, thousands)`: parse an entry into the typed fields of a raw record.
"""
