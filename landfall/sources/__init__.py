"""Readers for drop folders of CSV files, globbed static tables and Parquet tables."""

from landfall.sources.files import (
    csv_static_scan,
    csv_stream_scan,
    file_headers,
    header_checked_scan,
    rate_limited_scan,
    raw_stream_scan,
    split_by_header,
    table_scan,
    table_stream_scan,
)

__all__ = [
    "csv_static_scan",
    "csv_stream_scan",
    "file_headers",
    "header_checked_scan",
    "rate_limited_scan",
    "raw_stream_scan",
    "split_by_header",
    "table_scan",
    "table_stream_scan",
]
