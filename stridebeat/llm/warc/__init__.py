"""Web archives: WARC 1.1 files with one gzip member per record."""
