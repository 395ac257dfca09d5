"""Web archives (WARC 1.1) stored as seekable Zstandard bundles, with an index for random access to records."""
