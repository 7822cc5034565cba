"""Operators that turn raw documents and web pages into training data for language models.

Documents have a bigint `doc_id` and a `text`; pages have a bigint `page_id`, a `url` and `html`.

- Filtering: `quality_rules`, `quality_classifier`, `url_filter`, `licence_scan`.
- Deduplication: `near_duplicates`, `substring_dedup`, `fingerprints`.
- Tokenization and storage: `byte_bpe`, `packing`, `warc`.

`queries` applies them to a directory of tables. Nothing else in the library imports this package.
"""
