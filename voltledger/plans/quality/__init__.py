"""Data quality audits and suggested repairs for the exports, feed and stored table."""
