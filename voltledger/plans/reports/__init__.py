"""The six business reports, ad hoc SQL and county extracts."""
