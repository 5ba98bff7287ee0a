"""DataFrame operators: cleansing, marts, fetch-run analysis, history and quality reports."""
