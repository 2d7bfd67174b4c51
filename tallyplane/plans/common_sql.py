"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

DECIMAL = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
NOT_FINITE = r"'(?i) *[+-]?(nan|inf|infinity) *'"

# Parse the quoted CSV record in the "line" column into unquoted fields. Empty fields become null.
CSV_FIELDS = """[
    nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
    FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
]"""

SKIP_HEADER = "QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)"

PRICE_MOMENTS = "count(price) AS n, avg(price) AS mean, var_samp(price) AS variance"
