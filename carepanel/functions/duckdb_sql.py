"""DuckDB equivalents of the text and number expressions, shared by the SQL versions of the queries."""


def trim_whitespace_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def parse_integer_sql(expr: str) -> str:
    trimmed = trim_whitespace_sql(expr)
    return rf"if(regexp_full_match({trimmed}, '[+-]?\d+(\.0*)?'), TRY_CAST({trimmed} AS BIGINT), NULL)"


def ascii_name_sql(expr: str) -> str:
    """Build SQL that folds a name to trimmed, upper-case ASCII.

    DuckDB has no NFKD normalization, so this handles accents and the Latin-1 symbols that decompose to a letter, digit
    or space.
    """
    normalized = (
        f"translate(strip_accents({expr}), 'ªº¹²³\N{NO-BREAK SPACE}', 'ao123 ')"
    )
    folded = rf"regexp_replace({normalized}, '[^\x00-\x7F]', '', 'g')"
    return f"upper({trim_whitespace_sql(folded)})"
