"""Fragments shared by the DuckDB statements that check the jobs."""

# Unicode white space as str.strip() removes it (see reviewlake.functions.text).
UNICODE_SPACE = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def word_count(col: str) -> str:
    """Number of runs of characters other than space, tab, LF, VT, FF and CR."""
    return f"coalesce(len(regexp_extract_all({col}, '[^ \\t\\n\\x0B\\f\\r]+')), 0)::INTEGER"


def helpfulness(helpful: str = "helpful_votes", total: str = "total_votes") -> str:
    return (
        f"(CASE WHEN coalesce({total}, 0) > 0 "
        f"THEN coalesce({helpful}, 0)::DOUBLE / {total} ELSE 0.0 END)::DOUBLE"
    )


def verified(col: str = "verified_purchase") -> str:
    return f"(CASE WHEN upper(trim({col}, ' ')) = 'Y' THEN 1 ELSE 0 END)::INTEGER"


def half_up_mean(col: str, digits: int) -> str:
    """Mean of an integer column rounded half away from zero in exact integer arithmetic."""
    scale = 10**digits
    s, n = f"sum({col})", f"count({col})"
    return (
        f"(CASE WHEN {n} > 0 THEN sign({s}) * ((2 * {scale} * abs({s}) + {n}) // (2 * {n}))"
        f"::DOUBLE / {scale} END)::DOUBLE"
    )


# Characters trimmed before a number is read (see reviewlake.functions.numbers).
NUMBER_TRIM = (
    r"[\x00-\x20\x7F-\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def lenient_int(col: str) -> str:
    t = f"regexp_replace({col}, '^{NUMBER_TRIM}+|{NUMBER_TRIM}+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
        f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END)"
    )


def strict_date(col: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN TRY_CAST({col} AS DATE) END)"
    )


def distinct_with_null(col: str) -> str:
    return f"(count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END))::BIGINT"


SILVER_COLUMNS = [
    "marketplace", "customer_id", "review_id", "product_id", "product_parent", "product_title",
    "product_category", "star_rating", "helpful_votes", "total_votes", "vine",
    "verified_purchase", "review_headline", "review_body", "review_date", "review_length",
]
