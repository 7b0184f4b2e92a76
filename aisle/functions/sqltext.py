"""Text of SQL expressions used by the plain-SQL statements of each report.

The statements restate a report in portable SQL so that another engine can
recompute it; ratios there must round exactly as ``round_div`` does, on integers,
half away from zero.
"""

from __future__ import annotations


def ratio_sql(num: str, den: str, digits: int, factor: int = 1) -> str:
    """SQL for ``round(num / den * factor, digits)`` as DOUBLE, NULL when den is 0 or NULL."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    scale = factor * 10 ** digits
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
            f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d}))) AS DOUBLE)"
            f" / {float(10 ** digits)} END)")


def key_sql(*exprs: str) -> str:
    """SQL for ``surrogate_key``: 60 bits of the SHA-256 of the key's text."""
    parts = ", ".join(f"coalesce(CAST(({e}) AS VARCHAR), chr(0))" for e in exprs)
    text = f"concat_ws(chr(1), {parts})"
    return f"CAST(('0x' || substr(sha256({text}), 1, 15)) AS BIGINT)"


def numbered_key_sql(expr: str, prefix: str, digits: int) -> str:
    """SQL for ``numbered_key``."""
    return (f"(CASE WHEN regexp_full_match({expr}, '{prefix}[0-9]{{{digits}}}') "
            f"THEN CAST(substr({expr}, {len(prefix) + 1}) AS BIGINT) ELSE {key_sql(expr)} + {1 << 60} END)")
