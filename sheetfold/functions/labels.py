"""Display labels and classifications as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_extension(name: Column) -> Column:
    """Lower-cased text after the last dot (the whole lower-cased name when there is no dot)."""
    return F.substring_index(F.lower(name), ".", -1)


def document_type(name: Column) -> Column:
    """'pdf' for .pdf, 'docx' for .docx and .doc, 'txt' for anything else."""
    ext = file_extension(name)
    return F.when(ext == "pdf", "pdf").when(ext.isin("docx", "doc"), "docx").otherwise("txt")


def _round_half_even_div(num: Column, den: int) -> Column:
    """num / den rounded half to even, in exact integer arithmetic (num >= 0)."""
    r = F.pmod(num, F.lit(den))
    q = ((num - r).cast("decimal(38,0)") / F.lit(den).cast("decimal(38,0)")).cast("long")
    up = (2 * r > den) | ((2 * r == den) & (q % 2 == 1))
    return F.when(up, q + 1).otherwise(q)


def _fixed(units: Column, decimals: int) -> Column:
    scale = 10 ** decimals
    return F.concat(
        (units / F.lit(scale)).cast("long").cast("string"), F.lit("."), F.lpad((units % scale).cast("string"), decimals, "0")
    )


def size_label(size_bytes: Column | str) -> Column:
    """'x.x KB' when size/1024 < 1024, else 'x.xx MB' (size/1048576); half to even on the exact quotient."""
    size = (F.col(size_bytes) if isinstance(size_bytes, str) else size_bytes).cast("long")
    tenths_kb = _round_half_even_div(size * 10, 1024)
    hundredths_mb = _round_half_even_div(size * 100, 1048576)
    return F.when(size < 1024 * 1024, F.concat(_fixed(tenths_kb, 1), F.lit(" KB"))).otherwise(
        F.concat(_fixed(hundredths_mb, 2), F.lit(" MB"))
    )


def classify_model_error(provider: Column, error_text: Column) -> Column:
    """bad_key, unknown_model, quota, unsupported_provider or other; first matching rule wins."""
    lower = F.lower(error_text)
    unknown_model = lower.contains("not found") | error_text.contains("404")
    gemini = (
        F.when(error_text.contains("API_KEY_INVALID") | error_text.contains("API key not valid"), "bad_key")
        .when(unknown_model, "unknown_model")
        .when(lower.contains("quota"), "quota")
        .otherwise("other")
    )
    anthropic = (
        F.when(lower.contains("authentication") | error_text.contains("401"), "bad_key")
        .when(unknown_model, "unknown_model")
        .otherwise("other")
    )
    openai = (
        F.when(error_text.contains("401") | error_text.contains("Incorrect API key"), "bad_key")
        .when(unknown_model, "unknown_model")
        .otherwise("other")
    )
    return (
        F.when(provider == "gemini", gemini)
        .when(provider == "anthropic", anthropic)
        .when(provider == "openai", openai)
        .otherwise("unsupported_provider")
    )
