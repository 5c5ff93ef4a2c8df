"""CSV decoding with charset and delimiter detection and dialect retries, used inside Spark tasks."""

from __future__ import annotations

import csv
import io

from sheetfold.sources.decoders import UTF8_BOM, UTF16_BOMS

# Delimiter candidates in preference order (ties go to the earliest).
DELIMITERS = (",", ";", "\t", "|")
# Bytes inspected to guess a charset and code points inspected to pick a delimiter.
ENCODING_SAMPLE_BYTES = 20_000
DELIMITER_SAMPLE_CHARS = 5_000
# Least confidence accepted from the statistical charset detector.
MIN_CHARSET_CONFIDENCE = 0.6


class CsvReadError(ValueError):
    """No dialect gave a usable table (at least one data row and two columns)."""
    pass


def detect_encoding(data: bytes, sample: int = ENCODING_SAMPLE_BYTES) -> tuple[str, float]:
    """(encoding, confidence) of a delivered CSV from its first ``sample`` bytes.

    A byte order mark decides first, then valid UTF-8. Other files are taken as Windows-1252 when
    every byte is defined there (Latin-1 letters read the same), which is what Western European
    spreadsheet exports use; a statistical guess is consulted only for bytes neither explains,
    and Latin-1 (which accepts any byte) is the last resort.
    """
    if data.startswith(UTF8_BOM):
        return "utf-8-sig", 1.0
    if data.startswith(UTF16_BOMS):
        return "utf-16", 1.0
    head = data[:sample]
    try:
        head.decode("utf-8")
        return "utf-8", 1.0
    except UnicodeDecodeError as exc:
        if exc.start >= len(head) - 3 and len(data) > sample:
            return "utf-8", 0.99
    try:
        head.decode("cp1252")
        return "cp1252", 0.8
    except UnicodeDecodeError:
        pass
    try:
        from charset_normalizer import from_bytes

        best = from_bytes(head).best()
        if best is not None:
            confidence = 1.0 - float(best.chaos)
            if confidence >= MIN_CHARSET_CONFIDENCE:
                return best.encoding.replace("_", "-"), confidence
    except ImportError:
        pass
    return "latin-1", 0.5


def decode_for_sniffing(data: bytes) -> str:
    """BOM selects UTF-8/UTF-16 (dropped); otherwise valid UTF-8; otherwise Latin-1."""
    if data.startswith(UTF8_BOM):
        return data[3:].decode("utf-8", errors="replace")
    if data.startswith(UTF16_BOMS):
        return data.decode("utf-16", errors="replace")
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return data.decode("latin-1")


def delimiter_counts(text: str, sample: int = DELIMITER_SAMPLE_CHARS) -> list[int]:
    """Counts of comma, semicolon, tab and pipe in the first ``sample`` code points."""
    head = text[:sample]
    return [head.count(d) for d in DELIMITERS]


def detect_delimiter(text: str) -> str:
    """The most frequent candidate; ties and all-zero go to the earliest."""
    counts = delimiter_counts(text)
    return DELIMITERS[counts.index(max(counts))]


def _decode(data: bytes, encoding: str) -> str:
    """Strict decode with the detected charset, then UTF-8 with BOM, then Latin-1."""
    for enc in (encoding, "utf-8-sig", "latin-1"):
        try:
            return data.decode(enc)
        except (UnicodeDecodeError, LookupError):
            continue
    raise CsvReadError("undecodable bytes")


def _parse(text: str, delimiter: str) -> list[list[str | None]]:
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, quotechar='"', doublequote=True, strict=True)
    rows = [row for row in reader if row]
    if not rows:
        raise CsvReadError("no header")
    width = len(rows[0])
    out = [[c for c in rows[0]]]
    for n, row in enumerate(rows[1:], start=2):
        if len(row) > width:
            raise CsvReadError(f"Expected {width} fields in line {n}, saw {len(row)}")
        out.append([c if c != "" else None for c in row])
    return out


def read_csv(data: bytes) -> tuple[list[list[str | None]], str, str]:
    """(rows, encoding, delimiter): header first, then data rows; empty cells are None.

    Tries the detected delimiter, then the other candidates in order; the first parse with at
    least one data row and two columns wins. Raises CsvReadError otherwise.
    """
    if not data:
        raise CsvReadError("empty file")
    encoding, _ = detect_encoding(data)
    text = _decode(data, encoding)
    if text.startswith("\ufeff"):
        text = text[1:]
    first = detect_delimiter(text)
    errors = []
    for delimiter in [first] + [d for d in DELIMITERS if d != first]:
        try:
            rows = _parse(text, delimiter)
        except (csv.Error, CsvReadError) as exc:
            errors.append(f"{delimiter!r}: {exc}")
            continue
        if len(rows) >= 2 and len(rows[0]) >= 2:
            return rows, encoding, delimiter
        errors.append(f"{delimiter!r}: {len(rows) - 1} rows, {len(rows[0])} columns")
    raise CsvReadError("No se pudo leer el CSV (" + "; ".join(errors) + ")")
