"""Parse source strings into typed values.

Each function takes a SQL string expression and returns a SQL expression. They produce SQL rather
than columns so that the staging models built from them can be stored as catalog views.

Spark's casts are too permissive (``1d``, ``NaN``, a bare year as a date), so the input is validated
first. A regex costs several times as much as the cast, so common formats take a fast path that checks
a few characters to rule out anything the cast would wrongly accept. Other input falls back to a regex.
"""

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def number(text: str) -> str:
    """Parse a finite decimal with optional sign, fraction, exponent and surrounding spaces; null if invalid."""
    is_decimal = rf"{_is_plain_number(text)} OR {text} RLIKE r'\A[-+.0-9eE ]++\z'"
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return f"nanvl(try_cast(if({is_decimal}, {text}, NULL) AS DOUBLE) % double('inf'), NULL)"


def integer(text: str) -> str:
    """Parse a number and round it to an integer, half away from zero; null on 32-bit overflow."""
    direct_cast = f"try_cast(if({_is_plain_number(text)}, {text}, NULL) AS INT)"
    return f"coalesce({direct_cast}, try_cast(round({number(text)}) AS INT))"


def epoch_seconds(text: str) -> str:
    """Parse epoch seconds, rounded to an integer; null outside the years 1 to 9999."""
    use_fast_path = f"{_is_plain_number(text)} AND octet_length({text}) < {len(str(_MAX_EPOCH_SECONDS))}"
    rounded = f"round({number(text)})"
    range_checked = f"if({rounded} BETWEEN {_MIN_EPOCH_SECONDS} AND {_MAX_EPOCH_SECONDS}, CAST({rounded} AS BIGINT), NULL)"
    return f"coalesce(try_cast(if({use_fast_path}, {text}, NULL) AS BIGINT), {range_checked})"


def epoch_time(text: str) -> str:
    """Parse epoch seconds as a UTC timestamp."""
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {epoch_seconds(text)} * INTERVAL '1' SECOND"


def epoch_date(text: str) -> str:
    """Parse epoch seconds as a UTC date."""
    return f"date_from_unix_date(CAST(floor({epoch_seconds(text)} / 86400) AS INT))"


def wall_time(text: str) -> str:
    """Parse an ISO timestamp as wall-clock time, ignoring any time zone suffix; null if malformed."""
    pattern = rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?=(?:Z|{_UTC_OFFSET_PATTERN})?\z)"
    validated = (
        f"if({_is_zulu_time(text)}, {text}, regexp_extract({text}, r'{pattern}', 0))"
    )
    return f"try_cast({validated} AS TIMESTAMP_NTZ)"


def utc_time(text: str) -> str:
    """Parse an ISO timestamp and convert it to UTC, assuming UTC if it has no offset; null if malformed."""
    offset = rf"regexp_extract(substr({text}, 20), r'{_UTC_OFFSET_PATTERN}\z', 0)"
    normalized_offset = (
        f"overlay(rpad(replace({offset}, ':'), 5, '0') PLACING ':' FROM 4 FOR 0)"
    )
    offset_interval = f"try_cast({normalized_offset} AS INTERVAL HOUR TO MINUTE)"
    return f"if(endswith({text}, 'Z'), {wall_time(text)}, {wall_time(text)} - {offset_interval})"


def strict_date(text: str) -> str:
    """Parse a ``yyyy-MM-dd`` date. Nulls pass through; malformed input fails the job."""
    has_full_day = f"octet_length({text}) = 10 AND {_has_char_at(text, 8, '-')} AND {_has_digit_at(text, 10)}"
    return _raise_if_malformed(
        f"try_cast(if({_starts_with_year(text)} AND {has_full_day}, {text}, NULL) AS DATE)",
        text,
        "day",
    )


def strict_wall_time(text: str) -> str:
    """Parse like :func:`wall_time`, but fail the job on malformed input."""
    return _raise_if_malformed(wall_time(text), text, "time")


def _is_plain_number(text: str) -> str:
    """Check for a leading 1-9 and a trailing digit, ruling out padding, words, hex prefixes and type suffixes."""
    return f"({text} >= '1' AND {text} < ':' AND {_has_digit_at(text, -1)})"


def _is_zulu_time(text: str) -> str:
    """Check for seconds at their fixed position, which implies full-width fields, and a trailing digit and ``Z``."""
    has_seconds = f"{_has_char_at(text, 17, ':')} AND {_has_digit_at(text, 19)}"
    return f"(endswith({text}, 'Z') AND {_has_digit_at(text, -2)} AND {_starts_with_year(text)} AND {has_seconds})"


def _starts_with_year(text: str) -> str:
    return f"{text} >= '0001' AND {_has_char_at(text, 5, '-')}"


def _has_char_at(text: str, position: int, character: str) -> str:
    return f"{_byte_at(text, position)} = binary('{character}')"


def _has_digit_at(text: str, position: int) -> str:
    return f"{_byte_at(text, position)} >= binary('0') AND {_byte_at(text, position)} <= binary('9')"


def _byte_at(text: str, position: int) -> str:
    """Return the byte at ``position``. Byte indexing is constant time, whereas character indexing scans the string."""
    return f"substr(binary({text}), {position}, 1)"


def _raise_if_malformed(parsed: str, text: str, type_label: str) -> str:
    return f"coalesce({parsed}, if({text} IS NULL, NULL, raise_error(concat('Malformed {type_label}: ', {text}))))"
