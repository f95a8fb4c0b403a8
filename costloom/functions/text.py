"""String helpers for keys, manually entered prices and SQL batches."""

from string import ascii_lowercase, ascii_uppercase

from costloom.functions.money import to_money
from costloom.functions.sql import only_if, quoted

_NUMBER_PATTERN = r"^ *+-?\d++(?:\.\d++)? *+\z"
_MONEY_PATTERN = r"^ *+(-?)0*(\d{1,12})(?:(\.\d{1,6})0*+)? *+\z"
_UPDATE_TARGET_PATTERN = r"(?i)^update\s+(?:dbo\.)?(\w+)"


def trimmed_length(text: str) -> str:
    """Return the length in characters, excluding trailing spaces."""
    return f"length(rtrim({text}))"


def normalize_key(text: str) -> str:
    """Trim trailing spaces and lowercase ASCII letters, covering the two ways in which keys get mistyped."""
    return f"translate(rtrim({text}), '{ascii_uppercase}', '{ascii_lowercase}')"


def is_number(text: str) -> str:
    """Check whether the text is a plain decimal number, ignoring surrounding spaces."""
    return f"({text} RLIKE {quoted(_NUMBER_PATTERN)})"


def parse_exact_amount(text: str) -> str:
    """Parse text as an amount, returning null unless it fits the money type without rounding."""
    pattern = quoted(_MONEY_PATTERN)
    return only_if(
        f"{text} RLIKE {pattern}",
        to_money(f"regexp_replace({text}, {pattern}, '$1$2$3')"),
    )


def statement_at(
    batch: str, start_offset: str, end_offset: str, batch_length: str | None = None
) -> str:
    """Extract the statement between two byte offsets of a SQL batch, at two bytes per character.

    An end offset of -1 means the end of the batch. Computing the length of a long batch is slow, so pass its
    precomputed `trimmed_length` as `batch_length` if many rows share it.
    """
    span = f"try_subtract({end_offset}, {start_offset}) div 2 + 1"
    length = f"if({end_offset} = -1, {batch_length or trimmed_length(batch)}, {span})"
    statement = f"substring({batch}, {_clamp_position(f'{start_offset} div 2 + 1')}, {_clamp_position(length)})"
    return only_if(f"{start_offset} >= 0 AND {length} >= 0", statement)


def updated_table_at(batch: str, start_offset: str) -> str:
    """Extract the lowercased target table of the UPDATE at an offset, or null for other statements."""
    remaining_text = only_if(
        f"{start_offset} >= 0",
        f"substring({batch}, {_clamp_position(f'{start_offset} div 2 + 1')})",
    )
    return f"nullif(lower(regexp_extract({remaining_text}, {quoted(_UPDATE_TARGET_PATTERN)}, 1)), '')"


def _clamp_position(position: str) -> str:
    """Clamp a 64-bit offset to the 32-bit maximum of `substring`. Larger values are past the end of any string."""
    return f"try_cast(least({position}, 2147483647) AS int)"
