"""Column expressions for parsing delimited log lines and appending fields to them."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space and all control characters below it, including the STX field separator.
TRIM_CHARS = "".join(map(chr, range(0x21)))

MALFORMED_STATUSES = ("null", "blank", "short")
STATUSES = (*MALFORMED_STATUSES, "tokenless", "usable")


def strip_blanks(text: Column) -> Column:
    return F.btrim(text, F.lit(TRIM_CHARS))


@dataclass(frozen=True)
class LineFormat:
    """Separators and zero-based keyword field position of a log line. The defaults match bid logs."""

    field_separator: str = "\x02"
    keyword_position: int = 18
    keyword_separator: str = ","

    def __post_init__(self) -> None:
        if len(self.field_separator) != 1 or len(self.keyword_separator) != 1:
            raise ValueError("separators must be single characters")
        if self.keyword_position < 0:
            raise ValueError("the position of the keyword field must not be negative")

    def tail(self, line: Column) -> Column:
        """Return the substring starting at the keyword field, or an empty string if the line has too few fields."""
        if self.keyword_position == 0:
            return line
        # Slicing at a byte offset is twice as fast as splitting all fields.
        prefix = F.substring_index(line, self.field_separator, self.keyword_position)
        start = F.octet_length(prefix) + (len(self.field_separator.encode()) + 1)
        return F.substr(line.cast("binary"), start).cast("string")

    def keyword_field(self, tail: Column) -> Column:
        """Return the first field of ``tail``, or null for a malformed line. Trailing empty fields are ignored."""
        has_content = F.ltrim(tail, F.lit(self.field_separator)) != ""
        return F.when(has_content, F.substring_index(tail, self.field_separator, 1))

    def raw_keywords(self, field: Column) -> Column:
        """Split a field into untrimmed keywords, dropping trailing empty strings.

        An empty field yields one empty keyword, whereas a field containing only separators yields none.
        """
        content = F.rtrim(field, F.lit(self.keyword_separator))
        tokens = F.split(content, re.escape(self.keyword_separator))
        return F.when(self._only_separators(field), F.array()).otherwise(tokens)

    def keywords(self, field: Column) -> Column:
        """Tokenize a field for model input, trimming the field as a whole but not individual keywords."""
        return self.raw_keywords(strip_blanks(field))

    def status(self, line: Column, field: Column) -> Column:
        """Classify a line as one of ``STATUSES``, given its keyword field."""
        return (
            F.when(field.isNull(), classify_malformed_line(line))
            .when(self._only_separators(strip_blanks(field)), "tokenless")
            .otherwise("usable")
        )

    def with_field(self, line: Column, value: Column) -> Column:
        """Append ``value`` to the line as a new field."""
        return F.concat(line, F.lit(self.field_separator), value)

    def _only_separators(self, field: Column) -> Column:
        return field.startswith(self.keyword_separator) & (
            F.rtrim(field, F.lit(self.keyword_separator)) == ""
        )


def classify_malformed_line(line: Column) -> Column:
    """Classify a line with no keyword field as one of ``MALFORMED_STATUSES``."""
    return (
        F.when(line.isNull(), "null")
        .when(strip_blanks(line) == "", "blank")
        .otherwise("short")
    )


def extract_folder_date(file_path: Column) -> Column:
    """Return the last YYYY-MM-DD date in a path's folder names, or null if there is none."""
    return F.regexp_extract(file_path, r"^.*(\d{4}-\d{2}-\d{2}).*/", 1).try_cast("date")


def require_folder_date(file_path: Column) -> Column:
    """Like ``extract_folder_date``, but raise an error on a missing date so that daily jobs do not silently ignore it."""
    return F.coalesce(
        extract_folder_date(file_path),
        F.raise_error(F.concat(F.lit("no date in the folders of "), file_path)),
    )


def extract_lowercase_words(text: Column) -> Column:
    """Tokenize free text by extracting every run of four or more lowercase letters (a-z)."""
    return F.regexp_extract_all(text, F.lit("[a-z]{4,}"), 0)
