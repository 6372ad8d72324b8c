"""Column expressions over document text: line splitting and blank-line truncation.

A document holds one token per line.  Tokens are taken verbatim: no trimming,
case folding or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any of the three line ends, CRLF first so that it is not read as two breaks.
LINE_END = r"\r\n|\r|\n"
BYTE_ORDER_MARK = "﻿"


def unified_text(content: Column | str) -> Column:
    """Content without one leading byte-order mark and with CRLF and CR turned into LF.

    CRLF is replaced before lone CR, so each line end of any kind becomes exactly one LF.
    """
    col = F.col(content) if isinstance(content, str) else content
    body = F.when(col.startswith(BYTE_ORDER_MARK), F.substring(col, 2, 2**31 - 1)).otherwise(col)
    return F.replace(F.replace(body, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))


def lines_from_parts(text: Column, parts: Column) -> Column:
    """Tokens from unified text and its split at LF: a final line end adds no token, empty text gives []."""
    return (
        F.when(text == "", F.array().cast("array<string>"))
        .when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )


def lines_of(content: Column | str) -> Column:
    """Split file content into its lines.

    One leading byte-order mark is removed, a final line end adds no line,
    an empty file gives ``[]`` and a blank line gives the token ``''``.
    NULL content stays NULL.
    """
    text = unified_text(content)
    return lines_from_parts(text, F.split(text, "\n", -1))


def token_lines(text: Column) -> Column:
    """Unified text as it is, one token per line; NULL if it has none."""
    return F.when(text != "", text)


def truncate_at_blank(tokens: Column | str) -> Column:
    """The tokens before the first '' token; all tokens when there is none."""
    col = F.col(tokens) if isinstance(tokens, str) else tokens
    first_blank = F.array_position(F.array_append(col, F.lit("")), F.lit(""))
    return F.slice(col, F.lit(1), (first_blank - 1).cast("int"))


def lines_before_blank(lines: Column | str) -> Column:
    """As :func:`truncate_at_blank`, for tokens given as :func:`token_lines`."""
    col = F.col(lines) if isinstance(lines, str) else lines
    return F.when(~col.startswith("\n"), F.substring_index(col, "\n\n", 1))


def tokens_of(docs) -> str:
    """The column that gives the documents' tokens: as lines, where they have them, or as a list."""
    return "token_lines" if "token_lines" in docs.columns else "tokens"


def n_tokens_of(docs) -> Column:
    lines = F.col("token_lines")
    if tokens_of(docs) == "tokens":
        return F.size("tokens")
    breaks = F.octet_length(lines) - F.octet_length(F.replace(lines, F.lit("\n"), F.lit("")))
    return F.coalesce(breaks + F.when(lines.endswith("\n"), 0).otherwise(1), F.lit(0)).cast("int")


def has_line_break(text: Column) -> Column:
    """True when the text holds a tab, CR or LF, which the key/value text layout cannot carry."""
    return text.rlike("[\t\r\n]")


def token_rows(docs, *keep: str, tokens: str = "tokens", distinct: bool = False):
    """One row per token occurrence: ``keep`` columns and ``token``.

    Written as ``explode_outer`` plus a filter on the produced token, so that no
    predicate on the token list is inferred and pushed ahead of an earlier
    repartition: splitting text into tokens then runs after the rows are spread.
    """
    source = F.array_distinct(tokens) if distinct else F.col(tokens)
    return docs.select(*keep, F.explode_outer(source).alias("token")).where(F.col("token").isNotNull())


def positioned_token_rows(docs, *keep: str, tokens: str = "tokens"):
    """As :func:`token_rows`, with ``pos``: the token's 1-based position in its document."""
    return (
        docs.select(*keep, F.posexplode_outer(tokens).alias("pos", "token"))
        .where(F.col("token").isNotNull())
        .withColumn("pos", (F.col("pos") + 1).cast("int"))
    )
