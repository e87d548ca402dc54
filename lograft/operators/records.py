"""Record-level operators: decode, filter, deduplicate, fan out, split, render.

All of them are narrow (no shuffle) except :func:`distinct_records`, which
shuffles on the record position.  Operators keep their input columns unless
their name says otherwise, so every output row can be traced to its source
partition and offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lograft.functions.text import as_col, decode_utf8, literal_split
from lograft.sources.tables import POSITION


def add_columns(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Append named columns, refusing to overwrite an existing one."""
    clash = [c for c in cols if c in df.columns]
    if clash:
        raise ValueError(f"output columns {clash} already exist in the input; rename them first")
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def decode_value(df: DataFrame, col: str = "value", out: str = "line") -> DataFrame:
    """Add the payload as text; invalid UTF-8 becomes U+FFFD, never an error."""
    return add_columns(df, {out: decode_utf8(col)})


def drop_empty(df: DataFrame, col: str = "line") -> DataFrame:
    """Keep non-empty payloads.  A line of spaces passes; NULL does not."""
    return df.where(F.length(F.col(col)) > 0)


def distinct_records(df: DataFrame, keys: Sequence[str] = POSITION) -> DataFrame:
    """One row per record position; copies of a delivered record are identical.

    Project the input to the columns you need first (keeping ``keys``): the
    shuffle then moves only those columns.  Because copies are whole-row
    equal, ``distinct`` suffices; it plans a hash aggregate that drops
    copies map-side, where ``dropDuplicates`` on a subset of columns would
    sort every row to keep one payload per key.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"distinct_records needs the position columns {missing}")
    return df.distinct()


def source_position(df: DataFrame) -> DataFrame:
    """Rename ``partition``/``offset`` to ``src_partition``/``src_offset``."""
    return df.withColumnsRenamed({"partition": "src_partition", "offset": "src_offset"})


def keep_matched(df: DataFrame, flag: str = "matched") -> DataFrame:
    return df.where(F.col(flag))


def rejects(df: DataFrame, flag: str = "matched", col: str = "line") -> DataFrame:
    """Non-empty lines that the parser did not match."""
    return df.where(~F.col(flag) & (F.length(F.col(col)) > 0))


def select_fields(df: DataFrame, ids: Sequence[str], fields: Sequence[str] = ("ipv4", "msg")) -> DataFrame:
    return df.select(*ids, *fields)


def fan_out(df: DataFrame, ids: Sequence[str], fields: Sequence[str], name: str = "field", value: str = "value") -> DataFrame:
    """One output row per kept field: ``(ids..., field, value)``.

    Built on ``unpivot``, which is an ``Expand``: it stays in the same
    generated stage as the filter and the extraction, with no exchange, and
    works on streams.  Empty strings are kept.
    """
    return df.select(*ids, *fields).unpivot(list(ids), list(fields), name, value)


def split_delimited(df: DataFrame, col: str = "line", sep: str = "|", out: str = "fields") -> DataFrame:
    """Split on every literal ``sep``; empty fields stay, nothing is trimmed."""
    return add_columns(df, {out: literal_split(col, sep)})


def render_list(fields: str | Column) -> Column:
    """Render an array as ``[a b c]``; an empty line's single field gives ``[]``."""
    return F.concat(F.lit("["), F.array_join(as_col(fields), " "), F.lit("]"))


def render_named(name: str | Column, value: str | Column) -> Column:
    """Render ``name: value``."""
    return F.concat(as_col(name), F.lit(": "), as_col(value))


def format_delimited(cols: Sequence[str | Column], sep: str = " | ", missing: str = "?") -> Column:
    """Join columns into one line, ``missing`` standing for NULL.

    Each column is filled before joining, because ``concat_ws`` skips NULLs
    and would shift the later fields.
    """
    return F.concat_ws(sep, *[F.coalesce(as_col(c).cast("string"), F.lit(missing)) for c in cols])
