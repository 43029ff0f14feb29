"""The nested session format: one row per session, with an array of its messages.

A session is a single row regardless of length, so it must fit in a task's memory and within
Spark's 2 GB row limit, which allows roughly ten million messages. The flat format has no such
limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace import schemas
from skytrace.operators.sessions import to_flat
from skytrace.tasks import repartition_by_row_count

_RECORD_NUMBERS = ("sid", "aid", "fid")
_FROM_LAST_MESSAGE = ("mt", *_RECORD_NUMBERS)
_HEADER = ("window_start", "hex", *_FROM_LAST_MESSAGE)


def _pack_messages(sessionized: DataFrame, session: str) -> DataFrame:
    """Pack each row into a ``message`` struct that sorts by event time, logged time and then the
    remaining fields in wire order.

    The struct is built before aggregating because Spark evaluates the arguments of
    ``collect_list`` in interpreted mode, without code generation.
    """
    typed = sessionized.withColumns(
        {n: F.col(n).try_cast("long") for n in _RECORD_NUMBERS}
    )
    other_fields = [
        name for name in schemas.MESSAGE.names if name not in ("mg", "ml", "hex")
    ]
    return typed.select(
        "hex", session, F.struct("mg", "ml", *other_fields).alias("message")
    )


def _header_columns(window_start: Column, last: Column) -> list[Column]:
    last_message_cols = (last[name].alias(name) for name in _FROM_LAST_MESSAGE)
    return [window_start.alias("window_start"), F.col("hex"), *last_message_cols]


def to_nested(
    sessionized: DataFrame, session: str = "started", count: int | None = None
) -> DataFrame:
    """Collect messages into one nested row per ``hex`` and value of the ``session`` column.

    Messages are ordered by event time, logged time and then their fields in wire order. Header
    fields come from the last message. ``count`` is the approximate message count, used to size
    partitions; if omitted, the input is counted first.
    """
    count = sessionized.count() if count is None else count
    sessions = repartition_by_row_count(
        _pack_messages(sessionized, session), count, "hex", session
    ).groupBy("hex", session)
    collected = sessions.agg(F.sort_array(F.collect_list("message")).alias("messages"))
    first = F.element_at("messages", 1)
    last = F.element_at("messages", -1)
    elements = F.transform(
        "messages",
        lambda m: F.struct(*(m[n].alias(n) for n in schemas.NESTED_ELEMENT.names)),
    )
    return collected.select(
        *_header_columns(first["mg"], last), elements.alias("transponder")
    )


def build_session_headers(
    sessionized: DataFrame, session: str = "started"
) -> DataFrame:
    """Build the same headers as :func:`to_nested` without collecting the messages."""
    sessions = _pack_messages(sessionized, session).groupBy("hex", session)
    bounds = sessions.agg(
        F.min("message.mg").alias("start"), F.max("message").alias("last")
    )
    return bounds.select(_header_columns(F.col("start"), F.col("last")))


def add_session_stats(nested: DataFrame) -> DataFrame:
    """Add each session's message count (``messages``) and latest event time (``last_mg``)."""
    count = F.size("transponder.mg").cast("long")
    return nested.withColumns(
        {"messages": count, "last_mg": F.array_max("transponder.mg")}
    )


def explode_messages(nested: DataFrame) -> DataFrame:
    """Explode sessions into one row per message, with the header and a 1-based index ``seq``."""
    exploded = nested.select("*", F.posexplode("transponder").alias("index", "message"))
    return exploded.select(
        *_HEADER, (F.col("index").cast("long") + 1).alias("seq"), "message.*"
    )


def unnest(nested: DataFrame) -> DataFrame:
    """Convert nested rows to the flat schema without revalidating or resessionizing them."""
    string_casts = {name: F.col(name).cast("string") for name in _RECORD_NUMBERS}
    return to_flat(
        explode_messages(nested).withColumns(
            {"started": F.col("window_start"), **string_casts}
        )
    )
