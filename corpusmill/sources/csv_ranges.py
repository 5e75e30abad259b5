"""Split CSV files at record boundaries, allowing for line breaks inside quoted fields.

A chunk of lines starts either at a record boundary or inside quotes, depending on the preceding
data. All chunks are therefore scanned in parallel for both cases. One small summary row per chunk
is then enough to resolve its actual quote state and the offset of its first record.
"""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.functions.object_names import OBJECT_KEY

QUOTE_STATE_SCHEMA = (
    "start bigint, opens boolean, stays_open boolean, after_open_record bigint"
)

# A quote is only an opening quote at the start of a field. Anywhere else it is a literal.
_QUOTING_PATTERN = rb'(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])"'
_CLOSED_QUOTES_RE = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTING_PATTERN)
_RECORD_RE = re.compile(rb'(?:[^"\n]++|%b)*+\n' % _QUOTING_PATTERN)


def scan_quote_state(start: int, chunk: bytes) -> dict:
    """Return whether a chunk ends inside quotes, for both possible initial states.

    ``opens`` assumes that it starts outside quotes, and ``stays_open`` that it starts inside. In
    the latter case, ``after_open_record`` is the offset just past the end of the open record.
    """
    quoted_chunk = b'"' + chunk
    record_match = _RECORD_RE.match(quoted_chunk)
    return {
        "opens": not _CLOSED_QUOTES_RE.fullmatch(chunk),
        "stays_open": not _CLOSED_QUOTES_RE.fullmatch(quoted_chunk),
        "after_open_record": record_match and start + record_match.end() - 1,
    }


def compute_record_ranges(quote_states_df: DataFrame) -> DataFrame:
    """Return the ``start`` and ``stop`` of record-aligned byte ranges that cover each object.

    A chunk either resets the quote state regardless of its initial value, flips it, or leaves it
    unchanged. The state after a chunk is therefore that of the last reset plus any flips since.
    """
    window = Window.partitionBy(*OBJECT_KEY).orderBy("start")
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    n_flips = F.col("n_flips")
    last_reset = F.last(
        F.when(opens == stays_open, opens.cast("int") - n_flips), ignorenulls=True
    )
    ends_open = (F.coalesce(last_reset.over(window), F.lit(0)) + n_flips) % 2 == 1
    first_record_start = F.when(
        F.lag("ends_open").over(window), F.col("after_open_record")
    )
    return (
        quote_states_df.withColumn(
            "n_flips", F.count_if(opens & ~stays_open).over(window)
        )
        .withColumn("ends_open", ends_open)
        .withColumn("start", first_record_start.otherwise(F.col("start")))
        .filter(F.col("start").isNotNull())
        .select(
            *OBJECT_KEY, "start", F.lead("start", 1, 2**62).over(window).alias("stop")
        )
        .filter("start < stop")
    )
