"""Judging each capture by the block and allow lists as they stood when it was fetched.

An entry names a domain, which includes its subdomains, and may go on with whole path segments, as
in ``example.com/forum``. Scheme, user, port, query, fragment and the case of the host are ignored
on both sides. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.documents import unused_name
from corpusmill.operators.ordering import slice_by_range
from corpusmill.workspace import materialize

# What a dated entry can say, from the weakest to the one that wins a tie.
ACTIONS = ("remove", "allow", "block")

_HOST_AND_PATH_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]+\]|[^/?#:\s]++)(?::\d*+)?+(?=[/?#]|\s*$)([^?#\s]*)"
)
_ENTRY_KEY = ["list_name", "pattern"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to`` of dated entries.

    ``entries`` holds ``list_name``, ``pattern``, ``action``, ``listed_at`` and ``expires_at``. An
    entry holds from ``listed_at`` until it expires or its list has a later one for the pattern;
    ``valid_to`` is the first instant outside, or null. Of entries at one instant, the last of
    ``ACTIONS`` wins, and then the later expiry, so repeats count once. Entries with no host, no
    date or an unknown action are ignored. A null list name is a name like any other.
    """
    strength = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    expiry = F.col("expires_at").cast("timestamp")
    terms = F.struct(strength, expiry.isNull(), expiry.alias("expires_at"), "action")
    dated = (
        entries.filter((strength > 0) & (F.size(_labels("pattern")) > 0))
        .filter(F.col("listed_at").isNotNull())
        .groupBy(
            "list_name",
            _build_url_pattern(_labels("pattern"), _path_segments("pattern")).alias(
                "pattern"
            ),
            F.col("listed_at").cast("timestamp").alias("valid_from"),
        )
        .agg(F.max(terms).alias("terms"))
    )
    sliced, order = slice_by_range(dated, _ENTRY_KEY, ["valid_from"])
    valid_to = F.least("replaced_at", "terms.expires_at").alias("valid_to")
    return (
        order.following(sliced, "valid_from", "replaced_at")
        .select(*_ENTRY_KEY, "terms.action", "valid_from", valid_to)
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every row of ``captures``, which hold ``url`` and ``fetched_at``, with its verdict.

    Of the entries that were active at the fetch, the one with the longest host decides, then the
    longest path, then a block, then the last list by name. Added are ``verdict`` (``block``,
    ``allow``, ``unlisted``, or ``invalid`` without a host or a time), ``n_active``, and the
    deciding entry's ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``. They replace
    columns of the same names. Repeated rows stay repeated, but are judged only once.
    """
    intervals = materialize(build_validity_intervals(entries), "intervals")
    capture = F.struct("url", F.col("fetched_at").cast("timestamp").alias("at"))
    is_valid = (F.size(_labels("url")) > 0) & F.col("fetched_at").isNotNull()
    fetches = captures.filter(is_valid).select(capture.alias("capture")).distinct()
    active = _as_of_join(_match_candidate_entries(fetches, intervals), intervals)

    closeness = F.size(_labels("pattern")), F.size(_path_segments("pattern"))
    deciding = F.struct(
        "entry.action", *_ENTRY_KEY, "entry.valid_from", "entry.valid_to"
    )
    key, n_active, winner = map(unused_name, ("capture", "n_active", "winner"))
    decisions = (
        active.groupBy(F.struct("url", "at"))
        .agg(F.count("*"), F.max_by(deciding, F.struct(*closeness, deciding)))
        .toDF(key, n_active, winner)
    )
    undecided = F.when(is_valid, "unlisted").otherwise("invalid")
    added = {
        "verdict": F.coalesce(F.col(winner)["action"], undecided),
        "n_active": F.coalesce(n_active, F.lit(0)),
        **{
            name: F.col(winner)[name]
            for name in (*_ENTRY_KEY, "valid_from", "valid_to")
        },
    }
    judged = captures.join(
        materialize(decisions, "decisions"), capture == F.col(key), "left"
    )
    return judged.withColumns(added).drop(key, n_active, winner)


def _match_candidate_entries(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each fetch with the entries that cover its URL at any time.

    A URL is looked up under its host's endings and its path's beginnings, as deep as the lists go.
    """
    depths = F.max(F.size(_labels("pattern"))), F.max(F.size(_path_segments("pattern")))
    most_labels, most_segments = intervals.agg(*depths).first()
    n_labels = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(most_labels or 1)))
    n_segments = F.sequence(
        F.lit(0), F.least(F.size("segments"), F.lit(most_segments or 0))
    )
    ending = F.slice("labels", -F.col("n_labels"), F.col("n_labels"))
    beginning = F.slice("segments", 1, F.col("n_segments"))
    return (
        fetches.select("capture.*")
        .withColumns({"labels": _labels("url"), "segments": _path_segments("url")})
        .withColumn("n_labels", F.explode(n_labels))
        .withColumn("n_segments", F.explode(n_segments))
        .select("url", "at", _build_url_pattern(ending, beginning).alias("pattern"))
        .join(intervals.select(*_ENTRY_KEY).distinct(), "pattern")
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """The probes whose entry's latest interval still held at their time, with that ``entry``.

    Probes and interval starts share one timeline for each entry, cut into slices of equal size.
    A host with a third of all captures, or an entry that changes all the time, is thus spread
    over the tasks, and no probe meets more than one interval.
    """
    entry = F.struct("action", "valid_from", "valid_to").alias("entry")
    starts = intervals.select(*_ENTRY_KEY, F.col("valid_from").alias("at"), entry)
    timeline = starts.unionByName(probes, allowMissingColumns=True)
    # A start has no URL, so it comes before the fetches of the same instant.
    sliced, order = slice_by_range(timeline, _ENTRY_KEY, ["at", "url"])
    return (
        order.previous(sliced, "entry", "latest")
        .filter("url IS NOT NULL AND latest IS NOT NULL")
        .filter("latest.valid_to IS NULL OR at < latest.valid_to")
        .select("url", "at", *_ENTRY_KEY, F.col("latest").alias("entry"))
    )


def _labels(url: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: str) -> Column:
    return F.array_remove(
        F.split(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), "/"), ""
    )


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
