"""Row filters of the cleaning steps.

Raw-line filters run before parsing (they see the whole line, referer and
agent included); record filters run on parsed fields.  All are Column
predicates, so Catalyst fuses them into one filter and pushes them as far down
as it can.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import contains_any, contains_none
from logtally.operators.parse import RAW_LINE_FLAGS
from logtally.functions.grammar import (
    API_TOKEN,
    ASSET_TOKENS,
    BOT_TOKENS,
    GRAPH_TOKEN,
    OK_STATUS,
    STRICT_BOT_TOKENS,
)


def raw_line_mentions(lines: DataFrame, tokens: Iterable[str], value: str = "value") -> Column:
    """True for lines whose raw text contains any of the tokens.

    On raw lines a literal substring test; on a parsed-lines table the stored
    flag of the same token list (only the standard lists are stored).
    """
    tokens = tuple(tokens)
    if value in lines.columns:
        return contains_any(value, tokens)
    for flag, flagged in RAW_LINE_FLAGS.items():
        if flag in lines.columns and set(flagged) == set(tokens):
            return F.col(flag)
    raise ValueError("no raw text and no stored flag for tokens %r" % (tokens,))


def drop_bots(lines: DataFrame, tokens: Iterable[str] = BOT_TOKENS, value: str = "value") -> DataFrame:
    """Drop raw lines that contain ``bot`` or ``crawler``."""
    return lines.filter(~raw_line_mentions(lines, tokens, value))


def drop_bots_strict(lines: DataFrame, tokens: Iterable[str] = STRICT_BOT_TOKENS, value: str = "value") -> DataFrame:
    """Drop raw lines that contain ``bot``, ``crawler``, ``root`` or ``graph``."""
    return lines.filter(~raw_line_mentions(lines, tokens, value))


# Raw-line fragments implied by record filters: a status of exactly 200 is
# written as `" 200 ` after the quoted request, and any ontology path holds
# `/ontologies/`.
OK_STATUS_FRAGMENT = '" 200 '
ONTOLOGY_PATH_FRAGMENT = "/ontologies/"


def keep_lines_containing(lines: DataFrame, fragments: Iterable[str], value: str = "value") -> DataFrame:
    """Keep raw lines that contain every fragment.

    A cheap substring pre-filter for fragments that the later record filters
    imply, so lines that cannot pass skip the regex parse altogether.  It
    never changes a report's result.  Parsed lines need no pre-filter.
    """
    if value not in lines.columns:
        return lines
    keep = F.lit(True)
    for fragment in fragments:
        keep = keep & F.col(value).contains(F.lit(fragment))
    return lines.filter(keep)


def status_ok() -> Column:
    return F.col("status") == F.lit(OK_STATUS)


def api_success() -> Column:
    """Status containing ``200`` (so ``2001`` passes) and an API request."""
    return F.col("status").contains(OK_STATUS) & F.col("request").contains(API_TOKEN)


def is_api() -> Column:
    return F.col("request").contains(API_TOKEN)


def is_asset() -> Column:
    return contains_any("request", ASSET_TOKENS)


def well_formed() -> Column:
    """Request, status and month present; only the month test can fail."""
    return F.col("request").isNotNull() & F.col("status").isNotNull() & F.col("month").isNotNull()


def keep_status_ok(records: DataFrame) -> DataFrame:
    return records.filter(status_ok())


def keep_api_success(records: DataFrame) -> DataFrame:
    return records.filter(api_success())


def keep_well_formed(records: DataFrame) -> DataFrame:
    return records.filter(well_formed())


def drop_static_assets(records: DataFrame, tokens: Iterable[str] = ASSET_TOKENS) -> DataFrame:
    """Drop requests containing ``js``, ``img`` or ``css``."""
    return records.filter(contains_none("request", tokens))


def drop_graph_requests(records: DataFrame) -> DataFrame:
    """Drop requests containing ``/graph``."""
    return records.filter(~F.col("request").contains(GRAPH_TOKEN))


def drop_api(records: DataFrame) -> DataFrame:
    """Drop API requests, leaving user-interface traffic."""
    return records.filter(~is_api())


def keep_allow_listed(records: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Keep rows whose ontology equals an allow-listed id exactly.

    ``allow_list`` has one column, ``ontology``.  A semi-join, so Spark
    broadcasts the list when its measured size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    return records.join(allow_list, on="ontology", how="left_semi")


def drop_allow_listed(records: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Keep rows whose ontology is not on the allow-list (anti-join)."""
    return records.join(allow_list, on="ontology", how="left_anti")
