"""Parse latency and packet loss from Windows and Unix ping output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bandledger.functions.numbers import ColumnOrName, as_column

# Patterns for a single reply time and for the Windows and Unix packet loss summaries.
REPLY_TIME_PATTERN = r"time[=<]([0-9.]++)\s*ms"
WINDOWS_LOSS_PATTERN = r"\(([0-9.]++)%\s*loss\)"
UNIX_LOSS_PATTERN = r"(?<![0-9.])([0-9.]++)% packet loss"


def extract_reply_times(ping_output: ColumnOrName) -> Column:
    """Extract all reply times in milliseconds, in order. ``time<1ms`` is parsed as 1."""
    matches = F.regexp_extract_all(ping_output, F.lit(REPLY_TIME_PATTERN), 1)
    return F.array_compact(matches.try_cast("array<double>"))


def mean_latency(reply_times: ColumnOrName) -> Column:
    """Return the mean reply time, or null if there are no replies."""
    total = F.aggregate(reply_times, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.array_size(reply_times))


def jitter(reply_times: ColumnOrName, mean: ColumnOrName) -> Column:
    """Return the sample standard deviation of the reply times: 0 for one reply, null for none."""
    mean_col = as_column(mean)
    count = F.array_size(reply_times)
    sum_of_squares = F.aggregate(
        reply_times, F.lit(0.0), lambda acc, x: acc + (x - mean_col) * (x - mean_col)
    )
    return F.when(count == 1, 0.0).when(count > 1, F.sqrt(sum_of_squares / (count - 1)))


def trim_before_first_percentage(ping_output: ColumnOrName) -> Column:
    """Drop the text before the first token containing ``%``; packet loss never appears earlier.

    Slicing by byte offset is several times faster than running the regexes over all the replies.
    """
    prefix = F.substring_index(ping_output, "%", 1)
    suffix = F.substr(as_column(ping_output).cast("binary"), F.octet_length(prefix) + 1)
    return F.concat(F.substring_index(prefix, " ", -1), suffix.cast("string"))


def extract_packet_loss(ping_output: ColumnOrName) -> Column:
    """Extract the packet loss percentage, or null if none is reported."""
    return F.coalesce(
        F.regexp_extract(ping_output, WINDOWS_LOSS_PATTERN, 1).try_cast("double"),
        F.regexp_extract(ping_output, UNIX_LOSS_PATTERN, 1).try_cast("double"),
    )
