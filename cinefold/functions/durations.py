"""Parse running times from free text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinefold.functions.patterns import extract_first_match

# Hours with optional trailing minutes, or minutes only.
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"
# The first match never starts mid-number. The lookbehind keeps matching linear on long digit runs.
_FIRST_DURATION = rf"(?<!\d)(?:{DURATION})"

# Common running time formats, used for profiling.
DURATION_FORMATS = {
    "minutes_exact": r"(?i)\A\d*\s*minutes\z",
    "minutes_prefix": r"(?i)\A\d*\s*m",
}


class DurationParts(NamedTuple):
    """Duration components. ``1h 30m`` sets the first two and ``90 min`` the third; the rest are null."""

    hour_part: Column
    minute_part: Column
    plain_minutes: Column

    def total_minutes(self) -> Column:
        """Return the total duration in minutes for either format."""
        return F.coalesce(
            self.plain_minutes, self.hour_part * 60 + F.zeroifnull(self.minute_part)
        )


def duration_parts(text: Column) -> DurationParts:
    """Extract the numeric components of the first duration in ``text``."""
    return DurationParts(
        *(
            extract_first_match(text, _FIRST_DURATION, n).cast("double")
            for n in (1, 2, 3)
        )
    )
