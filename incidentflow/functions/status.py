"""The stolen-or-unknown gun status match over packed ``gun_stolen`` lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An entry "::Unknown" or "::Stolen" directly followed by "||" or by the end of the
# text; case-sensitive and unanchored at the start.
STOLEN_OR_UNKNOWN_PATTERN = r"::(?:Unknown|Stolen)(?:\|\||\z)"
# The same, where one line break may stand at the end of the text.
STOLEN_OR_UNKNOWN_LINE_PATTERN = r"::(?:Unknown|Stolen)(?:\|\||(?:\r\n|[\n\r\u0085\u2028\u2029])?\z)"


def stolen_or_unknown(gun_stolen: Column, final_break: bool = False) -> Column:
    """True when the packed list has a Stolen or Unknown entry; false for null. With
    ``final_break``, a line break may end the text after it."""
    pattern = STOLEN_OR_UNKNOWN_LINE_PATTERN if final_break else STOLEN_OR_UNKNOWN_PATTERN
    return F.coalesce(gun_stolen.rlike(pattern), F.lit(False))


def counts_as_stolen_or_unknown(incident_id: Column, gun_stolen: Column, final_break: bool = False) -> Column:
    """The per-incident count rule: a matching status list on a row with an incident id."""
    return incident_id.isNotNull() & stolen_or_unknown(gun_stolen, final_break)
