"""Text expressions for persona texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FENCE = "```"


def strip_outer(text: Column) -> Column:
    """Remove outer white space: spaces, tabs, newlines."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def clean_persona_text(text: Column) -> Column:
    """Trim the text; if it then opens with a code fence, drop every fence."""
    t = strip_outer(text)
    return F.when(t.startswith(F.lit(FENCE)), F.replace(t, F.lit(FENCE), F.lit(""))).otherwise(t)


def persona_name_part(text: Column, cluster_id: Column) -> Column:
    """Text before the first colon without brackets, trimmed; 'Cluster <id>'
    when there is no colon or no text."""
    has_colon = F.instr(text, ":") > 0
    before = F.substring_index(text, ":", 1)
    name = strip_outer(F.translate(before, "[]", ""))
    fallback = F.concat(F.lit("Cluster "), cluster_id.cast("string"))
    return F.when(text.isNotNull() & has_colon, name).otherwise(fallback)


def persona_description_part(text: Column) -> Column:
    """Text after the first colon, trimmed; the whole text when there is no colon."""
    has_colon = F.instr(text, ":") > 0
    after = F.substring(text, F.instr(text, ":") + 1, F.length(text) + 1)
    return F.when(has_colon, strip_outer(after)).otherwise(text)
